"""Run the service's jobs on a warehouse, or one query on it or on an export."""

from __future__ import annotations

import getpass
import inspect
import logging
import os
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from wardcast.functions.bands import PM25_SCALE
from wardcast.functions.clock import run_date
from wardcast.operators.backtest import BACKTEST_DAYS
from wardcast.operators.banding import load_scales
from wardcast.operators.cleaning import POLLUTANTS
from wardcast.operators.forecasting import HORIZON_DAYS
from wardcast.operators.run_log import RunTags
from wardcast.plans import delivery, ingest, maintenance, reports, scoring, training
from wardcast.plans.daily import run_daily_pipeline
from wardcast.queries.directory import QUERIES
from wardcast.session import build_session
from wardcast.sources import tables
from wardcast.sources.folders import FileSystem
from wardcast.sources.landing import LandingZone
from wardcast.sources.transports import WebhookTransport
from wardcast.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

# The webhook URL and credentials are secrets, so they are read from environment variables instead of CLI arguments.
WEBHOOK_URL_ENV = "WARDCAST_WEBHOOK_URL"
WEBHOOK_AUTHORIZATION_ENV = "WARDCAST_WEBHOOK_AUTHORIZATION"

_OPTIONS = {
    "--warehouse": {"required": True, "help": "root folder of the tables"},
    "--database": {"help": "also list the tables in this catalog database"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "time of the run, UTC unless it names a zone (default: now)",
    },
    "--landing": {"required": True, "help": "folder of the CSV feeds"},
    "--multiline": {
        "action": BooleanOptionalAction,
        "default": True,
        "help": "quoted fields may hold line breaks",
    },
    "--stamps": {
        "action": BooleanOptionalAction,
        "default": True,
        "help": "heed columns line_id and landed_at",
    },
    "--latest-consent": {
        "action": "store_true",
        "help": "let a later pause, revocation or move stop alerts",
    },
    "--every": {
        "nargs": "?",
        "const": ingest.WATCH_INTERVAL,
        "help": "keep looking for files (default: each minute)",
    },
    "--pollutants": {
        "nargs": "+",
        "choices": POLLUTANTS,
        "default": POLLUTANTS,
        "help": "the pollutants to model",
    },
    "--scales": {
        "required": True,
        "help": "Parquet table of band scales, with those named no2 and o3",
    },
    "--backtest-days": {
        "type": int,
        "default": BACKTEST_DAYS,
        "help": "days held out in the bake-off",
    },
    "--horizon-days": {
        "type": int,
        "default": HORIZON_DAYS,
        "help": "days to forecast",
    },
    "--frozen": {"action": "store_true", "help": "score with the frozen champions"},
    "--live": {
        "action": "store_true",
        "help": f"post the messages to ${WEBHOOK_URL_ENV}; otherwise nothing is sent",
    },
    "--first-run": {
        "type": date.fromisoformat,
        "required": True,
        "help": "date of the first missed run",
    },
    "--receipts": {
        "required": True,
        "help": "Parquet file or folder of the gateway's receipts",
    },
    "--load": {"help": "a name under which these receipts are stored only once"},
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardcast").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if "warehouse" in options:
        options.as_of = options.as_of or datetime.now(UTC)
        _log.info("To repeat this run, pass --as-of %s", options.as_of.isoformat())
        options.job(Warehouse(spark, options.warehouse, options.database), options)
    else:
        options.job(spark, options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wardcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable[[Warehouse, Namespace], None], *flags: str
    ) -> None:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for flag in ("--warehouse", "--database", "--as-of", *flags):
            command.add_argument(flag, **_OPTIONS[flag])

    ingest_flags = ("--landing", "--multiline", "--stamps", "--latest-consent")
    add_command(
        "daily",
        _daily,
        *ingest_flags,
        "--backtest-days",
        "--horizon-days",
        "--frozen",
        "--live",
    )
    add_command("ingest", _ingest, *ingest_flags, "--every")
    add_command("train", _train, "--backtest-days", "--horizon-days")
    add_command("score", _score, "--horizon-days", "--frozen", "--live")
    add_command(
        "train-all", _train_all, "--pollutants", "--backtest-days", "--horizon-days"
    )
    add_command("score-all", _score_all, "--scales", "--horizon-days", "--live")
    add_command("score-registered", _score_registered, "--horizon-days")
    add_command("dispatch", _dispatch, "--live")
    add_command("receipts", _receipts, "--receipts", "--load")
    add_command("dashboard", _dashboard)
    add_command("backfill", _backfill, "--first-run")
    add_command("freeze", _freeze)
    add_command("archive", _archive)
    add_command("redact", _redact)
    add_command("compact", _compact)
    add_command("superseded", _superseded)

    command = subparsers.add_parser("validate", help=_validate.__doc__)
    command.set_defaults(job=_validate)
    command.add_argument("--landing", **_OPTIONS["--landing"])

    query_subparsers = subparsers.add_parser(
        "query", help=_query.__doc__
    ).add_subparsers(dest="name", required=True, metavar="NAME")
    for name, query in QUERIES.items():
        command = query_subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        command.set_defaults(job=_query, live_tables=None, as_of=None, tag=None)
        source = command.add_mutually_exclusive_group(required=True)
        source.add_argument("export", nargs="?", help="folder of the exported tables")
        if name in reports.REPORTS:
            source.add_argument(
                "--warehouse",
                dest="live_tables",
                help="report on the tables under this root folder",
            )
        if name == "search_runs":
            command.add_argument(
                "--tag",
                nargs=2,
                action="append",
                metavar=("NAME", "VALUE"),
                help="a tag to match",
            )
        command.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        if "as_of" in inspect.signature(query).parameters:
            command.add_argument("--as-of", **_OPTIONS["--as-of"])
    return parser


def _daily(warehouse: Warehouse, options: Namespace) -> None:
    """Ingest, train and score, in that order."""
    delivery_config = _build_delivery_config(options)
    run_daily_pipeline(
        warehouse.spark,
        _build_landing_config(options),
        warehouse,
        options.as_of,
        delivery_config.dry_run,
        transport=delivery_config.transport,
        setup=_build_backtest_config(options),
        frozen_champions=options.frozen,
        latest_consent=options.latest_consent,
    )


def _ingest(warehouse: Warehouse, options: Namespace) -> None:
    """Load new CSV files and rebuild the daily series and the active subscriptions."""
    if options.every:
        with ingest.watching(
            warehouse,
            _build_landing_config(options),
            options.every,
            options.latest_consent,
        ):
            warehouse.spark.streams.awaitAnyTermination()
    else:
        ingest.ingest_feeds(
            warehouse,
            _build_landing_config(options),
            options.as_of,
            options.latest_consent,
        )


def _train(warehouse: Warehouse, options: Namespace) -> None:
    """Backtest every family on every ward, and pick and register the champions."""
    training.train_and_compare(
        warehouse,
        warehouse.read(tables.DAILY_SERIES),
        options.as_of,
        _build_backtest_config(options),
    )


def _score(warehouse: Warehouse, options: Namespace) -> None:
    """Forecast with the champions, record new alerts and compose their messages."""
    series = warehouse.read(tables.DAILY_SERIES)
    recipients = scoring.stored_recipients(warehouse)
    champions = scoring.stored_champions(warehouse, options.frozen)
    scoring.score_and_alert(
        warehouse,
        series,
        champions,
        recipients,
        options.as_of,
        _build_delivery_config(options),
        horizon=options.horizon_days,
    )


def _train_all(warehouse: Warehouse, options: Namespace) -> None:
    """Like train, with a champion per ward and pollutant."""
    series = warehouse.read(tables.DAILY_SERIES)
    training.train_all_pollutants(
        warehouse,
        series,
        options.as_of,
        _build_backtest_config(options),
        options.pollutants,
    )


def _score_all(warehouse: Warehouse, options: Namespace) -> None:
    """Like score, with the champions of train-all, alerting on the worst of the three pollutants."""
    series = warehouse.read(tables.DAILY_SERIES)
    champions = warehouse.read(tables.POLLUTANT_MODELS.champions)
    scales = {
        "pm25": PM25_SCALE,
        **load_scales(warehouse.spark.read.parquet(options.scales), ["no2", "o3"]),
    }
    if not all(scales.values()):
        raise SystemExit(
            f"{options.scales} lacks a scale for no2 or o3, which would put every day in the worst band"
        )
    recipients = scoring.stored_recipients(warehouse)
    delivery_config = _build_delivery_config(options)
    scoring.score_all_pollutants(
        warehouse,
        series,
        champions,
        scales,
        recipients,
        options.as_of,
        delivery_config,
        horizon=options.horizon_days,
    )


def _score_registered(warehouse: Warehouse, options: Namespace) -> None:
    """Forecast from the stored states of the registered champions, without refitting or alerting."""
    versions = warehouse.read(tables.MODEL_VERSIONS)
    runs = warehouse.read(tables.MODEL_RUNS)
    all_runs = runs.unionByName(
        warehouse.read(tables.ARCHIVED_RUNS).join(runs, "run_id", "left_anti")
    )
    scoring.score_from_registry(
        warehouse, versions, all_runs, run_date(options.as_of), options.horizon_days
    )


def _dispatch(warehouse: Warehouse, options: Namespace) -> None:
    """Send the alerts that were never sent or are due for a retry."""
    delivery.dispatch_due(warehouse, options.as_of, _build_delivery_config(options))


def _receipts(warehouse: Warehouse, options: Namespace) -> None:
    """Append delivery receipts to the audit table."""
    delivery.record_receipts(
        warehouse, warehouse.spark.read.parquet(options.receipts), options.load
    )


def _dashboard(warehouse: Warehouse, options: Namespace) -> None:
    """Refresh the six datasets of the operations dashboard."""
    inputs = map(
        warehouse.read,
        (tables.DELIVERY_AUDIT, tables.ALERT_LEDGER, tables.ACTIVE_SUBSCRIPTIONS),
    )
    delivery.refresh_dashboard(warehouse, *inputs, options.as_of)


def _backfill(warehouse: Warehouse, options: Namespace) -> None:
    """Record the baseline alerts of missed daily runs, without sending them."""
    readings = warehouse.read(tables.SILVER_READINGS)
    recipients = scoring.stored_recipients(warehouse)
    scoring.backfill_alerts(
        warehouse, readings, recipients, options.first_run, run_date(options.as_of)
    )


def _freeze(warehouse: Warehouse, _: Namespace) -> None:
    """Copy the live champions for use with --frozen."""
    maintenance.freeze_champions(warehouse)


def _archive(warehouse: Warehouse, options: Namespace) -> None:
    """Move model runs older than six months to the archive."""
    maintenance.archive_runs(warehouse, options.as_of)


def _redact(warehouse: Warehouse, _: Namespace) -> None:
    """Publish the ledger for the alert service and, without phone numbers, for analysts."""
    maintenance.publish_ledger_copies(warehouse, warehouse.read(tables.ALERT_LEDGER))


def _compact(warehouse: Warehouse, _: Namespace) -> None:
    """Rewrite the upserted tables without their superseded rows. Stop the streams that write them first."""
    for table in tables.COMPACTABLE_TABLES:
        maintenance.compact(warehouse, table)


def _superseded(warehouse: Warehouse, _: Namespace) -> None:
    """List the outdated table versions that earlier jobs left, one folder per line, for a retention job to remove."""
    for folder in warehouse.superseded_folders():
        print(folder)


def _validate(spark: SparkSession, options: Namespace) -> None:
    """Show files in a landing folder that belong to no feed, or whose columns or lines are faulty."""
    findings = LandingZone(options.landing).validate(spark)
    findings.filter(
        "feed IS NULL OR n_ragged + size(missing_columns) + size(extra_columns) > 0"
    ).show(truncate=False)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run one report or job on an export, which stays unchanged, or a report on a warehouse, which stores it."""
    result = _execute_query(spark, options)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _execute_query(spark: SparkSession, options: Namespace) -> DataFrame:
    query_kwargs = {
        "as_of": options.as_of or datetime.now(UTC),
        "searches": {"tags": dict(options.tag or [])},
    }
    if options.live_tables:
        if not FileSystem(spark, options.live_tables).exists(options.live_tables):
            raise SystemExit(f"There is no warehouse at {options.live_tables}")
        return reports.publish_report(
            Warehouse(spark, options.live_tables), options.name, **query_kwargs
        )
    query = QUERIES[options.name]
    query_params = inspect.signature(query).parameters
    return query(
        spark,
        options.export,
        **{name: value for name, value in query_kwargs.items() if name in query_params},
    )


def _build_landing_config(options: Namespace) -> LandingZone:
    return LandingZone(options.landing, options.multiline, options.stamps)


def _build_delivery_config(options: Namespace) -> delivery.Sending:
    if not options.live:
        return delivery.DRY_RUN
    if not os.environ.get(WEBHOOK_URL_ENV):
        raise SystemExit(f"--live needs the webhook's address in ${WEBHOOK_URL_ENV}")
    authorization = os.environ.get(WEBHOOK_AUTHORIZATION_ENV)
    headers = {"Authorization": authorization} if authorization else {}
    return delivery.Sending(
        dry_run=False, transport=WebhookTransport(os.environ[WEBHOOK_URL_ENV], headers)
    )


def _build_backtest_config(options: Namespace) -> training.Bakeoff:
    tags = RunTags(
        run_owner=getpass.getuser(),
        branch=os.environ.get("GIT_BRANCH", RunTags.branch),
        git_commit=os.environ.get("GIT_COMMIT", RunTags.git_commit),
    )
    return training.Bakeoff(
        backtest_days=options.backtest_days,
        horizon_days=options.horizon_days,
        tags=tags,
    )
