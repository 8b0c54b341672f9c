"""Exploration and monitoring reports, built from warehouse tables and written back to the same warehouse."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from wardcast.functions.clock import run_date
from wardcast.operators import (
    dispatch,
    evaluation,
    profiling,
    receipts,
    registry,
    run_log,
    series,
    subscribers,
)
from wardcast.operators.quality import drop_failures
from wardcast.plans.ingest import quality_report
from wardcast.sources import tables
from wardcast.sources.feeds import FEEDS, READINGS
from wardcast.sources.tables import Table
from wardcast.sources.warehouse import Warehouse

Searches = Mapping[str, Mapping[str, str]]


@dataclass(frozen=True)
class ReportRequest:
    """Report inputs: the warehouse, the as-of time and the tag filters for run searches."""

    warehouse: Warehouse
    as_of: datetime
    searches: Searches


Report = Callable[[ReportRequest], DataFrame]


def _make_report(operator: Callable[..., DataFrame], *input_tables: Table) -> Report:
    return lambda request: operator(*map(request.warehouse.read, input_tables))


def _make_as_of_report(
    operator: Callable[..., DataFrame], *input_tables: Table
) -> Report:
    return lambda request: operator(
        *map(request.warehouse.read, input_tables), request.as_of
    )


def _parse_bronze_readings(request: ReportRequest) -> DataFrame:
    return READINGS.parse(request.warehouse.read(READINGS.bronze))


def _quality_report(request: ReportRequest) -> DataFrame:
    return quality_report({feed: request.warehouse.read(feed.bronze) for feed in FEEDS})


def _discarded_corrections(request: ReportRequest) -> DataFrame:
    valid_readings = drop_failures(_parse_bronze_readings(request), READINGS.rules)
    return profiling.discarded_corrections(
        valid_readings, request.warehouse.read(READINGS.silver)
    )


def _worst_wards(request: ReportRequest) -> DataFrame:
    return profiling.worst_wards(
        request.warehouse.read(tables.DAILY_SERIES), run_date(request.as_of)
    )


def _search_runs(request: ReportRequest) -> DataFrame:
    matching_runs = run_log.search_runs(
        request.warehouse.read(tables.MODEL_RUNS), request.searches
    )
    return matching_runs.withColumnRenamed("search", "filter_tag")


REPORTS: Mapping[str, Report] = {
    "quality_report": _quality_report,
    "late_uploads": lambda request: profiling.late_uploads(
        _parse_bronze_readings(request)
    ),
    "discarded_corrections": _discarded_corrections,
    "series_row_counts": _make_report(profiling.series_row_counts, tables.DAILY_SERIES),
    "series_coverage": _make_report(profiling.series_coverage, tables.DAILY_SERIES),
    "series_distribution": _make_report(
        profiling.series_distribution, tables.DAILY_SERIES
    ),
    "series_gaps": _make_report(series.series_gaps, tables.DAILY_SERIES),
    "worst_wards": _worst_wards,
    "readings_profile": _make_report(profiling.readings_profile, tables.DAILY_SERIES),
    "readings_drift": _make_report(profiling.readings_drift, tables.DAILY_SERIES),
    "readings_quantiles": _make_report(
        profiling.readings_quantiles, tables.DAILY_SERIES
    ),
    "subscription_health": _make_report(
        subscribers.subscription_health, tables.ACTIVE_SUBSCRIPTIONS
    ),
    "consent_audit": _make_report(
        subscribers.consent_audit, tables.SILVER_SUBSCRIPTIONS, tables.SILVER_RESIDENTS
    ),
    "alerts_without_consent": _make_report(
        subscribers.alerts_without_consent,
        tables.ALERT_LEDGER,
        tables.SILVER_SUBSCRIPTIONS,
    ),
    "forecast_profile": _make_report(
        profiling.forecast_profile, tables.BANDED_FORECASTS
    ),
    "forecast_accuracy": _make_report(
        evaluation.forecast_accuracy, tables.BANDED_FORECASTS, tables.DAILY_SERIES
    ),
    "breach_hit_rate": _make_report(
        evaluation.breach_hit_rate, tables.BANDED_FORECASTS, tables.DAILY_SERIES
    ),
    "search_runs": _search_runs,
    "family_leaderboard": _make_report(run_log.family_leaderboard, tables.MODEL_RUNS),
    "model_score_drift": _make_report(run_log.score_drift, tables.MODEL_RUNS),
    "champion_changes": _make_report(registry.champion_reigns, tables.MODEL_VERSIONS),
    "stale_families": _make_as_of_report(
        registry.stale_families, tables.MODEL_RUNS, tables.MODEL_VERSIONS
    ),
    "dispatch_queue": _make_as_of_report(
        dispatch.dispatch_queue, tables.ALERT_LEDGER, tables.DELIVERY_AUDIT
    ),
    "delivery_summary": _make_report(receipts.delivery_summary, tables.DELIVERY_AUDIT),
    "latency_quantiles": _make_report(
        receipts.latency_quantiles, tables.DELIVERY_AUDIT
    ),
    "delivery_funnel": _make_report(
        receipts.delivery_funnel, tables.ALERT_LEDGER, tables.DELIVERY_AUDIT
    ),
    "reconcile_ledger": _make_report(
        receipts.reconcile_ledger, tables.ALERT_LEDGER, tables.DELIVERY_AUDIT
    ),
    "duplicate_messages": _make_report(
        receipts.duplicate_messages, tables.ALERT_LEDGER, tables.DELIVERY_AUDIT
    ),
}


def publish_report(
    warehouse: Warehouse,
    name: str,
    as_of: datetime | None = None,
    searches: Searches | None = None,
) -> DataFrame:
    """Build the named report at `as_of` (default: now) and overwrite `report_<name>`. No other table is modified.

    `searches` maps search names to tag filters for `search_runs`. If omitted, that report lists the newest runs.
    """
    report = REPORTS[name](
        ReportRequest(warehouse, as_of or datetime.now(UTC), searches or {"all": {}})
    )
    schema_ddl = ", ".join(f"{column} {dtype}" for column, dtype in report.dtypes)
    return warehouse.replace(
        Table(f"report_{name}", f"The report {name}, as last made.", schema_ddl), report
    )
