"""Definitions of all warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardcast.functions.states import MODEL_STATE_SCHEMA

# Partition column that identifies each append to an incremental table.
LOAD_COLUMN = "load"


@dataclass(frozen=True)
class Table:
    """The schema, metadata and storage layout of a warehouse table."""

    name: str
    comment: str
    columns: str
    properties: Mapping[str, str] = field(default_factory=dict)
    # Whether the table supports appends; otherwise it can only be overwritten.
    incremental: bool = False
    partition_by: tuple[str, ...] = ()
    # Buckets the table by the first column and sorts each bucket's files by all listed columns.
    cluster_by: tuple[str, ...] = ()
    # Key columns that identify a row for `insert_missing` and `newest_by`.
    key: tuple[str, ...] = ()
    # Ordering columns that turn appends into upserts: reads return the row with the highest values for each key.
    newest_by: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def stored_columns(self) -> str:
        return (
            f"{self.columns}, {LOAD_COLUMN} string"
            if self.incremental
            else self.columns
        )

    def project(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from `df` in schema order."""
        return df.selectExpr(*self.schema.names)


_BRONZE, _SILVER, _GOLD = ({"quality": layer} for layer in ("bronze", "silver", "gold"))

# Source and timing of a raw record. `line_id` breaks ties on `landed_at` and may be null for readings.
LINEAGE_COLUMNS = (
    "line_id bigint, source_file string, landed_at timestamp, ingested_at timestamp"
)

# The columns of each CSV feed.
READING_FIELDS = (
    "ward_id",
    "ward_name",
    "reading_date",
    "pm25_ugm3",
    "no2_ugm3",
    "o3_ugm3",
)
RESIDENT_FIELDS = ("resident_id", "ward_id", "phone_e164", "preferred_language")
SUBSCRIPTION_FIELDS = (
    "subscription_id",
    "resident_id",
    "ward_id",
    "opt_in_status",
    "daqi_threshold",
    "opt_in_at",
)


def _bronze_table(name: str, comment: str, fields: tuple[str, ...]) -> Table:
    columns = ", ".join([*(f"{name} string" for name in fields), LINEAGE_COLUMNS])
    return Table(name, comment, columns, _BRONZE, incremental=True)


# Ingestion

BRONZE_READINGS = _bronze_table(
    "bronze_readings", "Every line of the sensor files, as text.", READING_FIELDS
)
BRONZE_RESIDENTS = _bronze_table(
    "bronze_residents", "Every line of the register extracts, as text.", RESIDENT_FIELDS
)
BRONZE_SUBSCRIPTIONS = _bronze_table(
    "bronze_subscriptions",
    "Every line of the opt-in extracts, as text.",
    SUBSCRIPTION_FIELDS,
)
SILVER_READINGS = Table(
    "silver_readings",
    "The first reading to arrive for each ward and day, typed.",
    """ward_id string, reading_date date, ward_name string, pm25 double, no2 double, o3 double,
    landed_at timestamp, source_file string, ingested_at timestamp""",
    _SILVER,
    incremental=True,
    partition_by=("reading_date",),
    key=("ward_id", "reading_date"),
)
SILVER_RESIDENTS = Table(
    "silver_residents",
    "Every register line that names a resident, with contact details as written.",
    """line_id bigint, resident_id string, ward_id string, phone_e164 string, preferred_language string,
    landed_at timestamp""",
    _SILVER,
    incremental=True,
)
SILVER_SUBSCRIPTIONS = Table(
    "silver_subscriptions",
    "Every opt-in line that links a resident to a ward, typed.",
    """line_id bigint, subscription_id string, resident_id string, ward_id string, opt_in_status string,
    daqi_threshold int, opt_in_at timestamp, landed_at timestamp""",
    _SILVER,
    incremental=True,
)
DAILY_SERIES = Table(
    "gold_ward_daily_ts",
    "The series that forecasting reads: one row per ward and day, with PM2.5 as y.",
    "ward_id string, ds date, ward_name string, y double, no2 double, o3 double",
    {**_GOLD, "forecasting.target": "pm25"},
    incremental=True,
    cluster_by=("ward_id", "ds"),
)
ACTIVE_SUBSCRIPTIONS = Table(
    "gold_active_subscriptions",
    "Who can be alerted: opted-in subscriptions with their residents' contact details.",
    """subscription_id string, resident_id string, ward_id string, daqi_threshold int, preferred_language string,
    phone_e164_raw string, phone_e164_masked string""",
    _GOLD,
)
INGESTION_TABLES = (
    BRONZE_READINGS,
    BRONZE_RESIDENTS,
    BRONZE_SUBSCRIPTIONS,
    SILVER_READINGS,
    SILVER_RESIDENTS,
    SILVER_SUBSCRIPTIONS,
    DAILY_SERIES,
    ACTIVE_SUBSCRIPTIONS,
)
FEED_COLUMNS = Table(
    "feed_columns",
    "The columns seen in each feed's file headers, in order of first appearance.",
    "feed string, column_name string, data_type string, ordinal int, first_file string",
    incremental=True,
)
RULE_COUNTS = Table(
    "rule_counts",
    "How many rows of each ingested batch failed each data-quality rule.",
    "rule string, feed string, action string, n_checked bigint, n_failed bigint, checked_at timestamp",
    incremental=True,
)
QUARANTINE = Table(
    "quarantined_lines",
    "Feed lines that a drop rule removes, with their raw fields.",
    "feed string, line_id bigint, rule string, source_file string, landed_at timestamp, raw_fields map<string, string>",
)

# Subscribers

CURRENT_RESIDENTS = Table(
    "current_residents",
    "Each resident's latest register line.",
    """resident_id string, ward_id string, phone_e164 string, preferred_language string, line_id bigint,
    landed_at timestamp""",
    _SILVER,
    incremental=True,
    key=("resident_id",),
    newest_by=("landed_at", "line_id"),
)
CURRENT_SUBSCRIPTIONS = Table(
    "current_subscriptions",
    "Each subscription's latest opt-in line, and how many lines it has had.",
    """subscription_id string, resident_id string, ward_id string, opt_in_status string, daqi_threshold int,
    landed_at timestamp, n_lines bigint""",
    _SILVER,
    incremental=True,
    key=("subscription_id",),
    newest_by=("n_lines",),
)

# Models

BAKEOFF_SCORES = Table(
    "gold_model_bakeoff",
    "The backtest errors of every family on every ward in the latest bake-off.",
    """ward_id string, model string, smape_backtest double, mae_backtest double, run_id string, error string,
    is_champion boolean""",
    _GOLD,
)
CHAMPIONS = Table(
    "gold_ward_champion",
    "The family that forecasts each ward.",
    "ward_id string, model string, smape_backtest double, mae_backtest double, run_id string",
    _GOLD,
)
FROZEN_CHAMPIONS = replace(
    CHAMPIONS,
    name="gold_ward_champion_frozen",
    comment="A copy of the champions that bake-offs leave alone.",
)
MODEL_RUNS = Table(
    "model_runs",
    "One record per model fit: tags, parameters, metrics, and the fitted state or the error.",
    f"""run_id string, start_time timestamp, ward_id string, model string, run_owner string, branch string,
    git_commit string, run_purpose string, horizon_days int, backtest_days int, n_train int, smape double, mae double,
    error string, model_state {MODEL_STATE_SCHEMA}, model_details string, run_name string, artifact_name string""",
    incremental=True,
    key=("run_id",),
)
ARCHIVED_RUNS = replace(
    MODEL_RUNS, name="model_runs_archive", comment="Runs moved out of the shared log."
)
MODEL_VERSIONS = Table(
    "model_versions",
    "Every champion that each ward has had. The highest version holds the alias.",
    "ward_id string, version bigint, run_id string, model_family string, smape_backtest double, created_at timestamp",
    incremental=True,
)


def _per_pollutant_table(table: Table) -> Table:
    name = f"{table.name}_by_pollutant"
    comment = f"{table.comment} Kept per pollutant."
    return replace(
        table, name=name, comment=comment, columns=f"pollutant string, {table.columns}"
    )


@dataclass(frozen=True)
class ModelTables:
    """The output tables of a model bake-off, where `keys` identifies each time series."""

    keys: tuple[str, ...]
    scores: Table
    champions: Table
    runs: Table
    versions: Table


PM25_MODELS = ModelTables(
    ("ward_id",), BAKEOFF_SCORES, CHAMPIONS, MODEL_RUNS, MODEL_VERSIONS
)
POLLUTANT_MODELS = ModelTables(
    ("ward_id", "pollutant"),
    *map(_per_pollutant_table, (BAKEOFF_SCORES, CHAMPIONS, MODEL_RUNS, MODEL_VERSIONS)),
)
UNUSABLE_STATES = Table(
    "unusable_model_states",
    "Runs whose stored state belongs to no family that can predict from it.",
    "run_id string, ward_id string, model string, error string",
)

# Forecasts and alerts

BANDED_FORECASTS = Table(
    "gold_banded_forecasts",
    "The first forecast issued on each day, with its air-quality bands. The forecast monitors read it.",
    "ward_id string, issued_on date, ds date, yhat_pm25 double, model string, daqi_band int, daqi_label string",
    _GOLD,
    incremental=True,
)
LATEST_FORECAST = Table(
    "gold_ward_forecast",
    "The latest banded forecast. `model` differs from `champion` where the baseline had to stand in.",
    f"{BANDED_FORECASTS.columns}, champion string",
    _GOLD,
)
OVERALL_FORECAST = Table(
    "gold_ward_forecast_overall",
    "The latest forecast of all three pollutants, with the overall band and the pollutant behind it.",
    """ward_id string, issued_on date, ds date, model_pm25 string, model_no2 string, model_o3 string, yhat_pm25 double,
    yhat_no2 double, yhat_o3 double, daqi_band int, daqi_label string, driver string""",
    _GOLD,
)
REGISTRY_FORECAST = Table(
    "gold_ward_forecast_registered",
    "The latest banded forecast from each ward's registered model, or the problem that kept it from giving one.",
    """ward_id string, ds date, version bigint, run_id string, model string, yhat_pm25 double, daqi_band int,
    daqi_label string, problem string""",
    _GOLD,
)
ALERT_LEDGER = Table(
    "gold_alerts",
    "Every alert ever raised. Rows are inserted, never changed.",
    """alert_key string, subscription_id string, resident_id string, ward_id string, forecast_date date,
    yhat_pm25 double, daqi_band int, daqi_label string, phone_e164 string, phone_masked string,
    preferred_language string, created_at timestamp, issued_on date""",
    _GOLD,
    incremental=True,
    key=("alert_key",),
)
OUTBOX = Table(
    "alert_outbox",
    "The JSON envelopes that the last dispatch composed.",
    "batch_no bigint, batch_size int, envelope string",
)
DISPATCH_LOG = Table(
    "dispatch_log",
    "Every message that was handed to the webhook, with the answer. Rows are inserted, never changed.",
    """alert_key string, dispatched_at timestamp, response_status int, batch_no bigint, batch_size int, payload string,
    is_sent boolean, error string""",
    _GOLD,
    incremental=True,
)
SERVICE_ALERTS = Table(
    "alerts_for_alert_service",
    "The ledger with phone numbers in plain text. For the alert service only.",
    """audience string, alert_key string, resident_id string, ward_id string, forecast_date date, daqi_band int,
    phone string""",
)
ANALYST_ALERTS = replace(
    SERVICE_ALERTS,
    name="alerts_for_analysts",
    comment="The ledger without phone numbers.",
)

# Deliveries

DELIVERY_AUDIT = Table(
    "gold_alerts_audit",
    "Every receipt that the text gateway has sent back.",
    """audit_id string, alert_key string, message_id string, delivery_status string, delivery_ts timestamp,
    latency_ms int, failure_reason string, sent_at timestamp""",
    _GOLD,
    incremental=True,
    partition_by=("delivery_status",),
)
DELIVERY_STATE = Table(
    "delivery_state",
    "What the receipts so far say about each alert.",
    """alert_key string, n_receipts bigint, n_failures bigint, is_delivered boolean, delivered_at timestamp,
    last_status string""",
    incremental=True,
    key=("alert_key",),
    newest_by=("n_receipts",),
)
RECEIPTS_PER_MINUTE = Table(
    "receipts_per_minute",
    "Receipts by minute of delivery and status, over all time.",
    "minute_start timestamp, delivery_status string, n bigint",
    incremental=True,
    key=("minute_start", "delivery_status"),
    newest_by=("n",),
)
WARD_DELIVERIES = Table(
    "ward_deliveries",
    "Each receipt beside the resident, ward and band of its alert.",
    """audit_id string, alert_key string, resident_id string, ward_id string, daqi_band int, delivery_status string,
    delivery_ts timestamp, latency_ms int""",
    incremental=True,
)
PAIRING_HISTORY = replace(
    WARD_DELIVERIES,
    name="ward_deliveries_inputs",
    comment="The receipts and alerts that have streamed in so far, waiting for later partners.",
    columns=f"{WARD_DELIVERIES.columns}, is_receipt boolean",
    partition_by=("is_receipt",),
)

# Upsert tables. They cannot be streaming sources, so they are the only tables that are safe to compact.
COMPACTABLE_TABLES = (
    CURRENT_RESIDENTS,
    CURRENT_SUBSCRIPTIONS,
    DELIVERY_STATE,
    RECEIPTS_PER_MINUTE,
)

# Operations dashboard datasets

DASHBOARD_TABLES = {
    "delivery_kpis": Table(
        "dashboard_delivery_kpis",
        "Headline figures of the last 24 hours.",
        "n_dispatched bigint, n_residents bigint, n_wards bigint, avg_latency_ms double, pct_delivered double",
    ),
    "message_feed": Table(
        "dashboard_message_feed",
        "The latest deliveries with their message text.",
        "sent string, ward_id string, daqi string, phone string, body string, status string",
    ),
    "delivery_throughput": Table(
        "dashboard_delivery_throughput",
        "Receipts per minute and status in the last hour.",
        RECEIPTS_PER_MINUTE.columns,
    ),
    "alerts_by_ward": Table(
        "dashboard_alerts_by_ward",
        "Audited alerts, residents and the worst band per ward.",
        "ward_id string, n_alerts bigint, n_residents bigint, worst_band int",
    ),
    "alerts_by_threshold": Table(
        "dashboard_alerts_by_threshold",
        "Audited alerts by the threshold of their subscription.",
        "sensitivity_threshold int, n_alerts bigint",
    ),
    "audit_log": Table(
        "dashboard_audit_log",
        "The latest receipts with their alerts.",
        """delivery_ts timestamp, ward_id string, daqi_band int, daqi_label string, phone string, message_id string,
        delivery_status string, latency_ms int, failure_reason string""",
    ),
}
