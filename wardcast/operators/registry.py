"""Select each ward's champion model and version it in the model registry."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.functions.clock import timestamp_literal, run_date, utc_date
from wardcast.functions.parsing import finite_or_null
from wardcast.operators.keyed import first_per_key, last_per_key
from wardcast.operators.run_log import BAKEOFF
from wardcast.operators.series import WARD_KEYS
from wardcast.operators.skew import lookup_join, with_preceding_aggregates
from wardcast.session import checkpoint

_VERSIONS_PER_BLOCK = 4096


def select_champions(scores: DataFrame, keys: Sequence[str] = WARD_KEYS) -> DataFrame:
    """Return the row with the lowest sMAPE per series, even if every fit failed. Ties are broken by model name."""
    return first_per_key(scores, keys, ["smape_backtest", "model"])


def mark_champions(scores: DataFrame, champions: DataFrame) -> DataFrame:
    """Add `is_champion` to each score."""
    champion_runs = champions.select("run_id", F.lit(True).alias("is_champion"))
    return scores.join(champion_runs, "run_id", "left").fillna(False, ["is_champion"])


def build_next_versions(
    champions: DataFrame,
    registry: DataFrame,
    as_of: datetime,
    keys: Sequence[str] = WARD_KEYS,
) -> DataFrame:
    """Build a new version for each champion with a finite score, unless the current run has already registered it."""
    run_ts = timestamp_literal(as_of)
    already_registered = (
        registry.filter(F.col("created_at") == run_ts)
        .select(*keys, "run_id")
        .distinct()
    )
    max_versions = registry.groupBy(*keys).agg(F.max("version").alias("highest"))
    return (
        champions.filter(finite_or_null(F.col("smape_backtest")).isNotNull())
        .join(max_versions, list(keys), "left")
        .join(already_registered, [*keys, "run_id"], "left_anti")
        .select(
            *keys,
            (F.zeroifnull("highest") + 1).alias("version"),
            "run_id",
            F.col("model").alias("model_family"),
            "smape_backtest",
            run_ts.alias("created_at"),
        )
    )


def registered_champions(registry: DataFrame) -> DataFrame:
    """Return each ward's latest version, which holds the champion alias, in the champion table's schema.

    MAE is null because the registry does not store it.
    """
    return last_per_key(registry, ["ward_id"], ["version"]).select(
        "ward_id",
        F.col("model_family").alias("model"),
        "smape_backtest",
        F.lit(None).cast("double").alias("mae_backtest"),
        "run_id",
    )


def compare_champions(frozen: DataFrame, live: DataFrame) -> DataFrame:
    """Full outer join the frozen and live champions by ward, and flag where their model families differ."""

    def prefix_columns(champions: DataFrame, prefix: str) -> DataFrame:
        return champions.select("ward_id", "model", "run_id").toDF(
            "ward_id", f"{prefix}_model", f"{prefix}_run_id"
        )

    joined = prefix_columns(frozen, "frozen").join(
        prefix_columns(live, "live"), "ward_id", "full"
    )
    return joined.withColumn(
        "differs", ~F.col("frozen_model").eqNullSafe(F.col("live_model"))
    )


def champion_reigns(registry: DataFrame) -> DataFrame:
    """Group each ward's consecutive versions with the same model family into intervals (gaps and islands)."""
    version = F.col("version")
    family = F.col("model_family")
    previous = F.col("previous")
    block = F.floor(version / _VERSIONS_PER_BLOCK)
    aggregates = {
        "previous": (F.max, F.struct(version, family)),
        "n_before": (F.sum, F.lit(1)),
    }
    with_previous = with_preceding_aggregates(
        registry, WARD_KEYS, [version], block, aggregates
    ).fillna(0, ["n_before"])
    changes = checkpoint(
        with_previous.filter(
            previous.isNull() | ~previous["model_family"].eqNullSafe(family)
        )
    )

    # An interval ends at the next change of family, or at the ward's latest version if there is none.
    change = F.struct(
        version, "created_at", "n_before", previous["version"].alias("last_before")
    )
    with_next = with_preceding_aggregates(
        changes, WARD_KEYS, [version.desc()], -block, {"successor": (F.min, change)}
    )
    totals = registry.groupBy("ward_id").agg(
        F.max(version).alias("highest"), F.count("*").alias("n_all")
    )
    return lookup_join(with_next, totals, WARD_KEYS, source=changes).select(
        "ward_id",
        version.alias("first_version"),
        F.coalesce("successor.last_before", "highest").alias("last_version"),
        "model_family",
        (F.coalesce("successor.n_before", "n_all") - F.col("n_before")).alias(
            "n_versions"
        ),
        F.col("created_at").alias("started_at"),
        F.col("successor.created_at").alias("ended_at"),
    )


def stale_families(runs: DataFrame, registry: DataFrame, as_of: datetime) -> DataFrame:
    """Count each bake-off family's wins in the last two complete quarters, and set `is_stale` if it has none."""
    families = (
        runs.filter((F.col("run_purpose") == BAKEOFF) & F.isnotnull("model"))
        .select("model")
        .distinct()
    )
    quarter = F.trunc(utc_date(F.col("created_at")), "quarter")
    current_quarter = F.trunc(F.lit(run_date(as_of)), "quarter")
    wins = registry.groupBy(F.col("model_family").alias("model")).agg(
        F.count_if(quarter == F.add_months(current_quarter, -6)).alias(
            "wins_earlier_quarter"
        ),
        F.count_if(quarter == F.add_months(current_quarter, -3)).alias(
            "wins_last_quarter"
        ),
        F.max("created_at").alias("last_win_at"),
    )
    win_counts = families.join(wins, "model", "left").fillna(
        0, ["wins_earlier_quarter", "wins_last_quarter"]
    )
    return win_counts.withColumn(
        "is_stale", F.col("wins_earlier_quarter") + F.col("wins_last_quarter") == 0
    )
