"""Model run log: build run records, search them and compare scores over time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, time
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions.accuracy import FAILED_SCORE
from wardcast.functions.clock import at_utc_time, timestamp_literal, utc_date
from wardcast.functions.names import artifact_name, run_name
from wardcast.functions.parsing import finite_or_null
from wardcast.models import BASELINE
from wardcast.operators.keyed import last_per_key
from wardcast.operators.series import WARD_KEYS
from wardcast.operators.skew import with_preceding_aggregates, with_range_buckets

BAKEOFF = "bakeoff"


@dataclass(frozen=True)
class RunTags:
    """Owner, code version and purpose of a set of model runs."""

    run_owner: str = "scheduler@team.example"
    branch: str = "develop"
    git_commit: str = "local"
    run_purpose: str = BAKEOFF


def build_run_records(
    fits: DataFrame,
    as_of: datetime,
    tags: RunTags,
    horizon_days: int,
    backtest_days: int,
    keys: Sequence[str] = WARD_KEYS,
) -> DataFrame:
    """Build one run log record for each bake-off result.

    `run_id` is a deterministic hash of the record, so a restarted job can detect fits that are already logged.
    """
    series_id = F.concat_ws("_", *keys)
    model = F.col("model")
    succeeded = F.col("error").isNull()
    settings = {
        **asdict(tags),
        "horizon_days": horizon_days,
        "backtest_days": backtest_days,
    }
    records = fits.select(
        timestamp_literal(as_of).alias("start_time"),
        *keys,
        model,
        *[F.lit(value).alias(name) for name, value in settings.items()],
        F.col("n_train").cast("int"),
        F.when(succeeded, F.col("smape_backtest")).alias("smape"),
        F.when(succeeded, F.col("mae_backtest")).alias("mae"),
        "error",
        F.when(succeeded, F.col("model_state")).alias("model_state"),
        F.when(succeeded, F.col("model_details")).alias("model_details"),
        run_name(series_id, model).alias("run_name"),
        F.when(succeeded, artifact_name(series_id, model)).alias("artifact_name"),
    )
    id_fields = F.struct(
        F.unix_micros("start_time"),
        *keys,
        model,
        *settings,
        "n_train",
        F.round("smape", 3),
    )
    return records.withColumn("run_id", F.md5(F.to_json(id_fields)))


def get_run_scores(runs: DataFrame, keys: Sequence[str] = WARD_KEYS) -> DataFrame:
    """Return the backtest scores of each run, using infinity if the fit failed or has no finite sMAPE."""
    return runs.select(
        *keys,
        "model",
        F.when(_is_scored(), F.col("smape"))
        .otherwise(FAILED_SCORE)
        .alias("smape_backtest"),
        F.when(_is_scored(), F.col("mae"))
        .otherwise(FAILED_SCORE)
        .alias("mae_backtest"),
        "run_id",
        "error",
    )


def get_latest_bakeoff_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run per ward and model family from the most recent bake-off day."""
    bakeoff_runs = _filter_bakeoff_runs(runs)
    latest_day_start = bakeoff_runs.agg(
        at_utc_time(F.max("run_day"), time.min)
    ).scalar()
    return _deduplicate_runs(
        bakeoff_runs.filter(F.col("start_time") >= latest_day_start)
    )


def family_leaderboard(runs: DataFrame) -> DataFrame:
    """Summarise each model family per bake-off: failures, mean sMAPE and number of wards where it beat the baseline."""
    scores = _deduplicate_runs(
        _filter_bakeoff_runs(runs).withColumn(
            "smape", F.when(_is_scored(), F.col("smape"))
        )
    )
    baseline = scores.filter(F.col("model") == BASELINE).select(
        "run_day", "ward_id", F.col("smape").alias("to_beat")
    )
    beats_baseline = F.col("smape") < F.col("to_beat")
    return (
        scores.join(baseline, ["run_day", "ward_id"], "left")
        .groupBy("run_day", "model")
        .agg(
            F.count("*").alias("n_wards"),
            F.count_if(F.isnull("smape")).alias("n_failed"),
            F.avg("smape").alias("mean_smape"),
            F.count(beats_baseline).alias("n_compared"),
            F.count_if(beats_baseline).alias("n_better"),
        )
    )


def score_drift(runs: DataFrame) -> DataFrame:
    """Compare each scored bake-off run with the previous and best prior sMAPE for its ward and model family."""
    keys = ["ward_id", "model"]
    order_by = ["start_time", "run_id"]
    scored = (
        _filter_bakeoff_runs(runs)
        .filter(_is_scored())
        .select("run_id", *keys, "start_time", "smape")
    )
    aggregates = {
        "n_before": (F.sum, F.lit(1)),
        "previous": (F.max, F.struct(*order_by, "smape")),
        "best_before": (F.min, F.col("smape")),
    }
    return with_preceding_aggregates(
        with_range_buckets(scored, keys + order_by, "block"),
        keys,
        order_by,
        F.col("block"),
        aggregates,
    ).select(
        *scored.columns,
        (F.zeroifnull("n_before") + 1).cast("int").alias("run_no"),
        F.col("previous.smape").alias("previous_smape"),
        (F.col("smape") - F.col("previous.smape")).alias("smape_change"),
        "best_before",
    )


def search_runs(
    runs: DataFrame,
    searches: Mapping[str, Mapping[str, str]],
    limit: int = 200,
    since: datetime | None = None,
) -> DataFrame:
    """Return the newest runs matching all tags of each named search, numbered from 1 in `result_no`."""
    newest_first = [F.desc("start_time"), F.asc("run_id")]
    in_period = (
        F.lit(True)
        if since is None
        else F.col("start_time") >= timestamp_literal(since)
    )

    def find_matching_runs(name: str) -> DataFrame:
        predicate = reduce(
            and_,
            [F.col(tag) == value for tag, value in searches[name].items()],
            in_period,
        )
        return (
            runs.filter(predicate)
            .orderBy(*newest_first)
            .limit(limit)
            .withColumn("search", F.lit(name))
        )

    return reduce(DataFrame.unionByName, map(find_matching_runs, searches)).select(
        "search",
        F.row_number()
        .over(Window.partitionBy("search").orderBy(*newest_first))
        .alias("result_no"),
        "run_id",
        "run_owner",
        "ward_id",
        "branch",
        *[F.nanvl(metric, F.lit(None)).alias(metric) for metric in ("smape", "mae")],
        "start_time",
    )


def _is_scored() -> Column:
    return F.col("error").isNull() & finite_or_null(F.col("smape")).isNotNull()


def _filter_bakeoff_runs(runs: DataFrame) -> DataFrame:
    bakeoff_runs = runs.filter(
        (F.col("run_purpose") == BAKEOFF)
        & F.isnotnull("ward_id")
        & F.isnotnull("model")
    )
    return bakeoff_runs.withColumn("run_day", utc_date(F.col("start_time")))


def _deduplicate_runs(runs: DataFrame) -> DataFrame:
    return last_per_key(runs, ["run_day", "ward_id", "model"], ["start_time", "run_id"])
