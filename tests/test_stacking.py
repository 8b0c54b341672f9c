"""Check that the series in a task are fitted in batches and that each gets its own result or error."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import make_daily_series, collect_sorted
from wardcast.models import Fit
from wardcast.models.base import PreparedSeries, BatchFitter
from wardcast.operators import fitting
from wardcast.operators.series import collect_histories


@pytest.fixture
def roster() -> dict[str, BatchFitter]:
    """Provide a stub model family that forecasts [last value, batch size] and raises if a last value is negative."""

    def fit_batch(batch):
        if any(series.y[-1] < 0 for series in batch):
            raise ValueError("negative")
        return [Fit([series.y[-1], len(batch)]) for series in batch]

    def prepare(history, horizon):
        return PreparedSeries(history.observed, 0, horizon, kind=len(history.observed))

    return {"stacked": BatchFitter(prepare, fit_batch)}


def fit_in_single_task(spark, families, values_by_ward) -> list[tuple]:
    series_df = (
        collect_histories(make_daily_series(spark, values_by_ward))
        .coalesce(1)
        .withColumn("horizon", F.lit(2))
    )
    return collect_sorted(
        fitting.fit_all_families(series_df, families), "ward_id", "yhat", "error"
    )


def test_series_of_same_kind_are_batched_together(spark, roster):
    fits = fit_in_single_task(spark, roster, {"A": [5], "B": [0, 6], "C": [7]})
    assert fits == [("A", [5, 2], None), ("B", [6, 1], None), ("C", [7, 2], None)]


def test_failing_series_does_not_fail_rest_of_batch(spark, roster):
    fits = fit_in_single_task(
        spark, roster, {"A": [5], "B": [-1], "C": [7], "D": [None]}
    )
    assert [(yhat and yhat[0], error) for _, yhat, error in fits] == [
        (5, None),
        (None, "ValueError: negative"),
        (7, None),
        (None, "ValueError: needs 1 training values, has 0"),
    ]


def test_batch_size_is_capped(spark, roster):
    max_batch_size = fitting._MAX_SERIES_PER_BATCH
    fits = fit_in_single_task(
        spark, roster, {f"W{n:04}": [n] for n in range(max_batch_size + 3)}
    )
    assert [yhat[0] for _, yhat, _ in fits] == list(range(max_batch_size + 3))
    assert {yhat[1] for _, yhat, _ in fits} == {max_batch_size, 3}


def test_refits_of_rarely_selected_family_share_one_batch(spark, roster):
    series_df = (
        collect_histories(
            make_daily_series(spark, {f"W{n:04}": [n] for n in range(2000)})
        )
        .coalesce(1)
        .sortWithinPartitions("ward_id")
    )
    selected_family = F.when(F.col("ward_id").endswith("00"), "stacked")
    fits_df = fitting.fit_selected_family(
        series_df.withColumn("horizon", F.lit(2)), roster, selected_family
    )
    assert collect_sorted(fits_df.filter(F.col("model") == "stacked"), "yhat") == [
        ([n, 20],) for n in range(0, 2000, 100)
    ]
