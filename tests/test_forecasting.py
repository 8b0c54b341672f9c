"""Tests for fitting many series on Spark: accuracy, failure isolation, reproducibility and persisted model state."""

from __future__ import annotations

import statistics
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import FIRST_DAY, make_daily_series, collect_sorted
from wardcast.functions.accuracy import percentage_error
from wardcast.operators import pooled, pretrained
from wardcast.operators.fitting import fit_all_families
from wardcast.session import checkpoint
from wardcast.sources.export import Export

INF = float("inf")
START = date(2026, 1, 15)


def make_seasonal_series(days: int, level: float = 30, seed: int = 0) -> list[float]:
    noise = np.random.default_rng(seed).normal(size=days)
    return (level + 5 * np.sin(np.arange(days) * 2 * np.pi / 7) + noise).tolist()


@pytest.fixture(scope="module")
def series(spark, data_dir):
    return checkpoint(Export(spark, str(data_dir / "sf0.01")).series())


def smape_by(forecasts_df, group_key: str) -> dict:
    return dict(
        forecasts_df.groupBy(group_key)
        .agg(F.avg(percentage_error(F.col("y"), F.col("yhat"))))
        .collect()
    )


def test_pretrained_forecast_preserves_weekday_alignment(spark):
    seasonal_naive_weights = [np.vstack([np.zeros(7), np.eye(7)])]
    values_by_ward = {
        "fresh": range(21),
        "silent": range(7),
        "gap": [None] * 14 + [1, None, 3],
        "flat": [4] * 21,
    }
    values_by_ward["none"] = [None]
    forecast = collect_sorted(
        pretrained.forecast_zero_shot(
            make_daily_series(spark, values_by_ward),
            seasonal_naive_weights,
            FIRST_DAY + timedelta(21),
        )
    )
    assert {
        ward_id: [yhat for row_ward_id, *_, yhat in forecast if row_ward_id == ward_id]
        for ward_id in values_by_ward
    } == {
        "fresh": pytest.approx(range(14, 21)),
        "silent": pytest.approx(range(7)),
        "gap": pytest.approx([1, 2, 3, 2, 2, 2, 2]),
        "flat": [4] * 7,
        "none": [None] * 7,
    }


def test_pooled_recursive_forecast_spans_long_gap(spark):
    series_df = make_daily_series(spark, {"A": [0.0] * 13 + [np.sinh(4)]})
    start = FIRST_DAY + timedelta(13 + 100)
    forecast_df = pooled.forecast_with_weights(
        series_df, start, [0.99], horizon=1, max_deviation=INF
    )
    assert forecast_df.first().yhat == pytest.approx(np.sinh(2 * 0.99**100))


def test_pooled_weights_recover_shared_ar_coefficients(spark):
    values = np.random.default_rng(0).normal(0, 0.1, (20, 400))
    for day in range(1, 400):
        values[:, day] += 0.7 * values[:, day - 1]
    values_by_ward = {
        f"W{n}": ((10 + 20 * n) * np.exp(row)).tolist() for n, row in enumerate(values)
    }
    assert pooled.fit_weights(
        make_daily_series(spark, values_by_ward), lags=3
    ) == pytest.approx((0.7, 0, 0), abs=0.04)


def test_holdout_values_do_not_leak_into_pooled_model(spark):
    train_values = make_seasonal_series(80)
    forecasts = [
        collect_sorted(
            pooled.holdout_forecasts(make_daily_series(spark, values_by_ward)),
            "ward_id",
            "step",
            "yhat",
        )
        for values_by_ward in (
            {"A": train_values + [y] * 28, "B": train_values + [1.0] * 28}
            for y in (5.0, 900.0)
        )
    ]
    assert forecasts[0] == forecasts[1]
    assert [row[1:] for row in forecasts[0][:28]] == [
        row[1:] for row in forecasts[0][28:]
    ]
