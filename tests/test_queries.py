"""Check every query against its reference SQL or a brute-force result, on the sample, odd and empty exports."""

from __future__ import annotations

import re
import sys
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import partial

import pytest

from tests.support import assert_same_rows, prefetched, run_sql, collect_sorted
from wardcast.operators import skew
from wardcast.queries import alerts, deliveries, forecasts, series, utc_date_sql
from wardcast.queries.bands import overall_band_sql
from wardcast.queries.directory import QUERIES

EXPORTS = ("sample", "odd", "empty")
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}
INF = float("inf")

parametrize_exports = pytest.mark.parametrize("export", EXPORTS)


@pytest.fixture(scope="module")
def outcomes(spark, exports):
    def run_query(export: str, name: str):
        df = QUERIES[name](spark, exports[export])
        return df.toArrow(), df._jdf.queryExecution().executedPlan().toString()

    with prefetched(
        {(e, name): partial(run_query, e, name) for e in EXPORTS for name in QUERIES}
    ) as futures:
        yield futures


@pytest.fixture
def result(outcomes, export):
    return lambda name: outcomes[export, name].result()[0]


@pytest.fixture
def sql(exports, export):
    return partial(run_sql, exports[export])


@pytest.mark.parametrize("name", REFERENCE_SQL)
@parametrize_exports
def test_query_matches_reference_sql(result, sql, name):
    assert_same_rows(result(name), sql(REFERENCE_SQL[name]))


def test_join_queries_match_reference_sql_with_forced_salting(
    spark, exports, outcomes, monkeypatch
):
    join_queries = [
        name for name in REFERENCE_SQL if "Join" in outcomes["odd", name].result()[1]
    ]
    join_queries += ["active_subscriptions", "backfill_alerts", "refresh_dashboard"]
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 3)
    monkeypatch.setattr(skew, "_SAMPLE_SHARE", 1.0)

    def check_query(name: str) -> None:
        assert_same_rows(
            QUERIES[name](spark, exports["odd"]),
            run_sql(exports["odd"], REFERENCE_SQL[name]),
        )

    with prefetched(
        {name: partial(check_query, name) for name in join_queries}
    ) as futures:
        assert {
            name: future.exception()
            for name, future in futures.items()
            if future.exception()
        } == {}


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_rows_with_consistent_column_types(outcomes, name):
    sample, odd, empty = (outcomes[export, name].result()[0] for export in EXPORTS)
    assert odd.num_rows > 0
    assert sample.schema.types == odd.schema.types == empty.schema.types


@pytest.mark.parametrize("name", QUERIES)
def test_plan_avoids_unscalable_operators(outcomes, name):
    plan = outcomes["odd", name].result()[1]
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|CollectLimit", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    "name, columns, descending",
    [
        ("daily_series", ["ward_id", "ds"], False),
        ("series_coverage", ["ward_id"], False),
        ("series_distribution", ["mean_pm25"], True),
        ("worst_wards", ["avg_pm25_30d"], True),
        ("subscription_health", ["active_subs"], True),
        ("alerts_by_ward", ["n_alerts"], True),
        ("alerts_by_threshold", ["sensitivity_threshold"], False),
        ("delivery_throughput", ["minute_start"], False),
        ("audit_log", ["delivery_ts"], True),
    ],
)
@parametrize_exports
def test_report_is_sorted(result, name, columns, descending):
    actual = list(zip(*result(name).select(columns).to_pydict().values()))
    assert actual == collect_sorted(result(name), *columns)[:: -1 if descending else 1]


@parametrize_exports
def test_custom_families_report_expected_scores_and_errors(result, sql):
    scores = result("custom_family_bakeoff")
    assert_same_rows(
        scores.drop_columns("error"), sql(forecasts.SIMPLE_FAMILY_SCORES_SQL)
    )
    assert all(
        bool(error) == failed
        for failed, error in collect_sorted(scores, "failed", "error")
    )


@pytest.mark.parametrize(
    "name",
    [
        "forecast_additive",
        "forecast_auto_arima",
        "forecast_auto_ets",
        "forecast_lag_mlp",
        "forecast_global_model",
    ],
)
@parametrize_exports
def test_family_returns_every_holdout_row(result, sql, name):
    holdout = sql(
        f"SELECT ward_id, step, ds, y FROM ({forecasts.BACKTEST_SPLIT_SQL}) WHERE is_test"
    )
    assert_same_rows(result(name).select(holdout.column_names), holdout)


@parametrize_exports
def test_score_all_pollutants_computes_overall_band_and_alert_counts(result, sql):
    daily_scores = result("score_all_pollutants")
    forecasts_sql = "SELECT ward_id, ds, yhat_pm25, yhat_no2, yhat_o3 FROM days"
    band_columns = ("ward_id", "ds", "daqi_band", "daqi_label", "driver")
    expected_bands = sql(
        overall_band_sql(forecasts_sql, "yhat_pm25", "yhat_no2", "yhat_o3"),
        days=daily_scores,
    )
    assert collect_sorted(daily_scores, *band_columns) == collect_sorted(
        expected_bands, *band_columns
    )

    for pollutant in ("pm25", "no2", "o3"):
        baseline = collect_sorted(
            result("forecast_all_pollutants"), "ward_id", "ds", f"yhat_{pollutant}"
        )
        forecast = collect_sorted(
            daily_scores, "ward_id", "ds", f"yhat_{pollutant}", f"model_{pollutant}"
        )
        for (*row, model), expected in zip(forecast, baseline, strict=True):
            assert (
                tuple(row) == expected
                if model == "seasonal_naive"
                else abs(row[2]) < INF
            )

    counts_sql = f"""
        SELECT ward_id, forecast_date, count(DISTINCT alert_key),
            count(DISTINCT alert_key) FILTER (alert_key NOT IN (SELECT alert_key FROM alert_ledger))
        FROM ({alerts.fan_out_sql("SELECT *, ds AS issued_on FROM days")}) GROUP BY ALL"""
    counts = [
        row
        for row in collect_sorted(daily_scores, "ward_id", "ds", "n_alerts", "n_new")
        if row[2] or row[3]
    ]
    assert counts == collect_sorted(sql(counts_sql, days=daily_scores))


@parametrize_exports
def test_scoring_inserts_exactly_the_new_alerts(result, sql):
    alerts_sql = alerts.fan_out_sql("SELECT *, ds AS issued_on FROM forecast")
    new_keys_sql = f"SELECT DISTINCT alert_key FROM ({alerts_sql}) ANTI JOIN alert_ledger USING (alert_key)"
    expected = sql(new_keys_sql, forecast=result("forecast_champions"))
    assert_same_rows(result("score_and_alert").select(["alert_key"]), expected)


@parametrize_exports
def test_merge_inserts_one_intact_source_row_per_missing_key(result, sql):
    inserted = collect_sorted(result("merge_alerts"))
    candidates = collect_sorted(sql(alerts.MERGE_CANDIDATES_SQL))
    assert [row[0] for row in inserted] == sorted({row[0] for row in candidates})
    assert {str(row[:-1]) for row in inserted} <= {str(row[:-1]) for row in candidates}


@pytest.mark.parametrize("name", ["dispatch_alerts", "dispatch_due"])
@parametrize_exports
def test_every_pending_alert_is_in_exactly_one_batch(result, sql, name):
    sent = result(name)
    pending_sql = (
        alerts.DUE_ALERTS_SQL if name == "dispatch_due" else alerts.UNAUDITED_ALERTS_SQL
    )
    assert_same_rows(
        sent.select(["alert_key"]),
        sql(f"SELECT DISTINCT alert_key FROM ({pending_sql})"),
    )
    full_batches, remainder = divmod(sent.num_rows, 60)
    sizes = [60] * full_batches + [remainder] * bool(remainder)
    assert Counter(collect_sorted(sent, "batch_no", "batch_size")) == {
        (batch_no, size): size for batch_no, size in enumerate(sizes, 1)
    }


@parametrize_exports
def test_sample_is_drawn_from_unaudited_alerts(result, sql):
    population = collect_sorted(
        sql(
            f"SELECT alert_key, min(ward_id) FROM ({alerts.UNAUDITED_ALERTS_SQL}) GROUP BY alert_key"
        )
    )
    sample = collect_sorted(result("sample_pending"))
    assert len(set(sample)) == len(sample) == min(60, len(population))
    assert set(sample) <= set(population)


@pytest.mark.parametrize(
    "name, groups, levels",
    [
        (
            "readings_quantiles",
            f"""SELECT month_start, pollutant, list(value ORDER BY value)
            FROM ({series.POLLUTANT_SERIES_SQL}) WHERE value IS NOT NULL GROUP BY ALL""",
            (0.5, 0.9, 0.99),
        ),
        (
            "latency_quantiles",
            f"""SELECT {utc_date_sql("delivery_ts")}, delivery_status, list(latency_ms ORDER BY latency_ms)
            FROM delivery_receipts WHERE delivery_ts IS NOT NULL AND latency_ms IS NOT NULL GROUP BY ALL""",
            (0.5, 0.95, 0.99),
        ),
    ],
    ids=["readings", "latency"],
)
@parametrize_exports
def test_approx_quantiles_are_within_rank_tolerance(result, sql, name, groups, levels):
    for row, (*group, values) in zip(
        collect_sorted(result(name)), collect_sorted(sql(groups)), strict=True
    ):
        n = len(values)
        assert list(row[:3]) == [*group, n]
        for level, estimate in zip(levels, row[-3:]):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(abs(rank - level * n) <= 0.001 * n + 1 for rank in ranks)


@parametrize_exports
def test_approx_residents_reached_is_close_to_exact_counts(result, sql):
    exact = collect_sorted(sql(deliveries.RESIDENTS_REACHED_SQL))
    for (day, *estimates), (exact_day, *counts) in zip(
        collect_sorted(result("approx_residents_reached")), exact, strict=True
    ):
        assert day == exact_day
        assert estimates == pytest.approx(counts, rel=0.05, abs=2)


@parametrize_exports
def test_zero_shot_forecasts_every_series_with_observations(result, sql):
    expected = sql(f"""
        SELECT ward_id, pollutant, unnest(range(1, 8)) AS step, count(value) > 0
        FROM ({series.POLLUTANT_SERIES_SQL}) GROUP BY ward_id, pollutant""")
    forecast = collect_sorted(
        result("forecast_zero_shot"), "ward_id", "pollutant", "step", "yhat"
    )
    assert [
        (*key, yhat is not None and abs(yhat) < INF) for *key, yhat in forecast
    ] == collect_sorted(expected)
