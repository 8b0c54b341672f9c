"""Run log and search behavior not covered by the query tests. Owners and commits are synthetic."""

from __future__ import annotations

from datetime import timedelta

from tests.support import make_df, collect_sorted
from wardcast.operators.run_log import search_runs
from wardcast.queries import AS_OF
from wardcast.sources import tables


def test_search_runs_filters_by_all_tags_and_start_time(spark):
    rows = [
        {
            "run_id": f"{owner}{age}",
            "run_owner": owner,
            "model": "additive",
            "start_time": AS_OF - timedelta(age),
        }
        for owner in "ab"
        for age in range(4)
    ]
    owner_filter = {"run_owner": "b"}
    searches = {
        "mine": owner_filter | {"model": "additive"},
        "none": owner_filter | {"model": "theta"},
        "all": {},
    }
    results_df = search_runs(
        make_df(spark, tables.MODEL_RUNS.columns, rows),
        searches,
        limit=3,
        since=AS_OF - timedelta(1),
    )
    assert collect_sorted(results_df, "search", "result_no", "run_id") == [
        ("all", 1, "a0"),
        ("all", 2, "b0"),
        ("all", 3, "a1"),
        ("mine", 1, "b0"),
        ("mine", 2, "b1"),
    ]
