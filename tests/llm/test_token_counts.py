from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, stopped_at, collect_sorted
from wardcast.llm.token_counts import (
    TOKEN_DELTAS,
    commit,
    count_tokens,
    deletion_deltas,
    inserted,
    update_deltas,
    read_totals,
)

COUNTS_SCHEMA = "source string, lang string, tokenizer string, n_tokens long"


@pytest.fixture
def counts(spark):
    return lambda *rows: make_df(spark, COUNTS_SCHEMA, rows)


def test_counts_match_reference_for_edge_case_long_and_duplicate_texts(
    spark, warehouse, tokenizer, library_ids
):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(0, 60_000)]
    df = with_conflicting_columns(
        make_documents(spark, texts, [None] * len(texts)), "n_tokens", "tokenizer"
    )
    commit(warehouse, inserted(count_tokens(df, tokenizer)), 0)
    commit(warehouse, inserted(count_tokens(make_documents(spark, []), tokenizer)), 1)
    expected_token_count = sum(len(library_ids(text)) for text in texts)
    assert collect_sorted(read_totals(warehouse)) == [
        (None, None, tokenizer.version, len(texts), expected_token_count)
    ]


def test_totals_handle_out_of_order_inserts_deletes_and_updates(warehouse, counts):
    assert read_totals(warehouse).collect() == []
    commit(warehouse, deletion_deltas(counts(("spam", "en", "v1", 9))), "takedown")
    assert collect_sorted(read_totals(warehouse)) == [("spam", "en", "v1", -1, -9)]

    initial_df = counts(
        ("web", "en", "v1", 10),
        ("web", "en", "v1", 5),
        ("web", None, "v1", None),
        ("spam", "en", "v1", 9),
    )
    commit(warehouse, inserted(initial_df), "crawl")
    commit(
        warehouse,
        update_deltas(counts(("web", "en", "v1", 10)), counts(("web", "en", "v1", 12))),
        "edit",
    )
    commit(
        warehouse,
        update_deltas(counts(("web", "en", "v1", 5)), counts(("web", "de", "v2", 4))),
        "relabel",
    )
    expected = [
        ("web", None, "v1", 1, 0),
        ("web", "de", "v2", 1, 4),
        ("web", "en", "v1", 1, 12),
    ]
    assert collect_sorted(read_totals(warehouse)) == expected


@pytest.mark.parametrize("after_write", [False, True])
def test_commit_is_idempotent_across_failures_and_retries(
    warehouse, counts, after_write
):
    deltas_df = inserted(counts(("web", "en", "v1", 10)))
    with stopped_at(TOKEN_DELTAS, after_write):
        commit(warehouse, deltas_df, 7)
    commit(warehouse, deltas_df, 7)
    commit(
        warehouse,
        deltas_df.filter(
            F.raise_error("a committed batch was computed again").isNull()
        ),
        7,
    )
    assert collect_sorted(read_totals(warehouse)) == [("web", "en", "v1", 1, 10)]


def test_streaming_totals_stay_correct_across_restarts(
    spark, warehouse, counts, tmp_path
):
    feed_path = str(tmp_path / "feed")
    for deltas_df in (
        inserted(counts(*[("web", "en", "v1", 10)] * 3)),
        deletion_deltas(counts(("web", "en", "v1", 10))),
    ):
        deltas_df.write.parquet(feed_path, mode="append")
        stream_df = spark.readStream.schema(deltas_df.schema).parquet(feed_path)
        writer = stream_df.writeStream.foreachBatch(partial(commit, warehouse))
        writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "progress")
        ).awaitTermination()
    assert collect_sorted(read_totals(warehouse)) == [("web", "en", "v1", 2, 20)]
