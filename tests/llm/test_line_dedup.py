from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_runs_in_jvm,
    make_documents,
    many_tasks,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql, collect_sorted
from wardcast.llm import queries
from wardcast.llm.line_dedup import remove_repeated_lines


def brute_force_line_dedup(texts: dict[int, str | None]) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        lines, removed_indices = text.split("\n") if text else [], set()
        nonblank_lines = [
            (index, stripped)
            for index, line in enumerate(lines)
            if (stripped := line.strip(" \t\r\f\v"))
        ]
        for window in zip(nonblank_lines, nonblank_lines[1:], nonblank_lines[2:]):
            indices, content = zip(*window)
            if content in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(content)
        deduplicated_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        rows.append(
            (doc_id, text and deduplicated_text, len(lines), len(removed_indices))
        )
    return rows


def run_line_dedup(docs) -> list[tuple]:
    return collect_sorted(
        remove_repeated_lines(docs), "doc_id", "text", "n_lines", "n_removed_lines"
    )


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\n\n c\r\nd\n\ny", "a\nb\nz\nc\nd", "a\nb\nc\nd"]
    assert [row[1] for row in run_line_dedup(make_documents(spark, texts))] == [
        texts[0],
        "x\n\ny",
        texts[2],
        "",
    ]


def test_matches_brute_force_on_random_edge_case_and_long_texts(spark):
    rng = random.Random(0)
    texts = [
        "\n".join(rng.choices([*"abcdefghé", "", " a"], k=rng.randint(0, 12)))
        for _ in range(400)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "\n".join(str(rng.randrange(60)) for _ in range(100_000)),
    ]
    with many_tasks(spark):
        assert run_line_dedup(make_documents(spark, texts)) == brute_force_line_dedup(
            dict(enumerate(texts))
        )


def test_keeps_one_occurrence_of_high_frequency_passage(spark):
    texts = [
        f"own {index}" + "\nsign\nup\nnow" * (index % 3 == 2) for index in range(60_000)
    ]
    assert run_line_dedup(make_documents(spark, texts)) == brute_force_line_dedup(
        dict(enumerate(texts))
    )


@pytest.mark.parametrize("text", ["", "a\nb\nc"])
def test_heavily_duplicated_row_does_not_skew_partitions(spark, text):
    docs = make_documents(
        spark,
        ["a\nb\nc"] * 40_000 + [text] * 20_000,
        [*range(40_000), *[None] * 20_000],
    )
    with many_tasks(spark):
        actual = (
            remove_repeated_lines(docs)
            .select("text", F.spark_partition_id().alias("task"))
            .toArrow()
        )
    assert Counter(actual["text"].to_pylist()) == {"a\nb\nc": 1, "": 59_999}
    assert max(Counter(actual["task"].to_pylist()).values()) < 0.2 * len(actual)


def test_handles_null_ids_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = make_documents(spark, ["a\nb\nc"] * 5, [None, 2, 2, 3, 3])
    input_df = with_conflicting_columns(
        docs, "lines", "spans", "left", "document", "n_lines"
    )
    result_df = remove_repeated_lines(input_df)
    assert result_df.columns == [*input_df.columns, "n_removed_lines"]
    assert collect_sorted(result_df, "doc_id", "text") == [
        (None, ""),
        (2, "a\nb\nc"),
        (2, "a\nb\nc"),
        (3, ""),
        (3, ""),
    ]
    assert run_line_dedup(make_documents(spark, [])) == []


def test_query_matches_brute_force_and_sql_and_runs_in_jvm(spark, sample, sample_texts):
    result_df = queries.deduplicated_lines(spark, sample)
    assert collect_sorted(result_df) == brute_force_line_dedup(sample_texts)
    assert_same_rows(result_df, run_sql(sample, queries.DEDUPLICATED_LINES_SQL))
    assert_runs_in_jvm(result_df)
