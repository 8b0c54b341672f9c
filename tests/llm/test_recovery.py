"""Tasks recomputed after shuffle data loss must produce output consistent with tasks that already completed."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import make_documents, many_tasks, prose
from tests.support import read_with_shuffle_loss
from wardcast.llm import simhash
from wardcast.llm.line_dedup import remove_repeated_lines
from wardcast.llm.packing import pack_documents

COPIES, OTHERS = 15_000, 300


@pytest.fixture(scope="module")
def rows(spark):
    """Return distinct documents plus one row duplicated often enough to trigger salting."""
    texts = [prose(seed, 45) for seed in range(OTHERS)]
    return make_documents(
        spark, texts + texts[:1] * COPIES, [*range(OTHERS), *[OTHERS] * COPIES]
    )


def test_line_dedup_does_not_drop_or_duplicate_rows_after_shuffle_loss(spark, rows):
    with many_tasks(spark, 4):
        actual = read_with_shuffle_loss(
            remove_repeated_lines(rows).select("doc_id", "n_removed_lines")
        )
    assert actual == {(doc_id, 0): 1 for doc_id in range(OTHERS)} | {
        (OTHERS, 3): COPIES
    }


def test_near_duplicate_components_are_stable_after_shuffle_loss(spark, rows):
    with many_tasks(spark, 4):
        actual = read_with_shuffle_loss(
            simhash.near_duplicates(rows).select("doc_id", "component_id")
        )
    assert actual == {(doc_id, doc_id): 1 for doc_id in range(OTHERS)} | {
        (OTHERS, 0): COPIES
    }


def test_packing_is_deterministic_after_shuffle_loss(rows, tokenizer):
    packed_df = pack_documents(rows.repartition(4, "doc_id"), tokenizer).withColumn(
        "tokens", F.crc32("tokens")
    )
    assert read_with_shuffle_loss(packed_df) == Counter(packed_df.collect())
