"""Incrementally maintained token totals by source, language and tokenizer version.

Each change is a signed delta: an insert adds a document and its tokens, a delete subtracts them, and an update does
both. Each batch of deltas is aggregated per group and committed under its batch id, and the totals are the sum of all
batches. Update cost therefore scales with the number of changes rather than the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm.batches import map_column_batches
from wardcast.llm.tokenizing import ByteLevelTokenizer
from wardcast.sources.tables import Table
from wardcast.sources.warehouse import Warehouse

GROUP_KEY = ("source", "lang", "tokenizer")
MEASURES = ("n_documents", "n_tokens")

TOKEN_DELTAS = Table(
    "corpus_token_deltas",
    "What each committed batch of changes added to the token totals, or took away",
    "source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint",
    incremental=True,
)


def count_tokens(documents: DataFrame, tokenizer: ByteLevelTokenizer) -> DataFrame:
    """Return (doc_id, source, lang, n_tokens, tokenizer) per row, keeping duplicates. Null or empty text counts as 0."""

    def make_counter() -> Callable[[pa.Array], list[pa.Array]]:
        encode = tokenizer.encoder()
        return lambda texts: [pc.list_value_length(encode(texts)).cast(pa.int64())]

    counts = map_column_batches(
        documents.select("doc_id", "source", "lang", "text"),
        "text",
        make_counter,
        "n_tokens long",
    )
    return counts.withColumn("tokenizer", F.lit(tokenizer.version))


def inserted(counts: DataFrame) -> DataFrame:
    """Return insert deltas for `count_tokens` rows. Null counts become 0; a null source or language is its own group."""
    return _to_signed_deltas(counts, 1)


def deletion_deltas(counts: DataFrame) -> DataFrame:
    """Return negative deltas that retract previously inserted rows."""
    return _to_signed_deltas(counts, -1)


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas for documents whose token count, source, language or tokenizer changed."""
    return deletion_deltas(before).unionByName(inserted(after))


def commit(warehouse: Warehouse, changes: DataFrame, batch: str | int) -> None:
    """Commit a batch of changes atomically. An already committed batch is skipped without being evaluated.

    Batches may arrive in any order. Use `partial(commit, warehouse)` as a streaming `foreachBatch` sink.
    """
    warehouse.append(TOKEN_DELTAS, _aggregate_deltas(changes), load=f"batch-{batch}")


def read_totals(warehouse: Warehouse) -> DataFrame:
    """Return document and token totals per group across all committed batches.

    Groups that net to zero are omitted. A negative total indicates a delete whose insert has not been committed.
    """
    return _aggregate_deltas(warehouse.read(TOKEN_DELTAS))


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    group_cols = [F.col(name).cast("string") for name in GROUP_KEY]
    token_delta = sign * F.coalesce(F.col("n_tokens").cast("long"), F.lit(0))
    return counts.select(
        *group_cols,
        F.lit(sign).cast("long").alias("n_documents"),
        token_delta.alias("n_tokens"),
    )


def _aggregate_deltas(changes: DataFrame) -> DataFrame:
    totals = changes.groupBy(*GROUP_KEY).agg(
        *[F.sum(name).alias(name) for name in MEASURES]
    )
    return totals.filter((F.col("n_documents") != 0) | (F.col("n_tokens") != 0))
