"""Bounded training samples for the quality models. These are the only rows that training collects to the driver."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.llm.text_statistics import compute_features, text_statistics
from wardcast.operators.keyed import first_per_key

# Maximum number of labelled documents used to train a model.
MAX_EXAMPLES = 20_000


def is_held_out(doc_id: Column) -> Column:
    """Return whether an id is in the evaluation holdout set: a third of all ids, selected by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def sample_labelled_examples(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    **extra_features: Column,
) -> tuple[pd.DataFrame, np.ndarray]:
    """Sample up to `max_examples` documents and return their features and boolean labels (True for good quality).

    `labels` has columns (doc_id, quality). Quality values other than 0 and 1, labels for unknown or null ids, and
    conflicting labels are ignored.
    """
    valid_labels = labels.where(F.col("quality").isin(0, 1)).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .where(F.col("quality").isin(0, 1))
    )
    quality = bounded_sample(consistent_labels, max_examples).set_index("doc_id")[
        "quality"
    ]
    examples = collect_features(documents, quality.index.to_numpy(), **extra_features)
    return examples, quality.loc[examples.index].to_numpy() == 1


def bounded_sample(df: DataFrame, max_rows: int) -> pd.DataFrame:
    """Collect up to `max_rows` rows, selected by hash so that the sample is deterministic regardless of partitioning."""
    return df.orderBy(F.xxhash64(*df.columns)).limit(max_rows).toArrow().to_pandas()


def collect_features(
    documents: DataFrame, ids: np.ndarray, **extra_features: Column
) -> pd.DataFrame:
    """Collect the statistical features and any `extra_features` for a small set of ids, indexed and sorted by id.

    Rows are deduplicated by id, using a hash of the text as the tie-breaker.
    """
    ids_df = documents.sparkSession.createDataFrame(
        pa.table({"doc_id": np.unique(ids)})
    )
    selected = documents.join(F.broadcast(ids_df), "doc_id", "left_semi").select(
        "doc_id", "text"
    )
    feature_cols = {**compute_features(F.col("statistics")), **extra_features}
    features = selected.withColumn("statistics", text_statistics("text")).select(
        "doc_id",
        F.xxhash64("text").alias("digest"),
        *[col.alias(name) for name, col in feature_cols.items()],
    )
    examples = first_per_key(features, ["doc_id"], ["digest"]).drop("digest")
    return examples.toArrow().to_pandas().set_index("doc_id").sort_index()
