"""A corpus folder: `documents.parquet`, and beside it `labels.parquet` and `embeddings.parquet`. It is only read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.llm.examples import is_held_out

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the embeddings table (vec_id, embedding, label)."""
    return spark.read.parquet(f"{corpus_dir}/embeddings.parquet")


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the training labels (doc_id, quality), excluding the one-third holdout split."""
    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet").select(
        "doc_id", "quality"
    )
    return labels.filter(~is_held_out(F.col("doc_id")))
