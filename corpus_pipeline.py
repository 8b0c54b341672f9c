"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's full output and `sf_dir` is the corpus
directory. Every stage except the last returns only the columns of the `documents` table. Null text is treated as
empty, nulls in other columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.llm import corpus, pii, simhash
from wardcast.llm.line_dedup import remove_repeated_lines
from wardcast.llm.packing import pack_documents
from wardcast.llm.quality_ranking import drop_rejected
from wardcast.llm.queries import BYTE_LEVEL_VOCABULARY
from wardcast.llm.tokenizing import ByteLevelTokenizer, tokenizer_path
from wardcast.session import materialize_to_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels. Identical texts get the same result."""
    return drop_rejected(
        docs.select(*corpus.DOCUMENT_COLUMNS),
        corpus.read_training_labels(spark, sf_dir),
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove three-line passages seen earlier. No rows are dropped; the next stage deduplicates any left empty."""
    return _with_text(
        remove_repeated_lines(docs.select(*corpus.DOCUMENT_COLUMNS)), F.col("text")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Identical rows are also deduplicated."""
    return simhash.drop_near_duplicates(docs.select(*corpus.DOCUMENT_COLUMNS))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII in each row with placeholders such as `<EMAIL>`. No rows are dropped."""
    return _with_text(docs, pii.redact("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into 1,024-token sequences and return the pieces with their token IDs and checksums."""
    pieces = pack_documents(
        docs, ByteLevelTokenizer(spark, tokenizer_path(BYTE_LEVEL_VOCABULARY))
    )
    return pieces.withColumn("ids_crc32", F.crc32("tokens"))


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii_redaction", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output to Parquet in the shared directory."""
    docs = corpus.read_documents(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    updated_df = docs.select(*corpus.DOCUMENT_COLUMNS).withColumn("text", text)
    return updated_df.withColumn("n_chars", F.length("text").cast("long"))
