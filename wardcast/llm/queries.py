"""Queries that run each operator on a full corpus with production settings. Each takes `(spark, corpus_dir)`.

Vocabulary files are loaded from the directory set in the TOKENIZER_DIR environment variable. The DuckDB SQL next to a
query is a brute-force reference implementation that assumes unique, non-null ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.llm import corpus, embedding_dedup, pii, sentence_pieces, simhash
from wardcast.llm.examples import is_held_out
from wardcast.llm.licenses import scan_licenses
from wardcast.llm.line_dedup import remove_repeated_lines
from wardcast.llm.packing import pack_documents
from wardcast.llm.quality_ranking import score_documents
from wardcast.llm.quality_rules import apply_rules, learn_rules
from wardcast.llm.tokenizing import ByteLevelTokenizer, tokenizer_path

BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"
SENTENCE_PIECE_MODEL = "piece_bpe_32k.model"


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the primary recognizers' matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(primary_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    primary_spans = F.filter("found", lambda span: ~span.secondary)
    detections = corpus.read_documents(spark, corpus_dir).select(
        "doc_id", pii.find_spans("text").alias("found")
    )
    return detections.select(
        "doc_id",
        *[
            count_spans(recognizer.kind)
            for recognizer in pii.RECOGNIZERS
            if not recognizer.secondary
        ],
        F.sha2(format_spans(primary_spans), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
        F.array_max("found.score").alias("max_score"),
    )


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each embedding's link count and connected component within its label, at cosine similarity >= 0.98."""
    return embedding_dedup.find_near_duplicates(
        corpus.read_embeddings(spark, corpus_dir)
    )


EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) END
        >= {embedding_dedup.SIMILARITY_THRESHOLD}
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id, vec_id = component_id AS kept
FROM (SELECT vec_id, min(other) AS component_id FROM reached GROUP BY vec_id)
LEFT JOIN (SELECT vec_id, count(*) AS n_links FROM links GROUP BY vec_id) USING (vec_id)
"""


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's predicted quality score and whether its label was held out from training."""
    scored = score_documents(
        corpus.read_documents(spark, corpus_dir),
        corpus.read_training_labels(spark, corpus_dir),
    )
    held_out = is_held_out(F.col("doc_id"))
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's statistics, whether it is kept, and the learned rule that rejects it, if any."""
    documents = corpus.read_documents(spark, corpus_dir)
    results = apply_rules(
        documents,
        learn_rules(documents, corpus.read_training_labels(spark, corpus_dir)),
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.select("doc_id", *count_cols, "base_failed", "kept", "failed_rule")


BASE_STATISTICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, body, regexp_extract_all(body, '[^ \t-\r]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^ \t-\r]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS content
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    FROM windows QUALIFY count(content) OVER (PARTITION BY doc_id, content) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT member) AS n_covered
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS member FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[ \t-\r]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove from each document any three-line passages that occur earlier in the corpus."""
    return remove_repeated_lines(
        corpus.read_documents(spark, corpus_dir).select("doc_id", "text")
    )


DEDUPLICATED_LINES_SQL = r"""
WITH texts AS (
    SELECT DISTINCT doc_id, text, string_split(text, chr(10)) AS parts FROM documents WHERE text <> ''
), lines AS (
    SELECT doc_id, place, line, regexp_replace(line, '^[ \t\r\f\v]+|[ \t\r\f\v]+$', '', 'g') AS bare
    FROM (SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS line FROM texts)
), passages AS (
    SELECT doc_id, place AS first_line, lead(place, 2) OVER onward AS last_line,
        [bare, lead(bare) OVER onward, lead(bare, 2) OVER onward] AS content
    FROM lines WHERE bare <> '' WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), later AS (
    FROM passages WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS place, true AS is_cut FROM later
), rewritten AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_cut IS NULL), '') AS remainder,
        count(*) AS n_lines, count(is_cut) AS n_removed_lines
    FROM lines LEFT JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, coalesce(remainder, text) AS text, coalesce(n_lines, 0) AS n_lines,
    coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN rewritten USING (doc_id)
"""


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the licences declared in each document and their most restrictive terms."""
    return scan_licenses(corpus.read_documents(spark, corpus_dir))


def sentence_piece_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and the text decoded from them."""
    documents = corpus.read_documents(spark, corpus_dir).select("doc_id", "text")
    encoded = sentence_pieces.encode_and_decode(
        documents, tokenizer_path(SENTENCE_PIECE_MODEL)
    )
    return encoded.withColumn("n_ids", F.size("ids").cast("long"))


def simhash_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate group."""
    groups = simhash.near_duplicates(corpus.read_documents(spark, corpus_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    tokenizer = ByteLevelTokenizer(spark, tokenizer_path(BYTE_LEVEL_VOCABULARY))
    chunks = pack_documents(corpus.read_documents(spark, corpus_dir), tokenizer)
    checksum = F.crc32("tokens").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
