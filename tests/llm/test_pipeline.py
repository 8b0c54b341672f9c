"""End-to-end tests for the corpus pipeline. The email address in the test data is fictional."""

from __future__ import annotations

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_line_dedup import brute_force_line_dedup
from tests.llm.test_packing import assert_packed
from tests.llm.test_pii import plain_spans
from tests.llm.test_simhash import plain_fingerprint, reference_components
from tests.support import collect_sorted
from wardcast.llm import corpus
from wardcast.session import materialize_to_parquet


def run_stages(spark, docs, sf_dir) -> list:
    results = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = materialize_to_parquet(
            stage(
                spark,
                with_conflicting_columns(
                    docs, "score", "n_lines", "fingerprint", "start"
                ),
                sf_dir,
            ),
            name,
        )
        results.append(docs.toArrow())
    assert all(
        tuple(result.column_names) == corpus.DOCUMENT_COLUMNS for result in results[:-1]
    )
    return results


def test_each_stage_transforms_previous_stage_output(spark, sample, library_ids):
    *stage_outputs, pieces = run_stages(
        spark, corpus.read_documents(spark, sample), sample
    )
    accepted, line_deduped, near_deduped, redacted = (
        dict(collect_sorted(result, "doc_id", "text")) for result in stage_outputs
    )

    labels = collect_sorted(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id", "quality"
    )
    assert sum(
        (doc_id in accepted) == quality for doc_id, quality in labels
    ) >= 0.98 * len(labels)
    assert (
        line_deduped
        == {doc_id: text for doc_id, text, *_ in brute_force_line_dedup(accepted)}
        != accepted
    )
    component_ids = reference_components(
        {doc_id: plain_fingerprint(text) for doc_id, text in line_deduped.items()}, 2
    )
    assert (
        near_deduped
        == {doc_id: line_deduped[doc_id] for doc_id in component_ids.values()}
        != line_deduped
    )
    assert redacted.keys() == near_deduped.keys() and not any(
        map(plain_spans, redacted.values())
    )
    assert all(
        (redacted[doc_id] != text) == bool(plain_spans(text))
        for doc_id, text in near_deduped.items()
    )
    assert all(
        len(text) == n_chars
        for text, n_chars in collect_sorted(stage_outputs[-1], "text", "n_chars")
    )
    assert_packed(
        pieces, {doc_id: library_ids(text) for doc_id, text in redacted.items()}
    )


def test_all_stages_handle_edge_case_rows(spark, sample):
    texts = [*EDGE_CASE_TEXTS, *[prose(1, 60_000) + " ann@example.org"] * 2, prose(2)]
    ids = [*range(-len(EDGE_CASE_TEXTS), 0), -100, -100, None]
    # Deliberately corrupt one text with invalid UTF-8 bytes.
    corrupted_text = F.when(
        F.col("text") == "one", F.lit(b"one \xff\xc3 1").cast("string")
    ).otherwise(F.col("text"))
    docs = make_documents(spark, texts, ids).withColumn("text", corrupted_text)
    accepted, line_deduped, near_deduped, redacted, pieces = run_stages(
        spark, docs, sample
    )
    # Deduplication keeps one of the four null or blank texts and one of the two duplicate rows.
    assert [len(result) for result in (accepted, line_deduped, near_deduped)] == [
        len(texts),
        len(texts),
        len(texts) - 4,
    ]
    assert (
        redacted.filter(pc.field("doc_id") == -100)["text"][0]
        .as_py()
        .endswith(" <EMAIL>")
    )
    assert set(pieces["doc_id"].to_pylist()) == set(near_deduped["doc_id"].to_pylist())


@pytest.mark.parametrize("texts", [[], ["some text"]])
def test_run_packs_documents_from_corpus_directory(spark, sample, tmp_path, texts):
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    (tmp_path / "labels.parquet").symlink_to(f"{sample}/labels.parquet")
    assert collect_sorted(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "length"
    ) == [(0, 3)] * len(texts)
