"""Tests for text statistics and both quality models. Low-quality examples are deliberately corrupted."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import apply_column_function, make_df, collect_sorted
from wardcast.llm import queries
from wardcast.llm.examples import sample_labelled_examples
from wardcast.llm.quality_ranking import drop_rejected, fit_classifier, fit_ranker
from wardcast.llm.quality_rules import Condition, Rule, apply_rules, learn_rules
from wardcast.llm.text_statistics import text_statistics

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LABELS_SCHEMA = "doc_id long, quality int"
CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", "## "),
    lambda text: re.sub("[aeiou]", "7", text),
)


def reference_counts(text: str | None) -> tuple[int, ...]:
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_indices = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text)
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def make_mixed_quality_texts(seeds: range) -> list[str]:
    """Generate one text per seed, applying one of three corruptions to every fourth text."""
    return [
        prose(seed) if seed % 4 else CORRUPTIONS[seed % 3](prose(seed))
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    docs = with_conflicting_columns(
        make_documents(spark, make_mixed_quality_texts(range(240))),
        "quality",
        "statistics",
        "score",
        "bin",
        "kept",
    )
    return docs, make_df(
        spark, LABELS_SCHEMA, [(seed, int(seed % 4 > 0)) for seed in range(240)]
    )


@pytest.fixture(scope="module")
def held_out_labels(sample) -> dict[int, int]:
    labels = collect_sorted(
        pq.read_table(f"{sample}/labels.parquet"), "doc_id", "quality"
    )
    return {
        doc_id: quality
        for doc_id, quality in labels
        if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }


def test_statistics_match_reference_counts_and_respect_document_boundaries(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b",
        "c",
        "a b",
        "c a b c",
        prose(0, 450_000),
        *EDGE_CASE_TEXTS,
    ]
    stats = (
        make_documents(spark, texts)
        .coalesce(1)
        .select(text_statistics("text"))
        .toArrow()
        .column(0)
        .to_pylist()
    )
    assert [tuple(counts[name] for name in BASE_COUNTS) for counts in stats] == [
        reference_counts(text) for text in texts
    ]
    diversity_counts = [
        (counts["n_distinct_words"], counts["n_top_word"])
        for counts in stats[len(EDGE_CASE_TEXTS) :]
    ]
    assert diversity_counts[:2] == [(1, 4), (2, 1)]


def test_lexical_diversity_does_not_decrease_with_text_length(spark):
    short_stats, long_stats = apply_column_function(
        spark, text_statistics, "string", [prose(0, 300), prose(0, 30_000)]
    )
    assert long_stats["n_distinct_words"] / 100 == pytest.approx(
        short_stats["n_distinct_words"], rel=0.05
    )


def test_sampling_respects_max_examples_and_excludes_invalid_labels(spark, labelled):
    edge_case_labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 0),
        (5, 7),
        (None, 1),
        (999, 0),
    ]
    examples, is_positive = sample_labelled_examples(
        labelled[0].union(labelled[0]), make_df(spark, LABELS_SCHEMA, edge_case_labels)
    )
    assert (list(examples.index), list(is_positive)) == ([1, 4], [True, False])
    assert len(sample_labelled_examples(*labelled, max_examples=50)[0]) == 50


def test_classifier_generalizes_to_unseen_texts_and_scores_edge_cases(spark, labelled):
    classifier = fit_classifier(*labelled)
    test_seeds = range(1000, 1100)
    assert apply_column_function(
        spark, classifier.accepts, "string", make_mixed_quality_texts(test_seeds)
    ) == [seed % 4 > 0 for seed in test_seeds]
    assert classifier.reject_share == 0.25
    scores = apply_column_function(spark, classifier.score, "string", EDGE_CASE_TEXTS)
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]


def test_drops_all_duplicates_of_rejected_texts_regardless_of_id(labelled):
    docs, labels = labelled
    accepted_df = drop_rejected(
        docs.union(docs.withColumn("doc_id", F.lit(None))), labels
    )
    assert accepted_df.columns == docs.columns
    assert collect_sorted(accepted_df, "doc_id") == [(None,)] * 180 + [
        (seed,) for seed in range(240) if seed % 4
    ]


def test_classifier_learns_word_features_not_captured_by_statistics(spark):
    def make_keyword_texts(seeds: range) -> list[str]:
        return [
            prose(seed) + (" study proof" if seed % 4 else " cheap pills")
            for seed in seeds
        ]

    labels = make_df(
        spark, LABELS_SCHEMA, [(seed, int(seed % 4 > 0)) for seed in range(600)]
    )
    classifier = fit_classifier(
        make_documents(spark, make_keyword_texts(range(600))), labels
    )
    test_seeds = range(1000, 1100)
    predictions = apply_column_function(
        spark, classifier.accepts, "string", make_keyword_texts(test_seeds)
    )
    assert (
        sum(
            prediction == (seed % 4 > 0)
            for seed, prediction in zip(test_seeds, predictions)
        )
        >= 97
    )


def test_threshold_quantile_uses_all_documents_rather_than_training_sample(
    spark, labelled
):
    docs = make_documents(
        spark,
        make_mixed_quality_texts(range(240))
        + [prose(seed) for seed in range(240, 1000)],
    )
    classifier = fit_classifier(docs, labelled[1], reject_share=0.4, max_examples=100)
    assert docs.filter(~classifier.accepts("text")).count() in range(380, 401)


def test_ranker_recovers_ranking_from_adjacent_pairwise_preferences(spark):
    texts = [prose(0).replace(" ", " # ", 5 * rank) for rank in range(20)]
    pairs = [(rank, rank + 1) for rank in range(19)] + [(None, 1), (3, 99), (4, 4)]
    ranker = fit_ranker(
        make_documents(spark, texts),
        make_df(spark, "winner_id long, loser_id long", pairs),
    )
    strengths = apply_column_function(spark, ranker.strength, "string", texts)
    assert strengths == sorted(set(strengths), reverse=True)


@pytest.mark.parametrize(
    ("texts", "labels"),
    [
        ([], []),
        (["a", None], []),
        (["a", "b b"], [(0, 0), (1, 0)]),
        (["a", "a"], [(0, 1), (1, 0)]),
    ],
    ids=["empty", "unlabelled", "one kind", "tied"],
)
def test_learned_models_reject_nothing_without_training_signal(spark, texts, labels):
    docs = make_documents(spark, texts)
    labels = make_df(spark, LABELS_SCHEMA, labels)
    assert docs.filter(fit_classifier(docs, labels).accepts("text")).count() == len(
        texts
    )
    assert learn_rules(docs, labels) == []
    assert collect_sorted(apply_rules(docs, []), "base_failed", "kept") == [
        (True, False)
    ] * len(texts)


def test_learns_single_condition_rule_per_corruption_type(spark, labelled):
    rules = learn_rules(*labelled)
    test_seeds = range(1000, 1100)
    assert [len(rule.conditions) for rule in rules] == [1, 1, 1]
    result_df = apply_rules(
        make_documents(spark, make_mixed_quality_texts(test_seeds), test_seeds), rules
    )
    assert collect_sorted(result_df, "doc_id", "kept") == [
        (seed, seed % 4 > 0) for seed in test_seeds
    ]


def test_learns_conjunctive_rule_despite_label_noise(spark):
    texts = [prose(seed).upper() if seed % 2 else prose(seed) for seed in range(400)]
    texts = [
        text.replace(",", "1").replace(".", "2") if seed % 4 > 1 else text
        for seed, text in enumerate(texts)
    ]
    labels = [(seed, int((seed % 4 != 3) != (seed % 67 == 0))) for seed in range(400)]
    docs = make_documents(spark, texts)
    rules = learn_rules(docs, make_df(spark, LABELS_SCHEMA, labels))
    # Digits replace all punctuation in the affected texts, so either ratio feature identifies them.
    assert {condition.feature for condition in rules[0].conditions} in (
        {"capital_share", "digit_share"},
        {"capital_share", "punctuation_share"},
    )
    assert (
        sum(
            is_kept == (seed % 4 != 3)
            for seed, is_kept in collect_sorted(
                apply_rules(docs, rules), "doc_id", "kept"
            )
        )
        >= 396
    )


def test_reports_first_matching_rule_per_row(spark):
    rules = [
        Rule([Condition("capital_share", True, 0.5)]),
        Rule([Condition("n_words", False, 200)]),
    ]
    docs = make_documents(
        spark, [prose(0).upper(), prose(0), prose(0), prose(0, 300)], [None, 1, 1, 2]
    )
    result_df = apply_rules(
        with_conflicting_columns(docs, "kept", "statistics", "n_words"), rules
    )
    expected = [
        (None, "capital_share > 0.5"),
        (1, "n_words <= 200"),
        (1, "n_words <= 200"),
        (2, None),
    ]
    assert collect_sorted(result_df, "doc_id", "failed_rule") == expected


def test_scores_are_accurate_on_held_out_set_without_label_leakage(
    spark, sample, held_out_labels, tmp_path
):
    scores_df = queries.quality_scores(spark, sample)
    score_rows = collect_sorted(scores_df)
    predictions = {
        doc_id: prediction for doc_id, held_out, _, prediction in score_rows if held_out
    }
    assert sum(
        predictions[doc_id] == label for doc_id, label in held_out_labels.items()
    ) >= 0.97 * len(held_out_labels)
    assert "ArrowEvalPython" not in get_executed_plan(scores_df)

    labels = collect_sorted(
        pq.read_table(f"{sample}/labels.parquet"), "doc_id", "quality"
    )
    flipped_labels = [
        (doc_id, quality ^ (doc_id in held_out_labels)) for doc_id, quality in labels
    ]
    make_df(spark, LABELS_SCHEMA, flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    assert collect_sorted(queries.quality_scores(spark, str(tmp_path))) == score_rows


def test_verdicts_match_reference_counts_and_held_out_labels(
    spark, sample, sample_texts, held_out_labels
):
    label_matches = []
    for doc_id, *counts, base_failed, is_kept, _ in collect_sorted(
        queries.quality_verdicts(spark, sample)
    ):
        assert tuple(counts) == reference_counts(sample_texts[doc_id])
        assert base_failed == (
            counts[0] < 50 or 100 * counts[-1] > 50 * counts[0]
        ) and not (base_failed and is_kept)
        if doc_id in held_out_labels and not base_failed:
            label_matches.append(is_kept == held_out_labels[doc_id])
    assert sum(label_matches) >= 0.97 * len(label_matches) > 0
