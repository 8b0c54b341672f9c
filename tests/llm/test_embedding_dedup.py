from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    many_tasks,
    reference_component_ids,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, run_sql, collect_sorted
from wardcast.llm import queries
from wardcast.llm.binary_codes import Quantizer, l2_normalize
from wardcast.llm.embedding_dedup import SimilaritySearch, find_near_duplicates

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_duplicates(ids, vectors, labels, threshold=0.98) -> list[tuple]:
    normalized = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= threshold)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = reference_component_ids(ids, np.array(ids)[np.argwhere(adjacency)].tolist())
    return sorted(
        (i, int(degree), roots[i], roots[i] == i)
        for i, degree in zip(ids, adjacency.sum(axis=1))
    )


def test_cosine_estimates_are_unbiased_with_calibrated_error_bounds():
    pair = np.array([[1.0, 0, 0, 0, 0], [0.8, 0.6, 0, 0, 0]])
    errors = []
    bounds = []
    for seed in range(2000):
        quantizer = Quantizer(5, seed)
        rotated = quantizer.rotate(pair)
        codes, factors = quantizer.encode(rotated[:1])
        errors.append(quantizer.estimate(codes, factors, rotated[1:]).item() - 0.8)
        bounds.append(quantizer.error_bound(factors, 0.8, 1).item())
    assert abs(np.mean(errors)) < 0.004
    assert np.std(np.divide(errors, bounds)) == pytest.approx(1, abs=0.05)


@pytest.mark.parametrize("dimensions", [2, 64, 300])
def test_hamming_filter_keeps_pairs_at_threshold_and_rejects_dissimilar_pairs(
    dimensions,
):
    rng = np.random.default_rng(1)
    quantizer = Quantizer(dimensions, 0)
    vectors, other_vectors = (
        l2_normalize(rng.standard_normal((2000, dimensions))) for _ in range(2)
    )
    orthogonal = l2_normalize(
        other_vectors - vectors * (other_vectors * vectors).sum(axis=1, keepdims=True)
    )

    def compute_hamming_distances(cosine: float) -> np.ndarray:
        paired_vectors = cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal
        codes = [
            quantizer.encode(quantizer.rotate(batch))[0]
            for batch in (vectors, paired_vectors)
        ]
        return quantizer.differing_bits(*codes).diagonal()

    assert (
        compute_hamming_distances(0.98).max()
        < quantizer.most_differing_bits(0.98, 6)
        < compute_hamming_distances(0.2).min()
    )


def test_screen_selects_candidates_only_in_first_cell_shared_with_similar_code():
    near, far = bytes(32), b"\xff" * 32
    partition_fields = {
        "dimensions": 8,
        "cell": 5,
        "block": 0,
        "low_block": 0,
        "high_block": 0,
    }
    members = [(near, [1]), (near, [2]), (far, [3]), (far, [3]), (b"\x0f" * 32, [])]
    rows = [
        {"node": n, "code": code, "earlier_cells": cells, **partition_fields}
        for n, (code, cells) in enumerate(members)
    ]
    assert collect_sorted(SimilaritySearch().screen(pa.Table.from_pylist(rows))) == [
        (0, 5),
        (1, 5),
    ]


@pytest.mark.parametrize(
    "search",
    [SimilaritySearch(), SimilaritySearch(0.9, vectors_per_pivot=4, block_size=32)],
    ids=["usual", "split"],
)
def test_matches_brute_force_near_threshold_and_with_many_duplicates(spark, search):
    rng = np.random.default_rng(0)
    centroids = l2_normalize(rng.standard_normal((60, 48)))
    noise_std = math.sqrt((1 / search.threshold - 1) / 48)
    clusters = np.repeat(centroids, 8, axis=0) + noise_std * rng.standard_normal(
        (480, 48)
    )
    large_cluster = centroids[0] + noise_std * rng.standard_normal((200, 48))
    vectors = np.vstack(
        [clusters, large_cluster, np.repeat(large_cluster[:1], 300, axis=0)]
    ).tolist()
    ids = rng.permutation(len(vectors)).tolist()
    labels = rng.integers(2, size=len(vectors)).tolist()
    with many_tasks(spark, 5):
        actual = collect_sorted(
            find_near_duplicates(
                make_df(spark, EMBEDDINGS_SCHEMA, zip(ids, vectors, labels)), search
            )
        )
    assert actual == brute_force_duplicates(ids, vectors, labels, search.threshold)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(10 + index, vector, 1) for index, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [1.0, 1.0], None),
        (2, [1.0, 1.0], None),
        (3, [1.0, 1.0, 0.0], 1),
        (4, [1.0, 1.0], 2),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (5, [1e300, 1e300], 1),
        (6, [1e-300, 1e-300], 1),
        (6, [1e-300, 1e-300], 1),
        (None, [1.0, 1.0], 1),
    ]
    result_df = find_near_duplicates(
        with_conflicting_columns(
            make_df(spark, EMBEDDINGS_SCHEMA, rows), "vector", "kept", "n_links", "cell"
        )
    )
    duplicates = [(5, 3, 5, True), (6, 3, 5, False), (6, 3, 5, False)]
    assert collect_sorted(result_df) == [
        (None, 3, 5, False),
        *sorted(singletons + duplicates),
    ]


def test_empty_table(spark):
    assert find_near_duplicates(make_df(spark, EMBEDDINGS_SCHEMA, [])).collect() == []


def test_query_matches_brute_force_and_sql(spark, sample):
    table = pq.read_table(f"{sample}/embeddings.parquet").to_pydict()
    expected = brute_force_duplicates(
        table["vec_id"], table["embedding"], table["label"]
    )
    actual = queries.embedding_duplicates(spark, sample).toArrow()
    assert collect_sorted(actual) == expected
    assert_same_rows(actual, run_sql(sample, queries.EMBEDDING_DUPLICATES_SQL))
