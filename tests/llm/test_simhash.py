from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    many_tasks,
    prose,
    reference_component_ids,
    with_conflicting_columns,
)
from tests.support import apply_column_function, make_df, collect_sorted
from wardcast.llm import queries, simhash


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_component_ids(fingerprints, edges)


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a tie of two", prose(1, 150_000)]
    assert [
        value % 2**64
        for value in apply_column_function(spark, simhash.fingerprint, "string", texts)
    ] == [plain_fingerprint(text) for text in texts]


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_hamming_edge_components_match_brute_force(spark, distance):
    rng, values = random.Random(distance), [0]
    for _ in range(150):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    fingerprints = {value - (value >> 63 << 64): value for value in values}
    edges = collect_sorted(
        simhash.find_hamming_edges(
            make_df(spark, "node long", [(node,) for node in fingerprints]), distance
        )
    )
    assert reference_component_ids(fingerprints, edges) == reference_components(
        fingerprints, distance
    )


def test_query_matches_brute_force(spark, sample, sample_texts):
    fingerprints = {
        doc_id: plain_fingerprint(text) for doc_id, text in sample_texts.items()
    }
    components = reference_components(fingerprints, 2)
    actual = collect_sorted(queries.simhash_duplicates(spark, sample))
    assert actual == sorted(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )


def test_edit_chains_and_many_exact_duplicates_match_brute_force(spark):
    rng = random.Random(0)
    words = prose(0, 900).split()
    texts = []
    for _ in range(120):
        words[rng.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    components = reference_components(fingerprints, 2)
    assert 1 < len(set(components.values())) < len(set(fingerprints.values())) / 2
    with many_tasks(spark, 5):
        result_df = simhash.near_duplicates(
            make_documents(spark, texts + ["a short copy"] * 30_000)
        )
        assert dict(
            collect_sorted(result_df, "doc_id", "component_id")
        ) == components | dict.fromkeys(range(120, 30_120), 120)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    ids = [5, 5, None, 7, 8, None, 9, 9]
    texts = [prose(1), prose(1), prose(1), None, " ", prose(2), prose(3), prose(4)]
    df = with_conflicting_columns(
        make_documents(spark, texts, ids), "fingerprint", "component_id", "place"
    )
    components = collect_sorted(simhash.near_duplicates(df), "doc_id", "component_id")
    assert components == [
        (None, None),
        (None, 5),
        (5, 5),
        (5, 5),
        (7, 7),
        (8, 7),
        (9, 9),
        (9, 9),
    ]

    deduplicated_df = simhash.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_sorted(deduplicated_df, "doc_id") == [
        (None,),
        (5,),
        (7,),
        (9,),
        (9,),
    ]


def test_empty_table(spark):
    assert simhash.drop_near_duplicates(make_documents(spark, [])).count() == 0
