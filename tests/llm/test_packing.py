from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted
from wardcast.llm import queries, tokenizing
from wardcast.llm.packing import (
    TOKEN_ID_DTYPE,
    AttentionCost,
    Piece,
    assemble_sequences,
    balance_pieces,
    pack_documents,
)


def get_balanced_lengths(lengths, capacity, cost=AttentionCost()) -> list[list[int]]:
    pieces = [
        Piece(index, length, 0, np.zeros(length, TOKEN_ID_DTYPE))
        for index, length in enumerate(lengths)
    ]
    return [
        [len(piece.ids) for piece in sequence]
        for sequence in balance_pieces(pieces, capacity, cost)
    ]


def assert_packed(
    pieces: pa.Table, tokens_by_doc: dict[int, list[int]], capacity: int = 1024
) -> int:
    """Assert that each token is packed exactly once, without gaps or overflow. Return the padding token count."""
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    sorted_pieces = collect_sorted(
        pieces, "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    )
    for doc_id, start, length, checksum, token_count in sorted_pieces:
        expected_tokens = [*tokens_by_doc[doc_id], 0]
        assert (start, token_count) == (
            doc_offsets[doc_id],
            len(expected_tokens),
        ) and length > 0
        assert checksum == zlib.crc32(
            np.array(expected_tokens[start : start + length], "<u4").tobytes()
        )
        doc_offsets[doc_id] += length
    assert doc_offsets == {
        doc_id: len(tokens) + 1 for doc_id, tokens in tokens_by_doc.items()
    }
    for sequence_id, offset, length in collect_sorted(
        pieces, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return capacity * len(sequence_lengths) - sum(sequence_lengths.values())


@pytest.mark.parametrize("remembered_bytes", [1 << 20, 100])
def test_per_word_encoding_matches_full_text_encoding(
    monkeypatch, tokenizer, library_ids, remembered_bytes
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", remembered_bytes)
    rng = random.Random(0)
    encode = tokenizer.encoder()
    parts = [
        *"   \n\t\u00a0'.1éa😀",
        "s",
        "the",
        "ll",
        ",",
        "\x85",
        "×",
        "語",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(3000)
    ] + EDGE_CASE_TEXTS[1:]
    for batch in (texts[:5], texts[5:2000], [""], texts[1000:], texts[:5]):
        assert encode(pa.array(["unused", *batch])[1:]).to_pylist() == [
            library_ids(text) for text in batch
        ]


def test_unicode_letter_encoding_matches_reference_tokenizer(tokenizer, library_ids):
    letters = [letter for letter in map(chr, range(0x20000)) if letter.isalpha()]
    text = "".join(
        f" a{letter}{letter}s" for letter in letters[:3000] + letters[3000::7]
    )
    assert tokenizer.encoder()(pa.array([text])).to_pylist() == [library_ids(text)]


def test_assigns_piece_to_lowest_cost_sequence_rather_than_shortest():
    assert get_balanced_lengths(
        [8, 5, 4, 1], 10, AttentionCost(linear=1, quadratic=1)
    ) == [[8], [5, 4, 1]]
    assert get_balanced_lengths(
        [8, 5, 4, 1], 10, AttentionCost(linear=1, quadratic=0)
    ) == [[8, 1], [5, 4]]


def test_splits_piece_only_when_no_sequence_has_capacity():
    assert get_balanced_lengths([6, 6, 6], 10) == [[6, 4], [6, 2]]
    assert get_balanced_lengths([], 10) == []


def test_assembles_edge_case_and_long_texts_into_padded_sequences(
    spark, tokenizer, library_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(40)),
        prose(0, 30_000),
        " a" * 63,
        " a" * 64,
    ]
    pieces = pack_documents(
        with_conflicting_columns(make_documents(spark, texts), "start", "tokens"),
        tokenizer,
        64,
        pool_documents=3,
    )
    sequences = dict(
        collect_sorted(assemble_sequences(pieces, 64), "sequence_id", "tokens")
    )
    assert {len(tokens) for tokens in sequences.values()} == {4 * 64}
    tokens_by_doc = defaultdict(list)
    for doc_id, _, sequence_id, offset, length in collect_sorted(
        pieces, "doc_id", "start", "sequence_id", "offset", "length"
    ):
        tokens_by_doc[doc_id] += np.frombuffer(sequences[sequence_id], "<u4")[
            offset : offset + length
        ].tolist()
    assert tokens_by_doc == {
        doc_id: [*library_ids(text), 0] for doc_id, text in enumerate(texts)
    }


def test_handles_null_ids_duplicate_rows_reordered_rows_and_empty_input(
    spark, tokenizer
):
    texts = ["a", "b c", "b c", "d e"]
    ids = [None, 1, 1, 1]
    docs, reversed_docs = (
        make_documents(spark, texts[::step], ids[::step]).coalesce(1)
        for step in (1, -1)
    )
    packed = pack_documents(docs, tokenizer).toArrow()
    assert collect_sorted(packed, "doc_id", "length") == [
        (None, 2),
        (1, 3),
        (1, 3),
        (1, 3),
    ]
    assert collect_sorted(packed) == collect_sorted(
        pack_documents(reversed_docs, tokenizer)
    )
    assert pack_documents(make_documents(spark, []), tokenizer).collect() == []


def test_sequence_ids_remain_unique_after_coalesce(spark, tokenizer):
    pieces = pack_documents(
        make_documents(spark, map(prose, range(20))).repartition(4), tokenizer
    ).coalesce(1)
    positions = collect_sorted(pieces, "sequence_id", "offset")
    assert len(set(positions)) == len(positions)


def test_query_packs_each_token_once_with_minimal_padding_and_no_shuffle(
    spark, sample, sample_texts, library_ids
):
    pieces = queries.packed_pieces(spark, sample)
    assert (
        assert_packed(
            pieces.toArrow(),
            {doc_id: library_ids(text) for doc_id, text in sample_texts.items()},
        )
        < 1024
    )
    assert "Exchange" not in get_executed_plan(pieces)
