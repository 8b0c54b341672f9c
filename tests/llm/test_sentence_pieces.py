from __future__ import annotations

import random

import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as schema

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted
from wardcast.llm import queries, sentence_pieces
from wardcast.llm.piece_transducer import PieceTransducer
from wardcast.llm.tokenizing import ID_LISTS, tokenizer_path


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_path(queries.SENTENCE_PIECE_MODEL)


def make_model_variant(model_path, kind: str) -> bytes:
    """Return the serialized model, either unchanged or with the settings selected by `kind`."""
    model = schema.ModelProto.FromString(model_path.read_bytes())
    rng = random.Random(0)
    if kind == "unigram":
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    if kind in ("unigram", "shuffled merges"):
        for piece in model.pieces:
            piece.score = (
                -rng.uniform(2, 12) if kind == "unigram" else -rng.randrange(50)
            )
    if "user-defined" in kind:
        for symbol in ("<turn>", "=-\r", "=-\r\n", "\n", "ﬁ①"):
            model.pieces.add(
                piece=symbol, type=schema.ModelProto.SentencePiece.USER_DEFINED
            )
    if "normalising" in kind:
        normalizer_spec = sentencepiece.SentencePieceNormalizer(
            rule_name="nmt_nfkc"
        ).serialized_normalizer_spec()
        model.normalizer_spec.precompiled_charsmap = schema.NormalizerSpec.FromString(
            normalizer_spec
        ).precompiled_charsmap
        model.normalizer_spec.remove_extra_whitespaces = True
    if kind == "no byte fallback":
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    return model.SerializeToString()


def make_fuzz_texts(processor) -> list[str]:
    rng = random.Random(1)
    vocab_size = processor.get_piece_size()
    pieces = [
        processor.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(300, vocab_size)
    ]
    texts = ["".join(rng.choices(pieces, k=8)) for _ in range(2000)]
    texts += [
        "".join(rng.choices("aab  =-\r\n▁ﬁ①e\u0301🫠", k=30)) for _ in range(1000)
    ]
    return (
        texts
        + ["<turn>", "a<turn> b <turn><turn>c <turn"]
        + [text or "" for text in EDGE_CASE_TEXTS]
    )


@pytest.mark.parametrize(
    "kind",
    [
        "as it is",
        "shuffled merges",
        "normalising",
        "no byte fallback",
        "user-defined",
        "normalising, user-defined",
    ],
)
def test_shortest_path_encoding_matches_sentencepiece(model_path, kind):
    model = make_model_variant(model_path, kind)
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    transducer = PieceTransducer(model)
    texts = make_fuzz_texts(processor)
    encoded = transducer.encode(pa.array(texts))
    assert encoded.to_pylist() == processor.encode(texts)
    assert transducer.decode(encoded).to_pylist() == [
        processor.decode(ids) for ids in encoded.to_pylist()
    ]


def test_unigram_encoding_matches_sentencepiece_up_to_ties(model_path):
    model = make_model_variant(model_path, "unigram")
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = make_fuzz_texts(processor)
    # Ignore order: segmentations with the same pieces have the same likelihood.
    encoded = PieceTransducer(model).encode(pa.array(texts)).to_pylist()
    for actual, expected in zip(encoded, processor.encode(texts), strict=True):
        assert sorted(actual) == sorted(expected) and processor.decode(
            actual
        ) == processor.decode(expected)


def test_decoding_random_ids_matches_sentencepiece(model_path):
    processor = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    rng = random.Random(2)
    id_lists = [
        rng.choices([*range(400), *[0, 1, 2, 28705] * 30], k=rng.randint(1, 6))
        for _ in range(3000)
    ]
    decoded = PieceTransducer(model_path.read_bytes()).decode(
        pa.array(id_lists, ID_LISTS)
    )
    assert decoded.to_pylist() == [processor.decode(ids) for ids in id_lists]


def test_edge_case_and_long_texts_round_trip_with_other_columns(spark, model_path):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(0, 450_000), "語" * 100_000]
    df = with_conflicting_columns(
        make_documents(spark, texts, [None, *[1] * (len(texts) - 1)]), "ids"
    )
    decoded_df = sentence_pieces.decode(
        sentence_pieces.encode(df, model_path), model_path
    )
    assert collect_sorted(decoded_df, "text", "odd.name") == sorted(
        (text or "", "clutter") for text in texts
    )


def test_handles_null_lists_invalid_ids_and_empty_input(spark, model_path):
    df = make_df(
        spark, "n int, ids array<int>", [(0, None), (1, []), (2, [None, -1, 10**6])]
    )
    assert collect_sorted(sentence_pieces.decode(df, model_path)) == [
        (0, ""),
        (1, ""),
        (2, " ⁇ " * 3),
    ]
    assert (
        sentence_pieces.encode_and_decode(
            make_documents(spark, []), model_path
        ).collect()
        == []
    )


def test_query_matches_sentencepiece(spark, sample, sample_texts, model_path):
    processor = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    actual = collect_sorted(
        queries.sentence_piece_ids(spark, sample),
        "doc_id",
        "ids",
        "decoded",
        "is_lossless",
    )
    assert actual == [
        (doc_id, processor.encode(text), text, True)
        for doc_id, text in sorted(sample_texts.items())
    ]
