"""Pack documents into training sequences of roughly equal compute cost.

With per-document attention masking, a sequence holding one long document is slower than one holding many short ones,
and each training step waits for its slowest sequence. Documents are therefore assigned greedily, longest first, to the
lowest-cost sequence with enough remaining capacity.

Each task packs its own documents in pools of bounded size. There is no shuffle, so no source or length can be a hot key.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm.batches import flatten_lists, slice_by_size
from wardcast.llm.expressions import sanitize_text
from wardcast.llm.tokenizing import ByteLevelTokenizer, Encoder

SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 0
POOL_DOCUMENTS = 4096

# Binary encoding of the token ids in a `tokens` column.
TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_SEQUENCES_PER_PARTITION = 1 << 32
_IDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece of n tokens: `linear` * n for the dense layers plus `quadratic` * n * n for attention.

    For a transformer with hidden size d, `quadratic` is about `linear` / (6 * d). The default assumes d = 768.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 768)

    def __call__(self, length: int) -> float:
        return self.linear * length + self.quadratic * length * length


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, length: int) -> Piece:
        return Piece(
            self.doc_id,
            self.doc_tokens,
            self.start + start,
            self.ids[start : start + length].copy(),
        )


def pack_documents(
    documents: DataFrame,
    tokenizer: ByteLevelTokenizer,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
    cost_model: AttentionCost = AttentionCost(),
    pool_documents: int = POOL_DOCUMENTS,
) -> DataFrame:
    """Pack documents and return one row per piece: (doc_id, start, length, doc_tokens, sequence_id, offset, tokens).

    Each document is tokenized and terminated with `eos_id`, so null or empty text yields one token. It is split into as
    many full sequences as possible, and the remainder is pooled for `balance_pieces`. Total padding per pool is less
    than `capacity`. `tokens` holds a piece's token ids as little-endian 32-bit integers. Sequence ids are unique but
    not consecutive.

    Every row is treated as a document, even if its id is null or duplicated. Rows are sorted within each partition so
    that task retries produce the same packing.
    """
    if capacity < 1 or pool_documents < 1:
        raise ValueError("Sequences and pools must have room for something")
    arrow_schema = pa.schema(
        [*[(name, pa.int64()) for name in _PIECE_COLUMNS], ("tokens", pa.binary())]
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, group in groupby(
            filter(len, batches), lambda batch: batch["partition"][0].as_py()
        ):
            sequences = _pack_sequences(
                _tokenize_batches(group, tokenizer.encoder(), eos_id),
                capacity,
                cost_model,
                pool_documents,
            )
            rows = _iter_piece_rows(sequences, partition_id * _SEQUENCES_PER_PARTITION)
            while chunk := list(islice(rows, math.ceil(_IDS_PER_BATCH / capacity))):
                yield pa.record_batch(list(zip(*chunk)), arrow_schema)

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    sorted_texts = texts.sortWithinPartitions("doc_id", "text").withColumn(
        "partition", F.spark_partition_id()
    )
    columns_ddl = ", ".join(f"{name} long" for name in _PIECE_COLUMNS)
    return sorted_texts.mapInArrow(pack_batches, f"{columns_ddl}, tokens binary")


def assemble_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = EOS_TOKEN_ID
) -> DataFrame:
    """Return one training-ready row per sequence, with `tokens` padded to `capacity` and the `lengths` of its pieces."""
    grouped = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "length", "tokens"))).alias(
            "pieces"
        )
    )
    concatenated = F.aggregate(
        "pieces.tokens", F.lit(b""), lambda acc, tokens: F.concat(acc, tokens)
    )
    padded = F.rpad(
        concatenated,
        capacity * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return grouped.select(
        "sequence_id", padded.alias("tokens"), F.col("pieces.length").alias("lengths")
    )


def balance_pieces(
    pieces: Sequence[Piece], capacity: int, cost_model: AttentionCost
) -> list[list[Piece]]:
    """Pack pieces into the minimum number of sequences, assigning each, longest first, to the lowest-cost one it fits.

    A piece that fits in no sequence is split to fill the one with the most free space, and its remainder is requeued.
    Ties go to the earlier piece and the earlier sequence.
    """
    sequences = [
        [] for _ in range(math.ceil(sum(len(piece.ids) for piece in pieces) / capacity))
    ]
    free_space = np.full(len(sequences), capacity)
    costs = np.zeros(len(sequences))
    queue = [(-len(piece.ids), index, piece) for index, piece in enumerate(pieces)]
    heapq.heapify(queue)
    while queue:
        _, index, piece = heapq.heappop(queue)
        target = np.where(free_space >= len(piece.ids), costs, np.inf).argmin()
        if free_space[target] < len(piece.ids):
            target = free_space.argmax()
            piece, remainder = piece.part(0, int(free_space[target])), piece.part(
                int(free_space[target]), capacity
            )
            heapq.heappush(queue, (-len(remainder.ids), index, remainder))
        sequences[target].append(piece)
        free_space[target] -= len(piece.ids)
        costs[target] += cost_model(len(piece.ids))
    return sequences


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encode: Encoder, eos_id: int
) -> Iterator[Piece]:
    for batch in batches:
        for chunk in slice_by_size(batch["text"]):
            ids, offsets = flatten_lists(encode(batch["text"][chunk]))
            ids = np.insert(ids.astype(TOKEN_ID_DTYPE), offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            for doc_id, (start, end) in zip(
                batch["doc_id"][chunk].to_pylist(), pairwise(offsets.tolist())
            ):
                yield Piece(doc_id, end - start, 0, ids[start:end])


def _pack_sequences(
    documents: Iterable[Piece], capacity: int, cost_model: AttentionCost, pool_size: int
) -> Iterator[list[Piece]]:
    pool = []
    for document in documents:
        for start in range(0, document.doc_tokens, capacity):
            piece = document.part(start, capacity)
            if len(piece.ids) == capacity:
                yield [piece]
            else:
                pool.append(piece)
        if len(pool) == pool_size:
            yield from balance_pieces(pool, capacity, cost_model)
            pool = []
    yield from balance_pieces(pool, capacity, cost_model)


def _iter_piece_rows(
    sequences: Iterable[list[Piece]], first_sequence_id: int
) -> Iterator[tuple]:
    for sequence_id, pieces in enumerate(sequences, first_sequence_id):
        offset = 0
        for doc_id, doc_tokens, start, ids in pieces:
            yield doc_id, start, len(
                ids
            ), doc_tokens, sequence_id, offset, ids.tobytes()
            offset += len(ids)
