"""Encode and decode a corpus with a SentencePiece model, using `PieceTransducer`.

Rows are mapped one-to-one without a shuffle, so ids and duplicate rows pass through unchanged. The model file is read
on the driver and broadcast; each task compiles it once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardcast.llm.batches import map_column_batches
from wardcast.llm.piece_transducer import PieceTransducer

_Conversion = Callable[[PieceTransducer, pa.Array], Sequence[pa.Array]]


def encode(documents: DataFrame, model_path: str | Path) -> DataFrame:
    """Replace `text` with token `ids`, without BOS or EOS markers. Null or empty text produces no ids."""
    return _apply_transducer(
        documents,
        "text",
        model_path,
        lambda model, texts: [model.encode(texts)],
        "ids array<int>",
    )


def decode(encoded: DataFrame, model_path: str | Path) -> DataFrame:
    """Replace `ids` with the decoded `text`. A null list decodes to an empty string.

    Control ids are skipped, null and out-of-vocabulary ids decode to the model's unknown-piece marker, and each
    invalid UTF-8 byte decodes to U+FFFD.
    """
    return _apply_transducer(
        encoded,
        "ids",
        model_path,
        lambda model, ids: [model.decode(ids)],
        "text string",
    )


def encode_and_decode(documents: DataFrame, model_path: str | Path) -> DataFrame:
    """Replace `text` with `ids`, their `decoded` text, and an `is_lossless` flag for an exact round trip.

    The round trip is lossy if the model's normaliser changes the text, or the text contains the space marker U+2581.
    """

    def round_trip(model: PieceTransducer, texts: pa.Array) -> list[pa.Array]:
        ids = model.encode(texts)
        decoded = model.decode(ids)
        return [ids, decoded, pc.equal(decoded, texts)]

    output_schema = "ids array<int>, decoded string, is_lossless boolean"
    return _apply_transducer(documents, "text", model_path, round_trip, output_schema)


def _apply_transducer(
    df: DataFrame,
    column: str,
    model_path: str | Path,
    convert: _Conversion,
    output_schema: str,
) -> DataFrame:
    model = df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
    return map_column_batches(
        df,
        column,
        lambda: partial(convert, PieceTransducer(model.value)),
        output_schema,
    )
