"""Apply vectorised functions to text and token list columns in chunks of a few megabytes.

Spark splits Arrow batches by row count. This module splits them further by size, so that a function's peak memory
depends on the longest document rather than on the number of long documents in a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from wardcast.llm.expressions import sanitize_text

# Target input size per function call, in bytes of text or number of token IDs.
_SLICE_SIZE = 1 << 21
# Stateless functions are fastest when their hash tables fit in the CPU cache.
_SMALL_SLICE_SIZE = 1 << 18


def map_texts(
    map_fn: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply `map_fn` as an Arrow UDF that returns one small value per text. Nulls are passed as empty strings."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [map_fn(texts[chunk]) for chunk in slice_by_size(texts, _SMALL_SLICE_SIZE)]
        )

    return F.arrow_udf(process_batch, return_type)(sanitize_text(text))


def map_column_batches(
    df: DataFrame,
    column: str,
    fn_factory: Callable[[], Callable[[pa.Array], Sequence[pa.Array]]],
    result_ddl: str,
) -> DataFrame:
    """Replace a text or list column with derived columns. Each task creates its own map function via `fn_factory`."""
    result_schema = StructType.fromDDL(result_ddl)
    df = df.drop(*set(result_schema.names) - {column})
    if not isinstance(df.schema[column].dataType, ArrayType):
        df = df.withColumn(column, sanitize_text(column))
    output_schema = StructType([*df.drop(column).schema, *result_schema])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        map_fn = None
        for batch in batches:
            map_fn = map_fn or fn_factory()
            for chunk in slice_by_size(batch[column]):
                passthrough_columns = batch[chunk].drop_columns(column).columns
                yield pa.record_batch(
                    [*passthrough_columns, *map_fn(batch[column][chunk])],
                    output_schema.names,
                )

    # Spark resolves input columns by name, which fails for duplicate names or names containing a dot.
    safe_names = [
        name if name == column else f"_{index}" for index, name in enumerate(df.columns)
    ]
    return df.toDF(*safe_names).mapInArrow(process_partition, output_schema)


def flatten_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the `len(texts) + 1` offsets that delimit the texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened IDs (-1 for null IDs) and the `len(lists) + 1` offsets that delimit the lists."""
    return lists.flatten().fill_null(-1).to_numpy(), np.append(
        0, np.cumsum(_sizes(lists))
    )


def slice_by_size(values: pa.Array, target_size: int = _SLICE_SIZE) -> list[slice]:
    """Split an array of texts or lists into slices of roughly `target_size`. An oversized value ends its slice."""
    sizes = _sizes(values)
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // target_size)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def _sizes(values: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)
