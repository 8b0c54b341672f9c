"""Sparse binary bag-of-words vectors, built by feature hashing into a fixed number of buckets."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from wardcast.llm.batches import flatten_lists, map_texts

NUM_BUCKETS = 1 << 15


class WordMatrix:
    """A sparse matrix with one row per bucket list. Rows are L2-normalised, so long and short texts have equal weight."""

    def __init__(self, buckets: pa.ListArray):
        self._buckets, offsets = flatten_lists(buckets)
        self._sizes = np.diff(offsets)
        self._starts = offsets[:-1]
        self._scale = (self._sizes > 0) / np.sqrt(self._sizes.clip(1))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by `weights`, returning one weighted sum per text."""
        return self._scale * np.add.reduceat(
            np.append(weights[self._buckets], 0), self._starts
        )

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by `values`, returning one weighted sum per bucket."""
        return np.bincount(
            self._buckets, np.repeat(self._scale * values, self._sizes), NUM_BUCKETS
        )


def word_buckets(text: Column | str) -> Column:
    """Return the distinct hash buckets of a text's words, after lowercasing and trimming surrounding punctuation."""
    return map_texts(_buckets, "array<smallint>", text)


def word_dot_product(text: Column | str, weights: np.ndarray) -> Column:
    """Compute the dot product of a text's `WordMatrix` row and the per-bucket `weights`."""
    return map_texts(
        lambda texts: pa.array(WordMatrix(_buckets(texts)).times(weights)),
        "double",
        text,
    )


def _buckets(texts: pa.Array) -> pa.ListArray:
    words = pc.ascii_split_whitespace(texts)
    encoded = words.flatten().dictionary_encode()
    normalised = pc.ascii_trim(
        pc.utf8_lower(encoded.dictionary), string.punctuation
    ).cast(pa.large_binary())
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, normalised.to_numpy(zero_copy_only=False)), np.int64
    )
    flat_indices = np.sort(
        pc.list_parent_indices(words).to_numpy() * NUM_BUCKETS
        + hashes[encoded.indices.to_numpy()] % NUM_BUCKETS
    )
    flat_indices = flat_indices[np.diff(flat_indices, prepend=-1) > 0]
    offsets = np.searchsorted(flat_indices, np.arange(len(texts) + 1) * NUM_BUCKETS)
    return pa.ListArray.from_arrays(
        offsets, (flat_indices % NUM_BUCKETS).astype(np.int16)
    )
