"""Tokenization with a word cache, so that each distinct word is encoded only once per task."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wardcast.llm.batches import flatten_utf8

# Maps an array of texts to an array of token id lists.
Encoder = Callable[[pa.Array], pa.ListArray]
# Maps UTF-8 bytes to a boolean mask of word starts. No token may span one of these boundaries.
WordStarts = Callable[[np.ndarray], np.ndarray]

ID_LISTS = pa.list_(pa.int32())
_REMEMBERED_BYTES = 16 << 20

# A byte-level vocabulary maps each visible byte to its Latin-1 character, and the rest to U+0100, U+0101 and so on.
_HIDDEN_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = "".join(
    chr(0x100 + _HIDDEN_BYTES.index(n) if n in _HIDDEN_BYTES else n)
    for n in range(0x100)
)


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class CachedWordEncoder:
    """An encoder that splits texts into words and stores their token ids in a size-bounded cache."""

    def __init__(
        self, word_starts: WordStarts, encode_word: Callable[[str], list[int]]
    ):
        self._word_starts = word_starts
        self._encode_word = encode_word
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], ID_LISTS)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_utf8(texts)
        is_boundary = np.append(self._word_starts(data), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        n_cached = len(self._words)

        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        cache_misses = dict_encoded.dictionary[n_cached:].to_numpy(zero_copy_only=False)
        ids = pa.concat_arrays(
            [
                self._ids,
                pa.array([self._encode_word(word) for word in cache_misses], ID_LISTS),
            ]
        )
        if dict_encoded.dictionary.nbytes <= _REMEMBERED_BYTES:
            self._words, self._ids = dict_encoded.dictionary, ids
        ids_by_word = ids.take(dict_encoded.indices[n_cached:])
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(np.searchsorted(boundaries, offsets)),
            ids_by_word.values,
        )


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer loaded from a `tokenizers` file and broadcast, so executors need no local copy.

    Token ids match `encode(text, add_special_tokens=False)`. `version` combines the file name and a content hash.
    """

    def __init__(self, spark: SparkSession, path: str | Path):
        definition = Path(path).read_bytes()
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        added_tokens = config["added_tokens"]
        spans_words = any(
            re.search("[ .,]", token["content"]) or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
        if (
            not is_byte_level
            or spans_words
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        self.version = (
            f"{Path(path).stem}@{hashlib.sha256(definition).hexdigest()[:12]}"
        )
        self._definition = spark.sparkContext.broadcast(definition)

    def encoder(self) -> Encoder:
        """Create an encoder for use within a single task."""
        tokenizer = Tokenizer.from_buffer(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        apply_bpe = tokenizer.model.tokenize

        def encode_word(word: str) -> list[int]:
            # The pre-tokenizer would not split an alphabetic word further, so apply the BPE merges directly.
            if word.removeprefix(" ").isalpha():
                return [
                    token.id
                    for token in apply_bpe(
                        word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
                    )
                ]
            return tokenizer.encode(word, add_special_tokens=False).ids

        return CachedWordEncoder(_byte_level_boundaries, encode_word)


def _byte_level_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark where a byte-level tokenizer always splits: a space after a visible character, or '.' or ',' after a letter."""
    prev_byte = np.roll(data, 1)
    lead_byte = np.roll(data, 2)
    # No two-byte character from U+00C0 onwards is whitespace.
    after_visible = (prev_byte > ord(" ")) & (prev_byte <= ord("~")) | (
        lead_byte >= 0xC3
    ) & (lead_byte <= 0xDF)
    after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    return (data == ord(" ")) & after_visible | (
        (data == ord(".")) | (data == ord(","))
    ) & after_letter
