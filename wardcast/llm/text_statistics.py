"""Exact per-text counts, and the features derived from them for quality models."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardcast.llm.batches import map_texts, flatten_utf8

REPEAT_WINDOW_WORDS = 3
DIVERSITY_WINDOW_WORDS = 100
SYMBOLS = "#*$%&|<>"

# Maps each count field to the characters it counts.
_CHARACTER_CLASSES = {
    "n_symbols": SYMBOLS,
    "n_punctuation": "".join(
        char for char in string.punctuation if char not in SYMBOLS
    ),
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
}
COUNT_FIELDS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_top_word",
)

# Maps each ratio feature to its (numerator, denominator) count fields.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
}
FEATURE_NAMES = ("n_words", *_RATIOS)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of `COUNT_FIELDS`, all zero for null or empty text. Words are split on ASCII whitespace.

    - `word_chars`: code points in words. The symbol, other punctuation, capital and digit counts are ASCII-only.
    - `n_lines`: non-blank lines. `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in a trigram that occurs more than once, including its first occurrence.
    - `n_distinct_words`: distinct words per 100-word chunk, summed, so that long texts don't appear less diverse.
    - `n_top_word`: occurrences of the most frequent word.
    """
    return map_texts(
        _compute_counts, ", ".join(f"{name} long" for name in COUNT_FIELDS), text
    )


def compute_features(counts: Column) -> dict[str, Column]:
    """Compute the `FEATURE_NAMES` columns from a struct of counts. Features are never null: 0/0 is treated as zero."""
    ratios = {
        name: counts[num] / F.greatest(counts[denom], F.lit(1))
        for name, (num, denom) in _RATIOS.items()
    }
    return {"n_words": counts["n_words"].cast("double"), **ratios}


def _compute_counts(texts: pa.Array) -> pa.Array:
    counts = {**_count_characters(texts), **_count_words(texts), **_count_lines(texts)}
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_FIELDS], COUNT_FIELDS
    )


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    other_class = len(_CHARACTER_CLASSES)
    ignored_class = len(_CHARACTER_CLASSES) + 1
    byte_classes = np.full(256, other_class, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values()):
        byte_classes[list(characters.encode())] = class_id
    # Ignore whitespace and UTF-8 continuation bytes.
    byte_classes[[*string.whitespace.encode(), *range(0x80, 0xC0)]] = ignored_class

    data, offsets = flatten_utf8(texts)
    n_classes = ignored_class + 1
    flat_indices = np.repeat(np.arange(len(texts)) * n_classes, np.diff(offsets))
    flat_indices += byte_classes[data]
    counts = (
        np.bincount(flat_indices, minlength=len(texts) * n_classes)
        .reshape(-1, n_classes)
        .T
    )
    return {
        "word_chars": counts[:ignored_class].sum(axis=0),
        **dict(zip(_CHARACTER_CLASSES, counts)),
    }


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    text_indices, word_ids = _dictionary_encode_parts(pc.ascii_split_whitespace(texts))
    ngram_ids = word_ids
    for offset in range(1, REPEAT_WINDOW_WORDS):
        ngram_ids = _dictionary_encode_pairs(ngram_ids[:-1], word_ids[offset:])
    # Word ids are never shared between texts, so an n-gram that spans a text boundary occurs only once.
    repeat_starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    is_repeat = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_repeat[repeat_starts + offset] = True

    n_words = np.bincount(text_indices, minlength=len(texts))
    n_top_word = np.zeros(len(texts), np.int64)
    np.maximum.at(
        n_top_word,
        _text_indices_of_distinct_parts(text_indices, word_ids),
        np.bincount(word_ids),
    )
    chunk_ids = (
        np.arange(len(word_ids)) - (np.cumsum(n_words) - n_words)[text_indices]
    ) // DIVERSITY_WINDOW_WORDS
    distinct_text_indices = _text_indices_of_distinct_parts(
        text_indices, _dictionary_encode_pairs(word_ids, chunk_ids)
    )
    return {
        "n_words": n_words,
        "n_repeat_words": np.bincount(text_indices[is_repeat], minlength=len(texts)),
        "n_distinct_words": np.bincount(distinct_text_indices, minlength=len(texts)),
        "n_top_word": n_top_word,
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    text_indices, line_ids = _dictionary_encode_parts(pc.split_pattern(texts, "\n"))
    n_lines = np.bincount(text_indices, minlength=len(texts))
    n_distinct = np.bincount(
        _text_indices_of_distinct_parts(text_indices, line_ids), minlength=len(texts)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _dictionary_encode_parts(parts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and dictionary id of each non-blank part. Equal parts share an id only within a text."""
    values = parts.flatten()
    is_non_blank = pc.and_not(pc.not_equal(values, ""), pc.ascii_is_space(values))
    text_indices = pc.list_parent_indices(parts).filter(is_non_blank).to_numpy()
    return text_indices, _dictionary_encode_pairs(
        text_indices, values.filter(is_non_blank).dictionary_encode().indices.to_numpy()
    )


def _dictionary_encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    pairs = first.astype(np.int64) * (int(second.max(initial=0)) + 1) + second
    return pa.array(pairs).dictionary_encode().indices.to_numpy()


def _text_indices_of_distinct_parts(
    text_indices: np.ndarray, part_ids: np.ndarray
) -> np.ndarray:
    text_index_by_part = np.empty(part_ids.max(initial=-1) + 1, np.int64)
    text_index_by_part[part_ids] = text_indices
    return text_index_by_part
