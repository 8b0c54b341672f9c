"""A SentencePiece model as a weighted finite-state transducer from characters to piece ids.

The normalised input is composed with the Kleene closure of the vocabulary, giving a lattice with one state per position
and one arc per matching piece. An out-of-vocabulary character has a single byte-fallback arc. The encoding is the
shortest path in the tropical semiring, i.e. the path with the minimum total weight.

For a unigram model, the arc weight is the piece's negative log-probability. BPE scores are merge ranks, so summing them
would not reproduce the ids the model was trained with. However, a sequence of pieces is the BPE encoding if and only if
every adjacent pair, encoded in isolation, yields that same pair. Each state therefore also tracks the previous piece,
and an arc has weight 0 if it may follow that piece and infinity otherwise. Both model types produce the same ids as the
SentencePiece library.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import count, groupby, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as schema

from wardcast.llm.batches import flatten_lists
from wardcast.llm.tokenizing import CachedWordEncoder

_SPACE_MARK = "▁"
_ARC_CACHE_SIZE = 1 << 20
# Neither 0xFE nor 0xFF occurs in valid UTF-8. During decoding, 0xFE represents both bytes, and 0xFF is a sentinel for
# a control id, which produces no text but terminates a multi-byte sequence.
_CONTROL_BYTE = b"\xff"
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcfe]")


class Normaliser:
    """Applies the model's normalisation rules (leftmost-longest match), then its whitespace handling.

    Rules are not applied inside user-defined pieces, which are identified by `split_at_symbols`.
    """

    def __init__(self, model: bytes, split_at_symbols: Callable[[str], list[str]]):
        self._split_at_symbols = split_at_symbols
        self._spec = schema.ModelProto.FromString(model).normalizer_spec
        self._rules = ahocorasick.Automaton()
        if self._spec.precompiled_charsmap:
            for source, target in sentencepiece.SentencePieceNormalizer(
                model_proto=model
            ).decompile():
                self._rules.add_word(source, (len(source), target))
            self._rules.make_automaton()

    def __call__(self, texts: pa.Array) -> pa.Array:
        is_empty = pc.equal(texts, "")
        if len(self._rules):
            texts = pa.array(
                map(self._rewrite_around_symbols, texts.to_pylist()), texts.type
            )
        if self._spec.remove_extra_whitespaces:
            texts = pc.utf8_rtrim(
                pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " "),
                " " + _SPACE_MARK,
            )
            is_empty = pc.equal(texts, "")
        if self._spec.add_dummy_prefix:
            texts = pc.if_else(
                is_empty, texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, _SPACE_MARK, " ")

    def _rewrite_around_symbols(self, text: str) -> str:
        parts = self._split_at_symbols(text)
        parts[::2] = map(self._rewrite, parts[::2])
        return "".join(parts)

    def _rewrite(self, text: str) -> str:
        # Among matches with the same start offset, the longest is yielded last and overwrites the others.
        longest = {
            end + 1 - length: (end + 1, target)
            for end, (length, target) in self._rules.iter(text)
        }
        parts, cursor = [], 0
        for start, (end, target) in sorted(longest.items()):
            if start >= cursor:
                parts += text[cursor:start], target
                cursor = end
        return "".join(parts) + text[cursor:]


class PieceTransducer:
    """Compiles a unigram or BPE model. A user-defined piece of a BPE model is an arc that every path has to take.

    Models with unused pieces or marked word ends are refused, as are unigram models with user-defined pieces.
    """

    def __init__(self, model: bytes):
        spec = schema.ModelProto.FromString(model)
        piece_types = schema.ModelProto.SentencePiece
        trainer = spec.trainer_spec
        normalizer = spec.normalizer_spec
        self._ids = {}
        self._scores = {}
        self._byte_ids = {}
        self._symbol_ids = {}
        surfaces = []
        for piece_id, entry in enumerate(spec.pieces):
            if entry.type == piece_types.NORMAL:
                piece = entry.piece.replace(_SPACE_MARK, " ")
                self._ids[piece], self._scores[piece] = piece_id, entry.score
                surfaces.append(piece.encode())
            elif (
                entry.type == piece_types.USER_DEFINED
                and trainer.model_type == trainer.BPE
            ):
                symbol = entry.piece.replace(_SPACE_MARK, " ")
                self._symbol_ids[symbol] = piece_id
                surfaces.append(symbol.encode())
            elif entry.type == piece_types.BYTE:
                byte = int(entry.piece[1:-1], 16)
                self._byte_ids[byte] = piece_id
                surfaces.append(bytes([min(byte, 0xFE)]))
            elif entry.type in (piece_types.UNKNOWN, piece_types.CONTROL):
                surfaces.append(
                    trainer.unk_surface.encode()
                    if entry.type == piece_types.UNKNOWN
                    else _CONTROL_BYTE
                )
            else:
                raise ValueError(
                    f"The piece {entry.piece!r} is user-defined or unused, which is not supported"
                )
        self._alphabet = {piece for piece in self._ids if len(piece) == 1}
        is_supported = (
            trainer.model_type in (trainer.UNIGRAM, trainer.BPE)
            and not trainer.treat_whitespace_as_suffix
        )
        if not (
            is_supported
            and normalizer.escape_whitespaces
            and self._alphabet.issuperset("".join(self._ids))
        ):
            raise ValueError(
                "Only unigram and BPE models that mark the starts of words are supported"
            )

        self._unknown_id = trainer.unk_id
        self._symbols = re.compile(
            f"({'|'.join(map(re.escape, sorted(self._symbol_ids, key=len, reverse=True)))})"
        )
        self._normalise = Normaliser(model, self._split_at_symbols)
        self._lexicon = ahocorasick.Automaton()
        for piece in self._ids:
            self._lexicon.add_word(piece, (piece, len(piece), {}))
        self._lexicon.make_automaton()
        self._merges = lru_cache(None)(self._replay_merges)
        self._weight = (
            self._merge_weight
            if trainer.model_type == trainer.BPE
            else self._unigram_weight
        )
        self._arcs_weighed = count()
        self._spans_words = any(
            " " in piece.lstrip(" ") for piece in self._ids | self._symbol_ids
        )
        self._by_word = CachedWordEncoder(
            self._word_starts,
            self._encode_mixed if self._symbol_ids else self._encode_word,
        )

        # Decoding lookup table. The second half is for the first piece of a text and omits the dummy prefix space.
        has_prefix = [
            entry.piece.startswith(_SPACE_MARK) and normalizer.add_dummy_prefix
            for entry in spec.pieces
        ]
        first_surfaces = [surface[skip:] for surface, skip in zip(surfaces, has_prefix)]
        self._surfaces = pa.array(surfaces + first_surfaces, pa.binary())
        self._is_control = np.array([surface == _CONTROL_BYTE for surface in surfaces])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._by_word(self._normalise(texts.fill_null("")))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        vocab_size = len(self._is_control)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown_id).astype(
            np.int32
        )
        non_control_indices = np.flatnonzero(~self._is_control[ids])
        text_starts = np.searchsorted(non_control_indices, offsets)
        ids[
            non_control_indices[text_starts[:-1][np.diff(text_starts) > 0]]
        ] += vocab_size
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids)), b""
        ).to_pylist()
        escaped = (text.decode(errors="surrogateescape") for text in joined)
        return pa.array(
            [
                _INVALID_BYTE_PATTERN.sub("\ufffd", text).replace("\udcff", "")
                for text in escaped
            ],
            pa.string(),
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Mark where the lattice can be split: all paths converge before a run of spaces unless a piece spans words."""
        is_space = data == ord(" ")
        return is_space & ~np.roll(is_space, 1) & (not self._spans_words)

    def _split_at_symbols(self, text: str) -> list[str]:
        """Ordinary text and user-defined pieces in turn, the latter leftmost and longest first."""
        return self._symbols.split(text) if self._symbol_ids else [text]

    def _encode_mixed(self, word: str) -> list[int]:
        ids = []
        for index, part in enumerate(self._split_at_symbols(word)):
            ids += [self._symbol_ids[part]] if index % 2 else self._encode_word(part)
        return ids

    def _encode_word(self, word: str) -> list[int]:
        if self._alphabet.issuperset(word):
            return self._shortest_path(word)
        ids = []
        for is_known, characters in groupby(word, self._alphabet.__contains__):
            run = "".join(characters)
            if is_known:
                ids += self._shortest_path(run)
            else:
                ids += (
                    [self._byte_ids[byte] for byte in run.encode()]
                    if self._byte_ids
                    else [self._unknown_id]
                )
        return ids

    def _shortest_path(self, word: str) -> list[int]:
        """Return the ids on the shortest path. Arcs are yielded by end offset, so a single pass relaxes them all.

        Weights are non-negative, so arcs that cannot shorten the path are skipped. Weights are cached per piece.
        """
        distance = [0.0] + [math.inf] * len(word)
        last_piece = [""] * (len(word) + 1)
        for end, (piece, length, weight_cache) in self._lexicon.iter(word):
            end += 1
            start = end - length
            if distance[start] < distance[end]:
                weight = weight_cache.get(last_piece[start])
                if weight is None:
                    weight = self._weight(last_piece[start], piece)
                    if next(self._arcs_weighed) < _ARC_CACHE_SIZE:
                        weight_cache[last_piece[start]] = weight
                if distance[start] + weight < distance[end]:
                    distance[end], last_piece[end] = distance[start] + weight, piece
        ids, end = [], len(word)
        while end:
            ids.append(self._ids[last_piece[end]])
            end -= len(last_piece[end])
        return ids[::-1]

    def _unigram_weight(self, previous: str, piece: str) -> float:
        return -self._scores[piece]

    def _merge_weight(self, previous: str, piece: str) -> float:
        """Return infinity if BPE cannot build `piece` or would merge across its boundary with `previous`, else 0."""
        left = iter(self._merges(previous))
        right = iter(self._merges(piece))
        if self._merges(piece)[-1][1] != piece:
            return math.inf
        (left_score, _, left_edge), (right_score, right_edge, _) = next(left), next(
            right
        )
        while previous:
            boundary_score = self._scores.get(left_edge + right_edge, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return math.inf
            if left_score == right_score == -math.inf:
                break
            if left_score >= right_score:
                left_score, _, left_edge = next(left)
            else:
                right_score, right_edge, _ = next(right)
        return 0.0

    def _replay_merges(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (merge score, first symbol, last symbol) before each BPE merge of `piece` and after the final one."""
        symbols, steps = list(piece) or [""], []
        while True:
            scores = [
                self._scores.get(first + second, -math.inf)
                for first, second in pairwise(symbols)
            ]
            best_score = max(scores, default=-math.inf)
            steps.append((best_score, symbols[0], symbols[-1]))
            if best_score == -math.inf:
                return steps
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
