"""Vectorized tokenization of text batches, with hashes of each token and its context patterns."""

import sys
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from lowtide.llm.identifiers import DISCOVERED_KIND, PII_KINDS, mentions
from lowtide.llm.words import Hashes, counts_to_offsets, mix, concat_ranges

_CONTEXT_CHARS = 40
_HASH_BASE = 0x9E3779B97F4A7C15
_WORD = 1
_JOINER = 2
_SPACE = 4
_DIGIT = 8
_MARK = 16
_CHAR_CLASS_PATTERNS = {
    _WORD: r"[\w@]+",
    _JOINER: r"[.%+-]+",
    _SPACE: r"\s+",
    _DIGIT: r"[0-9]+",
    _MARK: r"[0-9_@]+",
}
_DISCOVERED_KIND_INDEX = PII_KINDS.index(DISCOVERED_KIND)


class Tokens:
    """The ordered tokens of a batch of texts: PII mentions, and the words and punctuation between them.

    ``is_mention`` flags mentions (identifiers and candidates). ``is_code`` flags mentions and handles such as
    ``john_doe`` or ``falcon7``, none of which can be mistaken for an ordinary word or number.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.fill_null("")
        lowercased = pc.utf8_lower(texts).to_pylist()
        self._offsets = 1 + counts_to_offsets([len(text) + 1 for text in lowercased])
        self._codes = np.frombuffer(
            " ".join(["", *lowercased, ""]).encode("utf-32-le"), np.uint32
        )
        self._classes = _build_char_class_table()[self._codes]
        mention_spans = [
            (PII_KINDS.index(kind), offset + start, offset + end)
            for text, offset in zip(texts.to_pylist(), self._offsets.tolist())
            for kind, start, end in mentions(text)
        ]
        kinds, starts, ends = np.array(mention_spans, np.int64).reshape(-1, 3).T
        self._is_variable = self._is(_DIGIT)
        self._is_variable[
            concat_ranges(starts, (ends - starts) * (kinds != _DISCOVERED_KIND_INDEX))
        ] = True

        is_unassigned = ~self._is(_SPACE)
        is_unassigned[concat_ranges(starts, ends - starts)] = False
        in_word = self._is(_WORD) & is_unassigned
        in_word[1:-1] |= self._is(_JOINER)[1:-1] & in_word[:-2] & in_word[2:]
        word_spans = _find_runs(in_word)
        punct_starts = np.flatnonzero(is_unassigned & ~in_word)
        starts = np.concatenate([starts, word_spans[0], punct_starts])
        ends = np.concatenate([ends, word_spans[1], punct_starts + 1])
        order = np.argsort(starts, kind="stable")
        self._starts = starts[order]
        self._ends = ends[order]
        self._kinds = np.append(kinds, _DISCOVERED_KIND_INDEX)[
            np.minimum(order, len(kinds))
        ]
        self._hash = _make_span_hasher(self._codes)
        self.bounds = np.searchsorted(self._starts, self._offsets)
        self.rows = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.is_mention = order < len(kinds)

    def instances(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash the lowercased text of each span from token ``first`` to token ``last``, inclusive."""
        return self._hash(self._starts[first], self._ends[last]).view(np.int64)

    def patterns(self, first: np.ndarray, last: np.ndarray) -> Hashes:
        """Hash each span's context patterns: the unigram and bigram on each side, and the pair of adjacent words.

        Numbers and identifiers of a known format are normalized to the same placeholder before hashing.
        """
        starts = self._starts[first]
        ends = self._ends[last]
        rows = self.rows[first]
        keep_mask = ~(self._is_variable & np.roll(self._is_variable, 1))
        offset_map, hash_spans = counts_to_offsets(keep_mask), _make_span_hasher(
            np.where(self._is_variable, ord("#"), self._codes)[keep_mask]
        )
        word_bounds = [
            np.pad(bound, 2, constant_values=(0, len(keep_mask)))
            for bound in _find_runs(~self._is(_SPACE))
        ]

        def hash_words(
            word_indices: np.ndarray, min_offset: np.ndarray, max_offset: np.ndarray
        ) -> np.ndarray:
            return hash_spans(
                *(
                    offset_map[np.clip(bound[word_indices], min_offset, max_offset)]
                    for bound in word_bounds
                )
            )

        prev_word = np.searchsorted(word_bounds[0], starts) - 1
        next_word = np.searchsorted(word_bounds[1], ends, "right")
        context_starts = np.maximum(starts - _CONTEXT_CHARS, self._offsets[rows])
        context_ends = np.minimum(ends + _CONTEXT_CHARS, self._offsets[rows + 1])
        left, far_left = (
            hash_words(prev_word - step, context_starts, starts) for step in range(2)
        )
        right, far_right = (
            hash_words(next_word + step, ends, context_ends) for step in range(2)
        )
        word_pairs = (
            (left, left),
            (far_left, left),
            (right, right),
            (right, far_right),
            (left, right),
        )
        values = np.stack(
            [
                mix(a + np.uint64(pattern_type)) + b
                for pattern_type, (a, b) in enumerate(word_pairs)
            ],
            1,
        )
        is_present = np.stack([(a != 0) & (b != 0) for a, b in word_pairs], 1)
        return Hashes(
            values[is_present].view(np.int64), counts_to_offsets(is_present.sum(1))
        )

    def describe(self, first: np.ndarray, last: np.ndarray) -> dict:
        """Return per-span columns: ``kind``, ``start``, ``end``, ``instance``, ``is_code`` and ``patterns``."""
        starts = self._starts[first]
        ends = self._ends[last]
        offsets = self._offsets[self.rows[first]]
        mark_prefix_sums = counts_to_offsets(self._is(_MARK))
        mark_counts = mark_prefix_sums[ends] - mark_prefix_sums[starts]
        is_handle = (
            (mark_counts > 0)
            & (mark_counts < ends - starts)
            & ~self._is(_DIGIT)[starts]
        )
        return {
            "kind": pa.array(PII_KINDS).take(self._kinds[first]),
            "start": (starts - offsets).astype(np.int32),
            "end": (ends - offsets).astype(np.int32),
            "instance": self.instances(first, last),
            "is_code": self.is_mention[first] | is_handle,
            "patterns": self.patterns(first, last).to_arrow(),
        }

    def _is(self, char_class: int) -> np.ndarray:
        return self._classes & char_class != 0


@cache
def _build_char_class_table() -> np.ndarray:
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    characters = (
        np.arange(len(classes), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for bit, pattern in _CHAR_CLASS_PATTERNS.items():
        for match in regex.finditer(pattern, characters):
            classes[slice(*match.span())] |= bit
    return classes


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    return boundaries[::2], boundaries[1::2]


def _make_span_hasher(
    code_points: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that computes the polynomial hash of any span in O(1). An empty span hashes to 0."""
    powers = np.cumprod(np.full(len(code_points) + 1, _HASH_BASE, np.uint64))
    prefix_sums = np.zeros_like(powers)
    np.cumsum(powers[:-1] * (code_points + 1), out=prefix_sums[1:])
    inverse = np.uint64(pow(_HASH_BASE, -len(code_points), 1 << 64))
    return lambda starts, ends: mix(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(code_points) - starts]
        * inverse
    )
