"""Vectorized tokenization and shingling of text batches, using flat arrays, for use inside Arrow tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 1 << 19
_IS_NOT_SPACE = bytes(not (byte == 0x20 or 0x09 <= byte <= 0x0D) for byte in range(256))
_IS_ALPHANUMERIC = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about 512 KiB of ``text`` to limit the size of intermediate arrays."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(counts_to_offsets(sizes)[:-1] // _SLICE_BYTES, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


@dataclass(frozen=True)
class Hashes:
    """A ragged array of 64-bit hashes, where text ``i`` maps to ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def counts(self) -> np.ndarray:
        """Return the number of hashes per text."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the row index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def shingles(self, width: int, seed: int = 1) -> "Hashes":
        """Hash each sliding window of ``width`` hashes. Different seeds give independent results."""
        salt = np.uint64(seed)
        return self._sliding(width, lambda left, right: mix(left + salt) + right)

    def minima(self, width: int) -> "Hashes":
        """Return the minimum of each sliding window of ``width`` hashes."""
        return self._sliding(width, np.minimum)

    def _sliding(self, width: int, combine) -> "Hashes":
        """Reduce sliding windows by doubling, with possible overlap, and drop those that cross a text boundary."""
        values, window_size = self.values, 1
        while window_size < width:
            step = min(window_size, width - window_size)
            values = combine(values[:-step], values[step:])
            window_size = window_size + step
        counts = np.maximum(self.counts() - width + 1, 0)
        return Hashes(
            values[concat_ranges(self.bounds[:-1], counts)], counts_to_offsets(counts)
        )

    def padded(self, width: int) -> "Hashes":
        """Right-pad non-empty sequences with zeros to a minimum length of ``width``."""
        counts = self.counts()
        padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
        return Hashes(
            np.insert(self.values, np.repeat(self.bounds[1:], padding), 0),
            counts_to_offsets(counts + padding),
        )

    def distinct(self) -> "Hashes":
        """Sort and deduplicate the hashes of each text."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        sorted_hashes = Hashes(values, self.bounds)
        return sorted_hashes.where(sorted_hashes.differs_from_previous())

    def differs_from_previous(self) -> np.ndarray:
        """Return a mask of the hashes that are first in their text or differ from the previous hash."""
        mask = np.ones(len(self.values) + 1, bool)
        mask[1:-1] = self.values[1:] != self.values[:-1]
        mask[self.bounds] = True
        return mask[:-1]

    def digests(self, seed: int = 1) -> np.ndarray:
        """Combine each text's hashes into one signed, order-independent digest."""
        prefix_sums = np.append(
            np.uint64(0), np.cumsum(mix(self.values + np.uint64(seed)))
        )
        return np.diff(prefix_sums[self.bounds]).view(np.int64)

    def where(self, mask: np.ndarray) -> "Hashes":
        """Filter the hashes by a boolean mask."""
        indices = np.flatnonzero(mask)
        return Hashes(self.values[indices], np.searchsorted(indices, self.bounds))

    def to_arrow(self) -> pa.Array:
        """Convert the sequences to an Arrow column of type ``array<bigint>``."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges of ``data``, where text ``i`` has the word indices ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    separators: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, without normalization."""
        return cls._of(texts, _IS_NOT_SPACE)

    @classmethod
    def normalized(cls, texts: pa.Array) -> "Words":
        """Lowercase the texts and tokenize on non-alphanumeric ASCII characters."""
        return cls._of(pc.utf8_lower(texts), _IS_ALPHANUMERIC)

    @classmethod
    def _of(cls, texts: pa.Array, is_word_byte: bytes) -> "Words":
        encoded_texts = to_utf8_bytes(texts)
        data = b" ".join([b"", *encoded_texts, b" " * 8])
        in_word = np.frombuffer(data.translate(is_word_byte), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        separators = counts_to_offsets([len(text) + 1 for text in encoded_texts])
        return cls(data, separators, starts, ends, np.searchsorted(starts, separators))

    def __getitem__(self, row: int) -> list[bytes]:
        row_slice = slice(self.bounds[row], self.bounds[row + 1])
        return [
            self.data[start:end]
            for start, end in zip(
                self.starts[row_slice].tolist(), self.ends[row_slice].tolist()
            )
        ]

    def text_without(self, row: int, spans: list[tuple[int, int]]) -> bytes:
        """Return a text with the given word index spans and their trailing whitespace removed. Spans must be sorted."""
        starts = np.append(
            self.starts[self.bounds[row] : self.bounds[row + 1]],
            self.separators[row + 1],
        )
        offsets = [
            self.separators[row] + 1,
            *starts[np.ravel(spans)],
            self.separators[row + 1],
        ]
        return b"".join(
            self.data[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )

    def hashes(self, max_bytes: int | None = None) -> Hashes:
        """Hash each word, or only its first ``max_bytes`` bytes. Words are read in 8-byte chunks."""
        lengths = self.ends - self.starts
        if max_bytes is not None:
            lengths = np.minimum(lengths, max_bytes)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = (
                uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix(mix(chunks) + remaining_bytes.view(np.uint64) * _GOLDEN_GAMMA)

        values = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        np.add.at(
            values,
            word_idx,
            hash_chunks(
                self.starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
            ),
        )
        return Hashes(values, self.bounds)
