"""Benchmark decontamination using a size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is tiny between a short item and a long document that
contains it. As in LSH Ensemble (Zhu et al., 2016), sets are therefore partitioned by size. For each
item partition, documents are split into overlapping passages of a matching size. This gives a lower
bound on the Jaccard similarity of a contained item, which determines how many hash functions the
partition needs. An item and a passage that collide on any hash function form a candidate pair, which
is verified against the words of the full document.

An item shorter than a shingle is treated as a single shingle of all its words and looked up directly.

Texts are lowercased and stripped of ASCII and full-width punctuation before comparison. In scripts written
without spaces, such as Chinese, Japanese and Thai, each character counts as a word.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, octet_length, pmod, xxhash64

from lowtide.llm.frames import join_to_documents, row_key, make_text_udf
from lowtide.llm.words import Hashes, Words, counts_to_offsets, mix, concat_ranges
from lowtide.workspace import materialize_with_metrics, make_scratch_path

_MIN_PARTITION_SIZE = 8
_INDEX_BYTES_PER_ITEM = 256
_MATCHES_SCHEMA = (
    "matches array<struct<item_id: bigint, n_shared: int, n_shingles: int>>"
)
_FULLWIDTH_PUNCTUATION_PATTERN = r"[\x{3000}-\x{3004}\x{3008}-\x{3020}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
# Thai, Lao, Tibetan, Myanmar, Khmer, the Tai scripts, Balinese, Javanese, kana, Bopomofo, Han and Yi.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{1950}-\x{1AAF}\x{1B00}-\x{1B7F}\x{A980}-\x{A9FF}\x{3005}-\x{3007}"
    r"\x{3021}-\x{312F}\x{31F0}-\x{31FF}\x{3400}-\x{A4CF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}]"
)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-4,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Find benchmark items (``item_id``, ``text``) with at least ``threshold`` of their distinct shingles in a document.

    Returns ``doc_id``, ``row_key``, ``item_id``, ``n_shared``, ``n_shingles`` and ``containment``, with one row per
    document and item even if the input has duplicate rows. Every match is verified exactly. The false negative
    rate is below ``miss_rate`` for an item within one passage, but may be higher for one scattered over the document.

    Items are indexed and broadcast in blocks of about ``block_bytes``, with one scan of the documents per
    block and no shuffle of their text. An item shorter than a shingle matches wherever all its words appear
    consecutively. Texts with no words match nothing. Null IDs are passed through. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "A shingle needs a word, and the threshold and the miss rate must lie between 0 and 1"
        )
    spark = docs.sparkSession
    items_df = benchmark.select(
        col("item_id").cast("bigint"), col("text").cast("string")
    ).dropna(subset="text")
    items_df, metrics = materialize_with_metrics(
        items_df.distinct(),
        "benchmark",
        size=F.sum(octet_length("text") + _INDEX_BYTES_PER_ITEM),
    )
    num_blocks = max(math.ceil((metrics["size"] or 0) / block_bytes), 1)
    paths = [make_scratch_path(spark, "contamination") for _ in range(num_blocks)]
    for block_id, path in enumerate(paths):
        block = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).toArrow()
        broadcast_index = spark.sparkContext.broadcast(
            _Index.of(block, shingle_words, threshold, miss_rate)
        )
        search_udf = make_text_udf(
            lambda index=broadcast_index: index.value.search, _MATCHES_SCHEMA
        )
        docs.select(
            row_key().alias("row_key"), inline(search_udf("text")["matches"])
        ).distinct().write.parquet(path)
        broadcast_index.unpersist()
    containment = (col("n_shared") / col("n_shingles")).alias("containment")
    return spark.read.parquet(*paths).select("row_key.doc_id", "*", containment)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Drop the documents matched by ``find_benchmark_items``, preserving all columns."""
    contaminated_keys = find_benchmark_items(
        docs, benchmark, shingle_words, threshold
    ).select("row_key")
    return join_to_documents(
        docs, contaminated_keys.distinct(), _exclude_row_keys, "contaminated"
    )


def _exclude_row_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    return docs.join(keys, row_key() == keys["row_key"], "left_anti")


def _words(texts: pa.Array) -> Words:
    return Words.normalized(
        pc.replace_substring_regex(
            texts,
            f"({_UNSPACED_SCRIPT_PATTERN})|{_FULLWIDTH_PUNCTUATION_PATTERN}",
            r" \1 ",
        )
    )


def _build_shingle_set(words: list[bytes], width: int) -> set[tuple[bytes, ...]]:
    return set(zip(*(words[offset:] for offset in range(width))))


def _compute_minhash_signatures(
    shingles: Hashes, starts: np.ndarray, num_hashes: int
) -> Iterator[np.ndarray]:
    """For each hash function, yield the minimum hash of each shingle segment delimited by ``starts``."""
    values = mix(shingles.values).astype(np.uint32)
    for multiplier in mix(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1):
        yield np.minimum.reduceat(values * multiplier, starts)


@dataclass(frozen=True)
class _Partition:
    """MinHash index of items with at most ``size`` shingles: sorted ``minima`` and their ``items`` per hash function."""

    size: int
    minima: np.ndarray
    items: np.ndarray
    low_bits_seen: np.ndarray

    @classmethod
    def of(
        cls,
        shingle_sets: Hashes,
        item_indices: np.ndarray,
        size: int,
        threshold: float,
        miss_rate: float,
    ) -> "_Partition":
        min_set_size = shingle_sets.counts()[item_indices].min()
        min_jaccard = (
            threshold * min_set_size / (2 * size + (1 - threshold) * min_set_size)
        )
        num_hashes = math.ceil(math.log(miss_rate) / math.log(1 - min_jaccard))
        partition_sets = shingle_sets.where(np.isin(shingle_sets.rows(), item_indices))
        minima = np.stack(
            list(
                _compute_minhash_signatures(
                    partition_sets, partition_sets.bounds[item_indices], num_hashes
                )
            )
        )
        low_bits_seen = np.zeros(1 << min(minima.size.bit_length() + 6, 24), bool)
        low_bits_seen[minima % len(low_bits_seen)] = True
        return cls(
            size,
            np.sort(minima),
            item_indices.astype(np.int32)[np.argsort(minima)],
            low_bits_seen,
        )

    def candidates(self, shingles: Hashes) -> Iterator[tuple[int, int]]:
        """Yield (row, item) for each MinHash collision with a passage: two adjacent chunks of ``size`` shingles."""
        chunk_counts = -(-shingles.counts() // self.size)
        rows = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        starts = shingles.bounds[rows] + self.size * concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        next_chunk = np.minimum(
            np.arange(1, len(rows) + 1), counts_to_offsets(chunk_counts)[rows + 1] - 1
        )
        low_bits_mask = np.uint32(len(self.low_bits_seen) - 1)
        for minima, items, chunk_minima in zip(
            self.minima,
            self.items,
            _compute_minhash_signatures(shingles, starts, len(self.minima)),
        ):
            passage_minima = np.minimum(chunk_minima, chunk_minima[next_chunk])
            hits = np.flatnonzero(
                self.low_bits_seen.take(passage_minima & low_bits_mask)
            )
            lo, hi = (
                np.searchsorted(minima, passage_minima[hits], side)
                for side in ("left", "right")
            )
            yield from zip(
                np.repeat(rows[hits], hi - lo).tolist(),
                items[concat_ranges(lo, hi - lo)].tolist(),
            )


@dataclass(frozen=True)
class _ShortPartition:
    """Exact-match index of items with exactly ``width`` words: sorted shingle ``hashes`` and their ``items``."""

    width: int
    hashes: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, words: Hashes, width: int) -> "_ShortPartition":
        item_shingles = words.where((words.counts() == width)[words.rows()]).shingles(
            width
        )
        return cls(
            width,
            np.sort(item_shingles.values),
            item_shingles.rows()[np.argsort(item_shingles.values)],
        )

    def candidates(self, words: Hashes) -> Iterator[tuple[int, int]]:
        """Return (row, item) pairs where a word n-gram has the same hash as an item."""
        ngrams = words.shingles(self.width)
        hits = ngrams.where(
            self.hashes.take(np.searchsorted(self.hashes, ngrams.values), mode="clip")
            == ngrams.values
        )
        hits = hits.distinct()
        lo, hi = (
            np.searchsorted(self.hashes, hits.values, side)
            for side in ("left", "right")
        )
        return zip(
            np.repeat(hits.rows(), hi - lo).tolist(),
            self.items[concat_ranges(lo, hi - lo)].tolist(),
        )


@dataclass(frozen=True)
class _Index:
    """Index of one block of benchmark items, partitioned by power-of-two size, or word count if shorter than a shingle."""

    item_ids: list[int | None]
    item_words: list[bytes]
    partitions: list[_Partition]
    short_partitions: list[_ShortPartition]
    shingle_words: int
    threshold: float

    @classmethod
    def of(
        cls, items: pa.Table, shingle_words: int, threshold: float, miss_rate: float
    ) -> "_Index":
        words = _words(items["text"])
        hashes = words.hashes()
        shingle_sets = hashes.shingles(shingle_words).distinct()
        rounded_sizes = 1 << np.ceil(
            np.log2(np.maximum(shingle_sets.counts(), _MIN_PARTITION_SIZE))
        ).astype(int)
        sizes = np.where(shingle_sets.counts() > 0, rounded_sizes, 0)
        partitions = [
            _Partition.of(
                shingle_sets, np.flatnonzero(sizes == size), size, threshold, miss_rate
            )
            for size in sorted(set(sizes.tolist()) - {0})
        ]
        widths = sorted(
            width
            for width in set(hashes.counts().tolist())
            if 0 < width < shingle_words
        )
        short_partitions = [_ShortPartition.of(hashes, width) for width in widths]
        normalized_texts = [b" ".join(words[item]) for item in range(len(items))]
        return cls(
            items["item_id"].to_pylist(),
            normalized_texts,
            partitions,
            short_partitions,
            shingle_words,
            threshold,
        )

    def search(self, texts: pa.Array) -> list:
        """Return a single column listing each text's verified matches as (item_id, n_shared, n_shingles)."""
        words = _words(texts)
        hashes = words.hashes()
        shingles = hashes.shingles(self.shingle_words)
        candidates: dict[int, set[int]] = {}
        for partitions, query_hashes in (
            (self.partitions, shingles),
            (self.short_partitions, hashes),
        ):
            for partition in partitions:
                for row, item in partition.candidates(query_hashes):
                    candidates.setdefault(row, set()).add(item)
        matches = [[] for _ in range(len(texts))]
        for row, items in candidates.items():
            get_doc_shingles = cache(partial(_build_shingle_set, words[row]))
            for item in items:
                item_words = self.item_words[item].split(b" ")
                width = min(len(item_words), self.shingle_words)
                item_shingles = _build_shingle_set(item_words, width)
                if (n_shared := len(item_shingles & get_doc_shingles(width))) / len(
                    item_shingles
                ) >= self.threshold:
                    matches[row].append(
                        (self.item_ids[item], n_shared, len(item_shingles))
                    )
        return [matches]
