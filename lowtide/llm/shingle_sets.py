"""Build word shingle sets from documents, sorted by ascending shingle frequency for prefix filtering."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from lowtide.llm.frames import ROW_KEY_TYPE, join_to_documents, row_key
from lowtide.llm.tiles import Cells, merge_cells, compute_tile_count
from lowtide.llm.words import Hashes, Words, mix, iter_text_slices
from lowtide.operators.joins import join_aggregate
from lowtide.workspace import materialize, materialize_with_metrics

_TILE_SIZE = 1 << 31
_SHARED_MARKER = 0


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingle sets of a corpus. ``first_id`` is the smallest id among the documents with a given set.

    ``documents`` has ``doc_id``, ``row_key``, ``size`` and ``first_id`` for every input row.

    ``ordered`` has ``set_id``, ``first_id``, ``size`` and ``shared`` for every candidate set, i.e. one that may
    be similar to another. ``shared`` lists the shingles that also occur in other candidate sets, by ascending
    frequency. The remaining shingles would sort before these and do not need to be stored.
    """

    documents: DataFrame
    ordered: DataFrame


def min_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set of ``size`` must share with another to reach ``threshold``."""
    scaled = size.cast("bigint") * threshold.numerator + threshold.denominator - 1
    return call_function("div", scaled, lit(threshold.denominator))


def build_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> ShingleSets:
    """Deduplicate identical shingle sets, and sort the shingles of those that may have a match at ``threshold``."""
    texts = _select_keyed_texts(docs)
    set_digests, metrics = materialize_with_metrics(
        texts.mapInArrow(
            partial(_iter_set_digests, shingle_words),
            f"row_key {ROW_KEY_TYPE}, size bigint, digest bigint, check bigint",
        ),
        "profiles",
        shingles=coalesce(F.sum("size"), lit(0)),
    )
    sets = materialize(
        set_digests.where((col("size") > 0) & col("row_key.doc_id").isNotNull())
        .groupBy("digest", "check", "size")
        .agg(F.min("row_key").alias("row_key"))
        .withColumns(
            {"first_id": col("row_key.doc_id"), "set_id": monotonically_increasing_id()}
        ),
        "sets",
    )
    documents = set_digests.join(
        sets.select("digest", "check", "first_id"), ["digest", "check"], "left"
    )

    unique_counts = _count_unique_shingles(
        texts, shingle_words, threshold, metrics["shingles"]
    )
    max_overlap = col("size") - coalesce("n_own", lit(0))
    candidate_sets = sets.join(unique_counts, "digest", "left").where(
        max_overlap >= min_overlap(col("size"), threshold)
    )
    candidate_keys = candidate_sets.select("row_key", "set_id", "first_id")
    set_shingles = join_to_documents(
        docs, candidate_keys, _join_texts_to_sets, "open-sets", 64
    ).mapInArrow(
        partial(_iter_set_shingles, shingle_words),
        "set_id bigint, first_id bigint, size bigint, shingles array<bigint>",
    )
    return ShingleSets(
        documents.select("row_key.doc_id", "row_key", "size", "first_id"),
        materialize(
            _order_shingles_by_frequency(
                materialize(set_shingles, "shingles"), threshold
            ),
            "ordered-sets",
        ),
    )


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(row_key().alias("row_key"), col("text").cast("string"))


def _join_texts_to_sets(docs: DataFrame, sets: DataFrame) -> DataFrame:
    return _select_keyed_texts(docs).join(sets, "row_key").drop("row_key")


def _hash_distinct_shingles(texts: pa.Array, shingle_words: int) -> Hashes:
    return (
        Words.between_spaces(pc.ascii_lower(texts))
        .hashes()
        .padded(shingle_words)
        .shingles(shingle_words)
        .distinct()
    )


def _iter_set_digests(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        sets = _hash_distinct_shingles(batch["text"], shingle_words)
        yield pa.record_batch(
            {
                "row_key": batch["row_key"],
                "size": sets.counts(),
                "digest": sets.digests(),
                "check": sets.digests(2),
            }
        )


def _iter_set_shingles(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        sets = _hash_distinct_shingles(batch["text"], shingle_words)
        id_columns = {name: batch[name] for name in ("set_id", "first_id")}
        yield pa.record_batch(
            {**id_columns, "size": sets.counts(), "shingles": sets.to_arrow()}
        )


def _count_unique_shingles(
    texts: DataFrame, shingle_words: int, threshold: Fraction, total_shingles: int
) -> DataFrame:
    """Return ``n_own`` per set ``digest``: a lower bound on the number of shingles unique to that set.

    Unique shingles sort first, so a set whose prefix contains only unique shingles cannot have a match.
    This prunes most sets. Sampling a hash range twice as wide as the prefix is usually enough to prove
    it; sets that are not pruned fall through to the full comparison.
    """
    sample_fraction = min(2 * (1 - threshold) + Fraction(1, 100), 1)
    max_hash = np.uint64(int(sample_fraction * (2**64 - 1)))
    num_tiles = compute_tile_count(
        texts.sparkSession, int(sample_fraction * total_shingles)
    )
    num_cells = np.uint64(num_tiles * _TILE_SIZE)

    def iter_sampled_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Cells]:
        for batch in iter_text_slices(batches):
            sets = _hash_distinct_shingles(batch["text"], shingle_words)
            sampled = sets.where(sets.values <= max_hash)
            yield (mix(sampled.values) % num_cells).view(np.int64), np.repeat(
                sets.digests(), sampled.counts()
            )

    def merge_digests(digests: np.ndarray, starts: np.ndarray) -> np.ndarray:
        min_digests = np.minimum.reduceat(digests, starts)
        max_digests = np.maximum.reduceat(digests, starts)
        return np.where(min_digests == max_digests, min_digests, _SHARED_MARKER)

    def count_by_digest(cells: np.ndarray, digests: np.ndarray) -> dict:
        return dict(
            zip(
                ("digest", "n_own"),
                np.unique(digests[digests != _SHARED_MARKER], return_counts=True),
            )
        )

    tile_counts = merge_cells(
        texts.select("text"),
        iter_sampled_cells,
        tiles=num_tiles,
        tile_size=_TILE_SIZE,
        value_type="bigint",
        merge=merge_digests,
        report=count_by_digest,
        schema="digest bigint, n_own bigint",
    )
    return tile_counts.groupBy("digest").agg(F.sum("n_own").alias("n_own"))


def _order_shingles_by_frequency(
    set_shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    exploded = set_shingles.select("set_id", explode("shingles").alias("shingle"))
    frequencies = (
        exploded.groupBy("shingle")
        .agg(count("*").alias("frequency"))
        .where("frequency > 1")
    )
    shared_shingles = (
        join_aggregate(exploded, frequencies, ["shingle"])
        .repartition("set_id")
        .groupBy("set_id")
        .agg(
            sort_array(collect_list(struct("frequency", "shingle")))["shingle"].alias(
                "shared"
            )
        )
    )
    with_sizes = shared_shingles.join(set_shingles.drop("shingles"), "set_id")
    return with_sizes.where(F.size("shared") >= min_overlap(col("size"), threshold))
