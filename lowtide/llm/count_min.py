"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) whose width scales with the input size."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from lowtide.llm.tiles import Cells, merge_cells, compute_tile_count
from lowtide.workspace import materialize

_SATURATION_COUNT = 2


def find_duplicate_candidates(
    df: DataFrame, key: str, row_count: int, depth: int, counters_per_key: float
) -> DataFrame:
    """Return rows whose ``key`` has an estimated count of at least two: all duplicates, plus some false positives.

    Each partition builds a local sketch. The sketches are merged tile by tile, with counters that saturate
    at two, and queried with semi joins, so the full sketch is never collected on one node. It has ``depth``
    arrays of ``counters_per_key * row_count`` counters, and its false positive rate for unique keys is about
    ``counters_per_key ** -depth``. ``df`` is scanned twice.
    """
    if depth < 1 or not 0 < counters_per_key <= 1024:
        raise ValueError(
            "A sketch needs a depth of at least 1 and up to 1024 counters per key"
        )
    width = max(ceil(counters_per_key * row_count), 1)
    counter_indices = [
        level * width + pmod(xxhash64(lit(level), key), lit(width))
        for level in range(depth)
    ]
    num_tiles = compute_tile_count(df.sparkSession, depth * row_count)
    saturated_df = merge_cells(
        df.select(array(*counter_indices).alias("counters")),
        _iter_counter_increments,
        tiles=num_tiles,
        tile_size=ceil(depth * width / num_tiles),
        value_type="tinyint",
        merge=_saturating_sums,
        report=lambda cells, counts: {
            "full_counter": cells[counts == _SATURATION_COUNT]
        },
        schema="full_counter bigint",
    )
    saturated_df = materialize(saturated_df, "sketch")
    for counter_index in counter_indices:
        df = df.join(saturated_df, counter_index == col("full_counter"), "left_semi")
    return df


def _iter_counter_increments(batches: Iterator[pa.RecordBatch]) -> Iterator[Cells]:
    for batch in batches:
        cells = batch["counters"].flatten().to_numpy()
        yield cells, np.ones(len(cells), np.int8)


def _saturating_sums(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.minimum(
        np.add.reduceat(counts, starts, dtype=np.int64), _SATURATION_COUNT
    ).astype(np.int8)
