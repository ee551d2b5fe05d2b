"""Aggregation into a large hash-indexed array, partitioned into tiles to limit memory use per task.

A corpus has about as many shingles as words. Shuffling one row per shingle would move more data than the
text itself, so cells are shuffled as packed arrays: a four-byte index within the tile, plus the value.
"""

from collections.abc import Callable, Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Cells = tuple[np.ndarray, np.ndarray]
MergeFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]

KEYS_PER_TILE = 1 << 20


def compute_tile_count(spark: SparkSession, keys: int) -> int:
    """Return a tile count large enough to keep each tile within ``KEYS_PER_TILE`` keys and to use every core."""
    return max(ceil(keys / KEYS_PER_TILE), 4 * spark.sparkContext.defaultParallelism)


def merge_cells(
    rows: DataFrame,
    extract_cells: Callable[[Iterator[pa.RecordBatch]], Iterable[Cells]],
    *,
    tiles: int,
    tile_size: int,
    value_type: str,
    merge: MergeFunction,
    report: Callable[[np.ndarray, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Aggregate the (cell indices, values) from ``extract_cells`` within each partition, then globally by tile.

    The array has ``tiles * tile_size`` cells, and each tile is processed by its own task.
    ``merge(values, starts)`` reduces each run of values to a single value and must be order-independent.
    ``report(cells, values)`` converts a fully merged tile into columns matching ``schema``. Because of the
    map-side combine, a hot cell shuffles one value per ``KEYS_PER_TILE`` keys instead of one per row.
    """

    def merge_chunks(chunks: list[Cells]) -> Cells:
        cells, values = map(np.concatenate, zip(*chunks))
        order = np.argsort(cells)
        cells = cells[order]
        starts = _find_run_starts(cells)
        return cells[starts], merge(values[order], starts)

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunks in _batch_cells(extract_cells(batches)):
            cells, values = merge_chunks(chunks)
            tile_ids, local_indices = np.divmod(cells, tile_size)
            starts = _find_run_starts(tile_ids)
            offsets = np.append(starts, len(cells)).astype(np.int32)
            packed = [
                pa.ListArray.from_arrays(offsets, column)
                for column in (local_indices.astype(np.int32), values)
            ]
            yield pa.record_batch(
                [tile_ids[starts].astype(np.int32), *packed],
                names=["tile", "places", "values"],
            )

    def unpack_cells(batch: pa.RecordBatch) -> Cells:
        local_indices, values = (
            batch[name].flatten().to_numpy() for name in ("places", "values")
        )
        return (
            local_indices.astype(np.int64) + batch["tile"][0].as_py() * tile_size,
            values,
        )

    def reduce_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = []
        for chunks in _batch_cells(map(unpack_cells, batches)):
            acc = [merge_chunks(acc + chunks)]
        yield pa.record_batch(report(*acc[0]))

    partial_aggregates = rows.mapInArrow(
        combine_partition, f"tile int, places array<int>, values array<{value_type}>"
    )
    return (
        partial_aggregates.repartitionById(tiles, "tile")
        .groupBy("tile")
        .applyInArrow(reduce_tile, schema)
    )


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))


def _batch_cells(chunks: Iterable[Cells]) -> Iterator[list[Cells]]:
    """Group chunks into batches of about ``KEYS_PER_TILE`` cells."""
    buffer, num_cells = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_cells += len(chunk[0])
        if num_cells >= KEYS_PER_TILE:
            yield buffer
            buffer, num_cells = [], 0
    if num_cells:
        yield buffer
