"""Row numbers, ranks, medians and running totals over groups of any size.

A window function processes each group in a single task. These operators range-partition instead,
splitting a large group across partitions and offsetting each one by the size of those before it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    xxhash64,
)

from lowtide.functions.columns import ColumnOrName
from lowtide.operators.joins import join_aggregate
from lowtide.operators.series import preceding_frame, cumulative_frame, unbounded_frame
from lowtide.workspace import materialize, materialize_with_metrics

_ROWS_PER_SLICE = 100_000


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number by ``order_by`` within each group, and ``group_size``.

    ``order_by`` must have no ties and the ``within`` columns must not be null. The sorted rows are
    materialized eagerly, because range boundaries are sampled and would differ on recomputation.
    """
    # Range sampling scans the sort's input again; shuffling first avoids recomputing upstream stages.
    shuffled_df = df.repartition(xxhash64(*df.columns))
    id_columns = {
        "_slice": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df, metrics = materialize_with_metrics(
        shuffled_df.orderBy(*within, *order_by).withColumns(id_columns),
        "sorted",
        rows=count("*"),
        last_slice=F.max("_slice"),
    )
    is_single_partition = not metrics["last_slice"]
    if is_single_partition and not within:
        group_size = lit(metrics["rows"]).cast("bigint")
        return sorted_df.select(
            *df.columns,
            (col("_serial") + 1).alias("position"),
            group_size.alias("group_size"),
        )

    partition_key = [*within, "_slice"]
    group_window = Window.partitionBy(*within).orderBy("_slice")
    offsets_df = (
        sorted_df.groupBy(*partition_key)
        .agg(count("*").alias("_rows"), F.max("_serial").alias("_last_serial"))
        .select(
            *partition_key,
            (
                F.sum("_rows").over(cumulative_frame(group_window))
                - col("_last_serial")
            ).alias("_shift"),
            F.sum("_rows").over(unbounded_frame(group_window)).alias("group_size"),
        )
    )
    joined_df = sorted_df.join(materialize(offsets_df, "slices"), partition_key)
    return joined_df.select(
        *df.columns, (col("_serial") + col("_shift")).alias("position"), "group_size"
    )


def with_sequential_id(
    df: DataFrame, id_column: str, order_by: Sequence[ColumnOrName], after: int = 0
) -> DataFrame:
    """Add deterministic, consecutive IDs in ``order_by`` order, starting at ``after + 1``."""
    return with_row_number(df, order_by).select(
        *df.columns, (col("position") + after).alias(id_column)
    )


def greatest_id(df: DataFrame, id_column: str) -> int:
    """Return the maximum value of ``id_column``, or 0 for an empty table."""
    return df.agg(coalesce(F.max(id_column), lit(0))).first()[0]


def with_descending_rank(
    df: DataFrame, value_column: str, within: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Add ``group_size`` and ``rank``: 1 plus the count of group rows with a greater non-null ``value_column``."""
    numbered_df = with_row_number(df, [desc(value_column), *key], within)
    ranks_df = numbered_df.groupBy(*within, value_column).agg(
        F.min("position").alias("rank")
    )
    return join_aggregate(numbered_df, ranks_df, [*within, value_column]).drop(
        "position"
    )


def median_by_position(value_column: str) -> Column:
    """Return an aggregate for the exact median of a group that ``with_row_number`` ordered by ``value_column``."""
    is_middle_row = (2 * col("position") - col("group_size")).between(0, 2)
    return avg(when(is_middle_row, col(value_column)))


def with_running_totals(
    df: DataFrame,
    order_column: str,
    totals: Mapping[str, str],
    rows_per_slice: int = _ROWS_PER_SLICE,
) -> DataFrame:
    """Add running totals ordered by ``order_column``, which must hold distinct integers.

    ``totals`` maps each output column to the input column that it sums.
    """
    sliced_df = df.withColumn("_slice", floor(col(order_column) / rows_per_slice))
    preceding_slices = preceding_frame(Window.orderBy("_slice"))
    offsets_df = (
        sliced_df.groupBy("_slice")
        .agg(*(F.sum(source).alias(name) for name, source in totals.items()))
        .withColumns(
            {
                name: coalesce(F.sum(name).over(preceding_slices), lit(0))
                for name in totals
            }
        )
    )
    slice_window = cumulative_frame(Window.partitionBy("_slice").orderBy(order_column))
    return (
        sliced_df.join(offsets_df, "_slice")
        .withColumns(
            {
                name: col(name) + F.sum(source).over(slice_window)
                for name, source in totals.items()
            }
        )
        .drop("_slice")
    )
