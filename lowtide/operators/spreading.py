"""Partition rows by key so that task size stays independent of table size.

By default, Spark sizes partitions by compressed shuffle bytes and caps their number. Bar rows are so narrow
that a single task would then sort and group many millions of them.
"""

import math
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from lowtide.functions.columns import null_as_false
from lowtide.workspace import create_empty_df

ROWS_PER_TASK = 400_000

# A task that only scans and shuffles holds each row just once, so it can handle several tasks' worth of rows.
_TASKS_PER_READER = 4
_MIN_PARTITIONS_CONFIG_KEY = "spark.sql.files.minPartitionNum"

# A key is hot if its rows would fill more than this fraction of a task.
BUSY_SHARE = 0.05

# A hot key must also hold more than 1 / _MAX_HOT_KEYS of all rows, which bounds the list at any table size.
_MAX_HOT_KEYS = 10_000


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return enough partitions to use every core, with at most about ``ROWS_PER_TASK`` rows in each."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def read_with_min_partitions(
    spark: SparkSession, rows: int, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Load a table with ``read``, splitting its files into enough input partitions for ``rows`` rows.

    Before a wide shuffle, a task buffers everything it reads, and Spark's default 128 MB can be 18 million bars.
    Parquet row groups are never split.
    """
    min_partitions = math.ceil(rows / (_TASKS_PER_READER * ROWS_PER_TASK))
    if min_partitions <= int(
        spark.conf.get(_MIN_PARTITIONS_CONFIG_KEY, None)
        or spark.sparkContext.defaultParallelism
    ):
        return read(spark)
    # File splits follow the config of the session that opened the files. A separate session isolates the change
    # from the caller's other reads, and the union rebinds the result to the caller's session.
    read_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - read_session.conf.getAll.items():
        # Cluster configs set after startup are rejected here. They have no effect on the caller's session either.
        with suppress(AnalysisException):
            read_session.conf.set(name, value)
    read_session.conf.set(_MIN_PARTITIONS_CONFIG_KEY, min_partitions)
    table = read(read_session)
    return create_empty_df(spark, table.schema).union(table)


class KeyCounts(NamedTuple):
    """A table's row ``count`` per key and its total row count."""

    per_key: DataFrame
    rows: int


@dataclass(frozen=True, eq=False)
class Census:
    """A table's row count, partition count and hot-key predicate. Affects partitioning only, never results."""

    key: str
    rows: int
    tasks: int
    is_busy: Column

    @classmethod
    def of(
        cls, table: DataFrame, key: str, key_counts: KeyCounts | None = None
    ) -> "Census":
        """Compute the statistics eagerly, scanning only the key column. Precomputed ``key_counts`` skip the scan."""
        per_key, rows = key_counts or KeyCounts(
            table.groupBy(key).count(), table.count()
        )
        num_partitions = estimate_num_partitions(table.sparkSession, rows)
        hot_key_threshold = rows * max(BUSY_SHARE / num_partitions, 1 / _MAX_HOT_KEYS)
        hot_key_rows = per_key.where(col("count") > hot_key_threshold).collect()
        return cls(
            key,
            rows,
            num_partitions,
            null_as_false(col(key).isin([row[key] for row in hot_key_rows])),
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into (non-hot-key rows, hot-key rows)."""
        return rows.where(~self.is_busy), rows.where(self.is_busy)

    def spread_for_join(self, rows: DataFrame, lookup: DataFrame) -> DataFrame:
        """Repartition ``rows`` by key if joining ``lookup`` would otherwise shuffle them into too few partitions.

        ``rows`` must no longer contain hot keys.
        """
        fits_default_parallelism = (
            self.tasks <= rows.sparkSession.sparkContext.defaultParallelism
        )
        return (
            rows
            if fits_default_parallelism or _is_broadcastable(lookup)
            else rows.repartition(self.tasks, self.key)
        )

    def drop_copies(self, rows: DataFrame, subkey_columns: list[str]) -> DataFrame:
        """Deduplicate on the key and ``subkey_columns``. Only hot keys are salted, so the rest compress well."""
        salted_df = rows.withColumn(
            "_salt", when(self.is_busy, F.hash(*subkey_columns))
        )
        repartitioned_df = salted_df.repartition(self.tasks, self.key, "_salt")
        return repartitioned_df.dropDuplicates(
            [self.key, "_salt", *subkey_columns]
        ).drop("_salt")


def _is_broadcastable(table: DataFrame) -> bool:
    """Return whether Spark's size estimate for the table is within the auto-broadcast join threshold."""
    size_in_bytes = int(
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        size_in_bytes
        <= table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
