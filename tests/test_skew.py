"""Check that rows with a hot key are distributed across multiple partitions."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import spark_partition_id, timestamp_seconds

from lowtide.operators.joins import join_aggregate
from lowtide.operators.ranking import with_row_number
from lowtide.operators.timelines import with_previous_fetch

ROWS = 200_000

# Make the test data behave like a large table: nothing is broadcast or fits in a single partition.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.minPartitionNum": "8",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
}


@pytest.fixture
def rows(spark):
    for key, value in LARGE_INPUT_CONF.items():
        spark.conf.set(key, value)
    yield spark.range(ROWS, numPartitions=16).selectExpr(
        "id", "if(id % 4 = 0, id, 1) AS key"
    )
    for key in LARGE_INPUT_CONF:
        spark.conf.unset(key)


def get_max_partition_share(df) -> float:
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    assert len(partition_ids) == ROWS
    return partition_ids.value_counts().max() / ROWS


def test_join_aggregate_splits_hot_key(rows):
    counts_df = rows.groupBy("key").count()
    assert get_max_partition_share(rows.join(counts_df, "key")) > 0.75
    assert get_max_partition_share(join_aggregate(rows, counts_df, ["key"])) < 0.25


def test_row_number_splits_hot_key(rows):
    assert get_max_partition_share(with_row_number(rows, ["id"], within=["key"])) < 0.25


def test_previous_fetch_splits_hot_key_when_input_is_partitioned_by_key(rows):
    fetches_df = (
        rows.withColumn("fetched_at", timestamp_seconds("id"))
        .repartition("key")
        .distinct()
    )
    assert (
        get_max_partition_share(
            with_previous_fetch(fetches_df, ["key"], ["id"], timedelta(minutes=10))
        )
        < 0.25
    )
