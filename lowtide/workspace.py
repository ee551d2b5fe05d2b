"""Helpers to materialize intermediate results in the checkpoint directory and build small constant DataFrames."""

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in a single JVM, as with ``local[8]``."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return f"{_get_shared_dir(spark)}/lowtide-{spark.conf.get('spark.app.id')}/{prefix}-{uuid.uuid4().hex}"


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lowtide-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Eagerly write ``rows`` as Parquet to the shared checkpoint directory and read them back.

    Unlike a cache, the files survive executor loss, and Spark can use their size on disk
    to decide whether to broadcast the result.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, prefix: str, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and also return the named aggregate metrics, computed in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed, prefix), observation.get


def materialize_bucketed(
    rows: DataFrame,
    key: str,
    num_buckets: int,
    prefix: str,
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Materialize ``rows``, already split by ``key`` into ``num_buckets`` partitions, as a bucketed table.

    Window functions and aggregations over the key then avoid a shuffle. ``sort_by`` sets the sort order
    within each file, which enables data skipping for filters on these columns.
    """
    spark = rows.sparkSession
    table_name = f"lowtide_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(num_buckets, key)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    writer.saveAsTable(
        table_name, format="parquet", path=make_scratch_path(spark, prefix)
    )
    bucketed = spark.table(table_name)
    # Bucketing requires a catalog table. The table is external, so dropping it leaves the files in place.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


def create_literal_df(spark: SparkSession, **values: str | int) -> DataFrame:
    """Create a single-row DataFrame of literals. Unlike ``createDataFrame``, this needs no Python workers."""
    literals = (
        lit(value).cast("bigint" if isinstance(value, int) else "string")
        for value in values.values()
    )
    return spark.range(1, numPartitions=1).select(*literals).toDF(*values)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema.toNullable()).alias("row"))
        .select("row.*")
        .limit(0)
    )
