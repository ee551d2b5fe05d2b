"""Readers for the corpus tables. Each table is a Parquet file or directory, read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, with their declared language and source."""
    return _read_parquet_table(
        spark,
        data_dir,
        "documents",
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the human-annotated quality and toxicity labels (0 or 1) for a subset of the documents."""
    return _read_parquet_table(
        spark, data_dir, "labels", "doc_id bigint, quality bigint, toxic bigint"
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from the training data."""
    return _read_parquet_table(
        spark, data_dir, "benchmark", "item_id bigint, text string"
    )


def _read_parquet_table(
    spark: SparkSession, data_dir: str, table: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(
        f"{str(data_dir).rstrip('/')}/{table}.parquet"
    )
