"""Read landing tables, each stored as a Parquet file or directory named ``<table>.parquet``, or as text files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lowtide.files import HadoopFileSystem
from lowtide.sources.price_files import FILE_FORMATS, read_bar_files
from lowtide.sources.symbols import read_symbol_files
from lowtide.tables import PRICE_BARS, SYMBOL_LINES, Table

# Fallback readers for tables that may land as text, keyed by table name and file extension.
_TEXT_READERS = {
    PRICE_BARS.name: {
        extension: partial(read_bar_files, file_format=extension)
        for extension in FILE_FORMATS
    },
    SYMBOL_LINES.name: {"txt": read_symbol_files},
}


def get_landing_path(data_dir: str, table: Table, extension: str = "parquet") -> str:
    """Return the table's path under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table.name}.{extension}"


def is_landed(spark: SparkSession, data_dir: str, table: Table) -> bool:
    """Return whether the table exists as Parquet under ``data_dir``."""
    path = get_landing_path(data_dir, table)
    return HadoopFileSystem(spark, path).exists(path)


def read_landed(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a landing table with its declared schema, preferring Parquet over text files."""
    parquet_path = get_landing_path(data_dir, table)
    if table.name in _TEXT_READERS and not (
        fs := HadoopFileSystem(spark, parquet_path)
    ).exists(parquet_path):
        for extension, reader in _TEXT_READERS[table.name].items():
            if fs.exists(text_path := get_landing_path(data_dir, table, extension)):
                return reader(spark, text_path)
    return spark.read.schema(table.schema).parquet(parquet_path)
