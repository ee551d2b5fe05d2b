"""Read and write daily bars as CSV or JSON Lines, with options that ensure a lossless round trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_count

from lowtide.tables import PRICE_BARS

_FORMAT_OPTIONS = {
    "csv": {
        "header": True,
        "enforceSchema": False,
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {},
}
FILE_FORMATS = tuple(_FORMAT_OPTIONS)

# Compressed files and multiline CSV files are not splittable, so cap each file at what one task can handle.
_BARS_PER_FILE = 1_000_000
_TIMESTAMP_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"


def write_bar_files(
    bars: DataFrame, folder: str, file_format: str, compression: str = "none"
) -> None:
    """Write the bars to a new directory, optionally with a ``compression`` codec such as ``gzip``."""
    writer = bars.select(*PRICE_BARS.schema.names).write.options(
        **_FORMAT_OPTIONS[file_format], compression=compression
    )
    writer.save(
        folder,
        format=file_format,
        timestampFormat=_TIMESTAMP_MICROS_FORMAT,
        maxRecordsPerFile=_BARS_PER_FILE,
    )


def read_bar_files(spark: SparkSession, folder: str, file_format: str) -> DataFrame:
    """Read bars from a possibly empty directory. Malformed records fail the read instead of becoming nulls.

    Large uncompressed files are split across tasks, unless any CSV file in the directory has a multiline field.
    """
    reader = spark.read.schema(PRICE_BARS.schema).options(
        **_FORMAT_OPTIONS[file_format]
    )
    if file_format == "csv":
        reader = reader.option("multiLine", _has_multiline_field(spark, folder))
    bars = reader.load(folder, format=file_format, mode="FAILFAST")
    # The CSV reader parses empty fields as null, but ticker is not nullable.
    return bars.withColumn("ticker", coalesce("ticker", lit("")))


def _has_multiline_field(spark: SparkSession, folder: str) -> bool:
    """Return whether any line ends inside a quoted field."""
    quote_count = regexp_count("value", lit('"'))
    return (
        not spark.read.text(folder, lineSep="\n").where(quote_count % 2 == 1).isEmpty()
    )
