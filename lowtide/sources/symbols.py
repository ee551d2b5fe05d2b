"""Parse exchange symbol files: pipe-delimited lines that begin with a symbol and a security name."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    split,
    trim,
    when,
)

from lowtide.functions.columns import ColumnOrName, as_column
from lowtide.functions.text import is_blank, normalize_ticker
from lowtide.operators.ranking import with_row_number
from lowtide.tables import MAX_NAME_LENGTH, MAX_TICKER_LENGTH

# These denote share classes, warrants, units and preferred shares, which are excluded from the stock master.
BANNED_CHARACTERS = ".-$"
LINE_ORDER = ("file_name", "line_no")

_TRAILER_PREFIX = "File Creation Time"


def has_banned_character(
    ticker: ColumnOrName, banned_chars: str = BANNED_CHARACTERS
) -> Column:
    """Return whether the ticker contains any of ``banned_chars``."""
    return (
        as_column(ticker).rlike(f"[{re.escape(banned_chars)}]")
        if banned_chars
        else lit(False)
    )


def read_symbol_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` with per-file line numbers. Large files are split across tasks."""
    lines = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place_in_block"),
        regexp_replace("value", r"\r\z", "").alias("line_text"),
    )
    numbered_lines = with_row_number(
        lines, ["file_block_start", "place_in_block"], within=["file_path"]
    )
    return numbered_lines.select(
        "file_name", col("position").alias("line_no"), "line_text"
    )


def listings(lines: DataFrame, banned_chars: str = BANNED_CHARACTERS) -> DataFrame:
    """Parse lines into ``ticker``, ``ticker_name`` and ``fault``, skipping headers, trailers and blank lines.

    ``fault`` names the first validation rule that the line fails and is null for a valid line.
    """
    text = col("line_text")
    fields = split(text, r"\|", 3)
    reject_reason = (
        when(col("ticker") == "", "empty_symbol")
        .when(has_banned_character("ticker", banned_chars), "banned_character")
        .when(length("ticker") > MAX_TICKER_LENGTH, "symbol_too_long")
        .when(length("ticker_name") > MAX_NAME_LENGTH, "name_too_long")
    )
    return (
        lines.where(
            (col("line_no") != 1) & ~is_blank(text) & ~text.startswith(_TRAILER_PREFIX)
        )
        .select(
            *LINE_ORDER,
            normalize_ticker(fields[0]).alias("ticker"),
            nullif(trim(get(fields, 1)), lit("")).alias("ticker_name"),
        )
        .withColumn("fault", reject_reason)
    )
