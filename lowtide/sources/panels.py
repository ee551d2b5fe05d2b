"""Parse wide-format batch downloads: CSV text with a ``Date`` column and ``TICKER__Field`` columns.

The columns vary by panel, so they are resolved from each header rather than from a fixed schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    left,
    length,
    min_by,
    posexplode,
    regexp_extract,
    split,
    substring_index,
    transform,
    when,
)

from lowtide.functions.columns import null_as_false
from lowtide.functions.dates import parse_iso_date
from lowtide.functions.numbers import finite_or_null
from lowtide.operators.latest import get_latest_per_key

# Maps output columns to the feed's field names.
PANEL_FIELDS = {"price_close": "Close", "price_high": "High", "price_low": "Low"}

_SEPARATOR = "__"
_LINE_END_PATTERN = r"\r?\n"
_NUMBER_PATTERN = r"\A\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def is_successful_download() -> Column:
    """Return whether ``body`` holds a price CSV rather than an empty response or an error message."""
    return null_as_false(col("body").rlike(rf"\ADate(?:,|{_LINE_END_PATTERN}|\z)"))


def extract_header_tickers() -> Column:
    """Return the distinct tickers in the header of ``body``, or an empty array for a failed download."""
    headings = F.filter(
        split(_extract_header_line(), ","), lambda heading: heading.contains(_SEPARATOR)
    )
    return when(
        is_successful_download(), array_distinct(transform(headings, _extract_ticker))
    ).otherwise(array())


def parse_panel_bars(panels: DataFrame) -> DataFrame:
    """Unpivot panels into one bar per panel, ticker and date, including bars with null prices.

    For duplicate dates the last line is kept; for duplicate column names, the leftmost column.
    """
    lines = (
        panels.where(is_successful_download())
        .withColumn("header", _extract_header_line())
        .select(
            "panel_id",
            "fetched_at",
            "header",
            posexplode(split("body", _LINE_END_PATTERN)).alias("line_no", "line"),
        )
        .withColumn("price_date", parse_iso_date(substring_index("line", ",", 1)))
        .dropna(subset="price_date")
    )
    deduplicated_lines = get_latest_per_key(
        lines, ["panel_id", "price_date"], by=["line_no"]
    )

    zipped_cells = arrays_zip(
        split("header", ",").alias("heading"), split("line", ",").alias("text")
    )
    heading = col("cell.heading")
    cells = (
        deduplicated_lines.select(
            "panel_id",
            "price_date",
            "fetched_at",
            posexplode(zipped_cells).alias("place", "cell"),
        )
        .where(heading.contains(_SEPARATOR))
        .withColumns(
            {
                "ticker": _extract_ticker(heading),
                "field": _extract_field(heading),
                "number": regexp_extract("cell.text", _NUMBER_PATTERN, 0).try_cast(
                    "double"
                ),
            }
        )
    )
    price_aggs = (
        finite_or_null(
            min_by("number", when(col("field") == field, col("place")))
        ).alias(name)
        for name, field in PANEL_FIELDS.items()
    )
    return cells.groupBy("panel_id", "ticker", "price_date").agg(
        *price_aggs, F.max("fetched_at").alias("fetched_at")
    )


def _extract_header_line() -> Column:
    return split("body", _LINE_END_PATTERN, 2)[0]


def _extract_field(heading: Column) -> Column:
    return substring_index(heading, _SEPARATOR, -1)


def _extract_ticker(heading: Column) -> Column:
    return left(
        heading, length(heading) - length(_extract_field(heading)) - len(_SEPARATOR)
    )
