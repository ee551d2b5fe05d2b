"""Parse income statements, landed as one JSON payload per ticker and download.

A payload looks like this, and any field may be null or missing::

    {"annual": [{"period_end": "2025-12-31", "items": [{"name": "Net Income", "value": 1.5}]}],
     "quarterly": [...]}

Each payload is parsed within its own row, so no shuffle is needed.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    json_object_keys,
    lit,
    schema_of_variant,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from lowtide.functions.columns import ColumnOrName, any_of, evaluate_once, null_as_false
from lowtide.functions.dates import parse_iso_date
from lowtide.tables import AMOUNT_TYPE, AMOUNT_COLUMNS, PERIOD_TYPES

# Maps output columns to the feed's line item names.
LINE_ITEMS = {
    "revenue": "Total Revenue",
    "cost_of_revenue": "Cost Of Revenue",
    "gross_profit": "Gross Profit",
    "operating_income": "Operating Income",
    "net_income": "Net Income",
}

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


@cache
def statement_entries(payload: str = "payload") -> Column:
    """Parse a payload into an array of (period_type, period_end, source_seq, items) entries.

    ``source_seq`` is the entry's index in its source array, and ``period_end`` is null unless it starts with
    a valid date. The result is null for a malformed payload and empty for one without entries.
    """

    def extract_period_entries(statement: Column, period_type: str) -> Column:
        return transform(
            coalesce(statement[period_type], array()),
            lambda entry, index: struct(
                lit(period_type).alias("period_type"),
                parse_iso_date(substring(entry["period_end"], 1, 10)).alias(
                    "period_end"
                ),
                index.alias("source_seq"),
                entry["items"].alias("items"),
            ),
        )

    def extract_all_entries(parsed: Column) -> Column:
        statement = parsed["statement"]
        is_well_formed = (
            _is_single_json_value(payload, parsed)
            & parsed["corrupt"].isNull()
            & statement.isNotNull()
        )
        return when(
            is_well_formed & ~_has_non_string_text_field(payload),
            concat(
                *(
                    extract_period_entries(statement, period_type)
                    for period_type in PERIOD_TYPES
                )
            ),
        )

    return evaluate_once(
        _parse_payload(payload, text_type="string"), extract_all_entries
    )


def deduplicate_period_entries(entries: Column) -> Column:
    """Drop undated entries and keep the first entry listed for each period, even if it has no items."""

    def deduplicate_sorted(sorted_entries: Column) -> Column:
        def is_first_in_period(entry: Column, index: Column) -> Column:
            previous = get(sorted_entries, index - 1)
            is_same_type = previous["period_type"] == entry["period_type"]
            return ~null_as_false(
                is_same_type & (previous["period_end"] == entry["period_end"])
            )

        return F.filter(sorted_entries, is_first_in_period)

    return evaluate_once(
        sort_array(F.filter(entries, lambda entry: entry["period_end"].isNotNull())),
        deduplicate_sorted,
    )


def get_line_item_amount(items: ColumnOrName, column: str) -> Column:
    """Return the value of the first line item that maps to ``column``, or null if there is none."""
    return get(F.filter(items, lambda item: item["name"] == LINE_ITEMS[column]), 0)[
        "value"
    ]


@cache
def income_periods(payload: str = "payload") -> Column:
    """Parse a payload into an array of income table rows, or null if the payload is malformed."""
    return transform(
        deduplicate_period_entries(statement_entries(payload)),
        lambda entry: struct(
            entry["period_type"].alias("period_type"),
            entry["period_end"].alias("period_end"),
            *(
                get_line_item_amount(entry["items"], name)
                .try_cast(AMOUNT_TYPE)
                .alias(name)
                for name in AMOUNT_COLUMNS
            ),
        ),
    )


def _wrap_with_checksum(payload: str) -> Column:
    """Wrap the payload in a JSON object, followed by its hash in a ``seal`` field.

    The parser stops after one value, so detecting trailing content needs an end marker that the payload cannot forge.
    """
    return concat(
        lit('{"statement":'),
        payload,
        lit(',"seal":'),
        xxhash64(payload).cast("string"),
        lit("}"),
    )


def _is_single_json_value(payload: str, parsed: Column) -> Column:
    """Return whether the checksum directly follows the payload's first JSON value, with no trailing content."""
    return (parsed["seal"] == xxhash64(payload)) & (
        size(json_object_keys(_wrap_with_checksum(payload))) == 2
    )


def _parse_payload(payload: str, text_type: str) -> Column:
    entry_schema = f"struct<period_end: {text_type}, items: array<struct<name: {text_type}, value: double>>>"
    period_fields = ", ".join(
        f"{period_type}: array<{entry_schema}>" for period_type in PERIOD_TYPES
    )
    return from_json(
        _wrap_with_checksum(payload),
        f"statement struct<{period_fields}>, seal bigint, corrupt string",
        _STRICT_JSON_OPTIONS,
    )


def _has_non_string_text_field(payload: str) -> Column:
    """Return whether any date or item name has a non-string JSON value, which Spark would silently coerce."""

    def has_invalid_type(value: Column) -> Column:
        return null_as_false(~schema_of_variant(value).isin("STRING", "VOID"))

    def entry_has_invalid_type(entry: Column) -> Column:
        return has_invalid_type(entry["period_end"]) | exists(
            entry["items"]["name"], has_invalid_type
        )

    def statement_has_invalid_type(statement: Column) -> Column:
        return any_of(
            exists(statement[period_type], entry_has_invalid_type)
            for period_type in PERIOD_TYPES
        )

    needs_type_check = col(payload).rlike(r'"(?:period_end|name)"\s*:\s*[^\s"n]')
    return null_as_false(
        when(
            needs_type_check,
            evaluate_once(
                _parse_payload(payload, text_type="variant")["statement"],
                statement_has_invalid_type,
            ),
        )
    )
