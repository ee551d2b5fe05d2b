"""Database-style schema and key constraints, enforced before a table is published."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    dayofmonth,
    length,
    lit,
    raise_error,
    struct,
    to_json,
    trunc,
)
from pyspark.sql.types import DateType

from lowtide.tables import Table


class ConstraintError(ValueError):
    """Raised when rows violate the target table's schema or constraints."""


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast columns by name to match the table's schema exactly.

    Extra columns are dropped and missing ones are filled with their default or null. Raises immediately if
    no column matches or a required one is missing; a null in a required column fails at write time.
    """
    input_cols = set(df.columns)
    if input_cols.isdisjoint(table.schema.names):
        raise ConstraintError(
            f"None of the columns {df.columns} belongs to {table.name}"
        )
    available_cols = input_cols | table.defaults.keys()
    missing_cols = [
        field.name
        for field in table.schema
        if not field.nullable and field.name not in available_cols
    ]
    if missing_cols:
        raise ConstraintError(f"{table.name} requires the columns {missing_cols}")

    output_cols = []
    for field in table.schema:
        value = (
            col(field.name)
            if field.name in input_cols
            else lit(table.defaults.get(field.name))
        )
        if not field.nullable:
            value = coalesce(
                value, raise_error(f"{table.name}.{field.name} must not be null")
            )
        output_cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*output_cols)


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count as ``copies``."""
    return (
        df.groupBy(*key_cols).agg(F.count("*").alias("copies")).where(col("copies") > 1)
    )


def find_orphan_keys(df: DataFrame, parent_df: DataFrame, key_col: str) -> DataFrame:
    """Return the ``key_col`` values missing from ``parent_df``, with their row count as ``orphan_rows``."""
    return (
        df.groupBy(key_col)
        .agg(F.count("*").alias("orphan_rows"))
        .join(parent_df, key_col, "left_anti")
    )


def validate_keys(df: DataFrame, table: Table, master: DataFrame | None = None) -> None:
    """Raise ``ConstraintError`` on duplicate keys or, if ``master`` is given, on a ``stock_id`` missing from it."""
    if errors := _format_violations(_find_key_violations(df, table, master)):
        raise ConstraintError(f"{table.name}: {'; '.join(errors)}")


def find_constraint_violations(
    new_df: DataFrame,
    existing_df: DataFrame,
    table: Table,
    master: DataFrame | None = None,
) -> list[str]:
    """Return one message per constraint that ``new_df`` violates, on its own or against ``existing_df``."""
    violations = _find_key_violations(new_df, table, master)
    for key_cols in _get_unique_keys(table):
        violations[f"already stored {', '.join(key_cols)}"] = existing_df.join(
            new_df, list(key_cols), "left_semi"
        ).select(*key_cols)
    for name, max_length in table.max_lengths.items():
        violations[f"{name} longer than {max_length}"] = new_df.where(
            length(name) > max_length
        ).select(*table.key)
    return _format_violations(violations)


def _get_unique_keys(table: Table) -> list[tuple[str, ...]]:
    return [key for key in (table.key, *((name,) for name in table.also_unique)) if key]


def _find_key_violations(
    df: DataFrame, table: Table, master: DataFrame | None
) -> dict[str, DataFrame]:
    violations = {
        f"repeated {', '.join(key)}": _find_duplicate_key_groups(df, key)
        for key in _get_unique_keys(table)
    }
    if master is not None:
        violations["stock_id not in the master"] = find_orphan_keys(
            df, master, "stock_id"
        )
    return violations


def _format_violations(violations: dict[str, DataFrame]) -> list[str]:
    if not violations:
        return []
    row_json = to_json(struct("*")).alias("case")
    tagged_dfs = (
        df.select(lit(rule).alias("rule"), row_json) for rule, df in violations.items()
    )
    summary = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("rule")
        .agg(F.count("*"), F.min("case"))
    )
    return sorted(
        f"{rule} in {count} case(s), such as {example}"
        for rule, count, example in summary.collect()
    )


def _find_duplicate_key_groups(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the duplicate keys or, if the last key column is a date, the months that contain duplicates.

    Each month's days are packed into a bitmask, so checking a daily table shuffles about 1/20 of its rows.
    """
    *prefix_cols, last_col = key_cols
    if df.schema[last_col].dataType != DateType():
        return find_duplicate_keys(df, key_cols)
    day_bit = call_function("shiftleft", lit(1).cast("bigint"), dayofmonth(last_col))
    duplicate_count = F.count("*") - bit_count(bit_or(day_bit))
    monthly_counts = df.groupBy(
        *prefix_cols, trunc(last_col, "month").alias("month")
    ).agg(duplicate_count.alias("surplus_rows"))
    return monthly_counts.where(col("surplus_rows") > 0)
