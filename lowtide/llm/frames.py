"""Helpers for adding result columns to a DataFrame of documents while preserving its other columns."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lowtide.functions.columns import ColumnOrName, as_column
from lowtide.llm.words import iter_text_slices
from lowtide.workspace import materialize, materialize_with_metrics

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_BYTES = 32 << 20
# A Bloom filter of this many 64-bit words can be broadcast. At capacity, its false positive rate is about 1/6.
FILTER_WORDS = 1 << 19
MAX_FILTER_KEYS = 16 * FILTER_WORDS
# Computed keys must have exactly the same type as materialized ones: a cast in a join would add a shuffle.
ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def split_words(text: ColumnOrName) -> Column:
    """Split text on ASCII whitespace. Null text yields an empty array."""
    return regexp_extract_all(coalesce(as_column(text), lit("")), lit(WORD_PATTERN), 0)


def row_key() -> Column:
    """Return a document key that works even if ``doc_id`` is null or not unique. Only duplicate rows share a key."""
    return struct("doc_id", xxhash64("text")).cast(ROW_KEY_TYPE)


def broadcast_if_small(
    rows: DataFrame, purpose: str, bytes_per_row: Column | int = 48
) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if the estimated size is at most ``MAX_BROADCAST_BYTES``.

    A broadcast join avoids shuffling document text. Larger tables use a shuffle join, with the same result.
    """
    table, metrics = materialize_with_metrics(
        rows, purpose, size=F.sum(lit(bytes_per_row))
    )
    return broadcast(table) if (metrics["size"] or 0) <= MAX_BROADCAST_BYTES else table


def join_to_documents(
    docs: DataFrame,
    results: DataFrame,
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
    purpose: str,
    bytes_per_row: Column | int = 48,
) -> DataFrame:
    """Apply ``join_fn(docs, results)``, which must join on ``row_key``, shuffling as little text as possible.

    Results up to ``MAX_BROADCAST_BYTES`` are broadcast. For larger results, a fixed-size Bloom filter
    is broadcast instead, and only the documents that pass it are shuffled. With more than
    ``MAX_FILTER_KEYS`` results, all documents are shuffled. Every strategy returns the same rows.
    """
    table, metrics = materialize_with_metrics(
        results, purpose, size=F.sum(lit(bytes_per_row)), keys=count("*")
    )
    if (metrics["size"] or 0) <= MAX_BROADCAST_BYTES:
        return join_fn(docs, broadcast(table))
    if metrics["keys"] > MAX_FILTER_KEYS:
        return join_fn(docs, table)
    word, bits = _bloom_filter_position(col("row_key"))
    bloom = broadcast(
        materialize(
            table.groupBy(word.alias("word")).agg(bit_or(bits).alias("bits")),
            "key-filter",
        )
    )
    word, bits = _bloom_filter_position(row_key())
    might_match = (word == bloom["word"]) & (
        bits.bitwiseAND(bitwise_not(bloom["bits"])) == 0
    )
    # Spark optimizes away a join against a table it knows is empty, so this branch needs no shuffle.
    unmatched = join_fn(docs.join(bloom, might_match, "left_anti"), table.limit(0))
    return join_fn(docs.join(bloom, might_match, "left_semi"), table).union(unmatched)


def with_lookup_columns(
    rows: DataFrame, *lookups: tuple[Column, DataFrame]
) -> DataFrame:
    """Add columns from the first matching lookup table, replacing existing columns with the same names.

    Each lookup pairs a join key on ``rows`` with a table whose first column holds unique values of that key.
    The tables' remaining columns are added, and are null where no table matches. Keys are computed
    before any join, so text that is only needed to derive a key is never shuffled.
    """
    keys_col = _generate_unique_column_name(rows)
    joined = rows.withColumn(
        keys_col, struct(*(key.alias(str(i)) for i, (key, _) in enumerate(lookups)))
    )
    match_cols = []
    for index, (_, table) in enumerate(lookups):
        key, *value_cols = table.columns
        match_col = _generate_unique_column_name(joined)
        packed = table.select(
            struct(col(key).alias("key"), struct(*value_cols).alias("values")).alias(
                match_col
            )
        )
        joined = joined.join(
            packed, col(keys_col)[str(index)] == col(match_col)["key"], "left"
        )
        match_cols.append(match_col)
    first_match = coalesce(*(col(match_col)["values"] for match_col in match_cols))
    return _flatten_struct(
        joined.withColumn(keys_col, first_match).drop(*match_cols), keys_col
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is wrapped in ``explode`` so that predicate pushdown cannot re-evaluate it in downstream filters.
    """
    name = _generate_unique_column_name(rows)
    return _flatten_struct(rows.withColumn(name, explode(array(struct_col))), name)


def make_text_udf(
    setup_fn: Callable[[], Callable[..., list]], fields: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column, and any extra columns, to a struct with the schema ``fields``.

    ``setup_fn`` runs once per task. The function it returns is called with slices of the columns and must
    return one sequence of values per field. Invalid UTF-8 bytes are converted to replacement characters.
    """
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def process_batches(inputs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = setup_fn()
        for batch in iter_text_slices(map(pa.RecordBatch.from_struct_array, inputs)):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(compute(*batch.columns), arrow_fields)
            ]
            yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    def apply_udf(text: ColumnOrName, *extra_cols: ColumnOrName) -> Column:
        return process_batches(
            struct(
                make_valid_utf8(as_column(text).cast("string")).alias("text"),
                *extra_cols
            )
        )

    return apply_udf


def _bloom_filter_position(key: Column) -> tuple[Column, Column]:
    """Return the key's word index in the Bloom filter and a mask of its three bits in that word."""
    one = lit(1).cast("bigint")
    first, second, third = (
        call_function("shiftleft", one, F.hash(lit(seed), key)) for seed in range(3)
    )
    return pmod(xxhash64(key), lit(FILTER_WORDS)), first.bitwiseOR(second).bitwiseOR(
        third
    )


def _generate_unique_column_name(rows: DataFrame) -> str:
    name = "_record"
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def _flatten_struct(rows: DataFrame, name: str) -> DataFrame:
    return rows.withColumns(
        {field: col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)
