"""Tests for the helpers that add result columns to documents."""

import pytest
from pyspark.sql.functions import col, lit

from lowtide.llm import frames
from lowtide.llm.frames import (
    with_lookup_columns,
    broadcast_if_small,
    join_to_documents,
    row_key,
    make_text_udf,
    with_struct_fields,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
)


def get_optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_text_udf_runs_once_when_filtered_and_handles_invalid_utf8(spark):
    # Synthetic text containing a byte that is not valid UTF-8.
    docs = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    echo_udf = make_text_udf(
        lambda: lambda texts: [texts.to_pylist(), [1] * len(texts)],
        "copy string, number int",
    )
    result = (
        with_struct_fields(docs, echo_udf("text")).where("number = 1").select("copy")
    )
    assert result.collect() == [("a�b",)]
    assert get_optimized_plan(result).count("ArrowEvalPython") == 1


def test_broadcast_hint_applies_only_to_small_tables(spark):
    df = spark.range(10)
    small_df, large_df = (
        broadcast_if_small(df, "ids", size) for size in (8, frames.MAX_BROADCAST_BYTES)
    )
    assert "broadcast" in get_optimized_plan(
        df.join(small_df, "id")
    ) and "broadcast" not in get_optimized_plan(df.join(large_df, "id"))


def test_lookup_uses_first_match_and_prunes_text_before_shuffle(spark):
    docs = spark.range(3).select(
        col("id").alias("doc_id"), col("id").cast("string").alias("text")
    )
    primary_lookup = docs.where("doc_id = 0").select(
        row_key().alias("row_key"), lit("own").alias("note")
    )
    fallback_lookup = spark.range(2).withColumn("note", lit("general"))
    joined_df = with_lookup_columns(
        docs, (row_key(), primary_lookup), (col("doc_id"), fallback_lookup)
    ).drop("text")
    assert sorted(joined_df.collect()) == [(0, "own"), (1, "general"), (2, None)]
    assert "text#" not in get_optimized_plan(joined_df)


@pytest.mark.parametrize(
    ("words", "max_keys", "least_shuffled", "most_shuffled"),
    [(64, 1024, 101, 120), (1, 1024, 900, 1000), (64, 10, 1000, 1000)],
    ids=["roomy filter", "overfull filter", "no filter"],
)
def test_join_prefilter_reduces_shuffle_without_changing_results(
    spark, monkeypatch, words, max_keys, least_shuffled, most_shuffled
):
    for name, value in (
        ("MAX_BROADCAST_BYTES", -1),
        ("FILTER_WORDS", words),
        ("MAX_FILTER_KEYS", max_keys),
    ):
        monkeypatch.setattr(frames, name, value)
    ids = [None, *range(999)]
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS + ["same"] * 992, doc_id=ids), "word", "bits"
    )
    notes = docs.where("coalesce(doc_id, 0) % 10 = 0").select(
        row_key().alias("row_key"), lit(True).alias("noted")
    )
    shuffled_counts = []

    def counting_join(df, lookup_df):
        if not lookup_df.isEmpty():
            shuffled_counts.append(df.count())
        return with_lookup_columns(df, (row_key(), lookup_df))

    joined_df = join_to_documents(docs, notes, counting_join, "notes")
    assert joined_df.columns == [*docs.columns, "noted"]
    assert [
        (row.doc_id, bool(row.noted)) for row in collect_sorted_by_id(joined_df)
    ] == [(doc_id, (doc_id or 0) % 10 == 0) for doc_id in ids]
    assert least_shuffled <= sum(shuffled_counts) <= most_shuffled
