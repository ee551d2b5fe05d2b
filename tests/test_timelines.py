"""Check that time-bucketed operators match results computed over the full history."""

import random
from datetime import timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import timestamp_seconds, unix_seconds

from lowtide.operators.timelines import (
    merge_overlapping_intervals,
    join_as_of,
    merge_adjacent_intervals,
    build_validity_intervals,
    with_previous_fetch,
)

_RNG = random.Random(7)
HISTORIES = {
    key: [
        (second, _RNG.choice("xxxy"))
        for second in sorted(_RNG.sample(range(-3000, 3000), size))
    ]
    for key, size in (("hot", 400), ("cold", 5), ("once", 1))
}
TIME_BUCKETS = [timedelta(seconds=1), timedelta(seconds=100), timedelta(days=1)]


@pytest.fixture
def fetches(spark):
    rows = [(key, *fetch) for key, history in HISTORIES.items() for fetch in history]
    df = spark.createDataFrame(rows, "key string, second long, value string")
    return df.withColumn("fetched_at", timestamp_seconds("second"))


@pytest.mark.parametrize("slot", TIME_BUCKETS)
def test_previous_fetch_is_resolved_across_time_buckets(fetches, slot):
    actual = (
        with_previous_fetch(fetches, ["key"], ["second"], slot)
        .select("key", "previous.second", "second")
        .collect()
    )
    expected = [
        (key, *pair)
        for key, history in HISTORIES.items()
        for pair in pairwise([None, *(second for second, _ in history)])
    ]
    assert len(actual) == len(expected)
    assert set(actual) == set(expected)


@pytest.mark.parametrize("slot", TIME_BUCKETS)
def test_adjacent_intervals_merge_across_time_buckets(fetches, slot):
    intervals_df = merge_adjacent_intervals(
        build_validity_intervals(fetches, ["key"], slot), ["key", "value"], slot
    )
    actual = intervals_df.select(
        "key", "value", "parts", unix_seconds("valid_from"), unix_seconds("valid_to")
    ).collect()
    expected = []
    for key, history in HISTORIES.items():
        runs = [list(run) for _, run in groupby(history, key=lambda fetch: fetch[1])]
        intervals = pairwise([*(run[0][0] for run in runs), None])
        expected += [
            (key, run[0][1], len(run), *interval)
            for run, interval in zip(runs, intervals)
        ]
    assert sorted(actual) == sorted(expected)


def test_merges_overlapping_and_adjacent_intervals_and_drops_empty_intervals(spark):
    intervals = [
        ("a", 1, 4),
        ("a", 2, 3),
        ("a", 4, 6),
        ("a", 7, 7),
        ("a", 8, None),
        ("a", 9, 12),
        ("b", 5, 5),
    ]
    merged_df = merge_overlapping_intervals(
        spark.createDataFrame(intervals, "key string, valid_from int, valid_to int"),
        "key",
    )
    assert sorted(merged_df.collect()) == [("a", 1, 6), ("a", 8, None)]


def test_as_of_join_returns_latest_row_on_or_before_lookup_date(spark):
    history_rows = [("a", 2, "old"), ("a", 5, None), ("b", 1, "b")]
    history_df = spark.createDataFrame(history_rows, "key string, day int, note string")
    lookup_rows = [
        ("a", 1),
        ("a", 2),
        ("a", 4),
        ("a", 4),
        ("a", 9),
        ("c", 9),
        (None, 9),
    ]
    lookups_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(lookup_rows)], "n int, key string, asked int"
    )
    actual = (
        join_as_of(lookups_df, history_df, "key", "asked", "day")
        .orderBy("n")
        .select("day", "note")
        .collect()
    )
    assert actual == [
        (None, None),
        (2, "old"),
        (2, "old"),
        (2, "old"),
        (5, None),
        (None, None),
        (None, None),
    ]
