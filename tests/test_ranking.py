"""Test ranking across partitions on skewed data, where one group contains most of the rows."""

import random
import statistics
from itertools import accumulate

import pytest

from lowtide.operators.ranking import (
    median_by_position,
    with_descending_rank,
    with_row_number,
    with_running_totals,
    with_sequential_id,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

_RNG = random.Random(5)
ROWS = [
    (n, _RNG.choice("aaaaaabc"), _RNG.choice([0, 0, _RNG.randint(-50, 50)]))
    for n in range(999)
]
ROWS.append((-1, "z", 3))


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "id long, team string, score long")


def get_team_scores(team: str) -> list[int]:
    return [score for _, row_team, score in ROWS if row_team == team]


def test_sequential_ids_follow_sort_order_without_gaps(rows):
    numbered_rows = with_sequential_id(
        rows, "serial", ["score", "id"], after=10
    ).collect()
    sorted_rows = sorted(numbered_rows, key=lambda row: (row.score, row.id))
    assert [row.serial for row in sorted_rows] == list(range(11, 11 + len(ROWS)))


def test_sequential_id_handles_empty_input(rows):
    assert with_sequential_id(rows.limit(0), "serial", ["id"]).collect() == []


def test_ties_share_a_rank(rows):
    ranked_rows = with_descending_rank(
        rows, "score", within=["team"], key=["id"]
    ).collect()
    assert len(ranked_rows) == len(ROWS)
    for row in ranked_rows:
        scores = get_team_scores(row.team)
        assert (row["rank"], row.group_size) == (
            1 + sum(score > row.score for score in scores),
            len(scores),
        )


def test_medians_are_exact(rows):
    medians_df = (
        with_row_number(rows, ["id"], within=["team"])
        .groupBy("team")
        .agg(median_by_position("id"))
    )
    expected = {
        team: statistics.median(
            row_id for row_id, row_team, _ in ROWS if row_team == team
        )
        for team in "abcz"
    }
    assert dict(medians_df.collect()) == expected


def test_running_totals_accumulate_across_partitions(rows):
    totals = (
        with_running_totals(rows, "id", {"total": "score"}, rows_per_slice=64)
        .orderBy("id")
        .collect()
    )
    assert [row.total for row in totals] == list(
        accumulate(score for _, _, score in sorted(ROWS))
    )
