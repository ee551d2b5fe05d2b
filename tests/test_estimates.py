"""Tests that approximate aggregations stay within their stated error bounds."""

from collections import defaultdict

import pytest

from lowtide.plans.fundamentals.margins import approx_margin_quantiles
from lowtide.plans.quality.audits import approx_feed_coverage
from tests.comparison import run_sql_definition, run_sql


def assert_near_quantiles(estimates, probabilities, values):
    assert list(estimates) == sorted(estimates)
    rank_tolerance = 0.001 * len(values) + 1
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert (
            sum(value < estimate for value in values)
            <= probability * len(values) + rank_tolerance
        )
        assert (
            sum(value <= estimate for value in values)
            >= probability * len(values) - rank_tolerance
        )


@pytest.mark.parametrize("source", ["awkward", "sf0.1"])
def test_margin_quantiles(spark, data_named, source):
    data_dir = data_named(source)
    groups = defaultdict(list)
    for row in run_sql_definition("stored_margins", data_dir):
        if row["margin"] is not None and row["revenue"] > 0:
            groups[row["sector"], row["period_type"], row["period_end"].year].append(
                round(row["margin"], 9)
            )
    actual = approx_margin_quantiles(spark, data_dir).collect()
    assert {row[:3]: row.periods for row in actual} == {
        key: len(values) for key, values in groups.items()
    }
    for row in actual:
        assert_near_quantiles(
            [round(value, 9) for value in row[4:]], (0.25, 0.5, 0.75), groups[row[:3]]
        )


@pytest.mark.parametrize("source", ["awkward", "sf0.1"])
def test_feed_coverage(spark, data_named, source):
    data_dir = data_named(source)
    exact_counts = run_sql(
        """SELECT span, count(*) AS rows_landed, count(DISTINCT ticker) AS tickers,
                  count(DISTINCT (ticker, price_date)) AS bars
           FROM (SELECT *, unnest([strftime(price_date, '%Y-%m'), strftime(price_date, '%Y'), 'all']) AS span
                 FROM price_bars WHERE isfinite(price_close))
           GROUP BY span ORDER BY span""",
        data_dir,
    ).to_pylist()
    for row, expected in zip(
        approx_feed_coverage(spark, data_dir).orderBy("span").collect(),
        exact_counts,
        strict=True,
    ):
        assert (row.span, row.rows_landed) == (
            expected["span"],
            expected["rows_landed"],
        )
        assert (row.tickers, row.bars) == pytest.approx(
            (expected["tickers"], expected["bars"]), rel=0.03
        )
