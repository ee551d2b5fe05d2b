"""Check that physical plans are suitable for large, skewed datasets."""

import re

import pytest

from lowtide.catalog import discover_jobs
from lowtide.plans.market import Market

JOBS = discover_jobs()


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan, with automatic broadcast joins disabled."""

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield explain
    for key in conf_overrides:
        spark.conf.unset(key)


@pytest.fixture
def data(samples) -> str:
    return str(samples / "sf0.001")


def test_bars_are_partially_aggregated_before_shuffle_and_windows_share_one_exchange(
    spark, data, plan_of
):
    plan = plan_of(Market(spark, data).prices())
    assert re.search(
        r"Exchange hashpartitioning\(ticker#\d+, price_date.*\n.*HashAggregate.*partial_max_by",
        plan,
    )
    assert plan.count("Exchange hashpartitioning(stock_id") == 1
    assert "GreaterThanOrEqual(price_date,2023-01-01)" in plan
    assert not re.search("Python|Pandas|Arrow", plan)


def test_rsi_report_prunes_high_and_low_columns(spark, data, plan_of):
    plan = plan_of(JOBS["rsi_band_transitions"](spark, data))
    assert "price_high" not in plan and "price_low" not in plan


def test_top_n_per_sector_applies_partial_limit_before_shuffle(spark, data, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(JOBS["top_oversold_by_sector"](spark, data)),
    )


@pytest.mark.parametrize(
    "name",
    ["previous_fiscal_year", "statement_pivot", "screen_funnel", "check_unique_keys"],
)
def test_filters_do_not_reparse_json_payloads(spark, data, plan_of, name):
    assert not re.search("Filter .*from_json", plan_of(JOBS[name](spark, data)))


@pytest.mark.parametrize(
    "name",
    [
        "bar_revisions",
        "candidate_changes",
        "check_foreign_keys",
        "index_member_breadth",
        "margin_forecast",
        "sector_history",
        "ticker_detail",
        "ticker_lookup_answers",
    ],
)
def test_large_tables_avoid_broadcasts_cartesian_products_and_single_partitions(
    spark, data, plan_of, name
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition", plan_of(JOBS[name](spark, data))
    )
