"""Check that task sizes stay bounded as the price feed grows, with no unnecessary shuffles or writes."""

import re
import tracemalloc
from pathlib import Path
from unittest.mock import Mock, patch

import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from lowtide.catalog import discover_jobs
from lowtide.operators import similarity, spreading
from lowtide.operators.prices import thinned_bars
from lowtide.streaming.indicator_state import affected_prices
from lowtide.tables import PRICE_BARS, STOCK_DATA, STOCKS_MASTER
from tests.awkward import BASE_CLOSES
from tests.builders import at, make_daily_bars, day, write_landing_tables, make_stock
from tests.comparison import assert_matches_definition, assert_rows

JOBS = discover_jobs()
STOCKS, DAYS, POLLS = 10, 280, 400
TASKS = 16
SERIES_REPORTS = [
    "stale_prices",
    "rsi_by_period",
    "top_oversold_by_sector",
    "oversold_episodes",
    "rsi_round_trips",
    "rsi_band_transitions",
    "rsi_components",
]
STOCK_REPORTS = [
    "top_oversold_by_sector",
    "oversold_episodes",
    "rsi_round_trips",
    "rsi_band_transitions",
]
PRICE_SERIES_REPORTS = [
    "rsi_round_trips",
    "oversold_episodes",
    "market_breadth",
    "candidate_changes",
    "rsi_band_transitions",
    "signal_forward_returns",
]


@pytest.fixture
def data(tmp_path, monkeypatch) -> str:
    """Write synthetic bars sized for ``TASKS`` tasks. The first ticker is a hot key, with each poll written twice."""
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", (STOCKS * DAYS + POLLS) // TASKS)
    monkeypatch.setattr(spreading, "BUSY_SHARE", 2)
    master = [make_stock(stock_id, f"T{stock_id}") for stock_id in range(STOCKS)]
    oscillating_closes = [max(30 + abs(n % 60 - 30), 33) for n in range(DAYS + STOCKS)]
    bars = [
        bar
        for stock_id in range(STOCKS)
        for bar in make_daily_bars(
            f"T{stock_id}", oscillating_closes[stock_id : stock_id + DAYS]
        )
    ]
    polled_bars = [
        bar
        for n in range(POLLS // 4)
        for bar in make_daily_bars("T0", [40 + n % 3, 41], hours=21.005 + n / 50)
    ]
    return write_landing_tables(
        tmp_path / "data", stocks_master=master, price_bars=bars + polled_bars * 2
    )


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan."""

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(conf_key, "-1")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture
def small_pages(spark):
    """Limit rows per Parquet page so that filters can skip pages even in small files."""
    conf_key = "parquet.page.row.count.limit"
    spark.conf.set(conf_key, "100")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture
def plans_written_to(plan_of):
    """Yield a function that returns the physical plans of the test's Parquet writes so far to a given table."""
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as parquet_spy:
        yield lambda table_name: [
            plan_of(call.args[0]._df)
            for call in parquet_spy.call_args_list
            if f"/{table_name}-" in call.args[1]
        ]


def get_price_shuffle_partition_counts(plan: str) -> list[int]:
    """Return the partition count of each ``stock_id`` shuffle between the plan's first scan and its output."""
    downstream_plan, _ = plan.split("FileScan", 1)
    return [
        int(num_partitions)
        for num_partitions in re.findall(
            r"Exchange hashpartitioning\(stock_id#.*?, (\d+)\), [A-Z]", downstream_plan
        )
    ]


def count_scanned_rows(df) -> int:
    """Execute a single-table query and return the number of rows read by its file scan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@pytest.mark.parametrize("name", SERIES_REPORTS)
def test_series_are_repartitioned_once_with_parallelism_based_on_row_count(
    spark, data, plan_of, name
):
    report_df = JOBS[name](spark, data)
    series_shuffles = re.findall(
        r"Exchange hashpartitioning\((?:ticker|stock_id)#\w+, (\d+)\), (\w+)",
        plan_of(report_df),
    )
    assert series_shuffles == [(str(TASKS), "REPARTITION_BY_NUM")]
    assert_matches_definition(report_df, name, data)


@pytest.mark.parametrize("name", SERIES_REPORTS)
def test_bar_scan_parallelism_scales_with_row_count(spark, data, name):
    for i in range(3 * TASKS):
        write_landing_tables(
            Path(data),
            price_bars=make_daily_bars(
                f"NEW{i}", [20 + n % 7 for n in range(spreading.ROWS_PER_TASK)]
            ),
        )
    original_conf = spark.conf.getAll
    with patch(
        "lowtide.operators.prices.thinned_bars", wraps=thinned_bars
    ) as thinned_bars_spy:
        report_df = JOBS[name](spark, data)
    raw_bars_df, _ = thinned_bars_spy.call_args.args
    partition_sizes = (
        raw_bars_df.where(col("ticker").startswith("NEW"))
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_sizes) <= 4 * spreading.ROWS_PER_TASK
    assert report_df.sparkSession is spark and spark.conf.getAll == original_conf
    assert_matches_definition(report_df, name, data)


def test_large_feed_scan_tolerates_cluster_config_set_after_startup(spark, data):
    # Like builder.getOrCreate in a running application, this records a config that conf.set would reject.
    reconfigured_session = SparkSession(
        spark.sparkContext,
        spark.newSession()._jsparkSession,
        {"spark.executor.memory": "3g"},
    )
    assert_matches_definition(
        JOBS["oversold_episodes"](reconfigured_session, data), "oversold_episodes", data
    )


@pytest.mark.parametrize("name", STOCK_REPORTS)
def test_large_master_join_parallelism_scales_with_bar_count(
    spark, data, plan_of, no_broadcasts, name
):
    report_df = JOBS[name](spark, data)
    series_shuffles = re.findall(
        r"Exchange hashpartitioning\((ticker|stock_id)#\w+, (\d+)\), (\w+)",
        plan_of(report_df),
    )
    assert {int(num_partitions) for _, num_partitions, _ in series_shuffles} == {TASKS}
    assert [
        key for key, _, origin in series_shuffles if origin == "REPARTITION_BY_NUM"
    ] == ["stock_id", "ticker"]
    assert_matches_definition(report_df, name, data)


def test_new_and_open_bars_are_read_without_scanning_full_history(
    spark, tmp_path, stored, small_pages
):
    tickers = [f"T{i}" for i in range(300)]
    history = [
        bar
        for ticker in tickers
        for bar in make_daily_bars(ticker, BASE_CLOSES, end=day(2))
    ]
    price_drops = [
        bar for ticker in tickers[3:] for bar in make_daily_bars(ticker, [45, 20])
    ]
    duplicates = make_daily_bars("T0", BASE_CLOSES, end=day(2)) * 2
    null_bars = make_daily_bars("T1", [None])
    correction = make_daily_bars("T2", [20], end=day(4), hours=50)
    data_dir = write_landing_tables(
        tmp_path,
        stocks_master=[make_stock(*entry) for entry in enumerate(tickers)],
        price_bars=history,
    )
    JOBS["stream_oversold_alerts"](spark, data_dir, stored)
    write_landing_tables(
        tmp_path, price_bars=price_drops + duplicates + null_bars + correction
    )
    with patch(
        "lowtide.streaming.prices.affected_prices", wraps=affected_prices
    ) as affected_prices_spy:
        alerts_df = JOBS["stream_oversold_alerts"](spark, data_dir, stored)
    assert_matches_definition(alerts_df, "stream_oversold_alerts", data_dir)
    assert alerts_df.count() == len(tickers) - 2
    (series_df,) = affected_prices_spy.call_args.args
    for flag in ("is_new", "is_open"):
        assert count_scanned_rows(series_df.where(flag)) < len(history) / 5


def test_large_daily_upserts_merge_on_read_without_shuffle(
    spark, store, monkeypatch, plan_of
):
    monkeypatch.setattr("lowtide.sinks.store.MANY_UPSERTS", 100)
    day_offsets_by_write = [
        {1: range(50, 200), 2: range(200), 3: range(9), 4: range(40)},
        {1: range(120), 2: [3, *range(40, 130), 170], 4: range(40), 5: range(300)},
        {1: range(20), 2: range(0, 200, 7)},
    ]
    expected = {}
    with store.change() as txn:
        for close, offsets_by_stock in enumerate(day_offsets_by_write):
            rows = [
                (stock_id, day(days_ago), close)
                for stock_id, offsets in offsets_by_stock.items()
                for days_ago in offsets
            ]
            txn.upsert(
                STOCK_DATA,
                spark.createDataFrame(
                    rows, "stock_id long, price_date date, price_close long"
                ),
            )
            expected |= {row[:2]: row for row in rows}
    merged_df = store.read(STOCK_DATA).select(*STOCK_DATA.key, "price_close")
    assert "Exchange hashpartitioning" not in plan_of(merged_df)
    assert_rows(merged_df, *expected.values())


def test_bar_revisions_avoids_join_on_price_date(spark, data, plan_of):
    write_landing_tables(
        Path(data),
        price_bars=make_daily_bars("T1", [7.0, None], hours=30) * 2
        + make_daily_bars("NEW", [7.0]) * 2,
    )
    revisions_df = JOBS["bar_revisions"](spark, data)
    assert not re.search("Join .*price_date", plan_of(revisions_df))
    assert_matches_definition(revisions_df, "bar_revisions", data)


def test_hashing_large_series_batch_has_bounded_peak_memory():
    num_series = 4000
    series_length = 800
    sparse_series_df = Mock()
    similarity._hash_series(
        sparse_series_df,
        series_length,
        similarity.Banding.choose(num_series, 0.9, 0.001),
    )
    hash_batches, _ = sparse_series_df.mapInPandas.call_args.args
    batch = pd.DataFrame(
        {
            "name": range(num_series),
            "places": [[0, 5]] * num_series,
            "values": [[0.1, -0.2]] * num_series,
        }
    )
    tracemalloc.start()
    names = [
        name for hashed_batch in hash_batches([batch]) for name in hashed_batch["name"]
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert names == list(range(num_series))
    assert peak_bytes < 40 * 2**20


def test_stream_writes_bars_by_bucket_without_extra_shuffle(
    spark, data, stored, plans_written_to
):
    JOBS["stream_live_screen"](spark, data, stored)
    (plan,) = plans_written_to("live_screen_bars")
    assert "Exchange" not in plan
    files = list(Path(stored.store_dir).glob("data/live_screen_bars-*/*/*.parquet"))
    assert len(files) == len({path.parent for path in files})
    assert spark.read.parquet(*map(str, files)).count() == STOCKS * DAYS


def test_purge_reuses_one_bar_shuffle_for_coverage_check_and_price_load(
    spark, data, plans_written_to
):
    assert_matches_definition(
        JOBS["purge_incomplete_stocks"](spark, data), "purge_incomplete_stocks", data
    )
    (coverage_plan,), (prices_plan,) = plans_written_to("coverage"), plans_written_to(
        "stock_data"
    )
    assert not re.search(
        r"Exchange hashpartitioning\((ticker|stock_id)", coverage_plan + prices_plan
    )
