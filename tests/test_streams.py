"""Check that streaming results match batch results across incremental loads and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lowtide.files import HadoopFileSystem
from lowtide.operators.prices import deduplicate_bars, build_price_table, stock_bars
from lowtide.plans.loads.setup import create_tables
from lowtide.plans.market import Market
from lowtide.streaming.income import LIVE_INCOME_REJECTS, stream_income_upsert
from lowtide.streaming.indicator_state import IndicatorState, affected_prices
from lowtide.streaming.monitor import stream_feed_monitor
from lowtide.streaming.prices import (
    LATEST_QUOTES,
    OVERSOLD_ALERTS,
    stream_latest_quotes,
    stream_oversold_alerts,
    stream_price_indicators,
)
from lowtide.streaming.screen import stream_live_screen
from lowtide.tables import PRICE_BARS, STOCK_DATA
from tests.awkward import BASE_CLOSES
from tests.builders import (
    DAY,
    at,
    make_daily_bars,
    day,
    make_statement_row,
    make_period_entry,
    write_landing_tables,
    make_stock,
    unreadable,
)
from tests.comparison import assert_same_rows

MASTER = [make_stock(1, "AAA"), make_stock(2, "BBB"), make_stock(3, "CCC")]


def test_incremental_load_matches_full_load_with_empty_batches_null_keys_and_duplicate_ids(
    spark, tmp_path, store, stored
):
    master = [
        make_stock(1, "AAA"),
        make_stock(1, "AAA"),
        make_stock(2, "AAA"),
        make_stock(3, "OLD"),
        make_stock(3, "NEW"),
        make_stock(4, "EARLY"),
    ]
    market = Market(spark, write_landing_tables(tmp_path, stocks_master=master), stored)
    state = IndicatorState(market, "prices")
    schema = PRICE_BARS.schema.toNullable()
    # The bars with a null ticker or date are synthetic test cases.
    invalid_bars = [
        (None, DAY, 1.0, 1.0, 1.0, at(1)),
        ("AAA", None, 1.0, 1.0, 1.0, at(1)),
    ]
    invalid_bars += make_daily_bars("EARLY", [1.0], end=day(2000)) + make_daily_bars(
        "UNKNOWN", [1.0]
    )
    closes = [float(close) for close in BASE_CLOSES]
    first_batch = make_daily_bars("AAA", closes) * 2 + make_daily_bars(
        "OLD", closes, end=day(1)
    )
    second_batch = make_daily_bars("NEW", [50.0]) + make_daily_bars(
        "OLD", [9.0], end=day(8), hours=50
    )
    for batch in ([], first_batch + invalid_bars, invalid_bars, second_batch):
        with market.change() as txn:
            series_df = state.advance(txn, spark.createDataFrame(batch, schema))
            txn.upsert(STOCK_DATA, affected_prices(series_df).where("is_affected"))
    bars_df = deduplicate_bars(
        spark.createDataFrame(first_batch + second_batch, schema)
    )
    assert_same_rows(
        store.read(STOCK_DATA),
        build_price_table(stock_bars(bars_df, market.master(), day(100)).distinct()),
    )


def test_stream_reads_file_with_year_old_modification_time(spark, tmp_path, stored):
    stream_latest_quotes(
        spark,
        write_landing_tables(tmp_path, price_bars=make_daily_bars("AAA", [7.0])),
        stored,
    )
    data_dir = write_landing_tables(tmp_path, price_bars=make_daily_bars("BBB", [8.0]))
    one_year_ago = time.time() - timedelta(days=365).total_seconds()
    os.utime(
        max(Path(data_dir, "price_bars.parquet").iterdir()),
        (one_year_ago, one_year_ago),
    )
    assert sorted(
        row.ticker for row in stream_latest_quotes(spark, data_dir, stored).collect()
    ) == ["AAA", "BBB"]


def test_stream_repopulates_tables_after_reset(spark, tmp_path, stored):
    data_dir = write_landing_tables(
        tmp_path, stocks_master=MASTER, price_bars=make_daily_bars("AAA", BASE_CLOSES)
    )
    for _ in range(2):
        assert stream_price_indicators(spark, data_dir, stored).count() == len(
            BASE_CLOSES
        )
        assert stream_feed_monitor(spark, data_dir, stored).first().delivered == len(
            BASE_CLOSES
        )
        create_tables(spark, data_dir, stored)


def test_late_duplicate_reads_only_its_delivery_log_partition(
    spark, tmp_path, store, stored
):
    old_bars, middle_bars, new_bars = (
        make_daily_bars("AAA", [7.0], hours=24 * days) for days in (-400, -200, 0)
    )
    stream_feed_monitor(
        spark, write_landing_tables(tmp_path, price_bars=middle_bars), stored
    )
    middle_partition_files = list(
        Path(store.root).glob("data/feed_monitor_deliveries-*/*/*.parquet")
    )
    stream_feed_monitor(
        spark, write_landing_tables(tmp_path, price_bars=old_bars), stored
    )
    with unreadable(middle_partition_files):
        hourly_stats_df = stream_feed_monitor(
            spark,
            write_landing_tables(tmp_path, price_bars=old_bars + new_bars),
            stored,
        )
    assert hourly_stats_df.orderBy("hour_start").select(
        "delivered", "distinct_rows"
    ).collect() == [(2, 1), (1, 1), (1, 1)]


def test_price_corrections_retract_and_reinstate_alert(spark, tmp_path, store, stored):
    def ingest_and_get_alerts(bars) -> list:
        alerts_df = stream_oversold_alerts(
            spark, write_landing_tables(tmp_path, price_bars=bars), stored
        )
        return alerts_df.select("ticker", "price_date", "price_close").collect()

    write_landing_tables(
        tmp_path,
        stocks_master=MASTER,
        price_bars=make_daily_bars("AAA", BASE_CLOSES, end=DAY - timedelta(days=1)),
    )
    assert ingest_and_get_alerts(make_daily_bars("AAA", [20])) == [("AAA", DAY, 20)]
    assert ingest_and_get_alerts(make_daily_bars("AAA", [45], hours=23)) == []
    assert store.read(OVERSOLD_ALERTS).select("price_date", "stands").collect() == [
        (DAY, False)
    ]
    assert ingest_and_get_alerts(make_daily_bars("AAA", [10], hours=24)) == [
        ("AAA", DAY, 10)
    ]


@pytest.mark.parametrize("published_before_stop", [False, True])
def test_failure_before_or_after_commit_preserves_exactly_once_semantics(
    spark, tmp_path, stored, published_before_stop
):
    bars = make_daily_bars("AAA", [*BASE_CLOSES, None])
    for batch in (bars[:12], bars[8:], bars[:3]):
        data_dir = write_landing_tables(tmp_path, price_bars=batch)
    original_move = HadoopFileSystem.move

    def fail_on_second_commit(fs, source, target):
        is_second_commit = target.endswith("2.json")
        if published_before_stop or not is_second_commit:
            original_move(fs, source, target)
        if is_second_commit:
            raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(HadoopFileSystem, "move", fail_on_second_commit)
        stream_feed_monitor(spark, data_dir, stored)
    hourly_stats_df = stream_feed_monitor(spark, data_dir, stored)
    assert hourly_stats_df.drop("hour_start").collect() == [(28, 21, 20, 1, 20)]


def test_null_or_older_bar_does_not_overwrite_latest_quote(spark, tmp_path, stored):
    stream_latest_quotes(
        spark,
        write_landing_tables(tmp_path, price_bars=make_daily_bars("AAA", [7.0])),
        stored,
    )
    quotes_df = stream_latest_quotes(
        spark,
        write_landing_tables(
            tmp_path, price_bars=make_daily_bars("AAA", [9.0, None], hours=99)
        ),
        stored,
    )
    assert quotes_df.select("price_date", "price_close").collect() == [(DAY, 7.0)]


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path, store, stored):
    data_dir = write_landing_tables(
        tmp_path / "data", price_bars=make_daily_bars("AAA", [7.0])
    )
    write_landing_tables(
        tmp_path / "later", price_bars=make_daily_bars("AAA", [8.0], hours=23)
    )

    def wait_for_close_price(min_version: int) -> float:
        deadline = time.monotonic() + 120
        while (
            store.snapshot().manifest.version < min_version
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        return store.read(LATEST_QUOTES).first().price_close

    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            stream_latest_quotes,
            spark,
            data_dir,
            replace(stored, stream_interval="1 second"),
        )
        try:
            assert wait_for_close_price(1) == 7
            (new_file,) = (tmp_path / "later" / "price_bars.parquet").iterdir()
            (tmp_path / "data" / "price_bars.parquet" / "new.parquet").hardlink_to(
                new_file
            )
            assert wait_for_close_price(2) == 8
        finally:
            for query in spark.streams.active:
                query.stop()
    assert stream_future.result().count() == 1


def test_single_file_source_is_processed_once_in_multiple_batches(
    spark, samples, store, stored
):
    for _ in range(2):
        stream_latest_quotes(spark, str(samples / "sf0.001"), stored)
        assert store.snapshot().manifest.batches == {"latest_quotes": 2}


def test_stale_and_malformed_payloads_do_not_overwrite_income_values(
    spark, tmp_path, store, stored
):
    latest_payload = make_statement_row(
        "AAA", [make_period_entry("2025-12-31", None, 2)], hours=5
    )
    stream_income_upsert(
        spark,
        write_landing_tables(
            tmp_path, stocks_master=MASTER, statement_payloads=[latest_payload]
        ),
        stored,
    )
    # The truncated payload is a synthetic test case.
    late_payloads = [
        make_statement_row(
            "AAA",
            [
                make_period_entry("2025-12-31", 9, 9),
                make_period_entry("2024-12-31", 8, 8),
            ],
        ),
        ("AAA", at(9), "{"),
    ]
    income_df = stream_income_upsert(
        spark, write_landing_tables(tmp_path, statement_payloads=late_payloads), stored
    )
    assert income_df.orderBy("period_end").select(
        "revenue", "net_income"
    ).collect() == [(8, 8), (None, 2)]
    assert store.read(LIVE_INCOME_REJECTS).count() == 1


def test_live_screen_updates_from_price_and_statement_feeds(spark, tmp_path, stored):
    def ingest_and_get_tickers(**rows_by_table) -> list:
        return sorted(
            row.ticker
            for row in stream_live_screen(
                spark, write_landing_tables(tmp_path, **rows_by_table), stored
            ).collect()
        )

    profitable_statements = [
        make_statement_row(ticker, [make_period_entry("2025-12-31", 100, 10)])
        for ticker in ("AAA", "BBB")
    ]
    assert (
        ingest_and_get_tickers(
            stocks_master=MASTER, statement_payloads=profitable_statements
        )
        == []
    )
    assert ingest_and_get_tickers(
        price_bars=make_daily_bars("AAA", BASE_CLOSES)
        + make_daily_bars("BBB", BASE_CLOSES)
    ) == ["AAA", "BBB"]
    assert ingest_and_get_tickers(
        statement_payloads=[
            make_statement_row(
                "AAA", [make_period_entry("2025-12-31", 100, -1)], hours=1
            )
        ]
    ) == ["BBB"]
    assert (
        ingest_and_get_tickers(
            price_bars=make_daily_bars("CCC", [9.0], end=DAY + timedelta(days=1))
        )
        == []
    )
