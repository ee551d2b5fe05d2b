"""Tests for store state after load jobs run in sequence, rerun, or fail."""

from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from lowtide import Settings
from lowtide.catalog import discover_jobs
from lowtide.operators.constraints import ConstraintError
from lowtide.plans.loads import refresh
from lowtide.sinks.store import Store
from lowtide.tables import (
    PRICE_BARS,
    STOCK_DATA,
    STOCK_INCOME_DATA,
    STOCKS_MASTER,
    Table,
)
from tests.awkward import BASE_CLOSES
from tests.builders import (
    DAY,
    at,
    make_daily_bars,
    make_statement_row,
    make_period_entry,
    write_landing_tables,
    make_member_page,
    make_stock,
    make_income_rows,
    unreadable,
)

JOBS = discover_jobs()


@pytest.fixture
def data(tmp_path) -> str:
    """Write synthetic stocks: two valid, one newly listed, and three lacking prices, revenue or a parsable statement."""
    tickers = ("AAA", "BBB", "BLANK", "ZERO", "BROKEN")
    annual_periods = [
        make_period_entry("2025-12-31", 100, 10),
        make_period_entry("2024-12-31", 90, 9),
    ]
    return write_landing_tables(
        tmp_path / "data",
        stocks_master=[
            make_stock(10 * n, ticker, flagged=ticker == "AAA")
            for n, ticker in enumerate(tickers, start=1)
        ],
        stock_income_data=make_income_rows(
            [(10, "annual", "2020-12-31", 5, 1), (10, "annual", "2024-12-31", 5, 1)], 7
        ),
        price_bars=[
            *(
                bar
                for ticker in ("AAA", "BBB", "ZERO", "BROKEN", "NEW")
                for bar in make_daily_bars(ticker, BASE_CLOSES)
            ),
            *make_daily_bars("BLANK", [None] * 3),
        ],
        price_panels=[
            (
                1,
                at(30),
                ["AAA"],
                "Date,AAA__Close,AAA__High\n2026-04-19,30,30\n2026-04-21,47,47",
            )
        ],
        statement_payloads=[
            *(
                make_statement_row(ticker, annual_periods)
                for ticker in ("AAA", "BBB", "BLANK", "NEW")
            ),
            make_statement_row("ZERO", [make_period_entry("2025-12-31", 0, 10)]),
            ("BROKEN", at(0), "Too many requests"),
        ],
        index_pages=[(1, "list", at(0), make_member_page("bbb", "BBB", "NEW", "ZZZ"))],
        symbol_lines=[
            ("listed_1.txt", n, text)
            for n, text in enumerate(["Symbol", "NEW|New", "ZERO", "A.B"], 1)
        ],
    )


def collect_tables(store: Store, table_names=None) -> dict[str, list]:
    snapshot = store.snapshot()
    return {
        name: sorted(snapshot.read(snapshot.table(name)).collect(), key=repr)
        for name in table_names or snapshot.manifest.tables
    }


@pytest.mark.parametrize(
    ("name", "table", "counts"),
    [
        ("income_load", STOCK_INCOME_DATA, {"rows_loaded": 7, "failures": 1}),
        ("income_merge", STOCK_INCOME_DATA, {"rows": 8}),
        ("master_build", STOCKS_MASTER, {"stocks": 2, "rejected_lines": 1}),
        ("master_merge", STOCKS_MASTER, {"stocks": 6}),
        ("default_sector", STOCKS_MASTER, {"stocks": 5}),
        ("index_flag_refresh", STOCKS_MASTER, {"stocks": 5, "stocks_flagged": 1}),
        ("create_tables", STOCK_INCOME_DATA, {"stocks": 5, "income_rows": 2}),
        (
            "purge_incomplete_stocks",
            STOCK_INCOME_DATA,
            {
                "stocks_purged": 2,
                "stocks_kept": 3,
                "income_rows_kept": 4,
                "price_rows_kept": 60,
            },
        ),
    ],
)
def test_job_reports_counts_and_is_idempotent(
    spark, data, store, stored, name, table, counts
):
    JOBS[name](spark, data, stored)
    assert store.snapshot().manifest.counts == counts
    first_run = collect_tables(store, [table.name])
    JOBS[name](spark, data, stored)
    assert collect_tables(store, [table.name]) == first_run


@pytest.mark.parametrize("name", ["income_load", "statement_scan"])
def test_unreadable_payloads_are_quarantined(spark, data, store, stored, name):
    JOBS[name](spark, data, stored)
    assert [
        row.ticker for row in store.read(Table("unreadable_payloads")).collect()
    ] == ["BROKEN"]


def test_empty_member_list_leaves_index_flags_unchanged(spark, tmp_path, store, stored):
    pages = [(1, "list", at(0), make_member_page())]
    data_dir = write_landing_tables(
        tmp_path, stocks_master=[make_stock(1, "AAA", flagged=True)], index_pages=pages
    )
    JOBS["create_tables"](spark, data_dir, stored)
    with pytest.raises(ConstraintError, match="No page lists"):
        JOBS["index_flag_refresh"](spark, data_dir, stored)
    assert store.read(STOCKS_MASTER).first().sp500_flag


def test_duplicate_ticker_blocks_master_publish(spark, tmp_path, store, stored):
    data_dir = write_landing_tables(
        tmp_path, stocks_master=[make_stock(1, "AAA"), make_stock(2, "AAA")]
    )
    with pytest.raises(ConstraintError, match="repeated ticker"):
        JOBS["master_merge"](spark, data_dir, stored)
    assert store.snapshot().manifest.version == 0


def test_master_build_rejects_reassigning_referenced_ids(spark, data, stored):
    JOBS["create_tables"](spark, data, stored)
    with pytest.raises(ConstraintError, match="wrong stocks"):
        JOBS["master_build"](spark, data, stored)


def test_interrupted_refresh_publishes_nothing_and_retry_matches_clean_run(
    spark, data, store, stored, tmp_path
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    JOBS["create_tables"](spark, data, stored)
    before = collect_tables(store)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(refresh, "screen", raise_interrupt)
        refresh.daily_refresh(spark, data, stored)
    assert collect_tables(store) == before

    baseline_store = Store(spark, str(tmp_path / "unbroken"))
    refresh.daily_refresh(spark, data, replace(stored, store_dir=baseline_store.root))
    refresh.daily_refresh(spark, data, stored)
    after = collect_tables(store)
    assert after == collect_tables(baseline_store)
    assert after["failed_tickers"] == [
        ("BLANK", "prices", "no_prices"),
        ("BROKEN", "income", "unreadable"),
    ]
    assert [row.stock_id for row in after["purged_stocks"]] == [30, 40]
    (counts,) = after["load_counts"]
    assert (
        counts.price_rows_loaded,
        counts.income_rows_loaded,
        counts.stocks_passed,
    ) == (103, 9, 3)


def test_stock_screen_applies_custom_settings(spark, data):
    settings = Settings(
        start_date=DAY - timedelta(days=4),
        price_date=DAY - timedelta(days=1),
        period_end=date(2024, 12, 31),
        min_price=Decimal("43.99"),
    )
    actual_df = JOBS["stock_screen"](spark, data, settings).select(
        "ticker", "price_close", "week_52_high", "rsi", "revenue"
    )
    assert actual_df.collect() == [("AAA", 44, 45, None, 90), ("BBB", 44, 45, None, 90)]
    assert JOBS["stock_screen"](
        spark, data, replace(settings, min_price=Decimal(44))
    ).isEmpty()


def test_refresh_is_idempotent_and_preserves_purged_stock_ids(
    spark, data, store, stored
):
    refresh.daily_refresh(spark, data, stored)
    first_run = collect_tables(store)
    assert [row.ticker for row in first_run["retired_stocks"]] == ["BLANK", "ZERO"]
    refresh.daily_refresh(spark, data, stored)
    assert collect_tables(store) == first_run

    def refresh_and_get_ids(**landing_tables) -> dict[str, int]:
        refresh.daily_refresh(
            spark, write_landing_tables(Path(data), **landing_tables), stored
        )
        return {row.ticker: row.stock_id for row in store.read(STOCKS_MASTER).collect()}

    valid_periods = [make_period_entry("2025-12-31", 100, 10)]
    empty_periods = [make_period_entry("2025-12-31")]
    updated_payloads = [
        make_statement_row("ZERO", valid_periods, hours=1),
        make_statement_row("NEW", empty_periods, hours=1),
    ]
    assert refresh_and_get_ids(statement_payloads=updated_payloads) == {
        "AAA": 10,
        "BBB": 20,
        "ZERO": 40,
        "BROKEN": 50,
    }
    assert (
        refresh_and_get_ids(symbol_lines=[("listed_2.txt", 2, "LATER|Later")])["LATER"]
        == 52
    )


def test_noop_purge_does_not_rewrite_price_files(spark, data, store, stored):
    JOBS["purge_incomplete_stocks"](spark, data, stored)
    folders = store.snapshot().folders(STOCK_DATA)
    assert not any(
        row.purged
        for row in JOBS["purge_incomplete_stocks"](spark, data, stored).collect()
    )
    assert store.snapshot().folders(STOCK_DATA) == folders
    assert store.snapshot().manifest.counts["price_rows_kept"] == 60


def test_purge_uses_252_bar_window_for_52_week_high(spark, tmp_path):
    bars = make_daily_bars("RECENT", [9.0, *[None] * 251]) + make_daily_bars(
        "STALE", [None, 9.0, *[None] * 252]
    )
    future_bars = make_daily_bars("STALE", [9.0], end=DAY + timedelta(days=1))
    data_dir = write_landing_tables(
        tmp_path,
        stocks_master=[make_stock(1, "RECENT"), make_stock(2, "STALE")],
        price_bars=bars + future_bars,
    )
    report_df = JOBS["purge_incomplete_stocks"](spark, data_dir).select(
        "ticker", "price_rows_deleted", "price_rows_kept"
    )
    assert sorted(report_df.collect()) == [("RECENT", 0, 252), ("STALE", 255, 0)]


def test_create_tables_keeps_invalid_rows_and_reports_violations(
    spark, tmp_path, store, stored, caplog
):
    data_dir = write_landing_tables(
        tmp_path,
        stocks_master=[
            make_stock(1, "AAA"),
            make_stock(2, "AAA"),
            make_stock(3, "A" * 17),
        ],
    )
    JOBS["create_tables"](spark, data_dir, stored)
    assert store.snapshot().manifest.counts == {
        "stocks": 3,
        "income_rows": 0,
        "stocks_master_rules_broken": 2,
    }
    assert "repeated ticker" in caplog.text and "ticker longer than 16" in caplog.text


def test_ledger_never_reuses_deleted_ids(spark, tmp_path, store, stored):
    data_dir = write_landing_tables(
        tmp_path / "data",
        stocks_master=[
            make_stock(2, "AAA"),
            make_stock(5, "GONE"),
            make_stock(7, "ZERO"),
            make_stock(9, "ZERO"),
        ],
        statement_payloads=[
            make_statement_row(ticker, [make_period_entry("2025-12-31", 0, 1)])
            for ticker in ("GONE", "ZERO")
        ],
        symbol_lines=[
            ("listed_1.txt", n, text)
            for n, text in enumerate(["Symbol", "ZERO", "NEW", "AAA"], 1)
        ],
    )
    for _ in range(2):
        assert sorted(JOBS["stock_id_ledger"](spark, data_dir, stored).collect()) == [
            (2, "AAA", "kept", None),
            (5, "GONE", "retired", None),
            (7, "ZERO", "retired", None),
            (9, "ZERO", "retired", None),
            (10, "NEW", "new", None),
            (11, "ZERO", "relisted", 9),
        ]
        assert sorted(row.stock_id for row in store.read(STOCKS_MASTER).collect()) == [
            2,
            10,
            11,
        ]


def test_rekeyed_publish_uses_target_store_ids(spark, data, tmp_path):
    settings = Settings(target_store_dir=str(tmp_path / "target"))
    write_landing_tables(
        Path(data), stocks_master=[make_stock(2, "OTHER"), make_stock(60, "ZERO")]
    )
    for _ in range(2):
        assert sorted(JOBS["rekeyed_publish"](spark, data, settings).collect()) == [
            (2, "OTHER", None, 0, 0, None, None, 0),
            (10, "AAA", None, 0, 0, None, None, 22),
            (20, "BBB", None, 0, 0, None, None, 22),
            (30, "BLANK", None, 0, 0, None, None, 5),
            (40, "ZERO", 2, 20, 1, BASE_CLOSES[-1], 0, 0),
            (50, "BROKEN", None, 0, 0, None, None, 20),
            (60, "ZERO", None, 0, 0, None, None, 21),
        ]
        write_landing_tables(Path(data), symbol_lines=[("listed_2.txt", 2, "AAA")])
    assert Store(spark, settings.target_store_dir).read(STOCK_DATA).groupBy(
        "stock_id"
    ).count().collect() == [(2, 20)]


def test_checked_append_quarantines_rows_with_first_rejection_reason(
    spark, tmp_path, store, stored
):
    lines = [
        "Symbol",
        "AAA",
        "new|New",
        "NEW|Again",
        "|Nameless",
        "A.B" * 9,
        "X" * 17,
        "WIDE",
    ]
    annual_periods = [
        make_period_entry("2025-12-31", 5, 1),
        make_period_entry("2024-12-31", 5, 1),
        make_period_entry("2023-12-31", 5, -1e18),
    ]
    data_dir = write_landing_tables(
        tmp_path / "data",
        stocks_master=[make_stock(4, "AAA")],
        stock_income_data=make_income_rows([(4, "annual", "2024-12-31", 9, 9)], 7),
        company_profiles=[("WIDE", at(0), None, "s" * 129)],
        symbol_lines=[("listed_1.txt", n, text) for n, text in enumerate(lines, 1)],
        statement_payloads=[
            make_statement_row("AAA", annual_periods),
            make_statement_row("NEW", annual_periods[:1]),
            make_statement_row("WIDE", annual_periods[1:]),
        ],
    )
    assert sorted(JOBS["checked_append"](spark, data_dir, stored).collect()) == [
        ("stock_income_data", "AAA", "appended", 1, 2),
        ("stock_income_data", "AAA", "duplicate_key", 1, 2),
        ("stock_income_data", "AAA", "too_large", 1, 2),
        ("stock_income_data", "NEW", "appended", 1, 1),
        ("stock_income_data", "WIDE", "no_master", 1, 0),
        ("stock_income_data", "WIDE", "too_large", 1, 0),
        ("stocks_master", "", "bad_symbol", 1, 0),
        ("stocks_master", "A.B" * 9, "bad_symbol", 1, 0),
        ("stocks_master", "AAA", "duplicate_key", 1, 1),
        ("stocks_master", "NEW", "appended", 1, 1),
        ("stocks_master", "NEW", "duplicate_key", 1, 1),
        ("stocks_master", "WIDE", "too_large", 1, 0),
        ("stocks_master", "X" * 17, "too_large", 1, 0),
    ]
    first_run = collect_tables(store)
    assert [row[:3] for row in first_run["stocks_master"]] == [
        (4, "AAA", None),
        (5, "NEW", "New"),
    ]
    assert [(*row[:2], row.revenue) for row in first_run["stock_income_data"]] == [
        (7, 4, 9),
        (8, 4, 5),
        (9, 5, 5),
    ]
    assert len(first_run.pop("append_rejects")) == 10
    assert (
        JOBS["checked_append"](spark, data_dir, stored)
        .where("outcome = 'appended'")
        .isEmpty()
    )
    assert collect_tables(store, first_run) == first_run


def test_banned_characters_and_pullback_edges_are_configurable(spark, data):
    master_df = JOBS["master_build"](spark, data, Settings(banned_characters="Z"))
    assert sorted(row.ticker for row in master_df.collect()) == ["A.B", "NEW"]
    detail_df = JOBS["ticker_detail"](
        spark, data, Settings(pullback_edges=(-3, -2, -1, 99))
    ).where("ticker = 'AAA'")
    assert detail_df.first().pullback_category == "Deep"
