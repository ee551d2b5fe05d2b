"""Round-trip tests for text files and an in-process embedded database."""

import pytest
from lowtide.sources.landing import get_landing_path, read_landed
from lowtide.sources.price_files import FILE_FORMATS, read_bar_files, write_bar_files
from lowtide.sources.symbols import read_symbol_files
from lowtide.tables import PRICE_BARS, STOCK_INCOME_DATA, STOCKS_MASTER, SYMBOL_LINES
from tests.awkward import BASE_CLOSES, price_bars
from tests.builders import (
    make_daily_bars,
    make_statement_row,
    make_period_entry,
    write_landing_tables,
    make_stock,
)
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_bar_files_round_trip(spark, tmp_path, file_format):
    edge_case_bars = [
        bar
        for ticker in ("NA", "NULL", "\\N", '"', "\r")
        for bar in make_daily_bars(ticker, [1e-300])
    ]
    bars_df = read_landed(
        spark,
        write_landing_tables(
            tmp_path / "data", price_bars=price_bars() + edge_case_bars
        ),
        PRICE_BARS,
    )
    write_bar_files(
        bars_df, get_landing_path(str(tmp_path), PRICE_BARS, file_format), file_format
    )
    actual_df = read_landed(spark, str(tmp_path), PRICE_BARS)
    assert_same_rows(actual_df, bars_df)
    assert actual_df.exceptAll(bars_df).isEmpty()


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_empty_directory_returns_empty_dataframe_with_schema(
    spark, tmp_path, file_format
):
    bars_df = read_bar_files(spark, str(tmp_path), file_format)
    assert (bars_df.collect(), bars_df.schema.simpleString()) == (
        [],
        PRICE_BARS.schema.simpleString(),
    )


def test_reads_symbol_files_in_exchange_format(spark, tmp_path):
    symbols_dir = tmp_path / "symbol_lines.txt"
    symbols_dir.mkdir()
    (symbols_dir / "listed.txt").write_bytes(
        "Symbol|Name\r\nNA|Añil\r\nFile Creation Time".encode()
    )
    (symbols_dir / "other.txt").write_bytes(b"ACT Symbol|Name\nB.A|Bee")
    assert sorted(
        read_landed(spark, str(tmp_path), SYMBOL_LINES).where("line_no = 2").collect()
    ) == [
        ("listed.txt", 2, "NA|Añil"),
        ("other.txt", 2, "B.A|Bee"),
    ]


@pytest.fixture
def small_splits(spark):
    """Lower the maximum partition size so that files of a few kilobytes are split."""
    config_key = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(config_key, "1000")
    yield
    spark.conf.unset(config_key)


@pytest.mark.parametrize(("ticker", "is_split"), [('A,"B\r', True), ("A\nB", False)])
def test_large_csv_is_split_unless_multiline(
    spark, tmp_path, small_splits, ticker, is_split
):
    rows = [
        bar
        for symbol in (ticker, "", " NA ", "#")
        for bar in make_daily_bars(symbol, [1.5, None] * 10)
    ]
    bars_df = read_landed(
        spark, write_landing_tables(tmp_path / "data", price_bars=rows), PRICE_BARS
    )
    write_bar_files(bars_df.coalesce(1), str(tmp_path / "bars"), "csv")
    actual_df = read_bar_files(spark, str(tmp_path / "bars"), "csv")
    assert_same_rows(actual_df, bars_df)
    assert (
        actual_df.selectExpr("spark_partition_id()").distinct().count() > 1
    ) == is_split


def test_split_symbol_file_preserves_line_numbers(
    spark, tmp_path, small_splits, many_partitions
):
    lines = [f"S{line_no}|Name" if line_no % 7 else "" for line_no in range(1, 501)]
    for name in ("listed.txt", "other.txt"):
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    expected = [
        (name, *line)
        for name in ("listed.txt", "other.txt")
        for line in enumerate(lines, 1)
    ]
    assert sorted(read_symbol_files(spark, str(tmp_path)).collect()) == expected


@pytest.fixture
def data(tmp_path) -> str:
    return write_landing_tables(
        tmp_path,
        stocks_master=[make_stock(3, "AAA")],
        price_bars=make_daily_bars("AAA", [*BASE_CLOSES, None]),
        statement_payloads=[
            make_statement_row("AAA", [make_period_entry("2025-12-31", 100.5, None)])
        ],
    )
