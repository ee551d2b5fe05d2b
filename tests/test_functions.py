"""Tests for column expressions, checked against exact arithmetic."""

import random
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction
from math import floor, inf, nan

import pytest
from pyspark.sql.functions import array, col, struct, unix_seconds

from lowtide.functions import dates, margins, numbers, signals, text
from lowtide.tables import AMOUNT_TYPE, PRICE_TYPE, RSI_TYPE


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column, schema: str, rows) -> list:
        tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            value
            for (value,) in spark.createDataFrame(tuples, schema)
            .select(column)
            .collect()
        ]

    return evaluate_column


@pytest.mark.parametrize("decimal_type", [PRICE_TYPE, RSI_TYPE, AMOUNT_TYPE])
def test_to_decimal_matches_try_cast(evaluate, decimal_type):
    rng = random.Random(1)
    values = [rng.uniform(-1, 1) * 10 ** rng.randint(-6, 19) for _ in range(3000)]
    values += [
        (rng.randint(-(10**n), 10**n) + 0.5) / 10**decimal_type.scale
        for n in range(15)
        for _ in range(100)
    ]
    values += [None, nan, inf, -inf, -0.0, 9999.995, 1e300]
    comparison_col = array(
        numbers.to_decimal("x", decimal_type), col("x").try_cast(decimal_type)
    )
    assert all(
        actual == expected
        for actual, expected in evaluate(comparison_col, "x double", values)
    )


def test_finite_or_null_rejects_nan_infinity_and_values_at_limit(evaluate):
    values = [nan, inf, -inf, None, -10.0, 9.5]
    assert evaluate(numbers.finite_or_null("x"), "x double", values) == [
        None,
        None,
        None,
        None,
        -10.0,
        9.5,
    ]
    assert evaluate(numbers.finite_or_null("x", 10), "x double", values) == [
        None
    ] * 5 + [9.5]


def test_rsi_bands_include_their_upper_bound(evaluate):
    bands = {
        "Extremely Oversold": [0.0, 20.0],
        "Oversold": [20.01, 30.0],
        "Neutral": [30.01, 70.0],
        "Overbrought": [70.01, 80.0],
        "Extremely Overbrought": [80.01, 100.0],
        "Unknown": [None, -0.01, 100.01],
    }
    values = [value for band in bands.values() for value in band]
    assert evaluate(signals.rsi_level(), "rsi double", values) == [
        name for name in bands for _ in bands[name]
    ]


def test_pullback_on_boundary_maps_to_deeper_category(evaluate):
    expected = {
        "11": "Near High",
        "9.7851": "Near High",
        "9.785": "Mild",
        "9.27": "Moderate",
        "8.2401": "Moderate",
        "8.24": "Deep",
        "6.18": "Severe",
    }
    rows = [(Decimal(close), Decimal("10.3")) for close in expected] + [
        (None, Decimal(1)),
        (Decimal(1), Decimal(0)),
    ]
    actual = evaluate(
        signals.pullback_category(),
        "price_close decimal(18,4), week_52_high decimal(18,4)",
        rows,
    )
    assert actual == [*expected.values(), "Unknown", "Unknown"]


AMOUNTS_SCHEMA = "net_income decimal(20,2), revenue decimal(20,2)"


def test_rounded_margin_is_exact_near_rounding_ties(evaluate):
    rng = random.Random(2)
    cents = [
        (rng.randint(-(10**12), 10**12), rng.randint(10**7, 10**13)) for _ in range(500)
    ]
    cents += [
        (sign * 10**15, 2 * 10**19 + offset)
        for sign in (1, -1)
        for offset in (-1, 0, 1)
    ]
    actual = evaluate(
        margins.rounded_margin(),
        AMOUNTS_SCHEMA,
        [(Decimal(n) / 100, Decimal(r) / 100) for n, r in cents],
    )
    expected = [
        Decimal(floor(Fraction(abs(n) * 10_000, r) + Fraction(1, 2))).copy_sign(n) / 100
        for n, r in cents
    ]
    assert actual == expected


@pytest.mark.parametrize(
    ("net_income", "revenue", "shown", "verdict"),
    [
        (-1, 200, "-0.50%", "Not Profitable"),
        (-1, 2 * 10**9, "0.00%", "Not Profitable"),
        (0, 100, "0.00%", "Profitable"),
        (-10, -100, "10.00%", "Profitable"),
        (-5, 0, "%", "Profitable"),
        (-5, None, "%", "Profitable"),
        (-(10**6), 1, "%", "Not Profitable"),
    ],
)
def test_margin_formatting_and_profitability(
    evaluate, net_income, revenue, shown, verdict
):
    result_col = array(
        margins.format_margin(margins.rounded_margin()), margins.profitability()
    )
    row = (Decimal(net_income), None if revenue is None else Decimal(revenue))
    assert evaluate(result_col, AMOUNTS_SCHEMA, [row]) == [[shown, verdict]]


def test_ticker_normalization_only_affects_ascii_letters_dots_and_spaces(evaluate):
    assert evaluate(text.normalize_ticker("t"), "t string", [" brß ", "\tı"]) == [
        "BRß",
        "\tı",
    ]
    assert evaluate(text.normalize_index_symbol("t"), "t string", ["b.a", "X.Y.Z"]) == [
        "B-A",
        "X-Y-Z",
    ]


def test_parse_iso_date_accepts_only_complete_valid_dates(evaluate):
    texts = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024",
        " 2024-02-29",
        "2024-02-29\n",
        "0000-01-01",
        None,
    ]
    assert (
        evaluate(dates.parse_iso_date("t"), "t string", texts)
        == [date(2024, 2, 29)] + [None] * 7
    )


def test_timestamps_round_in_utc_including_before_epoch(evaluate):
    timestamps = [
        datetime(2026, 1, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    rounded_col = struct(
        dates.to_utc_date("t"),
        dates.ceil_to_utc_date("t"),
        unix_seconds(dates.truncate_to_utc_hour("t")),
    )
    assert evaluate(rounded_col, "t timestamp", timestamps) == [
        (date(2026, 1, 1), date(2026, 1, 1), timestamps[0].timestamp()),
        (date(1969, 12, 31), date(1970, 1, 1), -3600),
    ]
