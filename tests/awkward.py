"""Edge-case market data. All of it is synthetic, including the malformed payloads and pages."""

import json
from datetime import date, timedelta
from math import inf, nan, sin

from tests.builders import (
    DAY,
    at,
    make_daily_bars,
    make_statement_row,
    make_period_entry,
    make_member_page,
    split,
    make_stock,
    make_income_rows,
)

BASE_CLOSES = [
    50,
    52,
    51,
    54,
    53,
    49,
    50,
    47,
    48,
    45,
    46,
    44,
    47,
    43,
    42,
    45,
    41,
    40,
    44,
    46,
]
VOLATILE_CLOSES = [
    *BASE_CLOSES,
    *range(45, 20, -3),
    None,
    20,
    20,
    *range(22, 90, 6),
    *range(88, 10, -7),
    0,
    11,
]

# Maps each ticker to (closes, highs, 2025 revenue, 2025 net income).
CASES = {
    "BASE": (BASE_CLOSES, None, 2e9, 2e8),
    "NINE": (BASE_CLOSES, None, 2e9, 1.8e8),
    "TIE": (BASE_CLOSES, None, 2e9, 1.8e8),
    "lower": (VOLATILE_CLOSES, None, 800, 1),
    "PAD ": (VOLATILE_CLOSES[:34], None, 800, -1),
    'A,"Q" \\': (list(range(6, 26)), None, -100, -10),
    "ÄÖ😀": (list(range(40, 20, -1)), None, 0.01, 9e17),
    "#TWO\r\nLINES\n": ([7.0] * 20, None, None, 5),
    "": ([9.0], None, 0, 5),
    "FIVE": ([5.00004] * 3, None, 100, 10),
    "OVERFIVE": ([5.00006] * 3, None, 100, 0),
    "TINYLOSS": (BASE_CLOSES, None, 2e9, -1),
    "BLANK": ([None, nan, None], None, 100, 10),
    "NOHIGH": ([8.0, 9.0], [nan, None], 100, 10),
    "HUGE": ([*BASE_CLOSES, 1e14, inf, -inf, -1e15, 99.03125], None, 1e18, 0.125),
    "EDGE5": ([95.0], [100.0], 3, 1),
    "EDGE20": ([*range(30, 10, -1), 8.24], [10.3] * 21, 3, 2),
    "EDGE40": ([60.0], [100.0], 100, None),
    "ZEROHIGH": ([6.0], [0.0], 100, 10),
    "NEGHIGH": ([-3.0, 6.0], [-4.0, -4.0], 100, 10),
    "DELISTED": ([*BASE_CLOSES, *[None] * 600], None, 100, 10),
    "RESTLESS": (
        [None if n % 53 == 0 else 9 + 4 * sin(n / 7) + sin(n * n) for n in range(500)],
        None,
        100,
        10,
    ),
    "STALE": ([3, 3, nan, 3, 3, 3, 4, 4, 4, 4, 5, 5, 5, 5, 5], None, 100, 10),
}
FIRST_ID = 900_000
STOCK_ID_BY_TICKER = {ticker: FIRST_ID + 2 * n for n, ticker in enumerate(CASES)}

MALFORMED_PAYLOADS = (
    None,
    "",
    "null",
    "[]",
    "[{}]",
    '"text"',
    "{} trailing",
    "{}}",
    '{"annual": []},"error":"rate limit"',
    '{},"statement":{}',
    '{},"seal":1} trailing',
    '{"annual": [',
    "{'annual': []}",
    '{"annual": {}}',
    '{"annual": [5]}',
    '{"annual": [{"period_end": 20251231}]}',
    '{"annual": [{"period_end": "2025-12-31", "items": [{"name": 5}]}]}',
    '{"annual": [{"period_end": "2025-12-31", "items": [{"name": "Net Income", "value": "5"}]}]}',
)
PAYLOADS_WITHOUT_PERIODS = (
    "{}",
    ' {"annual": null, "name": 5, "corrupt": "x"} ',
    '{"quarterly": [null, {"items": [null]}]}',
)

NAMES = (
    "Ärzte Co - Class A",
    " ärzte co - Class B - Voting",
    "Arzte Co",
    "",
    " - Common",
    " - Other",
    None,
)
SECTORS = ("Retail", "Retail ", "retail", None, "", "  ", "\t", "Uncategorized", "All")


def stocks_master() -> list[tuple]:
    case_stocks = [
        make_stock(
            STOCK_ID_BY_TICKER[ticker],
            ticker,
            NAMES[n] if n < len(NAMES) else ticker,
            None,
            SECTORS[n % len(SECTORS)],
            n % 3 == 0,
        )
        for n, ticker in enumerate(CASES)
    ]
    extra_tickers = [
        f"BAD{n}" for n in range(len(MALFORMED_PAYLOADS + PAYLOADS_WITHOUT_PERIODS))
    ] + ["TWICE", "JUNE", "EARLY", "PANEL"]
    return case_stocks + [
        make_stock(FIRST_ID + 100 + n, ticker) for n, ticker in enumerate(extra_tickers)
    ]


def price_bars() -> list[tuple]:
    bars = [
        bar
        for ticker, (closes, highs, *_) in CASES.items()
        for bar in make_daily_bars(ticker, closes, highs)
    ]
    intraday_updates = [
        ("BASE", DAY, close, 60.0, None, at(9 + n / 17))
        for n, close in enumerate([1.0, 1.0, nan, None, 4.0] * 9)
    ]
    return [
        *bars,
        *bars[:25],
        *intraday_updates,
        *intraday_updates[:3],
        *make_daily_bars("JUNE", BASE_CLOSES),
        *make_daily_bars("TWICE", BASE_CLOSES, end=DAY + timedelta(days=2), hours=-1),
        *make_daily_bars("TWICE", [None], end=DAY - timedelta(days=2), hours=9000),
        *make_daily_bars("EARLY", [1.0, 2.0], end=date(2022, 12, 31)),
        *make_daily_bars(" base", [10.0, 15.0, 22.6, 0.1 + 0.2], end=date(2026, 2, 1)),
        (" base", DAY, 5.0, 4.0, 6.0, at(0)),
    ]


def statement_payloads() -> list[tuple]:
    valid_rows = [
        make_statement_row(ticker, [make_period_entry("2025-12-31", *amounts)])
        for ticker, (_, _, *amounts) in CASES.items()
    ]
    unusable_rows = [
        (f"BAD{n}", at(1), payload)
        for n, payload in enumerate(MALFORMED_PAYLOADS + PAYLOADS_WITHOUT_PERIODS)
    ]
    line_items = [
        {"name": name, "value": n}
        for n, name in enumerate(["net income", "Net Income", "Net Income"])
    ]
    edge_case_periods = [
        {"period_end": "2025-12-31T23:00:00-05:00", "items": line_items},
        make_period_entry("2025-12-31", 9, 9),
        {"period_end": "2024-12-31"},
        make_period_entry("2024-12-31", 9, 9),
        *(
            make_period_entry(period_end, 1, 1)
            for period_end in (
                "2025-02-30",
                "2025-1-5",
                "2025",
                " 2025-12-31",
                "TTM",
                None,
            )
        ),
    ]
    return [
        *valid_rows,
        *valid_rows[:2],
        *unusable_rows,
        make_statement_row("BAD1", [make_period_entry("2025-12-31", 1, 1)]),
        make_statement_row(
            "TWICE", edge_case_periods, [make_period_entry("2025-12-31", 4, None)]
        ),
        *(
            make_statement_row(
                "TWICE",
                [make_period_entry("2025-12-31", n // 2 or None, 1)],
                hours=-5 * n,
            )
            for n in range(1, 7)
        ),
        make_statement_row(
            "JUNE",
            [
                make_period_entry("2026-06-30", 5, -1),
                make_period_entry("2026-04-10", 5, 1),
                make_period_entry("2025-06-30", 5, -1),
            ],
        ),
        (
            "twice ",
            at(0),
            json.dumps({"annual": [make_period_entry("2025-12-31", 1, 1)] * 2}),
        ),
    ]


def stock_income_data() -> list[tuple]:
    base_id, tie_id, five_id, huge_id = (
        STOCK_ID_BY_TICKER[ticker] for ticker in ("BASE", "TIE", "FIVE", "HUGE")
    )
    quarter_ends = [
        f"{year}-{month_day}"
        for year in (2023, 2024)
        for month_day in ("03-31", "06-30", "09-30", "12-31")
    ]
    rows = [
        *(
            (base_id, "quarterly", end, 25, None if end == "2024-06-30" else 1)
            for end in quarter_ends
        ),
        *(
            (tie_id, "quarterly", end, 0, 1)
            for end in quarter_ends
            if end != "2024-03-31"
        ),
        *(
            (base_id, "annual", f"{year}-12-31", 100, 4)
            for year in (2019, 2020, 2022, 2023, 2024)
        ),
        (base_id, "annual", "2025-12-31", 2e9, 2e8),
        (base_id, "Annual", "2021-12-31", 100, 4),
        (tie_id, "annual", "2023-12-31", 0, 5),
        (tie_id, "annual", "2022-12-31", 100, 4),
        (tie_id, "annual", "2022-12-20", 77, 7),
        (tie_id, "annual", "2025-12-31", None, 1.8e8),
        (five_id, "annual", "2022-12-20", 77, 7),
        (five_id, "annual", "2023-12-05", 800, -1),
        (five_id, "annual", "2024-12-20", 2e9, -1),
        (huge_id, "annual", "2023-12-31", 0, 5),
        (huge_id, "annual", "2024-12-31", 0.01, 9e17),
        (-1, "annual", "2022-12-31", 100, 4),
    ]
    return make_income_rows(rows, first_id=FIRST_ID)


def price_panels() -> list[tuple]:
    wide_csv = (
        "Date,BASE__Low,BASE__Close,BASE__Close,note,PANEL__Volume,X___Close,A__B__High,__Close,TIE__close\r\n"
        "2026-04-21,1,2,3,4,5,6,7,8,9,10,11\r\n"
        "# request throttled\r\n"
        "2026-04-19,nan,1e1,,x,,inf,1d\r\n"
        "2026-04-21,1.5,,3\r\n"
        "2026-02-30,1,1\n2026-04-22 ,1,1\n\n2022-01-03,1,1"
    )
    panels = [
        (at(-500), ["BASE", "GONE", "GONE", None, "base", "LATER"], wide_csv),
        (at(-600), ["BASE"], "Date,BASE__Close,GONE__Close\n2026-04-19,99,1"),
        (at(-500), None, "Date,BASE__Close\n2026-04-21,47"),
        (at(30), [], "Date,LATER__Open"),
        *(
            (at(0), ["BASE", "LATER"], body)
            for body in (None, "", "Dates,BASE__Close\n2026-04-21,1", "Date")
        ),
    ]
    rows = [(FIRST_ID + n, *panel) for n, panel in enumerate(panels)]
    return rows + rows[:1]


def index_pages() -> list[tuple]:
    complex_html = (
        '<tablet></tablet><TABLE class="colspan"><thead><TR><TH>Former Symbol</TH><td> <a>Symbol</a>\n</td>'
        "<th>Symbol</th></TR></thead><tr><td>rowspan=2</td><th><b>pad</b></th><td>X</td></tr><tr><td>short</td></tr>"
        "<tr><td></td><td>b.c.d</td></tr><tr><td></td><td>B-C-D</td></tr><tr><td></td><td>A&amp;B$</td></tr></TABLE >"
    )
    invalid_pages = (
        None,
        "<p>Service unavailable</p>",
        make_member_page("BASE").removesuffix("</table>"),
        make_member_page(make_member_page("BASE")),
        make_member_page("BASE").replace("<td>", "<td ROWSPAN=2>"),
        "<table></table>" + make_member_page("BASE"),
        make_member_page("BASE").replace("Symbol", "symbol"),
        make_member_page(" ", "<b></b>"),
    )
    snapshots = (
        ("BASE", "TIE"),
        ("BASE",),
        ("BASE", "TIE"),
        ("BASE", "TIE"),
        ("TIE", "Lower", "ZZZ"),
    )
    pages = [
        *(
            ("a", at(hours), make_member_page(*symbols))
            for hours, symbols in zip((-240, -120, -119, -100, -24), snapshots)
        ),
        *(("a", at(n - 110), html) for n, html in enumerate(invalid_pages)),
        ("a", at(5), None),
        ("b", at(-200), make_member_page("BASE")),
        ("b", at(-47.9), make_member_page("NINE")),
        ("b", at(-47.9), complex_html + make_member_page("FIVE")),
    ]
    return [(FIRST_ID + n, *page) for n, page in enumerate(pages)]


def symbol_lines() -> list[tuple]:
    listed_lines = (
        "Symbol|Security Name",
        f"LONG|{'n' * 256}",
        f" long | {'😀' * 255} |x",
        'BASE|"Quoted, Inc.',
        "NINE",
        "TIE|Arzte Co",
        "JUNE|Named At Last",
        "straße|Not Upper-cased",
        *("|No Symbol", "B.A|x", "C-W|x", "D$P|x", "S" * 16, "S" * 17, "", "   ", "\t"),
        "File Creation Time: 0420202622:00|",
    )
    other_lines = ("ACT Symbol|Security Name", "base|Second Name", "LONG|Third Name")
    lines_by_file = {"listed_odd.txt": listed_lines, "other_odd.txt": other_lines}
    return [
        (name, n, text)
        for name, lines in lines_by_file.items()
        for n, text in enumerate(lines, start=1)
    ]


def company_profiles() -> list[tuple]:
    sectors = (
        "Fuel",
        "Fuel",
        None,
        "  ",
        "Fuel",
        "fuel",
        "Fuel ",
        "Fuel",
        "Fuel",
        "s" * 129,
    )
    profiles = [
        ("LONG", at(5 * n), f"Version\n{n}", sector) for n, sector in enumerate(sectors)
    ]
    return [
        *profiles,
        *profiles[:2],
        ("S" * 16, at(0), None, "é" * 128),
        ("tie", at(0), "Other case", "Media"),
    ]


def ticker_lookups() -> list[tuple]:
    as_of_dates = (None, DAY, date(1999, 1, 1), date(2026, 4, 5), date(2099, 1, 1))
    raw_tickers = (
        " base ",
        "NINE",
        "lower",
        "PAD ",
        "delisted",
        "BLANK",
        "",
        None,
        "nobody",
    )
    lookups = [
        (ticker, as_of_date) for ticker in raw_tickers for as_of_date in as_of_dates
    ]
    return [(FIRST_ID + n, *lookup) for n, lookup in enumerate(lookups)]


def stock_splits() -> list[tuple]:
    ratios = (2, 1.05, 0.5, 1, None, nan, 0, -2, inf)
    splits = [
        split(ticker, days_back, ratio)
        for ticker in CASES
        for days_back, ratio in enumerate(ratios, start=-1)
    ]
    return [
        *splits,
        *splits[:3],
        split("BASE", 0, None, hours=1),
        split("BASE", 4, 3, hours=1),
        split("base", 9, 2),
    ]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the edge-case rows for every landing table, keyed by table name."""
    builders = (
        stocks_master,
        price_bars,
        statement_payloads,
        stock_income_data,
        price_panels,
        index_pages,
        symbol_lines,
        company_profiles,
        ticker_lookups,
        stock_splits,
    )
    return {builder.__name__: builder() for builder in builders}
