"""A small market dataset covering every data quality issue and edge case the inputs may contain.

All data is synthetic, and the invalid dates, prices and files are intentional.
"""

from __future__ import annotations

import itertools
import random
from datetime import datetime, timedelta

from closebook.intervals import Interval
from closebook.schemas import NUMBER_FIELDS, PRICE_FIELDS
from tests.support.rows import (
    Inputs,
    make_bar,
    make_build_run,
    make_csv_file,
    day,
    make_feed_bar,
    make_history,
    load,
    make_sheet_row,
    utc,
    make_watchlist,
    weekdays,
)

NAN, INFINITY = float("nan"), float("inf")

REGULAR_TICKERS = ("ALLMKT", "AAA", "BRK-B", "BRKB", "CCC", "ÄÖ.DE", 'Q,"T', "GONE")
EDGE_CASE_PRICES = (
    None,
    NAN,
    INFINITY,
    -INFINITY,
    0.0,
    -0.0,
    -0.125,
    0.0049,
    0.005,
    1.005,
    1e9,
    2e9,
)
EDGE_CASE_DATES = (
    None,
    "",
    "2024",
    "2024-02-30",
    "2024-1-5",
    "NaT",
    "\t2024-01-05",
    "2024-01-05 10:00",
)
EDGE_CASE_LINES = (
    '"2024-01-08","1.5",,"",1e2,-inf,"A""B"',
    " 2024-01-09 , 1 ,+2.,.5,NaN,inf, A",
    "2024-02-30,1,1,1,1,1,A",
    ",,,,,,",
)
MALFORMED_LINES = (
    "",
    "2024-01-10,abc,1,1,1,1,A",
    "2024-01-10,1,1,1,1,1,A,8",
    "2024-01-10,1,1",
    '2024-01-10,"1,234.5",1,1,1,1,A',
    "2024-01-10T00:00,1,1,1,1,1,A",
    "2024-01-10,1,1,1,1,1," + "X" * 21,
    "2024-01-10,7.25d,1,1,1,1,A",
)

DAYS = weekdays(390, "2023-01-02")


def land_edge_case_tables(inputs: Inputs) -> None:
    rng = random.Random(5)
    raw_bars = _make_raw_bars(rng)
    loads = _make_loads(rng)
    inputs.land(
        raw_bars=raw_bars,
        feed_loads=loads[3:],
        vendor_bars=_make_feed(rng, loads[:-3], raw_bars),
        csv_batches=_files(),
        report_sheet=_make_sheet(rng, raw_bars),
        watchlists=[
            *make_watchlist(
                "ALLMKT",
                " aaa ",
                "AAA",
                "brk-b",
                "NEW",
                "NOBARS",
                "",
                " ",
                None,
                "FLAT",
            ),
            *make_watchlist(
                "allmkt", "AAA", "BRKB", "äö.de", 'Q,"T', "CCC\xa0", "GONE", list_id=2
            ),
            *make_watchlist("UNKNOWN", "ONCE", list_id=3),
        ],
        listings=[
            *(
                {"symbol": symbol, "exchange_code": "EAST"}
                for symbol in ("ALLMKT", "AAA", "TWIN")
            ),
            {"symbol": "NEW", "exchange_code": "EAST"},
            {"symbol": "BRK-B", "exchange_code": "WEST"},
            {"symbol": "BRKB", "exchange_code": "LOST"},
            {"symbol": "CCC", "exchange_code": None},
            {"symbol": "FLAT", "exchange_code": "NO_CALENDAR"},
            {"symbol": "GONE", "exchange_code": "WEST", "delisted_on": DAYS[210]},
        ],
        trading_calendar=_make_calendar(rng),
        build_runs=[
            make_build_run(1, "2023-01-01", "2023-06-30 23:59:59"),
            make_build_run(2, "2023-06-01 01:00", "2023-09-15"),
            make_build_run(3, "2024-03-01", "2024-02-01"),
            *(
                make_build_run(run_id, "2024-06-03", "2024-06-04")
                for run_id in (4, 5, 6)
            ),
            make_build_run(7, "2024-06-04 23:00", "2024-06-04 01:00"),
        ],
    )


def _make_random_walk(
    rng: random.Random, ticker: str, market_returns: list[float]
) -> list[dict]:
    price = rng.uniform(2, 400)
    volatility = rng.choice([0.005, 0.03])
    bars = []
    for bar_date, market_return in zip(DAYS, market_returns):
        open_price = price
        price = price * (1 + market_return + rng.gauss(0, volatility))
        high_low = {
            "high": max(open_price, price) * 1.01,
            "low": min(open_price, price) * 0.99,
        }
        volume = rng.randrange(10**6)
        bars.append(
            make_bar(
                ticker,
                bar_date,
                round(price, 3),
                open=open_price,
                volume=volume,
                **high_low,
            )
        )
    return bars


def _make_raw_bars(rng: random.Random) -> list[dict]:
    market_returns = [rng.gauss(0, 0.02) for _ in DAYS]
    histories = {
        ticker: _make_random_walk(rng, ticker, market_returns)
        for ticker in REGULAR_TICKERS
    }

    def copy_history(ticker: str, source_ticker: str, day_slice: slice) -> list[dict]:
        return [
            {**bar, "ticker": ticker} for bar in histories[source_ticker][day_slice]
        ]

    renamed_bars = copy_history("RENAMED", "GONE", slice(160, 300))
    renamed_bars += copy_history("LATEST", "GONE", slice(280, None))
    histories["GONE"] = histories["GONE"][:200]
    del histories["BRK-B"][100:170]

    rows = []
    for bar in itertools.chain(*histories.values()):
        rows += rng.choices(
            [
                [bar],
                [],
                [bar, bar, bar],
                [bar, {**bar, "close": bar["close"] + 1}],
                [{**bar, rng.choice(NUMBER_FIELDS): rng.choice(EDGE_CASE_PRICES)}] * 2,
                [{**bar, "date": rng.choice(EDGE_CASE_DATES)}],
                [{**bar, "date": f" {bar['date']} ", "close": bar["close"] * 100}],
            ],
            weights=[88, 3, 2, 2, 2, 2, 1],
        )[0]
    rows += (
        renamed_bars
        + copy_history("aaa", "AAA", slice(10, 29))
        + copy_history("TWIN", "AAA", slice(None))
    )
    rows += histories["ALLMKT"][300:303] * 70
    rows += make_history("SPLIT", [16] * 5 + [10] * 5 + [15.99] * 5 + [1] * 4)
    rows += [make_bar("FLAT", bar_date, 5.0, volume=0) for bar_date in DAYS[150:]]
    rows += [
        make_bar("ONCE", "2024-06-30", 1.0),
        make_bar("UNDATED", None, 1.0),
        make_bar("", "2024-06-03", 1.0),
    ]
    rows += make_history("X" * 25, [1.0, 2.0], "2024-06-03") + make_history(
        "OLD", [3, 1, 4, 1], "1969-12-30"
    )
    rng.shuffle(rows)
    return rows


def _make_loads(rng: random.Random) -> list[dict]:
    loads = []
    for load_id in range(1, 71):
        fetched_at = utc("2024-06-30") + timedelta(
            hours=4.7 * load_id, microseconds=load_id
        )
        end = fetched_at.date() - timedelta(days=rng.choice([0, 0, 0, 200]))
        start = end - timedelta(days=rng.choice([500, 40, 5, 5, 0, -3]))
        landed_at = fetched_at + timedelta(minutes=rng.choice([1, 1, 90, 7200]))
        symbol = rng.choice([*REGULAR_TICKERS, "ALLMKT", "NEW"])
        loads.append(
            load(
                load_id, symbol, start, end, fetched_at=fetched_at, landed_at=landed_at
            )
        )
    for index, symbol in ((20, "BRK-B"), (21, "BRKB"), (22, "BRKB")):
        loads[index] = load(index + 1, symbol, "2024-05-01", "2024-06-01")
    return loads


def _make_feed(
    rng: random.Random, loads: list[dict], raw_bars: list[dict]
) -> list[dict]:
    raw_closes = {(bar["ticker"], bar["date"]): bar["close"] for bar in raw_bars}
    rows = []
    for feed_load in loads:
        symbol = feed_load["symbol"]
        scale = rng.choice([1, 1, 1, 0.5])
        for bar_date in Interval(
            feed_load["start_date"] - timedelta(days=1), feed_load["end_date"]
        ).days():
            close = (
                raw_closes.get((symbol, str(bar_date))) or rng.uniform(2, 400)
            ) * scale
            row = make_feed_bar(
                symbol,
                bar_date,
                close,
                feed_load["load_id"],
                fetched_at=feed_load["fetched_at"],
            )
            rows += rng.choices(
                [
                    [row] if bar_date.weekday() < 5 else [],
                    [],
                    [
                        row,
                        row,
                        {
                            **row,
                            "bar_time": row["bar_time"].replace(hour=23),
                            "close": 9.0,
                        },
                    ],
                    [{**row, rng.choice(PRICE_FIELDS): rng.choice(EDGE_CASE_PRICES)}],
                    [{**row, rng.choice(["bar_time", "volume", "stock_splits"]): None}],
                    [{**row, "dividends": rng.choice([0.25, 1.5, -1, NAN, None])}],
                    [{**row, "stock_splits": rng.choice([2, 0.1, 5000, NAN])}],
                    [{**row, "symbol": "STRAY"}],
                ],
                weights=[80, 4, 4, 4, 3, 2, 2, 1],
            )[0]
    return rows


def _files() -> list[dict]:
    valid_line = "2024-01-05,1.005,2,0.5,1.25,100,A"
    return [
        make_csv_file(
            1,
            "A__20240101_20240131.csv",
            valid_line,
            valid_line,
            "2024-02-01,1,1,1,1,1,A",
        ),
        make_csv_file(2, "A__20240101_20240131.csv", *EDGE_CASE_LINES),
        make_csv_file(
            3, "B.csv", symbol="B", content=f"\ufeffx\r\n{valid_line}\r\n{valid_line}"
        ),
        make_csv_file(4, "C.csv.csv", valid_line, symbol="C"),
        make_csv_file(5, "C.csv.csv", symbol="C", end_date=day("2024-01-04")),
        make_csv_file(6, "B.csv", symbol="B", content=""),
        make_csv_file(7, "D.csv", symbol="D", content="header without a line end"),
        *(
            make_csv_file(10 + n, "B.csv", valid_line, line, valid_line)
            for n, line in enumerate(MALFORMED_LINES)
        ),
    ]


def _make_sheet(rng: random.Random, raw_bars: list[dict]) -> list[dict]:
    rows = [
        (bar["ticker"], bar["date"], f"{bar['close']:.2f}")
        for bar in raw_bars
        if bar["ticker"] in ("AAA", "CCC") and bar["close"] is not None
    ]
    for close in (
        "#N/A",
        "$1,234.50",
        "",
        None,
        "5",
        "5.000",
        "5.001",
        "-5.00",
        "5.",
        "05.00",
    ):
        rows.append(("FLAT", str(rng.choice(DAYS[150:])), close))
    for date_cell in (
        "1/15/2024",
        "2024-03-05 00:00:00",
        "2024-06-30 00:00:00",
        "2024-06-30 ",
        "1",
    ):
        rows.append(('a note, with "quotes"\nand a line break ✓', date_cell, ""))
    rows += [
        (None, "2024-01-05", "1.00"),
        ("AAA", "2022-12-30", "1"),
        ("AAA", "2024-07-01", "1"),
    ]
    return [make_sheet_row(2 * index, *row) for index, row in enumerate(rows)]


def _make_calendar(rng: random.Random) -> list[dict]:
    time_zones = {
        "EAST": "Asia/Tokyo",
        "WEST": "America/New_York",
        "LOST": "Nowhere/Unknown",
    }
    return [
        {
            "exchange_code": exchange_code,
            "session_date": session_date,
            "closes_at": datetime(
                session_date.year, session_date.month, session_date.day, 16
            ),
            "time_zone": time_zone,
        }
        for exchange_code, time_zone in time_zones.items()
        for session_date in weekdays(400, "2023-01-02")
        if rng.random() > 0.03
    ]
