"""Tests for data quality checks, using synthetic and intentionally invalid bars and files."""

import math
from datetime import date

from closebook.operators.daily import get_daily_closes
from closebook.plans.history import replay_range_loads
from closebook.quality.bars import RULES, level_shifts, detect_spikes, validate_raw_bars
from closebook.quality.coverage import missing_sessions, session_coverage
from closebook.quality.loads import validate_csv_batches
from closebook.quality.repairs import load_rescalings, merge_ranges, refetch_requests
from closebook.quality.watchlists import watchlist_problems
from closebook.schemas import RAW_BARS
from tests.support.comparison import assert_same_rows
from tests.support.rows import (
    make_bar,
    make_csv_file,
    day,
    make_feed_bar,
    make_df,
    make_history,
    load,
    make_sessions,
    values,
    make_watchlist,
    weekdays,
)


def test_validation_splits_all_input_rows_into_valid_and_quarantined(
    spark, run, inputs, warehouse
):
    bars = [
        make_bar("A", "2024-01-01", 1),
        make_bar("A", "2024-01-02", 2, low=3, volume=-1),
        make_bar("A", "2024-01-02", 3, open=math.nan),
        make_bar("A", "NaT", 4),
    ]
    inputs.land(raw_bars=bars)
    assert tuple(run(validate_raw_bars).first()) == ("A", 4, 1, 1, 1, 1, 2, 1)

    checked_table = warehouse.table("checked_bars")
    assert_same_rows(
        checked_table.read().select(*RAW_BARS.names), make_df(spark, bars).toArrow()
    )
    assert values(checked_table.read({0}), "close") == [1]
    quarantined_rows = checked_table.read({1}).collect()
    assert {
        row.close: [rule for rule in RULES if row[rule]] for row in quarantined_rows
    } == {
        2: ["bad_sign", "bad_range", "repeated_day"],
        3: ["missing_number", "repeated_day"],
        4: ["bad_date"],
    }


def test_invalid_lines_are_quarantined_with_file_id_line_number_and_reason(
    run, inputs, warehouse
):
    valid_line = "2024-01-02,1,1,1,1,1,A"
    inputs.land(
        csv_batches=[
            make_csv_file(
                7, "a.csv", valid_line, "", valid_line, "2024-01-02,1,x,1,1,1,A"
            )
        ]
    )
    assert tuple(run(validate_csv_batches).first()) == (7, "a.csv", 4, 2, 3, False)
    assert values(
        warehouse.quarantine("bad_lines").read(), "file_id", "line_no", "reason"
    ) == [
        (7, 3, "not seven fields"),
        (7, 5, "high is not a number"),
    ]


def test_spike_requires_more_than_3x_deviation_and_enough_neighbours(spark):
    bars = [
        *make_history("EDGE", [1, 1, 3, 1, 1]),
        *make_history("HIGH", [1, 1, 3.01, 1, 1]),
        *make_history("LOW", [3, 3, 0.99, 3, 3]),
        *make_history("SHORT", [1, 100, 1, 1]),
    ]
    assert values(detect_spikes(get_daily_closes(make_df(spark, bars))), "ticker") == [
        "HIGH",
        "LOW",
    ]


def test_suggests_similar_listed_symbol_for_mistyped_watchlist_entry(spark, inputs):
    entries = make_watchlist("BRK.B", "brk-b", "OK", "ok ", "NOWHERE", " ", None)
    inputs.land(watchlists=entries, listings=[{"symbol": "BRK-B"}, {"symbol": "OK"}])
    assert values(
        watchlist_problems(spark, inputs.dir), "symbol", "problem", "suggestion"
    ) == [
        ("", "blank", None),
        ("BRK.B", "unlisted", "BRK-B"),
        ("NOWHERE", "unlisted", None),
        ("OK", "repeated", None),
    ]


def test_merges_nearby_and_nested_ranges_into_one_request(spark):
    ranges = [(1, 10, "gap"), (3, 3, "spike"), (13, 14, "gap"), (18, 20, "stale")]
    ranges_df = spark.createDataFrame(
        [
            ("A", date(2024, 1, first), date(2024, 1, last), reason)
            for first, last, reason in ranges
        ],
        "symbol string, first_day date, last_day date, reason string",
    )
    assert values(
        merge_ranges(ranges_df, bridge_days=2), "first_day", "last_day", "reasons"
    ) == [
        (day("2024-01-01"), day("2024-01-14"), "gap,spike"),
        (day("2024-01-18"), day("2024-01-20"), "stale"),
    ]


def test_reload_after_split_leaves_discontinuity_unless_it_covers_history_start(
    spark, inputs
):
    days = weekdays(60)
    inputs.land(
        raw_bars=make_history("A", [100] * 60),
        feed_loads=[
            load(n, "A", days[start], days[-1])
            for n, start in ((1, 0), (2, 30), (3, 0))
        ],
        vendor_bars=[
            make_feed_bar("A", days[5], 50, load_id=2),
            *(make_feed_bar("A", bar_date, 25, load_id=404) for bar_date in days),
            *(
                make_feed_bar(
                    "A", bar_date, 100 if bar_date != days[40] else 1, load_id=1
                )
                for bar_date in days
            ),
            *(make_feed_bar("A", bar_date, 50, load_id=2) for bar_date in days[30:]),
            *(make_feed_bar("A", bar_date, 50, load_id=3) for bar_date in days),
        ],
    )
    rescalings = values(
        load_rescalings(spark, inputs.dir), "load_id", "ratio", "seam_date"
    )
    assert rescalings == [(2, 0.5, days[30]), (3, 0.5, None)]


def test_three_for_two_split_is_level_shift_unless_ticker_is_volatile(spark, inputs):
    inputs.land(raw_bars=make_history("SPLIT", [150, 151] * 4 + [100, 101] * 4))
    inputs.land(raw_bars=make_history("WILD", [150, 170] * 4 + [100, 113] * 4))
    assert values(level_shifts(spark, inputs.dir), "ticker", "report_date") == [
        ("SPLIT", day("2024-01-11"))
    ]
    assert values(level_shifts(spark, inputs.dir, usual_moves=2), "ticker") == [
        "SPLIT",
        "WILD",
    ]


def test_coverage_reports_ongoing_outage_and_excludes_delisted_tickers(spark, inputs):
    bar_counts = {"A": 4, "B": 2, "C": 2, "GONE": 1}
    inputs.land(
        raw_bars=[
            row
            for ticker, count in bar_counts.items()
            for row in make_history(ticker, [1] * count)
        ],
        listings=[{"symbol": ticker, "exchange_code": "X"} for ticker in "ABC"],
        trading_calendar=make_sessions("X", weekdays(10)),
    )
    delisted = {"symbol": "GONE", "exchange_code": "X", "delisted_on": date(2024, 1, 1)}
    inputs.land(listings=[delisted])
    coverage = session_coverage(spark, inputs.dir, run_date=date(2024, 1, 8))
    assert values(coverage, "report_date", "present_tickers", "active_tickers") == list(
        zip(weekdays(5), [4, 3, 1, 1, 0], [4, 3, 3, 3, 3])
    )


def test_applying_refetch_requests_fills_gaps_without_creating_new_ones(spark, inputs):
    days = weekdays(30)
    inputs.land(
        raw_bars=[
            *(make_bar("A", bar_date, 5) for bar_date in days if bar_date != days[1]),
            *make_history("GONE", [5, 5]),
        ],
        watchlists=make_watchlist("A", "GONE"),
        listings=[
            {"symbol": "A", "exchange_code": "X"},
            {"symbol": "GONE", "exchange_code": "X", "delisted_on": days[17]},
        ],
        trading_calendar=make_sessions("X", days),
    )
    inputs.land(raw_bars=[make_bar("GONE", days[25], 5)])
    requests = refetch_requests(spark, inputs.dir, run_date=date(2024, 2, 10))
    requested_ranges = values(requests, "symbol", "start_date", "end_date")
    assert requested_ranges == [
        ("A", days[1], date(2024, 1, 6)),
        ("GONE", days[2], days[18]),
    ]

    for load_id, (symbol, start, end) in enumerate(requested_ranges):
        bars = [
            make_feed_bar(symbol, bar_date, 5, load_id)
            for bar_date in days
            if start <= bar_date < end
        ]
        inputs.land(feed_loads=[load(load_id, symbol, start, end)], vendor_bars=bars)
    replay_range_loads(spark, inputs.dir, root=inputs.dir)
    remaining_gaps = missing_sessions(spark, inputs.dir)
    assert values(remaining_gaps, "ticker", "first_missing") == [("GONE", days[18])]
