"""Indicator boundary cases, where floating-point error could flip the result."""

import random

import pytest

from closebook.analytics.recursive import find_swing_points
from closebook.analytics.trailing import (
    compute_bollinger_bands,
    compute_rolling_highs_lows,
)
from closebook.analytics.trends import compute_max_drawdowns
from closebook.intervals import Interval
from closebook.operators.daily import get_daily_closes
from tests.support.rows import make_bar, make_df, make_history, values, weekdays


def make_closes(spark, **histories):
    bars = [
        row
        for ticker, prices in histories.items()
        for row in make_history(ticker, prices)
    ]
    return get_daily_closes(make_df(spark, bars))


def test_close_exactly_on_bollinger_band_is_inside(spark):
    last_closes = {"ON": 0.6, "OVER": 0.61, "UNDER": 0.19}
    histories = {
        ticker: [0.3, 0.4, 0.5, close] for ticker, close in last_closes.items()
    }
    closes = make_closes(spark, FLAT=[0.1] * 4, **histories)
    assert values(
        compute_bollinger_bands(closes, width=3), "ticker", "trailing_sd", "band"
    ) == [
        ("FLAT", 0, "inside"),
        ("ON", 0.1, "inside"),
        ("OVER", 0.1, "above"),
        ("UNDER", 0.1, "below"),
    ]


def test_max_drawdown_ties_resolve_to_earliest(spark):
    drawdowns = compute_max_drawdowns(
        make_closes(spark, A=[0.3, 0.3, 0.1, 0.2, 0.9, 0.3], RISING=[1, 1, 2])
    )
    days = weekdays(6)
    assert values(drawdowns, "ticker", "peak_date", "trough_date", "recovery_date") == [
        ("A", days[1], days[2], days[4]),
        ("RISING", None, None, None),
    ]


def test_reversal_of_exactly_ten_percent_confirms_swing(spark):
    swing_points = find_swing_points(
        make_closes(spark, A=[0.9, 1, 1, 0.91, 0.9, 0.98, 0.99, 2])
    )
    days = weekdays(8)
    assert values(swing_points, "report_date", "kind", "confirmed_on") == [
        (days[1], "peak", days[4]),
        (days[4], "trough", days[6]),
    ]


@pytest.mark.parametrize("calendar_days", [1, 10])
def test_rolling_highs_and_lows_match_brute_force(spark, calendar_days):
    rng = random.Random(6)
    days = sorted(rng.sample(Interval("1969-10-01", "1970-04-01").days(), 70))
    quotes = [(rng.randint(1, 5), day) for day in days]
    expected = []
    for report_date in days:
        lookback = [
            quote
            for quote in quotes
            if 0 < (report_date - quote[1]).days <= calendar_days
        ]
        lookback = lookback or [(None, None)]
        expected.append((report_date, *max(lookback), min(lookback)[0]))

    bars = make_df(spark, [make_bar("A", day, close) for close, day in quotes])
    result = compute_rolling_highs_lows(get_daily_closes(bars), calendar_days)
    assert (
        values(result, "report_date", "prior_high", "high_date", "prior_low")
        == expected
    )
