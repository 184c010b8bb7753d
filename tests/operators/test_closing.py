import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from closebook.operators.closing import (
    LONG_MEAN,
    SHORT_MEAN,
    WindowSizes,
    find_changed_days,
    compute_metrics,
    compute_metrics_from_raw,
)
from closebook.operators.crowding import SkewStrategy
from closebook.operators.staging import stage_bars
from tests.support.rows import make_bar, day, make_df, make_history, values, weekdays

METRIC_COLUMNS = ("close_price__dod_delta", SHORT_MEAN, LONG_MEAN)


def collect_metrics(spark, bars, **options):
    """Return the sorted report dates, deltas and moving averages for ticker A."""
    metrics = compute_metrics(stage_bars(make_df(spark, bars)), **options)
    return values(metrics.filter("ticker = 'A'"), "report_date", *METRIC_COLUMNS)


def reference_metrics(bars, window_sizes):
    """Compute expected metrics in Python: join each row to both windows, group and average."""
    rows = sorted(
        bars, key=lambda row: (row["date"], row["close"] is None, row["close"])
    )
    closes = [row["close"] for row in rows]
    groups = defaultdict(list)
    for index, (row, prev_close) in enumerate(zip(rows, [None, *closes])):
        delta = (
            None if None in (row["close"], prev_close) else row["close"] - prev_close
        )
        preceding = closes[:index] or [None]
        short = preceding[-window_sizes.short :]
        long = preceding[-window_sizes.long :]
        groups[day(row["date"]), row["close"], delta] += itertools.product(short, long)

    def mean(numbers):
        non_null = [number for number in numbers if number is not None]
        return sum(non_null) / len(non_null) if non_null else None

    return Counter(
        (date, delta, *map(mean, zip(*pairs)))
        for (date, _, delta), pairs in groups.items()
    )


def test_moving_averages_use_preceding_21_and_51_rows(spark):
    rows = collect_metrics(
        spark, make_history("A", range(1, 61)) + make_history("a", [500] * 60)
    )
    assert [rows[row_number - 1] for row_number in (1, 2, 6, 22, 23, 52, 53, 60)] == [
        (day("2024-01-01"), None, None, None),
        (day("2024-01-02"), 1, 1, 1),
        (day("2024-01-08"), 1, 3, 3),
        (day("2024-01-30"), 1, 11, 11),
        (day("2024-01-31"), 1, 12, 11.5),
        (day("2024-03-12"), 1, 41, 26),
        (day("2024-03-13"), 1, 42, 27),
        (day("2024-03-22"), 1, 49, 34),
    ]


def test_null_close_is_retained_but_excluded_from_average(spark):
    rows = collect_metrics(spark, make_history("A", [10, None, 14, 15]))
    assert [row[1:3] for row in rows] == [(None, None), (None, 10), (None, 10), (1, 12)]


def test_duplicate_rows_are_aggregated_with_weighted_averages(spark):
    first_day, second_day = weekdays(2)
    assert collect_metrics(spark, make_history("A", [10, 20]) * 3) == [
        (first_day, 0, 10, 10),
        (first_day, None, None, None),
        (second_day, 0, 550 / 41, 550 / 41),
        (second_day, 10, 10, 10),
    ]


def test_extreme_prices_cause_no_overflow_or_precision_loss_in_later_averages(spark):
    rows = collect_metrics(
        spark, make_history("A", [9.9e15] * 30 + [-9.9e15] + [1.01] * 52)
    )
    assert rows[30][1:] == (-198 * 10**14, pytest.approx(9.9e15), pytest.approx(9.9e15))
    assert rows[-1][1:] == (0, 1.01, 1.01)


@pytest.mark.parametrize(
    "frames, slicing",
    [
        (WindowSizes(), SkewStrategy()),
        (WindowSizes(), SkewStrategy(("A",), slice_rows=60)),
        (WindowSizes(2, 5), SkewStrategy(("A",), slice_rows=1)),
        (WindowSizes(7, 3), SkewStrategy(("A", "B"), slice_rows=16)),
    ],
)
def test_metrics_match_reference_for_each_skew_strategy(spark, frames, slicing):
    rng = random.Random(1)
    bars = []
    for date in weekdays(70):
        for close in rng.sample([None, -1, 2, 3, 50], rng.choice([1, 1, 1, 3])):
            bars += [make_bar("A", date, close)] * rng.choice(
                [1] * 9 + [2, 3, 51, 52, 53, 130]
            )
    rng.shuffle(bars)
    rows = collect_metrics(
        spark, bars + make_history("B", range(70)), crowding=slicing, frames=frames
    )
    assert Counter(rows) == reference_metrics(bars, frames)


def test_skewed_ticker_is_detected_preaggregated_and_split_across_tasks(spark):
    closes = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 'HOT', string(id % 1000)) AS ticker",
        "DATE '2024-01-01' + int(id div 1000) AS report_date",
        "100L AS cents",
    )
    assert SkewStrategy.of(closes).tickers == ("HOT",)
    skewed_df = (
        SkewStrategy(("HOT",), slice_rows=1000)
        .slices(closes, reach=51)
        .filter("ticker = 'HOT'")
    )
    slice_stats = skewed_df.groupBy("slice").agg(
        F.count("*").alias("rows"), F.sum("weight").alias("weight")
    )
    assert max(values(slice_stats, "rows")) < 1200
    assert sum(values(slice_stats, "weight")) == 100_000


def test_ticker_is_skewed_only_above_average_partition_size(spark, setting):
    bars = make_df(
        spark,
        [row for ticker in "ABCDEFGHIJ" for row in make_history(ticker, [1, 2, 3])],
    )
    assert SkewStrategy.of(bars, crowded_rows=2).tickers == ()
    setting("spark.sql.shuffle.partitions", 11)
    assert len(SkewStrategy.of(bars, crowded_rows=2).tickers) == 10


def test_correction_updates_corrected_day_and_next_51_days(spark):
    closes = list(range(1, 61))
    before = make_history("A", closes) + make_history("GONE", [1])
    after = make_history("A", [*closes[:4], 26, *closes[5:], 61])
    changes = find_changed_days(
        *(compute_metrics_from_raw(make_df(spark, bars)) for bars in (before, after))
    )
    days = weekdays(61)
    assert values(changes, "ticker", "report_date", "change_type") == [
        *(("A", date, "update") for date in days[4:56]),
        ("A", days[60], "insert"),
        ("GONE", days[0], "delete"),
    ]
