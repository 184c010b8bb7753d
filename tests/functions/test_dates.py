from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from closebook.defaults import RELOAD_DAYS
from closebook.functions import day_sets
from closebook.functions.dates import (
    format_day,
    parse_day,
    utc_day,
    utc_hour,
    local_time_to_instant,
)
from closebook.functions.symbols import batch_name, exact_batch_name
from closebook.intervals import Interval
from tests.support.rows import day, utc, values


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_parses_only_valid_iso_dates(spark):
    valid = ["2024-02-29", "  2024-02-29 "]
    invalid = ["", "2024", "2023-02-29", "0000-01-01"]
    invalid += ["2024-2-9", "2024-02-29 10:00", "2024-02-29\n"]
    parsed = evaluate(spark, *(parse_day(F.lit(text)) for text in valid + invalid))
    assert parsed == (day("2024-02-29"),) * len(valid) + (None,) * len(invalid)


@pytest.mark.parametrize(
    "session_zone", ["UTC", "America/New_York", "Pacific/Kiritimati"]
)
def test_dates_and_timestamps_are_independent_of_session_time_zone(
    spark, setting, session_zone
):
    setting("spark.sql.session.timeZone", session_zone)
    tokyo_midnight = F.lit(utc("2024-01-03 15:00"))
    summer_close = F.expr("TIMESTAMP_NTZ '2024-07-01 16:00:00'")
    assert evaluate(
        spark,
        format_day(tokyo_midnight, "Asia/Tokyo"),
        format_day(summer_close),
        utc_day(tokyo_midnight),
        utc_hour(F.lit(utc("2024-01-03 15:59:59"))) == tokyo_midnight,
        local_time_to_instant(summer_close, F.lit("America/New_York"))
        == utc("2024-07-01 20:00"),
        local_time_to_instant(summer_close, F.lit("Nowhere/Unknown")),
    ) == ("2024-01-04", "2024-07-01", day("2024-01-03"), True, True, None)


def test_interval_bounds_accept_dates_timestamps_and_strings():
    expected = Interval(day("2024-01-01"), day("2024-01-03"))
    assert Interval("2024-01-01 ", "2024-01-04T01:00:00+09:00") == expected
    assert Interval(datetime(2024, 1, 1, 23, 59), utc("2024-01-03 12:00")) == expected


def test_interval_bounds_are_inclusive():
    assert Interval.ending(day("2024-06-30"), RELOAD_DAYS).start == day("2023-02-16")
    assert len(Interval("2024-02-28", "2024-03-01").days()) == 3
    assert Interval("2024-03-02", "2024-03-01").days() == []


def test_only_exact_batch_name_preserves_hyphens(spark):
    parts = F.lit("BRK-B"), F.lit(day("2023-02-16")), F.lit(day("2024-06-30"))
    names = evaluate(spark, batch_name(*parts), exact_batch_name(*parts))
    assert names == ("BRKB__20230216_20240630", "BRK-B__20230216_20240630")


def test_day_bitmasks_cover_exact_date_range(spark):
    starts = Interval("1969-11-28", "1970-02-03").days()
    ranges = [
        (start, start + timedelta(days=n)) for start in starts for n in (0, 31, 32, 500)
    ]
    first, last, block, mask = map(F.col, ("first", "last", "block", "days"))
    summary = (
        spark.createDataFrame(ranges, "first date, last date")
        .withColumn("block", F.explode(day_sets.blocks_in_range(first, last)))
        .withColumn("days", day_sets.range_mask(first, last, block))
        .groupBy(first, last)
        .agg(
            F.min(day_sets.first_day_in_mask(mask, block)).alias("earliest"),
            F.max(day_sets.last_day_in_mask(mask, block)).alias("latest"),
            F.sum(F.bit_count(mask)).alias("size"),
        )
    )
    expected = [(start, end, (end - start).days + 1) for start, end in ranges]
    assert values(summary, "earliest", "latest", "size") == expected
