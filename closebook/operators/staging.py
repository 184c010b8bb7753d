"""Staging of raw bars with string dates into typed bars with rounded prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.dates import date_sequence, parse_day, utc_day
from closebook.functions.evaluation import evaluate_once
from closebook.functions.prices import round_price
from closebook.intervals import Interval
from closebook.schemas import PRICE_FIELDS, STAGED_BARS


def with_report_date(raw_df: DataFrame) -> DataFrame:
    """Parse `date` into `report_date` unless that column exists. Invalid dates become null."""
    if "report_date" in raw_df.columns:
        return raw_df
    return raw_df.withColumn("report_date", evaluate_once(parse_day(F.col("date"))))


def filter_valid_dates(raw_df: DataFrame) -> DataFrame:
    """Return the rows with a valid date, parsed into `report_date`."""
    return with_report_date(raw_df).filter("report_date IS NOT NULL")


def filter_invalid_dates(raw_df: DataFrame) -> DataFrame:
    """Return the rows that `filter_valid_dates` drops, with a `reason`."""
    reason = F.when(F.isnull("date"), "missing date").otherwise("invalid date")
    invalid_df = (
        with_report_date(raw_df).filter("report_date IS NULL").drop("report_date")
    )
    return invalid_df.withColumn("reason", reason)


def stage_bars(
    raw_df: DataFrame, interval: Interval | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert bars with valid dates to the staged schema, optionally filtered to `interval`.

    Prices are rounded and duplicates are preserved.
    """
    if interval is None:
        valid_df = filter_valid_dates(raw_df)
    else:
        # ISO dates sort as strings, so this coarse filter can skip row groups before parsing.
        date_str = F.col("date")
        prefilter = date_str.between(
            f"{interval.start}", f"{interval.end}~"
        ) | date_str.startswith(" ")
        valid_df = filter_valid_dates(raw_df.filter(prefilter)).filter(
            interval.holds(F.col("report_date"))
        )
    rounded_prices = {f"{name}_price": round_price(name) for name in PRICE_FIELDS}
    return valid_df.withColumns(rounded_prices).select(*STAGED_BARS.names, *keep)


def get_scheduled_days(runs_df: DataFrame) -> DataFrame:
    """Return `run_id, report_date` for every UTC day that a scheduled run covers."""
    days = date_sequence(
        utc_day(F.col("interval_start")), utc_day(F.col("interval_end"))
    )
    return runs_df.select("run_id", F.explode(days).alias("report_date"))
