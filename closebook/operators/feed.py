"""Conversion of the landed vendor feed to raw bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.dates import format_day
from closebook.joins import skew_join_condition
from closebook.schemas import PRICE_FIELDS


def with_bar_day(feed_df: DataFrame) -> DataFrame:
    """Add `report_date`, the trading day in the exchange's local time; null for undated bars."""
    return feed_df.withColumn("report_date", F.to_date("bar_time"))


def as_raw_bars(feed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Map feed rows to the seven raw columns, then `load_id`, `report_date` and `extra_columns`."""
    report_date = F.to_date("bar_time")
    return feed_df.select(
        format_day(report_date).alias("date"),
        *PRICE_FIELDS,
        F.col("volume").cast("double"),
        F.col("symbol").alias("ticker"),
        "load_id",
        report_date.alias("report_date"),
        *extra_columns,
    )


def filter_by_symbols(df: DataFrame, symbols_df: DataFrame) -> DataFrame:
    """Return the rows whose `ticker` appears in `symbols_df`."""
    selected_df = symbols_df.selectExpr("symbol AS chosen")
    return df.join(selected_df, skew_join_condition("ticker", "chosen"), "left_semi")
