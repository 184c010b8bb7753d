"""Data quality checks for price bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from closebook.functions.dates import local_time_to_instant
from closebook.functions.prices import is_finite
from closebook.joins import skew_join
from closebook.operators.daily import (
    close_price,
    history_window,
    read_daily_closes,
    with_exchange,
)
from closebook.operators.feed import with_bar_day
from closebook.operators.staging import filter_valid_dates, with_report_date
from closebook.operators.weeks import find_duplicate_days
from closebook.schemas import DAY_KEY, NUMBER_FIELDS, RAW_BARS
from closebook.session import materialize
from closebook.sources.inputs import read_history, read_input
from closebook.sources.layouts import ByFlag
from closebook.sources.warehouse import Warehouse

RULES = ("bad_date", "missing_number", "bad_sign", "bad_range", "repeated_day")


def row_level_violations() -> dict[str, Column]:
    """Return a non-null violation flag for each row-level rule. Requires `report_date`."""
    all_finite = F.least(*(is_finite(F.col(name)) for name in NUMBER_FIELDS))
    return {
        "bad_date": F.isnull("report_date"),
        "missing_number": ~all_finite,
        "bad_sign": all_finite
        & F.expr("least(open, high, low, close) <= 0 OR volume < 0"),
        "bad_range": all_finite
        & F.expr("least(open, close) < low OR greatest(open, close) > high"),
    }


def with_rule_violations(raw: DataFrame) -> DataFrame:
    """Add a violation flag for each of `RULES`, and `quarantined` for rows that violate any."""
    bars = with_report_date(raw)
    duplicates = find_duplicate_days(filter_valid_dates(bars)).withColumn(
        "is_repeated", F.lit(True)
    )
    flags = {**row_level_violations(), "repeated_day": F.isnotnull("is_repeated")}
    checked = bars.join(duplicates, DAY_KEY, "left").withColumns(flags)
    return checked.select(
        *RAW_BARS.names, *RULES, F.greatest(*RULES).alias("quarantined")
    )


def validate_raw_bars(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Split raw history into clean and quarantined rows, and count rule violations per ticker.

    Both partitions are produced by a single write, so together they always equal the input.
    """
    checked = with_rule_violations(read_history(spark, data_dir))
    table = Warehouse(spark, root).table("checked_bars", layout=ByFlag("quarantined"))
    stored = table.replace(checked).read()
    return stored.groupBy("ticker").agg(
        F.count("*").alias("total_rows"),
        *(F.count_if(rule).alias(rule) for rule in RULES),
        F.count_if(~F.col("quarantined")).alias("clean_rows"),
    )


def detect_spikes(
    closes: DataFrame, radius: int = 5, min_neighbours: int = 4, factor: int = 3
) -> DataFrame:
    """Find closes over `factor` times above or below the median of `radius` days on either side.

    Days with fewer than `min_neighbours` neighbouring closes are skipped.
    """
    window = history_window()
    offsets = [offset for offset in range(-radius, radius + 1) if offset]
    neighbours = F.array(*(F.lag("cents", offset).over(window) for offset in offsets))
    # The median lies between the min and max, so most days can be filtered out without sorting.
    candidates = closes.withColumn("around", neighbours).filter(
        f"cents > {factor} * array_min(around) OR {factor} * cents < array_max(around)"
    )
    return (
        candidates.withColumn("around", F.sort_array(F.array_compact("around")))
        .filter(F.size("around") >= min_neighbours)
        .withColumn("twice_median", _twice_median(F.col("around")))
        .filter(
            f"2 * cents > {factor} * twice_median OR 2 * {factor} * cents < twice_median"
        )
        .select(
            "ticker",
            "report_date",
            close_price(),
            F.expr("twice_median / 200 AS neighbour_median"),
            F.expr("2 * cents / twice_median AS ratio"),
        )
    )


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier closes, such as prices quoted in the wrong unit.

    A day is listed if its close is over three times, or under a third of, the median of the five
    days on either side. A sustained move also shifts that median, so it is rarely flagged.
    """
    return detect_spikes(read_daily_closes(spark, data_dir))


def detect_level_shifts(
    closes: DataFrame, percent: int, usual_moves: int, days: int = 5
) -> DataFrame:
    """Find days starting a run of `days` closes all above, or all below, the previous `days`.

    The gap must be at least `percent`, and `usual_moves` times the ticker's median daily move.
    """
    window = history_window()
    trailing = window.rowsBetween(-days, -1)
    leading = window.rowsBetween(0, days - 1)

    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    closes = closes.withColumn("ratio", F.col("cents") / F.lag("cents").over(window))
    closes = closes.withColumn(
        "usual_move", F.percentile(F.abs(F.log("ratio")), 0.5).over(full_window)
    )

    def is_above(upper: WindowSpec, lower: WindowSpec) -> Column:
        upper_min = F.min("cents").over(upper)
        lower_max = F.max("cents").over(lower)
        is_unusual = F.log(upper_min / lower_max) >= usual_moves * F.col("usual_move")
        return is_unusual & (100 * upper_min >= (100 + percent) * lower_max)

    is_complete = F.count("*").over(trailing) + F.count("*").over(leading) == 2 * days
    is_shift = is_complete & (is_above(leading, trailing) | is_above(trailing, leading))
    flagged = closes.withColumn("shifts", is_shift)
    return flagged.filter("shifts").select(*DAY_KEY, close_price(), "ratio")


def level_shifts(
    spark: SparkSession, data_dir: str, *, percent: int = 20, usual_moves: int = 8
) -> DataFrame:
    """Find sustained jumps in stored closes, which suggest older rows are not split-adjusted.

    Unlike a spike, the price stays at its new level. `ratio` is the close divided by the previous
    one, so about 0.5 suggests a two-for-one split. The levels must differ by at least `percent` and
    by `usual_moves` times the ticker's median daily move. This detects small splits in stable
    tickers without flagging normal moves in volatile ones.
    """
    return detect_level_shifts(read_daily_closes(spark, data_dir), percent, usual_moves)


def find_early_fetches(
    feed: DataFrame, listings: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return `seconds_early` and `settled` per load, symbol and day fetched before market close."""
    ends_at = local_time_to_instant(F.col("closes_at"), F.col("time_zone"))
    sessions = calendar.select(
        "exchange_code",
        F.col("session_date").alias("report_date"),
        ends_at.alias("ends_at"),
    )
    bars = with_bar_day(feed)
    day_key = ["symbol", "report_date"]
    # Prefilter on the calendar alone, since most bars are fetched after every exchange has closed.
    last_session_ends = sessions.groupBy("report_date").agg(
        F.max("ends_at").alias("last_end")
    )
    candidates = bars.join(last_session_ends, "report_date").filter(
        "fetched_at < last_end"
    )
    candidates = candidates.groupBy("load_id", *day_key).agg(
        F.min("fetched_at").alias("first_fetch")
    )
    listed = with_exchange(candidates, listings, "symbol")
    early = listed.join(sessions, ["exchange_code", "report_date"]).filter(
        "first_fetch < ends_at"
    )
    early = materialize(early)

    refetches = skew_join(bars, early, day_key, "left_semi").groupBy(*day_key)
    return early.join(
        refetches.agg(F.max("fetched_at").alias("last_fetch")), day_key
    ).selectExpr(
        "load_id",
        *day_key,
        "(unix_micros(ends_at) - unix_micros(first_fetch)) div 1000000 AS seconds_early",
        "last_fetch >= ends_at AS settled",
    )


def provisional_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that were fetched while their exchange was still trading.

    Their close is only an intraday price. Per load, symbol and day, `seconds_early` is the time
    left in the session, and `settled` indicates whether a later fetch delivered the final bar.
    """
    return find_early_fetches(
        read_input(spark, data_dir, "vendor_bars"),
        read_input(spark, data_dir, "listings"),
        read_input(spark, data_dir, "trading_calendar"),
    )


def _twice_median(values: Column) -> Column:
    """Return twice the median of a sorted array, so integer inputs give an integer result."""
    size = F.size(values)
    return F.get(values, F.shiftright(size - 1, 1)) + F.get(
        values, F.shiftright(size, 1)
    )
