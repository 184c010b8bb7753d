"""Date coverage checks for history, staging and the report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.defaults import REPORT_INTERVAL, RUN_DATE
from closebook.functions import day_sets
from closebook.functions.dates import parse_exact_day
from closebook.intervals import Interval
from closebook.operators.closing import find_changed_days, compute_paired_metrics
from closebook.operators.crowding import SkewStrategy
from closebook.operators.daily import (
    close_price,
    get_daily_closes,
    history_window,
    cumulative_window,
    with_exchange,
)
from closebook.operators.feed import filter_by_symbols
from closebook.operators.staging import (
    filter_valid_dates,
    get_scheduled_days,
    stage_bars,
    with_report_date,
)
from closebook.operators.weeks import count_rows_per_day, aggregate_by_ticker_day
from closebook.schemas import DAY_KEY, PRICE
from closebook.sources.inputs import read_history, read_input, read_report
from closebook.sources.watchlists import chosen_symbols

_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
_SUBCENT_PATTERN = r"\.[0-9]{2}0*[1-9]"


def collect_exchange_sessions(calendar: DataFrame) -> DataFrame:
    """Return `exchange_code, sessions`, with each exchange's trading days as one array."""
    return calendar.groupBy("exchange_code").agg(
        F.collect_set("session_date").alias("sessions")
    )


def find_session_gaps(
    raw: DataFrame, listings: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Find runs of consecutive missing sessions between each ticker's first and last day."""
    session = F.col("session_date")
    window = Window.orderBy(session)
    sessions = calendar.select(
        "exchange_code",
        session,
        day_sets.block_index(session).alias("block"),
        F.row_number().over(window.partitionBy("exchange_code")).alias("session_no"),
    )
    candidates = with_exchange(_find_missing_days(raw), listings).join(
        sessions, ["exchange_code", "block"]
    )
    missing = candidates.filter(day_sets.contains(F.col("days"), session))

    gap_id = F.col("session_no") - F.row_number().over(window.partitionBy("ticker"))
    gaps = missing.withColumn("gap", gap_id).groupBy("ticker", "gap")
    return gaps.agg(
        F.min(session).alias("first_missing"),
        F.max(session).alias("last_missing"),
        F.count("*").alias("session_count"),
    ).drop("gap")


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each ticker's history as date ranges to backfill.

    A gap is a run of exchange sessions without a bar; weekends and holidays do not split it.
    Tickers without a known exchange cannot be checked.
    """
    return find_session_gaps(
        read_history(spark, data_dir),
        read_input(spark, data_dir, "listings"),
        read_input(spark, data_dir, "trading_calendar"),
    )


def session_coverage(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count active tickers and tickers with a bar, per exchange and day.

    A ticker is active from its first bar until its delisting or, if still listed, the day before
    `run_date`, so ongoing outages are visible. Low `present_tickers` on a session suggests an
    outage or a holiday missing from the calendar. Any on a non-trading day suggest misdated bars.
    """
    listings = read_input(spark, data_dir, "listings").filter(
        "exchange_code IS NOT NULL"
    )
    days = aggregate_by_ticker_day(
        filter_valid_dates(read_history(spark, data_dir)), copies="sum(1)"
    )
    window = history_window()
    day = F.col("report_date")
    days = days.withColumns(
        {
            "is_first": F.lag(day).over(window).isNull(),
            "is_last": F.lead(day).over(window).isNull(),
        }
    )
    active_until = F.greatest(
        day, F.least("delisted_on", F.date_sub(F.lit(run_date), 1))
    )
    event_map = F.create_map(
        F.lit("bar"), day, F.lit("end"), F.when(F.col("is_last"), active_until)
    )
    events = days.join(listings, F.col("ticker") == F.col("symbol")).select(
        "exchange_code",
        "is_first",
        F.explode(event_map).alias("event", "report_date"),
    )
    counts = events.filter(day.isNotNull()).groupBy("exchange_code", "report_date")
    counts = counts.agg(
        F.expr("count_if(event = 'bar') AS present_tickers"),
        F.expr("count_if(event = 'bar' AND is_first) AS starts"),
        F.expr("count_if(event = 'end') AS ends"),
    )
    sessions = read_input(spark, data_dir, "trading_calendar").selectExpr(
        "exchange_code", "session_date AS report_date", "true AS is_session"
    )
    dates = (
        sessions.join(counts, ["exchange_code", "report_date"], "full")
        .fillna(0)
        .fillna(False)
    )
    active_count = F.sum(F.expr("starts - ends")).over(
        cumulative_window("exchange_code")
    ) + F.col("ends")
    active_dates = dates.withColumn("active_tickers", active_count).filter(
        "active_tickers > 0"
    )
    return active_dates.filter("is_session OR present_tickers > 0").drop(
        "starts", "ends"
    )


def staging_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether scheduled runs staged each day of raw history never, once or repeatedly.

    An unstaged day is missing from the mart, and a day staged twice distorts the moving averages.
    Consecutive daily runs overlap by one day, since intervals are inclusive at both ends.
    """
    per_day = count_rows_per_day(
        filter_valid_dates(read_history(spark, data_dir))
    ).groupBy("report_date")
    days = per_day.agg(F.sum("copies").alias("raw_rows"), F.count("*").alias("tickers"))
    runs = get_scheduled_days(read_input(spark, data_dir, "build_runs")).groupBy(
        "report_date"
    )
    coverage = days.join(
        runs.agg(F.count("*").alias("run_count")), "report_date", "left"
    )
    return coverage.fillna({"run_count": 0}).selectExpr(
        "*",
        "raw_rows * run_count AS appended_rows",
        "CASE run_count WHEN 0 THEN 'never' WHEN 1 THEN 'once' ELSE 'repeated' END AS status",
    )


def staging_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's mart days distorted by overlapping staging runs.

    Compares the mart built from append-only staging with one that stages the same days once. A
    duplicate bar shifts the moving averages of up to 51 later rows, so drift outlasts the overlap.
    """
    staged = stage_bars(read_history(spark, data_dir))
    run_days = get_scheduled_days(read_input(spark, data_dir, "build_runs"))
    baseline = staged.join(run_days, "report_date", "left_semi")
    appended = staged.join(run_days, "report_date")
    skew_strategy = SkewStrategy.of(appended)
    distorted = find_changed_days(
        *compute_paired_metrics(baseline, appended, skew_strategy)
    )
    return distorted.groupBy("ticker").agg(
        F.count("*").alias("distorted_days"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
    )


def symbol_freshness(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count how many sessions each watchlist symbol is behind, excluding any after delisting.

    Counting sessions keeps holidays from looking like outages. `status` is 'fresh', 'stale',
    'no_history', or 'unknown' if the symbol has no exchange.
    """
    last_days = (
        with_report_date(read_history(spark, data_dir))
        .filter(F.col("report_date") < run_date)
        .groupBy(F.col("ticker").alias("symbol"))
        .agg(F.max("report_date").alias("last_date"))
    )
    calendar = read_input(spark, data_dir, "trading_calendar")
    past_sessions = collect_exchange_sessions(
        calendar.filter(F.col("session_date") < run_date)
    )
    symbols = (
        chosen_symbols(spark, data_dir)
        .join(last_days, "symbol", "left")
        .join(read_input(spark, data_dir, "listings"), "symbol", "left")
        .join(past_sessions, "exchange_code", "left")
    )

    missed = F.expr(
        "filter(sessions, s -> s > last_date AND s <= coalesce(delisted_on, s))"
    )
    is_measurable = F.isnotnull("last_date") & F.isnotnull("exchange_code")
    session_lag = F.when(
        is_measurable, F.coalesce(F.array_size(missed), F.lit(0))
    ).cast("long")
    status = (
        F.when(F.isnull("last_date"), "no_history")
        .when(F.isnull("sessions_behind"), "unknown")
        .when(F.col("sessions_behind") == 0, "fresh")
        .otherwise("stale")
    )
    freshness = symbols.select(
        "symbol", "last_date", session_lag.alias("sessions_behind")
    )
    return freshness.withColumn("status", status)


def find_report_mismatches(
    report: DataFrame, raw: DataFrame, interval: Interval
) -> DataFrame:
    """Find days in `interval` where the report and history differ, for tickers reported in it."""
    day, cell = F.col("report_date"), F.col("cell")
    reported = report.withColumn("report_date", parse_exact_day(day))
    reported = reported.filter(F.isnotnull("ticker") & interval.holds(day))
    sheet = reported.groupBy("ticker", day).agg(
        F.count("*").alias("sheet_rows"), F.max("close_price").alias("cell")
    )
    closes = get_daily_closes(
        filter_by_symbols(raw, reported.selectExpr("ticker AS symbol").distinct())
    )
    stored = closes.filter(interval.holds(day)).withColumn(
        "stored_close", close_price()
    )

    is_mismatch = ~cell.try_cast(PRICE).eqNullSafe(F.col("stored_close"))
    problem = (
        F.when(F.col("sheet_rows") == 0, "missing")
        .when(F.isnull("stored_close"), "extra")
        .when(F.col("sheet_rows") > 1, "repeated")
        .when(cell.isNull() | ~cell.rlike(_NUMBER_PATTERN), "unreadable")
        .when(is_mismatch | cell.rlike(_SUBCENT_PATTERN), "outdated")
    )
    days = sheet.join(stored, DAY_KEY, "full").fillna({"sheet_rows": 0})
    days = days.select(
        "ticker", day, problem.alias("problem"), "sheet_rows", "stored_close"
    )
    return days.filter("problem IS NOT NULL")


def reconcile_report(
    spark: SparkSession, data_dir: str, *, interval: Interval = REPORT_INTERVAL
) -> DataFrame:
    """List the report's missing, extra, repeated, unreadable and outdated closes.

    This detects manual edits and values that have since been corrected in history. Each ticker and
    day is listed with the first of these problems that applies.
    """
    report = read_report(spark, data_dir)
    return find_report_mismatches(report, read_history(spark, data_dir), interval)


def _find_missing_days(raw: DataFrame) -> DataFrame:
    """Return `ticker, block, days`: bitmasks of calendar days missing in each ticker's range."""
    day = F.col("report_date")
    block = F.col("block")
    stored_mask = F.col("held")
    blocks = filter_valid_dates(raw).groupBy(
        "ticker", day_sets.block_index(day).alias("block")
    )
    stored = blocks.agg(day_sets.collect(day).alias("held"))
    date_ranges = stored.groupBy("ticker").agg(
        F.min(day_sets.first_day_in_mask(stored_mask, block)).alias("first_day"),
        F.max(day_sets.last_day_in_mask(stored_mask, block)).alias("last_day"),
    )
    first = F.col("first_day")
    last = F.col("last_day")
    all_blocks = date_ranges.withColumn(
        "block", F.explode(day_sets.blocks_in_range(first, last))
    )
    missing_mask = day_sets.subtract_mask(
        day_sets.range_mask(first, last, block), stored_mask
    ).alias("days")
    return all_blocks.join(stored, ["ticker", "block"], "left").select(
        "ticker", block, missing_mask
    )
