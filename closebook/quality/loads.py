"""Data quality checks for the load log and archived files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.functions import day_sets
from closebook.functions.dates import utc_day, utc_hour
from closebook.functions.symbols import batch_name
from closebook.joins import skew_join
from closebook.operators.csv_batches import bad_lines, summarize_file_validation
from closebook.operators.daily import with_exchange
from closebook.operators.feed import with_bar_day
from closebook.operators.loads import get_active_days
from closebook.session import ensure_min_parallelism
from closebook.sources.inputs import read_input
from closebook.sources.warehouse import Warehouse


def validate_csv_batches(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Report which CSV files would fail to load; quarantine invalid lines with number and reason.

    A load stops at a file's first error, whereas this counts them all. A valid line has seven
    fields, parseable numbers, and a date and ticker that fit their columns.
    """
    files = read_input(spark, data_dir, "csv_batches")
    quarantine = Warehouse(spark, root).quarantine("bad_lines")
    quarantine.replace(bad_lines(ensure_min_parallelism(files)))
    return summarize_file_validation(files, quarantine.read())


def compute_remaining_coverage(loads: DataFrame) -> DataFrame:
    """Summarize the days each load covers and those not yet superseded by a later load."""
    day_mask, block = F.col("days"), F.col("block")
    per_load = get_active_days(loads).groupBy("load_id")
    active_days = per_load.agg(
        F.sum(F.bit_count(day_mask)).alias("live_days"),
        F.min(day_sets.first_day_in_mask(day_mask, block)).alias("first_live"),
        F.max(day_sets.last_day_in_mask(day_mask, block)).alias("last_live"),
    )
    coverage = loads.join(active_days, "load_id", "left").fillna({"live_days": 0})
    return coverage.selectExpr(
        "load_id",
        "symbol",
        "greatest(datediff(end_date, start_date) + 1, 0L) AS covered_days",
        "live_days",
        "first_live",
        "last_live",
        "live_days = 0 AS superseded",
    )


def superseded_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loads fully superseded by later loads, so their snapshots can be expired.

    For each load, returns the number of days it covers, and the count, first and last of the days
    for which it is still the latest load.
    """
    return compute_remaining_coverage(read_input(spark, data_dir, "feed_loads"))


def build_load_audit(loads: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per load id in the log or the feed, with its status and anomalies."""
    name = batch_name(F.col("symbol"), F.col("start_date"), F.col("end_date"))
    batches = loads.withColumn("batch_name", name)
    collisions = batches.groupBy("batch_name").agg(
        F.expr("min(symbol) != max(symbol) AS name_clash")
    )
    batches = skew_join(batches, collisions, ["batch_name"])
    return (
        skew_join(batches, _get_max_prior_load_ids(loads), ["symbol", "landed_at"])
        .join(_count_bars_per_load(loads, feed), "load_id", "full")
        .selectExpr(
            "load_id",
            "CASE WHEN bar_rows IS NULL THEN 'empty' WHEN symbol IS NULL THEN 'unlogged'"
            " ELSE 'delivered' END AS status",
            "coalesce(bar_rows, 0) AS bar_rows",
            "coalesce(bar_rows - dated_rows, 0) AS undated_rows",
            "coalesce(dated_rows - distinct_days, 0) AS surplus_rows",
            "if(symbol IS NULL, NULL, coalesce(outside_rows, 0)) AS outside_rows",
            "if(symbol IS NULL, NULL, coalesce(highest_earlier > load_id, false)) AS overtaken",
            "batch_name",
            "name_clash",
        )
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the load log with the delivered bars, one row per load.

    `status` is 'delivered', 'empty' or 'unlogged'. The counts show undated, duplicate and
    out-of-range bars. `overtaken` flags a load that landed after a newer one, and `name_clash`
    flags one whose batch name collides with another symbol's.
    """
    loads = read_input(spark, data_dir, "feed_loads")
    return build_load_audit(loads, read_input(spark, data_dir, "vendor_bars"))


def delivery_delays(
    spark: SparkSession, data_dir: str, *, late_seconds: int = 3600
) -> DataFrame:
    """Summarize load latency from fetch to landing, per exchange and UTC fetch date.

    Shows how long the daily run should wait for its feed. A load is late after `late_seconds`.
    """
    loads = read_input(spark, data_dir, "feed_loads")
    listed = with_exchange(loads, read_input(spark, data_dir, "listings"), "symbol")
    delay = F.expr("(unix_micros(landed_at) - unix_micros(fetched_at)) div 1000000")
    return listed.groupBy(
        utc_day(F.col("fetched_at")).alias("fetch_date"), "exchange_code"
    ).agg(
        F.count("*").alias("load_count"),
        F.count_if(delay > late_seconds).alias("late_loads"),
        F.avg(delay).alias("mean_delay_seconds"),
        F.max(delay).alias("longest_delay_seconds"),
    )


def _count_bars_per_load(loads: DataFrame, feed: DataFrame) -> DataFrame:
    day = F.col("report_date")
    ranges = loads.select("load_id", "start_date", "end_date")
    bars = skew_join(with_bar_day(feed), ranges, ["load_id"], "left")
    blocks = bars.groupBy("load_id", "symbol", day_sets.block_index(day)).agg(
        F.count("*").alias("bar_rows"),
        F.count(day).alias("dated_rows"),
        F.coalesce(F.bit_count(day_sets.collect(day)), F.lit(0)).alias("distinct_days"),
        F.expr(
            "count_if(report_date < start_date OR report_date >= end_date) AS outside_rows"
        ),
    )
    count_cols = ("bar_rows", "dated_rows", "distinct_days", "outside_rows")
    return blocks.groupBy("load_id").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def _get_max_prior_load_ids(loads: DataFrame) -> DataFrame:
    """Return `symbol, landed_at, highest_earlier`: the max load id that landed strictly earlier.

    The running maximum is computed within each hour and then across hours, so no window partition
    holds all of a symbol's loads.
    """
    landings = loads.groupBy("symbol", "landed_at").agg(
        F.max("load_id").alias("highest")
    )
    landings = landings.withColumn("hour", utc_hour(F.col("landed_at")))
    hourly_max = landings.groupBy("symbol", "hour").agg(
        F.max("highest").alias("highest")
    )

    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    prior_hours_max = F.max("highest").over(
        preceding.partitionBy("symbol").orderBy("hour")
    )
    same_hour_max = F.max("highest").over(
        preceding.partitionBy("symbol", "hour").orderBy("landed_at")
    )
    joined = landings.withColumn("within", same_hour_max).join(
        hourly_max.select("symbol", "hour", prior_hours_max.alias("across")),
        ["symbol", "hour"],
    )
    return joined.selectExpr(
        "symbol", "landed_at", "greatest(within, across) AS highest_earlier"
    )
