"""Anomaly scoring of incoming bars to detect likely vendor errors.

Stored history provides a baseline for each ticker: the median and spread of a few scale-invariant
measures of a bar. Medians and quartiles are used because the history itself contains errors. An
incoming bar's score is the largest absolute robust z-score across these measures. Deviation from
the stored price is an additional measure, so errors are detected even in a single-bar load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.functions.evaluation import evaluate_once
from closebook.functions.prices import is_finite
from closebook.operators.crowding import SkewStrategy
from closebook.operators.daily import (
    history_window,
    cumulative_window,
    get_unrounded_daily_bars,
)
from closebook.operators.feed import with_bar_day
from closebook.quality.bars import row_level_violations
from closebook.schemas import NUMBER_FIELDS
from closebook.session import materialize, estimate_required_partitions
from closebook.sources.inputs import read_history, read_input
from closebook.sources.warehouse import Warehouse

# Minimum spread for each measure, so that flat histories do not cause false positives.
MIN_SPREADS = {
    "price_jump": 0.01,
    "day_range": 0.01,
    "open_to_close": 0.01,
    "volume_jump": 0.5,
}

ANOMALY_THRESHOLD = 10.0
# The maximum score, also assigned to bars that fail row-level validation regardless of history.
CERTAIN_ANOMALY_SCORE = 1000.0

_QUARTILES = [0.25, 0.5, 0.75]
_NORMAL_IQR = 1.349
# Days of history at which the ticker baseline and the market baseline have equal weight.
_PRIOR_DAYS = 20
# Dividends and real jumps also move a price from its stored level, so this minimum is higher.
_MIN_STORED_SPREAD = 0.1

_BAR_KEY = ["load_id", "symbol", "report_date", *NUMBER_FIELDS]
# Partition key for scoring. `lane` is the salt: hashed from the load for skewed symbols, else 0.
_SALTED_KEY = ["symbol", "lane"]


def fit_baselines(raw_df: DataFrame) -> DataFrame:
    """Compute `days` of history, `<measure>_centre` and `<measure>_spread` for each symbol.

    Prices stay unrounded, as in the feed. Rounding to cents would hide the moves of penny stocks.
    """
    agg_exprs = []
    for name in MIN_SPREADS:
        quartiles = F.percentile_approx(name, _QUARTILES, accuracy=200)
        spread = (quartiles[2] - quartiles[0]) / _NORMAL_IQR
        agg_exprs += [
            quartiles[1].alias(f"{name}_centre"),
            spread.alias(f"{name}_spread"),
        ]
    bars = _with_measures(
        get_unrounded_daily_bars(raw_df, SkewStrategy.of(raw_df)), ["ticker"]
    )
    return bars.groupBy(F.col("ticker").alias("symbol")).agg(
        F.count("*").alias("days"), *agg_exprs
    )


def score_bars(feed: DataFrame, baselines: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return each load's distinct bars with `anomaly_score`, primary `reason` and `is_anomaly`.

    A bar is compared with adjacent bars in the same load, which the vendor adjusted for the same
    splits, and with its symbol's price level in `raw_df`, allowing for splits declared in the feed.
    Baselines of symbols with little or no history are shrunk towards the market median.

    The feed is shuffled once, and the stored levels and baselines are co-partitioned with it.
    """
    # Size partitions for an aggregation followed by a sort over the rows of both tables.
    num_partitions = estimate_required_partitions(
        feed.select("symbol").union(raw_df.select("ticker")), times=2
    )
    salted_bars = _salt_bars(feed, num_partitions)
    salted_keys = materialize(salted_bars.select(*_SALTED_KEY).distinct())
    # Levels are already partitioned and sorted by symbol, so a merge join does not shuffle them.
    levels = _stored_levels(raw_df).join(salted_keys.hint("merge"), "symbol")
    bars = _with_stored_level(salted_bars, levels, num_partitions)
    violation = F.coalesce(
        *(F.when(failed, rule) for rule, failed in row_level_violations().items())
    )
    bars = _with_measures(
        bars.withColumn("fault", violation), [*_SALTED_KEY, "load_id", "fault"]
    )

    blended = _blend_baselines(baselines)
    z_scores = {
        name: F.abs(F.col(name) - blended[f"{name}_centre"])
        / F.greatest(blended[f"{name}_spread"], F.lit(min_spread))
        for name, min_spread in MIN_SPREADS.items()
    }
    drift = blended["price_jump_spread"] * F.sqrt(1 + F.col("days_since_stored"))
    z_scores["stored_level"] = _deviation_from_stored_level() / F.greatest(
        drift, F.lit(_MIN_STORED_SPREAD)
    )
    symbol_stats = baselines.join(_cumulative_log_splits(feed), "symbol", "left")
    salted_stats = salted_keys.join(symbol_stats, "symbol").repartition(
        num_partitions, *_SALTED_KEY
    )
    bars = bars.join(salted_stats.hint("merge"), _SALTED_KEY, "left").withColumns(
        z_scores
    )
    max_z_score = F.greatest(*z_scores)
    reason = F.coalesce(
        "fault", *(F.when(F.col(name) == max_z_score, name) for name in z_scores)
    )
    score = F.least(
        F.when(F.isnull("fault"), max_z_score), F.lit(CERTAIN_ANOMALY_SCORE)
    )
    return bars.select(
        *_BAR_KEY,
        "copies",
        score.alias("anomaly_score"),
        reason.alias("reason"),
        (score >= ANOMALY_THRESHOLD).alias("is_anomaly"),
    )


def bar_anomaly_scores(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Fit and store the baselines, then score the feed against them.

    Returns one row per distinct bar of each load, with its `anomaly_score` and primary `reason`.
    Bars flagged `is_anomaly` are candidates for quarantine instead of being loaded into history.
    """
    raw_df = read_history(spark, data_dir)
    baselines_table = (
        Warehouse(spark, root).table("models/bar_norms").replace(fit_baselines(raw_df))
    )
    return score_bars(
        read_input(spark, data_dir, "vendor_bars"), baselines_table.read(), raw_df
    )


def _salt_bars(feed: DataFrame, num_partitions: int) -> DataFrame:
    """Add the `lane` salt and `copies` count. Only skewed symbols are deduplicated at this step."""
    is_skewed = SkewStrategy.of(feed.selectExpr("symbol AS ticker")).holds("symbol")
    bars = with_bar_day(feed).select(*_BAR_KEY)
    deduplicated = (
        bars.filter(is_skewed).groupBy(*_BAR_KEY).agg(F.count("*").alias("copies"))
    )
    bars = (
        bars.filter(~is_skewed)
        .withColumn("copies", F.lit(1).cast("long"))
        .union(deduplicated)
    )
    salt = F.when(
        is_skewed, F.pmod(F.xxhash64("load_id"), F.lit(num_partitions))
    ).otherwise(0)
    # Spark would optimise a provably constant salt out of the keys that later steps share.
    return bars.withColumn("lane", evaluate_once(salt))


def _stored_levels(raw_df: DataFrame) -> DataFrame:
    """Compute `level`, the median of three consecutive log closes, per symbol and stored day.

    A single close is unreliable because the history itself contains errors.
    """
    window = history_window()
    log_close = F.log("close")
    preceding, following = (
        F.coalesce(
            F.lag(log_close, offset).over(window),
            F.lag(log_close, -2 * offset).over(window),
        )
        for offset in (1, -1)
    )
    level = F.coalesce(
        _median_of_three(preceding, log_close, following), log_close
    ).alias("level")
    daily_bars = get_unrounded_daily_bars(raw_df, SkewStrategy.of(raw_df))
    return daily_bars.select(F.col("ticker").alias("symbol"), "report_date", level)


def _with_stored_level(
    bars: DataFrame, levels: DataFrame, num_partitions: int
) -> DataFrame:
    """Deduplicate bars and add `stored_log_close` and `days_since_stored` with an as-of join."""
    combined = bars.unionByName(levels, allowMissingColumns=True).repartition(
        num_partitions, *_SALTED_KEY
    )
    combined = combined.groupBy(*_BAR_KEY, "lane", "level").agg(
        F.sum("copies").alias("copies")
    )
    as_of_window = Window.partitionBy(*_SALTED_KEY).orderBy("report_date")
    last_stored_date = F.max(F.when(F.isnotnull("level"), F.col("report_date"))).over(
        as_of_window
    )
    as_of_cols = {
        "stored_log_close": F.last("level", ignorenulls=True).over(as_of_window),
        "days_since_stored": F.datediff("report_date", last_stored_date),
    }
    return combined.withColumns(as_of_cols).filter("copies IS NOT NULL").drop("level")


def _cumulative_log_splits(feed: DataFrame) -> DataFrame:
    """Collect the cumulative sums of each symbol's declared log split ratios into `splits`."""
    ratio = F.col("stock_splits")
    split_bars = with_bar_day(feed).filter(
        is_finite(ratio) & (ratio > 0) & F.isnotnull("bar_time")
    )
    splits = split_bars.groupBy("symbol", "report_date").agg(
        F.log(F.max(ratio)).alias("step")
    )
    totals = splits.withColumn("total", F.sum("step").over(cumulative_window("symbol")))
    return totals.groupBy("symbol").agg(F.collect_list("total").alias("splits"))


def _deviation_from_stored_level() -> Column:
    """Return the minimum log deviation from the stored level over all possible split adjustments."""
    totals = F.array_append(F.coalesce("splits", F.array().cast("array<double>")), 0.0)
    log_diff = F.col("log_close") - F.col("stored_log_close")
    deviations = F.transform(
        totals, lambda x: F.transform(totals, lambda y: F.abs(log_diff + x - y))
    )
    return F.array_min(F.flatten(deviations))


def _median_of_three(a: Column, b: Column, c: Column) -> Column:
    """Return the median of three columns, or null if any of them is null."""
    return a + b + c - F.least(a, b, c) - F.greatest(a, b, c)


def _blend_baselines(baselines: DataFrame) -> dict[str, Column]:
    """Blend each symbol's baseline statistics, if present, with the median across all symbols."""
    stat_cols = baselines.drop("symbol", "days").columns
    medians = baselines.agg(
        *(F.percentile_approx(name, 0.5).alias(name) for name in stat_cols)
    )
    symbol_weight = F.expr(f"days / (days + {_PRIOR_DAYS})")
    return {
        name: market_median
        + F.coalesce(symbol_weight * (F.col(name) - market_median), F.lit(0))
        for name, market_median in medians.fillna(0).first().asDict().items()
    }


def _with_measures(bars: DataFrame, partition_cols: list[str]) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("report_date", *NUMBER_FIELDS)

    def compute_jump(col_name: str) -> Column:
        """Return the smaller deviation from the medians of the previous and next three values.

        One or two consecutive outliers are far from both medians, while adjacent days and level
        shifts are close to one of them. A side with fewer than three bars falls back to the value
        at its largest available offset.
        """
        value = F.col(col_name)
        deviations, has_full_side = [], F.lit(False)
        for direction in (1, -1):
            neighbours = [
                F.lag(value, direction * offset).over(window) for offset in (3, 2, 1)
            ]
            deviations.append(
                F.abs(value - F.coalesce(_median_of_three(*neighbours), *neighbours))
            )
            has_full_side |= neighbours[0].isNotNull()
        return F.when(has_full_side, F.least(*deviations))

    log_bars = bars.withColumns(
        {"log_close": F.log("close"), "log_volume": F.log1p("volume")}
    )
    return log_bars.withColumns(
        {
            "price_jump": compute_jump("log_close"),
            "day_range": F.expr("ln(high) - ln(low)"),
            "open_to_close": F.expr("log_close - ln(open)"),
            "volume_jump": compute_jump("log_volume"),
        }
    )
