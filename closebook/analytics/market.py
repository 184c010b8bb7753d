"""Market-wide analytics: top movers, breadth, momentum and index beta."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.defaults import INDEX_TICKER, LONG_WINDOW, SHORT_WINDOW
from closebook.functions.prices import ratio_sort_key, relative_change
from closebook.operators.daily import (
    close_price,
    get_daily_closes,
    daily_returns,
    history_window,
    last_close,
    get_valid_closes,
    read_daily_closes,
    cumulative_window,
    with_exchange,
    with_returns,
    with_trailing_closes,
)
from closebook.operators.ranking import number_rows
from closebook.sources.inputs import read_history, read_input


def find_top_movers(
    closes: DataFrame, listings: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` gainers and losers per exchange and day.

    Spark keeps only `top_n` rows per group in each task before the shuffle, so a large exchange
    costs no more to shuffle than a small one.
    """
    moves = with_exchange(
        daily_returns(closes).filter("cents != previous_cents"), listings
    )
    moves = moves.withColumns(
        {
            "side": F.expr("if(cents > previous_cents, 'gainer', 'loser')"),
            "size": ratio_sort_key(
                F.expr("abs(cents - previous_cents)"), F.col("previous_cents")
            ),
        }
    )
    rank_window = Window.partitionBy("report_date", "exchange_code", "side")
    rank = F.row_number().over(rank_window.orderBy(F.desc("size"), "ticker"))
    ranked = moves.withColumn("place", rank).filter(F.col("place") <= top_n)
    return ranked.select(
        "exchange_code",
        "report_date",
        "side",
        F.col("place").cast("long"),
        "ticker",
        close_price(),
        "daily_return",
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers per exchange and day.

    `place` is the rank by descending absolute return within each `side`, with ties broken by
    ascending ticker. Tickers without an exchange are ranked under a null `exchange_code`.
    """
    return find_top_movers(
        read_daily_closes(spark, data_dir), read_input(spark, data_dir, "listings")
    )


def compute_market_breadth(closes: DataFrame, listings: DataFrame) -> DataFrame:
    """Count advancers, decliners and tickers above their moving averages per exchange and day."""
    daily = with_trailing_closes(with_returns(closes), SHORT_WINDOW, LONG_WINDOW)
    daily = with_exchange(daily.filter("previous_cents IS NOT NULL"), listings)
    counts = daily.groupBy("exchange_code", "report_date").agg(
        F.expr("count_if(cents > previous_cents) AS advancers"),
        F.expr("count_if(cents < previous_cents) AS decliners"),
        F.expr("count_if(cents = previous_cents) AS unchanged"),
        F.expr(
            f"count_if(cents * rows_{SHORT_WINDOW} > total_{SHORT_WINDOW}) AS above_short"
        ),
        F.expr(
            f"count_if(cents * rows_{LONG_WINDOW} > total_{LONG_WINDOW}) AS above_long"
        ),
    )
    advance_decline_line = F.sum(F.expr("advancers - decliners")).over(
        cumulative_window("exchange_code")
    )
    return counts.withColumn("advance_decline_line", advance_decline_line)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure market breadth by counting advancing and declining tickers per exchange and day.

    Also counts the tickers above each moving average. `advance_decline_line` is the running total
    of advancers minus decliners.
    """
    return compute_market_breadth(
        read_daily_closes(spark, data_dir), read_input(spark, data_dir, "listings")
    )


def compute_momentum_deciles(raw: DataFrame, lookback_months: int = 6) -> DataFrame:
    """Rank tickers into monthly deciles by trailing return and average their next-month returns."""
    month_window = Window.partitionBy("ticker").orderBy("month_no")

    def close_at_offset(offset: int) -> Column:
        return F.max("cents").over(month_window.rangeBetween(offset, offset))

    cents, base = F.col("cents"), F.col("base")
    monthly_closes = (
        get_valid_closes(raw)
        .groupBy("ticker", F.trunc("report_date", "month").alias("month_start"))
        .agg(last_close().alias("cents"))
        .withColumn("month_no", F.expr("year(month_start) * 12 + month(month_start)"))
        .withColumns(
            {"base": close_at_offset(-lookback_months), "next": close_at_offset(1)}
        )
        .filter(base.isNotNull())
        .withColumn("growth", ratio_sort_key(cents, base))
    )
    ranked = number_rows(
        monthly_closes, ["month_start"], [F.col("growth"), F.col("ticker")]
    )
    decile = F.expr("10 * (row_no - 1) div group_rows + 1 AS decile")
    return ranked.groupBy("month_start", decile).agg(
        F.count("*").alias("tickers"),
        F.avg(relative_change(cents, base)).alias("mean_momentum"),
        F.avg(relative_change(F.col("next"), cents)).alias("mean_next_return"),
    )


def momentum_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean next-month return of each six-month momentum decile.

    Returns one row per month and `decile`, where 10 is the strongest. If momentum persists,
    `mean_next_return` increases with the decile.
    """
    return compute_momentum_deciles(read_history(spark, data_dir))


def compute_index_beta(
    raw: DataFrame, index_ticker: str, min_pairs: int = 30
) -> DataFrame:
    """Regress each ticker's returns on the index returns over their common dates."""
    closes = get_daily_closes(raw)
    index_closes = get_daily_closes(raw.filter(F.col("ticker") == index_ticker))
    # Safe to broadcast: one ticker's cleaned history has at most one row per calendar day.
    index_closes = F.broadcast(
        index_closes.selectExpr("report_date", "cents AS index_cents")
    )
    returns = {
        name: relative_change(F.col(price_col), F.lag(price_col).over(history_window()))
        for name, price_col in (("own", "cents"), ("market", "index_cents"))
    }
    pairs = (
        closes.join(index_closes, "report_date")
        .withColumns(returns)
        .filter("own IS NOT NULL")
    )
    moments = pairs.groupBy("ticker").agg(
        F.count("*").alias("pair_count"),
        F.covar_pop("own", "market").alias("covariance"),
        *(F.avg(name).alias(f"{name}_mean") for name in returns),
        *(
            F.when(F.min(name) < F.max(name), F.var_pop(name)).alias(f"{name}_variance")
            for name in returns
        ),
    )
    return moments.filter(F.col("pair_count") >= min_pairs).selectExpr(
        "ticker",
        "pair_count",
        "round(covariance / market_variance, 8) AS beta",
        "round(own_mean - covariance / market_variance * market_mean, 8) AS alpha",
        "round(covariance / sqrt(own_variance * market_variance), 8) AS correlation",
    )


def beta_to_index(
    spark: SparkSession, data_dir: str, *, index_ticker: str = INDEX_TICKER
) -> DataFrame:
    """Compute each ticker's beta, alpha and correlation against the market index fund.

    `beta` and `alpha` are the slope and intercept from regressing ticker returns on index returns.
    Both returns are computed over common dates, and a ticker needs at least 30 return pairs.
    """
    return compute_index_beta(read_history(spark, data_dir), index_ticker)
