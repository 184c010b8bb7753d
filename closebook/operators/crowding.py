"""Data skew handling that spreads a skewed ticker across multiple tasks.

A deduplicated history has about 250 rows per year. A ticker duplicated by overlapping loads can
hold a third of all rows, and every duplicate counts in the closing metrics. Its duplicates are
collapsed into weights before any shuffle, and the remaining rows are sliced across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.schemas import DAY_KEY
from closebook.session import estimate_required_partitions

# Well above a century of daily bars.
SKEW_THRESHOLD_ROWS = 50_000
SLICE_ROWS = 20_000


@dataclass(frozen=True)
class SkewStrategy:
    """The skewed tickers to split into slices. Affects performance only, never results."""

    tickers: tuple[str, ...] = ()
    slice_rows: int = SLICE_ROWS

    @classmethod
    def of(
        cls, *dfs: DataFrame, crowded_rows: int = SKEW_THRESHOLD_ROWS
    ) -> SkewStrategy:
        """Detect tickers whose row count exceeds both `crowded_rows` and the average per task.

        There cannot be more skewed tickers than tasks. Stored inputs are much cheaper to count
        than derived DataFrames and work just as well.
        """
        tickers_df = reduce(DataFrame.union, (df.select("ticker") for df in dfs))
        num_partitions = estimate_required_partitions(tickers_df)
        is_total = F.grouping_id().alias("is_total")
        row_count = F.count("*").alias("size")
        counts_df = (
            tickers_df.rollup("ticker")
            .agg(is_total, row_count)
            .filter(F.col("size") > crowded_rows)
        )
        counts_df = counts_df.orderBy(F.desc("is_total"), F.desc("size"))
        total, *largest = counts_df.take(1 + num_partitions) or [None]
        return cls(
            tuple(
                row.ticker for row in largest if row.size > total.size / num_partitions
            )
        )

    def holds(self, ticker_column: str = "ticker") -> Column:
        """Return whether `ticker_column` contains a skewed ticker. The result is never null."""
        return F.coalesce(
            F.col(ticker_column).isin(*self.tickers or [None]), F.lit(False)
        )

    def slices(
        self, closes_df: DataFrame, reach: int, num_partitions: int | None = None
    ) -> DataFrame:
        """Partition `ticker, report_date, cents` for windows with a lookback of `reach` rows.

        Adds each row's `slice`, a `copy` number that breaks ties between duplicates, and a
        `weight`: the number of input rows it represents, or 0 for lookback-only rows.
        """
        unsliced_df = closes_df.selectExpr(
            "*", "bigint(NULL) AS slice", "1L AS copy", "1L AS weight"
        )
        num_partitions = num_partitions or estimate_required_partitions(closes_df)
        if not self.tickers:
            return unsliced_df.repartition(num_partitions, "ticker")
        is_skewed = F.col("ticker").isin(*self.tickers)
        collapsed_df = _collapse_duplicates(closes_df.filter(is_skewed), reach)
        sliced_df = _slice_at_day_boundaries(
            collapsed_df, reach, max(self.slice_rows, reach)
        )
        return (
            unsliced_df.filter(~is_skewed)
            .unionByName(sliced_df)
            .repartition(num_partitions, "ticker", "slice")
        )


def _collapse_duplicates(closes_df: DataFrame, lookback: int) -> DataFrame:
    """Keep up to `lookback + 1` copies of each row, weighting the last to represent the rest.

    The dropped copies would have the same window contents as the last one kept.
    """
    counts_df = closes_df.groupBy(*closes_df.columns).agg(F.count("*").alias("copies"))
    copy_number = F.expr(f"explode(sequence(1, least(copies, {lookback + 1})))")
    weight = F.expr(f"if(copy > {lookback}, copies - {lookback}, 1)")
    return (
        counts_df.withColumn("copy", copy_number)
        .withColumn("weight", weight)
        .drop("copies")
    )


def _slice_at_day_boundaries(
    closes_df: DataFrame, lookback: int, slice_rows: int
) -> DataFrame:
    """Assign each day to its first row's slice and replicate it to slices that look back on it."""
    day_counts_df = closes_df.groupBy("ticker", "report_date").agg(
        F.count("*").alias("rows")
    )
    running_count = F.sum("rows").over(
        Window.partitionBy("ticker").orderBy("report_date")
    )
    own_slice, next_slice, last_slice = (
        f"({position}) div {slice_rows}"
        for position in (
            "next_position - rows",
            "next_position",
            f"next_position + {lookback}",
        )
    )
    assignments_df = day_counts_df.withColumn(
        "next_position", running_count
    ).selectExpr(
        "ticker",
        "report_date",
        f"{own_slice} AS own_slice",
        f"explode(array_distinct(array({own_slice}, {next_slice}, {last_slice}))) AS slice",
    )
    sliced_df = closes_df.join(assignments_df, DAY_KEY)
    return sliced_df.withColumn(
        "weight", F.expr("if(slice = own_slice, weight, 0)")
    ).drop("own_slice")
