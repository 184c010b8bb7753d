"""Data quality checks for the manually maintained watchlists."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.defaults import RUN_DATE
from closebook.functions.symbols import normalize_symbol
from closebook.joins import skew_join
from closebook.sources.inputs import read_input


def find_invalid_entries(
    watchlists: DataFrame, listings: DataFrame, run_date: date
) -> DataFrame:
    """Return each list's invalid normalized symbols, with `entries`, `problem` and `suggestion`."""
    symbol = F.coalesce(normalize_symbol(F.col("symbol")), F.lit("")).alias("symbol")
    entry_counts = watchlists.groupBy("list_id", symbol).agg(
        F.count("*").alias("entries")
    )
    problem = (
        F.when(F.col("symbol") == "", "blank")
        .when(F.isnull("is_listed"), "unlisted")
        .when(F.col("delisted_on") < run_date, "delisted")
        .when(F.col("entries") > 1, "repeated")
    )
    joined = entry_counts.join(
        listings.withColumn("is_listed", F.lit(True)), "symbol", "left"
    )
    invalid_entries = joined.withColumn("problem", problem).filter(
        "problem IS NOT NULL"
    )

    join_key = F.regexp_replace("symbol", r"[^\p{L}\p{N}]", "").alias("stem")
    candidates = listings.groupBy(join_key).agg(F.min("symbol").alias("lookalike"))
    matched = skew_join(
        invalid_entries.select("*", join_key), candidates, ["stem"], "left"
    )
    suggestion = F.expr("if(problem = 'unlisted', lookalike, NULL) AS suggestion")
    return matched.select("list_id", "symbol", "entries", "problem", suggestion)


def watchlist_problems(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the watchlist entries that are 'blank', 'unlisted', 'delisted' or 'repeated'.

    A mistyped entry does not fail a load; it silently receives no bars. For unlisted entries,
    `suggestion` is a listed symbol with the same alphanumeric characters, if one exists.
    """
    watchlists = read_input(spark, data_dir, "watchlists")
    return find_invalid_entries(
        watchlists, read_input(spark, data_dir, "listings"), run_date
    )
