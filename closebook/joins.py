"""Join helpers that let adaptive query execution (AQE) split skewed partitions.

AQE splits a skewed join partition only if each side has its own shuffle and no downstream step
relies on the join's partitioning. A lookup that was just aggregated on the join key breaks the
first condition, and a later group-by on the key breaks the second. Also joining on the key's hash
restores both. Results are unchanged, and a small lookup is still broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def skew_join_condition(left: str, right: str) -> Column:
    """Build an equi-join condition on two string columns and their hashes."""
    return F.expr(f"{left} = {right} AND hash({left}) = hash({right})")


def skew_join(
    df: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join like `df.join(lookup, on, how)`, for a `df` that may be skewed on the join key."""
    # Cast first, because equal numbers of different types have different hashes.
    key_hash = F.hash(*(F.col(name).try_cast(df.schema[name].dataType) for name in on))
    left, right = (side.withColumn("key_hash", key_hash) for side in (df, lookup))
    return left.join(right, [*on, "key_hash"], how).drop("key_hash")
