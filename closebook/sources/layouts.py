"""Partitioning schemes for stored tables. Partitions are the unit of pruning and rewriting.

A layout assigns each row a partition ID, and `gather` clusters rows by partition to avoid small
files. It uses a rebalance, which, unlike a repartition, splits a skewed partition across tasks.
"""

from __future__ import annotations

from collections.abc import Container
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.dates import parse_day
from closebook.intervals import Interval
from closebook.schemas import TEXT
from closebook.session import estimate_input_bytes

PARTITION = "part"
UNDATED = 0

# Partition IDs are encoded as bucket * _MONTHS + yyyyMM, which limits the number of buckets.
_MONTHS = 1_000_000
MAX_BUCKETS = 2048
# Target bucket size. A full overwrite doubles the bucket count until buckets are about this size.
BUCKET_BYTES = 256 << 20


def as_date_column(df: DataFrame, column: str) -> Column:
    """Return `column` as a date, parsing it if it is a string column."""
    return (
        parse_day(F.col(column))
        if df.schema[column].dataType == TEXT
        else F.col(column)
    )


@dataclass(frozen=True)
class ByMonth:
    """Partition by the month of `column` (yyyyMM). Rows without a date go to `UNDATED`.

    If `key` is set, files are sorted by it and each month is hashed on it into `buckets` buckets.
    This limits write amplification when a few keys change across many months.
    """

    column: str
    key: str | None = None
    buckets: int = 1

    def __str__(self) -> str:
        suffix = (
            f" and {self.buckets} buckets of {self.key}" if self.buckets > 1 else ""
        )
        return f"month of {self.column}{suffix}"

    def partition(self, df: DataFrame) -> Column:
        date_col = as_date_column(df, self.column)
        month = F.coalesce(F.year(date_col) * 100 + F.month(date_col), F.lit(UNDATED))
        return month + _MONTHS * self.bucket(df) if self.buckets > 1 else month

    def bucket(self, df: DataFrame) -> Column:
        return ByHash(self.key, self.buckets).partition(df)

    def gather(self, df: DataFrame) -> DataFrame:
        balanced_df = df.hint("rebalance", PARTITION)
        return (
            balanced_df.sortWithinPartitions(PARTITION, self.key)
            if self.key
            else balanced_df
        )

    def sized_for(self, df: DataFrame) -> ByMonth:
        return _scale_buckets(self, df) if self.key else self

    @staticmethod
    def covering(interval: Interval) -> range:
        """Return a range containing the yyyyMM value of every month in `interval`."""
        first, last = (
            day.year * 100 + day.month for day in (interval.start, interval.end)
        )
        return range(first, last + 1)


@dataclass(frozen=True)
class ByHash:
    """Hash-partition on `column` into a fixed number of buckets, regardless of cardinality."""

    column: str
    buckets: int

    def __str__(self) -> str:
        return f"{self.buckets} buckets of {self.column}"

    def partition(self, df: DataFrame) -> Column:
        """Return the partition ID that a shuffle on `column` into `buckets` partitions assigns."""
        return F.pmod(F.hash(df[self.column]), F.lit(self.buckets))

    def gather(self, df: DataFrame) -> DataFrame:
        balanced_df = df.hint("rebalance", self.buckets, self.column)
        return balanced_df.sortWithinPartitions(PARTITION, self.column)

    def sized_for(self, df: DataFrame) -> ByHash:
        return _scale_buckets(self, df)


@dataclass(frozen=True)
class ByFlag:
    """Partition on a boolean `column`: 1 where it is true, otherwise 0."""

    column: str

    def __str__(self) -> str:
        return f"flag {self.column}"

    def partition(self, df: DataFrame) -> Column:
        return F.when(df[self.column], 1).otherwise(0)

    def gather(self, df: DataFrame) -> DataFrame:
        """Skip the shuffle, since each task writes at most two files."""
        return df

    def sized_for(self, df: DataFrame) -> ByFlag:
        return self


Layout = ByMonth | ByHash | ByFlag


@dataclass(frozen=True)
class PartitionFilter:
    """Filter the partitions of a `ByMonth` layout by month and bucket. None matches all values."""

    months: Container[int] | None = None
    buckets: Container[int] | None = None

    def __contains__(self, partition: int) -> bool:
        bucket, month = divmod(partition, _MONTHS)
        month_matches = self.months is None or month in self.months
        return month_matches and (self.buckets is None or bucket in self.buckets)


def _scale_buckets(layout: ByMonth | ByHash, df: DataFrame) -> ByMonth | ByHash:
    num_buckets = layout.buckets
    input_bytes = estimate_input_bytes(df)
    while num_buckets * BUCKET_BYTES < input_bytes and 2 * num_buckets <= MAX_BUCKETS:
        num_buckets *= 2
    return replace(layout, buckets=num_buckets)
