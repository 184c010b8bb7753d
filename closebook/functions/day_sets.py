"""Sets of dates encoded as bitmasks.

Dates are bucketed into 32-day blocks, and a set of dates within a block is stored as one integer.
A 500-day range then takes 17 rows instead of 500, and a range join becomes an equi-join on the
block followed by a bit test.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_DAYS = 32


def block_index(day: Column) -> Column:
    """Return the index of the block containing `day`."""
    return F.floor(F.unix_date(day) / BLOCK_DAYS).cast("int")


def day_mask(day: Column) -> Column:
    """Return a mask with only the bit for `day` set, relative to its block."""
    return _bit(F.pmod(F.unix_date(day), F.lit(BLOCK_DAYS)))


def collect(day: Column) -> Column:
    """Aggregate a group's dates into a mask. All dates must be in the same block."""
    return F.bit_or(day_mask(day))


def blocks_in_range(start: Column, end: Column) -> Column:
    """Return the array of block indices overlapping a date range, or null if `start > end`."""
    return F.when(start <= end, F.sequence(block_index(start), block_index(end)))


def range_mask(start: Column, end: Column, block: Column) -> Column:
    """Return the mask for `start` to `end` inclusive in `block`, which must overlap the range."""
    low = F.greatest(F.unix_date(start) - block * BLOCK_DAYS, F.lit(0))
    high = F.least(F.unix_date(end) - block * BLOCK_DAYS + 1, F.lit(BLOCK_DAYS))
    return _bit(high) - _bit(low)


def contains(mask: Column, day: Column) -> Column:
    """Check whether `mask` contains `day`, which must be in the same block."""
    return mask.bitwiseAND(day_mask(day)) != 0


def subtract_mask(mask: Column, other_mask: Column) -> Column:
    """Remove the dates in `other_mask` from `mask`. A null `other_mask` is treated as empty."""
    return mask.bitwiseAND(F.bitwise_not(F.coalesce(other_mask, F.lit(0))))


def first_day_in_mask(mask: Column, block: Column) -> Column:
    """Return the earliest date in a non-empty mask."""
    return last_day_in_mask(mask.bitwiseAND(-mask), block)


def last_day_in_mask(mask: Column, block: Column) -> Column:
    """Return the latest date in a non-empty mask."""
    return F.date_from_unix_date(block * BLOCK_DAYS + F.length(F.bin(mask)) - 1)


def _bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)
