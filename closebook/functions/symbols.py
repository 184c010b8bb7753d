"""Symbol normalization, and the source and batch names derived from symbols."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.functions.dates import format_day


def normalize_symbol(symbol: Column) -> Column:
    """Trim and uppercase a user-entered symbol."""
    return F.upper(F.trim(symbol))


def source_name(ticker: Column) -> Column:
    """Return the raw source name for a ticker, ignoring case."""
    return F.concat(F.lit("raw_"), F.lower(ticker))


def exact_batch_name(symbol: Column, start: Column, end: Column) -> Column:
    """`BRK-B__20230216_20240630`: a name that no other symbol or range shares."""
    dates = F.concat(format_day(start), F.lit("_"), format_day(end))
    return F.concat(symbol, F.lit("__"), _remove_hyphens(dates))


def batch_name(symbol: Column, start: Column, end: Column) -> Column:
    """`BRKB__20230216_20240630`: the customary name, which symbols such as BRK-B and BRKB share."""
    return exact_batch_name(_remove_hyphens(symbol), start, end)


def _remove_hyphens(text: Column) -> Column:
    return F.replace(text, F.lit("-"))
