"""Helpers for building small input tables. All symbols and prices in the tests are synthetic."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebook.schemas import INPUTS, PRICE_FIELDS, RAW_BARS

CSV_HEADER = "Date,Open,High,Low,Close,Volume,ticker"


class Inputs:
    """A data directory with one subdirectory of Parquet files per input table."""

    def __init__(self, data_dir: Path) -> None:
        self.dir = str(data_dir)
        self._file_numbers = itertools.count()
        for name in INPUTS:
            Path(data_dir, f"{name}.parquet").mkdir(parents=True)

    def land(self, **tables: list[dict]) -> None:
        """Append the given rows to each named table as one new Parquet file."""
        for name, rows in tables.items():
            path = Path(
                self.dir, f"{name}.parquet", f"{next(self._file_numbers):04d}.parquet"
            )
            pq.write_table(_as_arrow(rows, INPUTS[name]), path)


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = RAW_BARS
) -> DataFrame:
    return spark.createDataFrame(_as_arrow(rows, schema), schema)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several, sorted with nulls last."""
    rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(value is None, value) for value in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def day(text: str) -> date:
    return date.fromisoformat(text)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def weekdays(count: int, start: str = "2024-01-01") -> list[date]:
    days = (day(start) + timedelta(days=n) for n in itertools.count())
    return list(itertools.islice((d for d in days if d.weekday() < 5), count))


def make_bar(
    ticker: str, bar_date: date | str | None, close: float | None, **overrides
) -> dict:
    """Build a raw bar. All prices default to `close` and the volume defaults to 100."""
    prices = dict.fromkeys(PRICE_FIELDS, close)
    date_str = None if bar_date is None else str(bar_date)
    return {"date": date_str, **prices, "volume": 100, "ticker": ticker, **overrides}


def make_history(
    ticker: str, closes: Sequence[float | None], start: str = "2024-01-01"
) -> list[dict]:
    """Build raw bars for consecutive weekdays."""
    return [
        make_bar(ticker, *pair) for pair in zip(weekdays(len(closes), start), closes)
    ]


def make_history_from_returns(
    ticker: str, returns: np.ndarray, start: str = "2023-01-02"
) -> list[dict]:
    """Build a price history by compounding `returns` from an initial close of 1,000."""
    return make_history(
        ticker, (1000 * np.cumprod([1, *(1 + returns)])).round(2).tolist(), start
    )


def make_feed_bar(
    symbol: str, bar_date: date | str | None, close: float, load_id: int, **overrides
) -> dict:
    """Build a vendor bar. `fetched_at` defaults to 2024-06-30."""
    return {
        **make_bar(symbol, bar_date, close),
        "symbol": symbol,
        "bar_time": None if bar_date is None else datetime.fromisoformat(str(bar_date)),
        "dividends": 0.0,
        "stock_splits": 0.0,
        "load_id": load_id,
        "fetched_at": utc("2024-06-30"),
        **overrides,
    }


def load(
    load_id: int, symbol: str, start: date | str, end: date | str, **overrides
) -> dict:
    return {
        "load_id": load_id,
        "symbol": symbol,
        "start_date": day(str(start)),
        "end_date": day(str(end)),
        "fetched_at": utc("2024-06-30"),
        "landed_at": utc("2024-06-30"),
        **overrides,
    }


def make_csv_file(file_id: int, name: str, *lines: str, **overrides) -> dict:
    """Build an archived CSV file record, defaulting to symbol A and January 2024."""
    return {
        "file_id": file_id,
        "file_name": name,
        "symbol": "A",
        "start_date": day("2024-01-01"),
        "end_date": day("2024-01-31"),
        "content": "\n".join([CSV_HEADER, *lines]) + "\n",
        **overrides,
    }


def make_sheet_row(
    row_no: int, ticker: str | None, date_cell: str | None, close: str = "1.00"
) -> dict:
    return {
        "row_no": row_no,
        "ticker": ticker,
        "report_date": date_cell,
        "close_price": close,
    }


def make_watchlist(*symbols: str | None, list_id: int = 1) -> list[dict]:
    return [{"list_id": list_id, "symbol": symbol} for symbol in symbols]


def make_sessions(
    exchange: str, days: Sequence[date], time_zone: str = "UTC"
) -> list[dict]:
    """Build trading calendar rows for sessions that close at 16:00."""
    return [
        {
            "exchange_code": exchange,
            "session_date": session_date,
            "closes_at": datetime.fromisoformat(f"{session_date} 16:00"),
            "time_zone": time_zone,
        }
        for session_date in days
    ]


def make_build_run(run_id: int, start: str, end: str) -> dict:
    return {"run_id": run_id, "interval_start": utc(start), "interval_end": utc(end)}


def _as_arrow(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))
