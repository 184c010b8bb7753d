"""Explicit schemas for the input tables and storage layers. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DAY = DateType()
INSTANT = TimestampType()
WALL_CLOCK = TimestampNTZType()
PRICE = DecimalType(18, 2)
PRICE_CHANGE = DecimalType(19, 2)

PRICE_FIELDS = ("open", "high", "low", "close")
NUMBER_FIELDS = (*PRICE_FIELDS, "volume")

# Natural key of a bar. No storage layer enforces its uniqueness.
DAY_KEY = ["ticker", "report_date"]

# Maximum string lengths in the seven-column bar schema, for both CSV files and databases.
TEXT_WIDTHS = {"date": 12, "ticker": 20}


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the given nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


RAW_BARS = build_schema(
    date=TEXT,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=DOUBLE,
    ticker=TEXT,
)
RAW_HISTORY = build_schema(RAW_BARS, load_id=LONG)
BATCH_BARS = build_schema(build_schema(batch_name=TEXT), RAW_BARS)
STAGED_BARS = build_schema(
    report_date=DAY,
    open_price=PRICE,
    close_price=PRICE,
    high_price=PRICE,
    low_price=PRICE,
    volume=DOUBLE,
    ticker=TEXT,
)
CLOSING_METRICS = build_schema(
    ticker=TEXT,
    report_date=DAY,
    close_price=PRICE,
    close_price__dod_delta=PRICE_CHANGE,
    close_price__avg_prev20days=DOUBLE,
    close_price__avg_prev50days=DOUBLE,
)
REPORT_SHEET = build_schema(row_no=LONG, **dict.fromkeys(CLOSING_METRICS.names, TEXT))
VENDOR_BARS = build_schema(
    symbol=TEXT,
    bar_time=WALL_CLOCK,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=LONG,
    dividends=DOUBLE,
    stock_splits=DOUBLE,
    load_id=LONG,
    fetched_at=INSTANT,
)
FEED_LOADS = build_schema(
    load_id=LONG,
    symbol=TEXT,
    start_date=DAY,
    end_date=DAY,
    fetched_at=INSTANT,
    landed_at=INSTANT,
)
CSV_BATCHES = build_schema(
    file_id=LONG,
    file_name=TEXT,
    symbol=TEXT,
    start_date=DAY,
    end_date=DAY,
    content=TEXT,
)
WATCHLISTS = build_schema(list_id=LONG, symbol=TEXT)
LISTINGS = build_schema(symbol=TEXT, exchange_code=TEXT, delisted_on=DAY)
TRADING_CALENDAR = build_schema(
    exchange_code=TEXT, session_date=DAY, closes_at=WALL_CLOCK, time_zone=TEXT
)
BUILD_RUNS = build_schema(run_id=LONG, interval_start=INSTANT, interval_end=INSTANT)

INPUTS = {
    "vendor_bars": VENDOR_BARS,
    "feed_loads": FEED_LOADS,
    "raw_bars": RAW_BARS,
    "csv_batches": CSV_BATCHES,
    "report_sheet": REPORT_SHEET,
    "watchlists": WATCHLISTS,
    "listings": LISTINGS,
    "trading_calendar": TRADING_CALENDAR,
    "build_runs": BUILD_RUNS,
}
