"""Jobs that store raw bars or the mart in a relational database.

Each job accepts a `Database`, defaulting to the one configured in `spark.closebook.database` and
then to a SQLite file in the warehouse; see `default_database`. No server is ever started.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.defaults import RELOAD_DAYS, RUN_DATE
from closebook.functions.prices import is_finite
from closebook.intervals import Interval
from closebook.operators.deliveries import fetch_history
from closebook.plans.publish import stored_mart
from closebook.plans.transform import closing_metrics
from closebook.schemas import CLOSING_METRICS, NUMBER_FIELDS, RAW_BARS, TEXT_WIDTHS
from closebook.session import run_concurrently
from closebook.sources.database import Database, default_database
from closebook.sources.inputs import read_history, read_input
from closebook.sources.warehouse import Warehouse
from closebook.sources.watchlists import Symbols, chosen_symbols


def database_bulk_load(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    table: str = "raw_bars",
    root: str | None = None,
) -> DataFrame:
    """Recreate a seven-column database table from the raw bars and read it back.

    Rows that exceed the text column widths are quarantined. NaN and infinity are stored as null
    because not every database supports them.
    """
    warehouse = Warehouse(spark, root)
    database = database or default_database(warehouse)
    valid_df, overlong_df = _split_by_table_constraints(read_history(spark, data_dir))
    run_concurrently(
        spark,
        lambda: database.replace_table(table, valid_df, TEXT_WIDTHS),
        lambda: warehouse.quarantine("overlong_bars").replace(overlong_df),
    )
    return database.read_back(table, valid_df)


def database_range_replace(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    symbols: Symbols | None = None,
    database: Database | None = None,
    table: str = "raw_bars",
    root: str | None = None,
) -> DataFrame:
    """Reload the selected symbols' last 500 days in a database table and read the table back.

    A missing table is initialized from the raw bars. The batch is loaded into a staging table, and
    the database then deletes the range and inserts the batch in one transaction; no other rows are
    resent. Rows that exceed the text column widths are quarantined, and NaN and infinity are stored
    as null.
    """
    warehouse = Warehouse(spark, root)
    database = database or default_database(warehouse)
    if not database.has_table(spark, table):
        database_bulk_load(
            spark, data_dir, database=database, table=table, root=warehouse.root
        )

    symbols_df = chosen_symbols(spark, data_dir, symbols)
    interval = Interval.ending(run_date, RELOAD_DAYS)
    fetched_df = fetch_history(
        read_input(spark, data_dir, "vendor_bars"), symbols_df, interval
    )
    bars_df, overlong_df = _split_by_table_constraints(
        fetched_df.select(*RAW_BARS.names)
    )
    warehouse.quarantine("overlong_fetched_bars").replace(overlong_df)
    valid_symbols_df = symbols_df.filter(F.length("symbol") <= TEXT_WIDTHS["ticker"])
    database.replace_range(table, interval, valid_symbols_df, bars_df, TEXT_WIDTHS)
    return database.read_back(table, bars_df)


def database_report_read(
    spark: SparkSession,
    data_dir: str,
    *,
    interval: Interval = Interval(RUN_DATE.replace(day=1), RUN_DATE),
    database: Database | None = None,
    table: str = "closing_metrics",
    from_stored_mart: bool = False,
    root: str | None = None,
) -> DataFrame:
    """Overwrite the mart in a database and read back the rows in `interval`.

    This serves consumers who only have SQL access. The interval filter is pushed down to the
    database. The mart is rebuilt first unless `from_stored_mart` is set.
    """
    warehouse = Warehouse(spark, root)
    database = database or default_database(warehouse)
    if not from_stored_mart:
        closing_metrics(spark, data_dir, root=warehouse.root)
    mart_df = stored_mart(warehouse)
    max_ticker_bytes = mart_df.agg(F.max(F.octet_length("ticker"))).first()[0] or 0
    database.replace_table(
        table, mart_df, {"ticker": max(max_ticker_bytes, TEXT_WIDTHS["ticker"])}
    )
    return database.read_interval(
        spark, table, CLOSING_METRICS, "report_date", interval
    )


def _split_by_table_constraints(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw bars into rows that fit the text column widths and rows that exceed them.

    Non-finite numbers are replaced with null in the rows that fit.
    """
    is_overlong = F.lit(False)
    for name, width in TEXT_WIDTHS.items():
        is_overlong |= F.isnotnull(name) & (F.length(name) > width)
    finite_columns = {
        name: F.when(is_finite(F.col(name)), F.col(name)) for name in NUMBER_FIELDS
    }
    return raw_df.filter(~is_overlong).withColumns(finite_columns), raw_df.filter(
        is_overlong
    )
