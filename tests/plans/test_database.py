"""Tests for the SQLite and JDBC backends. Both run in-process; JDBC uses embedded Derby."""

import math
import sqlite3
from contextlib import closing
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from closebook.intervals import Interval
from closebook.plans.database import (
    database_bulk_load,
    database_range_replace,
    database_report_read,
)
from closebook.schemas import RAW_BARS, TEXT_WIDTHS
from closebook.session import SHARED_FOLDER_SETTING
from closebook.sources.database import DATABASE_SETTING, open_database
from closebook.sources.jdbc import JdbcDatabase
from closebook.sources.sqlite import SqliteDatabase
from tests.support.comparison import assert_same_rows, physical_plan
from tests.support.rows import make_bar, make_feed_bar, make_df, make_history, values

JUNE_START = Interval("2024-06-01", "2024-06-03")


@pytest.fixture
def derby(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return open_database(f"jdbc:derby:{tmp_path}/derby;create=true")


@pytest.fixture
def sqlite(tmp_path):
    return open_database(f"file:{tmp_path}/new/bars.sqlite")


@pytest.fixture(params=["derby", "sqlite"])
def database(request):
    return request.getfixturevalue(request.param)


def test_bulk_load_is_idempotent_and_quarantines_rows_exceeding_column_widths(
    run, inputs, warehouse, database
):
    valid_bars = [
        make_bar("a ", "", 1.005),
        make_bar("B", None, math.nan),
        make_bar("007", "2024", -math.inf),
    ]
    inputs.land(
        raw_bars=[
            *valid_bars,
            make_bar("D" * 21, "2024-01-02", 4),
            make_bar("E", "2" * 13, 5),
        ]
    )
    for _ in range(2):
        loaded_df = run(database_bulk_load, database=database)
        assert values(loaded_df, "ticker", "date", "close") == [
            ("007", "2024", None),
            ("B", None, None),
            ("a ", "", 1.005),
        ]
    assert values(warehouse.quarantine("overlong_bars").read(), "close") == [4, 5]


def test_round_trip_preserves_dates_decimals_and_nulls(
    run, inputs, warehouse, database
):
    bars = make_history("A", [0.01, 9e15, 4], start="2024-05-31")
    inputs.land(raw_bars=[*bars, make_bar("B", "2024-06-01", None)])
    report = run(database_report_read, interval=JUNE_START, database=database)
    expected = (
        warehouse.mart.read().filter(JUNE_START.holds(F.col("report_date"))).toArrow()
    )
    assert expected.num_rows == 2
    assert_same_rows(report, expected)


def test_report_pushes_down_date_filter_to_configured_database(run, derby, setting):
    setting(DATABASE_SETTING, derby.url)
    plan = physical_plan(run(database_report_read, interval=JUNE_START))
    assert "*GreaterThanOrEqual(report_date,2024-06-01)" in plan


def test_jdbc_task_retries_do_not_duplicate_rows(run, inputs, derby, monkeypatch):
    original_load = JdbcDatabase._load

    def load_twice(database, table, df, widths):
        original_load(database, table, df.union(df), widths)

    monkeypatch.setattr(JdbcDatabase, "_load", load_twice)
    inputs.land(raw_bars=[*make_history("A", [1]) * 2, make_bar("A", None, 2)])
    assert values(run(database_bulk_load, database=derby), "close") == [1, 1, 2]


def test_sqlite_table_matches_raw_columns_and_enforces_widths(run, sqlite):
    run(database_bulk_load, database=sqlite)
    with closing(sqlite3.connect(sqlite.path)) as connection:
        columns = connection.execute("SELECT * FROM raw_bars").description
        assert [column[0] for column in columns] == RAW_BARS.names
        with pytest.raises(sqlite3.IntegrityError):
            connection.execute("INSERT INTO raw_bars (ticker) VALUES (?)", ["X" * 21])


def test_unmounted_warehouse_requires_database_server():
    with pytest.raises(ValueError, match=DATABASE_SETTING):
        open_database("hdfs:///warehouse/database.sqlite")


@pytest.mark.parametrize("settings", [{}, {DATABASE_SETTING: "/mounted/bars.sqlite"}])
def test_cluster_fails_fast_without_jdbc_url(settings):
    session = SimpleNamespace(
        conf=settings, sparkContext=SimpleNamespace(master="yarn")
    )
    with pytest.raises(ValueError, match="JDBC URL"):
        database_bulk_load(session, "unread", root="unwritten")


def test_interrupted_load_preserves_existing_table(spark, database, monkeypatch):
    existing_df = make_df(spark, make_history("A", [1, 2]))
    database.replace_table("bars", existing_df, TEXT_WIDTHS)
    original_transaction = type(database)._transaction

    def fail_before_commit(*args):
        is_table_swap = any("DROP TABLE" in str(arg) for arg in args[:-1])
        original_transaction(*args, *["a made-up failure"] * is_table_swap)

    monkeypatch.setattr(type(database), "_transaction", fail_before_commit)
    with pytest.raises(Exception, match="(?i)syntax error"):
        database.replace_table(
            "bars", make_df(spark, make_history("B", [3])), TEXT_WIDTHS
        )
    assert values(database.read_back("bars", existing_df), "close") == [1, 2]


def test_replaces_date_range_in_database(run, inputs, database):
    days = ["2023-02-15", " 2023-02-16", "2024-06-30", "2024-02-30", None]
    inputs.land(
        raw_bars=[
            *(make_bar("A", date, n) for n, date in enumerate(days, 1)),
            make_bar("A ", days[2], 6),
        ],
        vendor_bars=[make_feed_bar("A", "2024-01-02", 7, load_id=1)] * 2,
    )
    for _ in range(2):
        stored_df = run(
            database_range_replace, symbols=["a", "X" * 21], database=database
        )
        assert values(stored_df, "close") == [1, 4, 5, 6, 7, 7]
        inputs.land(raw_bars=make_history("NOT-RELOADED", [8]))


@pytest.fixture
def cluster(monkeypatch):
    """Treat the session as a cluster. Its Python tasks already run in separate processes."""
    monkeypatch.setattr("closebook.sources.database.is_local", lambda spark: False)


def test_cluster_loads_into_sqlite_in_shared_folder(spark, inputs, cluster):
    inputs.land(raw_bars=make_history("A", [1, 2]) * 2)
    assert values(database_bulk_load(spark, inputs.dir), "close") == [1, 1, 2, 2]


def test_cluster_rejects_sqlite_outside_shared_folder(run, cluster):
    with pytest.raises(ValueError, match="JDBC URL"):
        run(database_bulk_load)


def test_cluster_rejects_sqlite_when_lock_is_not_visible_to_tasks(
    spark, inputs, cluster, monkeypatch
):
    monkeypatch.setattr(
        SqliteDatabase, "_connect", lambda _: closing(sqlite3.connect(":memory:"))
    )
    with pytest.raises(ValueError, match="working locks"):
        database_bulk_load(spark, inputs.dir)


def test_cluster_replaces_range_and_reads_batch_across_multiple_partitions(
    spark, inputs, cluster
):
    inputs.land(
        raw_bars=[make_bar("A", "2023-02-15", 1), make_bar("A", "2024-01-03", 2)],
        vendor_bars=[make_feed_bar("A", "2024-01-02", 7, load_id=1)] * 20,
    )
    stored_df = database_range_replace(spark, inputs.dir, symbols=["A"])
    assert values(stored_df, "close") == [1, *[7] * 20]
    batch_df = stored_df.withColumn("task", F.spark_partition_id()).filter("close = 7")
    assert len(set(values(batch_df, "task"))) > 1


def test_cluster_stores_mart_in_sqlite_in_shared_folder(spark, inputs, cluster):
    inputs.land(raw_bars=make_history("A", [1, 3, 9], start="2024-05-31"))
    report = database_report_read(spark, inputs.dir, interval=JUNE_START)
    assert values(report, "close_price", "close_price__dod_delta") == [(3, 2)]


@pytest.fixture
def folder_set_in_code(spark, monkeypatch):
    """Expose the shared folder only through the SparkContext, as `setCheckpointDir` does."""
    original_get = spark.conf.get

    def get_without_shared_folder(key, *default):
        return None if key == SHARED_FOLDER_SETTING else original_get(key, *default)

    monkeypatch.setattr(spark.conf, "get", get_without_shared_folder)


def test_cluster_stores_mart_in_shared_folder_set_on_spark_context(
    spark, inputs, cluster, folder_set_in_code
):
    inputs.land(raw_bars=make_history("A", [1, 3, 9], start="2024-05-31"))
    report = database_report_read(spark, inputs.dir, interval=JUNE_START)
    assert values(report, "close_price", "close_price__dod_delta") == [(3, 2)]


def test_cluster_rejects_unshared_sqlite_path_even_with_shared_warehouse(
    spark, inputs, cluster, sqlite, setting
):
    setting(DATABASE_SETTING, sqlite.path)
    with pytest.raises(ValueError, match="JDBC URL"):
        database_report_read(spark, inputs.dir)
