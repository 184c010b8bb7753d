import pytest
from pyspark.sql import functions as F

from closebook.intervals import Interval
from closebook.schemas import RAW_BARS
from closebook.session import estimate_input_bytes
from closebook.sources import layouts
from closebook.sources.change_log import LoggedTable
from closebook.sources.changes import delete_interval, replace_interval, replace_keys
from closebook.sources.folders import Folder
from closebook.sources.layouts import UNDATED
from tests.support.rows import make_bar, make_df, values

JANUARY = make_bar("A", "2024-01-15", 1)
FEBRUARY = make_bar("A", "2024-02-15", 2)


@pytest.fixture
def table(spark, warehouse):
    bars = make_df(spark, [JANUARY, FEBRUARY, make_bar("A", "no date", 3)])
    return warehouse.monthly("bars", "date", RAW_BARS).replace(bars)


def test_reading_missing_table_requires_declared_schema(warehouse):
    assert warehouse.table("declared", RAW_BARS).read().collect() == []
    with pytest.raises(FileNotFoundError):
        warehouse.table("undeclared").read()


def test_reads_only_requested_partitions(table):
    assert values(table.read({202402}), "close") == [2]
    assert values(table.read({UNDATED}), "close") == [3]


def test_delete_drops_empty_partition_without_rewriting_others(table):
    unaffected_files = set(table.read({202401, UNDATED}).inputFiles())
    delete_interval(table, "date", Interval("2024-02-01", "2024-02-29"))
    assert values(table.read(), "close") == [1, 3]
    assert set(table.read().inputFiles()) == unaffected_files


def test_task_failure_during_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "close", F.expr("if(close = 2, raise_error('lost'), 9)")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, clustered=True)
    assert values(table.read(), "close") == [1, 2, 3]


def test_uncommitted_files_are_ignored_and_listed_as_unused(spark, table, interrupt):
    interrupt("bars", 1)
    with pytest.raises(OSError):
        table.append(make_df(spark, [JANUARY]))
    assert values(table.read(), "close") == [1, 2, 3]
    assert len(table.unused_folders()) == 1


def test_replaced_partition_of_active_write_is_listed_as_unused(table):
    table = LoggedTable(table.spark, table.root, table.schema, table.layout)
    delete_interval(table, "date", Interval("2024-02-01", "2024-02-10"))
    assert [folder.rpartition("/")[2] for folder in table.unused_folders()] == [
        "part=202402"
    ]
    assert table.changed_since(1) == {202402}


def test_bucket_count_scales_with_data_size_and_is_persisted(
    table, warehouse, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(layouts, "BUCKET_BYTES", estimate_input_bytes(table.read()) // 20)
        warehouse.hashed("grown", "ticker", RAW_BARS).replace(table.read())
    reopened = warehouse.hashed("grown", "ticker", RAW_BARS)
    assert reopened.layout.buckets == 32
    assert values(reopened.find("A"), "close") == [1, 2, 3]


def test_reads_use_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    table.replace(make_df(spark, [FEBRUARY]))
    assert values(snapshot_df, "close") == [1, 2, 3]


def test_write_at_current_high_water_mark_is_skipped(spark, table):
    for mark in (5, 5, None, 5, 6):
        table.append(
            make_df(spark, [make_bar("B", "2024-01-15", mark or 0)]), mark=mark
        )
    assert values(table.read().filter("ticker = 'B'"), "close") == [0, 5, 6]


def test_write_below_high_water_mark_raises(spark, table):
    table.append(make_df(spark, [JANUARY]), mark=5)
    with pytest.raises(ValueError, match="already at mark 5"):
        table.append(make_df(spark, [FEBRUARY]), mark=4)
    assert values(table.read(), "close") == [1, 1, 2, 3]


def test_compaction_merges_files_and_preserves_rows_and_high_water_mark(spark, table):
    for mark in range(2, 7):
        assert table.append(make_df(spark, [JANUARY]), mark=mark).version == mark
    compacted_df = table.compact().read()
    assert (compacted_df.count(), len(compacted_df.inputFiles()), table.mark) == (
        8,
        3,
        6,
    )


def test_read_with_mismatched_layout_raises(table, warehouse):
    with pytest.raises(ValueError, match="laid out by month of date"):
        warehouse.hashed("bars", "ticker").read()


def test_key_lookup_and_replace_touch_only_one_bucket(spark, warehouse):
    bars = make_df(spark, [make_bar(f"S{n}", "2024-01-15", n) for n in range(40)])
    table = warehouse.hashed("by_ticker", "ticker", RAW_BARS).replace(bars)
    files_before = set(table.read().inputFiles())
    updates_df = make_df(spark, [make_bar("S7", "2024-01-16", 700)])
    replace_keys(table, updates_df.select("ticker"), updates_df)
    assert values(table.find("S7"), "close") == [700]
    assert (
        len(files_before - set(table.read().inputFiles()))
        == len(table.find("S7").inputFiles())
        == 1
    )
    assert table.read().count() == 40


def test_replace_interval_affects_only_selected_symbols(spark, warehouse):
    dates = [
        "2024-01-30",
        "2024-01-31",
        "2024-02-15",
        " 2024-03-01",
        "2024-03-04",
        None,
    ]
    existing_bars = [
        make_bar("A", date, close) for close, date in enumerate(dates, 1)
    ] + [make_bar("B", dates[1], 7)]
    table = warehouse.monthly("history", "date", RAW_BARS)
    options = {
        "symbols": spark.sql("SELECT 'A' AS symbol"),
        "initial": make_df(spark, existing_bars),
    }
    batch_df = make_df(spark, [make_bar("A", "2024-01-31", 20)])
    for _ in range(2):
        replace_interval(
            table, "date", Interval("2024-01-31", "2024-03-01"), batch_df, **options
        )
        assert values(table.read(), "close") == [1, 5, 6, 7, 20]


def test_delete_interval_supports_non_partition_date_column(spark, warehouse):
    bars = make_df(spark, [JANUARY, FEBRUARY]).withColumn(
        "settled_on", F.add_months("date", 1)
    )
    table = warehouse.monthly("settlements", "date").replace(bars)
    delete_interval(table, "settled_on", Interval("2024-02-01", "2024-02-29"))
    assert values(table.read(), "close") == [2]


def test_publish_text_raises_if_file_exists(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("version", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("version", "second")
    assert (folder.names(), folder.read_text("version")) == (["version"], "first")
