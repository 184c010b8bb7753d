"""Integration tests for jobs sharing a warehouse in the data directory, as in daily runs."""

import pytest

from closebook import plans
from closebook.sources.table import Table
from closebook.sources.warehouse import BUCKETS_SETTING, Warehouse
from tests.support.rows import make_feed_bar, make_history, load, utc, values

DAYS = ["2022-12-01", "2024-05-02", "2024-06-03"]


@pytest.fixture
def warehouse(spark, inputs, setting):
    setting(BUCKETS_SETTING, 4)
    return Warehouse(spark, inputs.dir)


@pytest.fixture
def files_read(monkeypatch):
    """Record the input files of every `Table.read` call. Clear the returned set to reset it."""
    files, original_read = set(), Table.read

    def read_and_record(*args):
        df = original_read(*args)
        files.update(df.inputFiles())
        return df

    monkeypatch.setattr(Table, "read", read_and_record)
    return files


def list_layer_files(warehouse):
    layers = warehouse.raw, warehouse.staging, warehouse.mart
    return {file for table in layers for file in table.read().inputFiles()}


def find_matching_files(warehouse, condition):
    layers = (
        warehouse.raw.read().withColumnRenamed("date", "report_date"),
        warehouse.staging.read(),
    )
    matches = (
        df.filter(condition).selectExpr("input_file_name()").collect() for df in layers
    )
    return {row[0] for rows in matches for row in rows}


def test_applied_loads_are_not_reapplied(spark, run, inputs):
    inputs.land(
        raw_bars=make_history("A", [1, 2]),
        feed_loads=[
            load(1, "A", "2024-01-02", "2024-01-05", landed_at=utc("2024-07-10"))
        ],
        vendor_bars=[
            make_feed_bar("A", "2024-01-03", 3, 1),
            make_feed_bar("A", "2024-02-01", 4, 1),
        ],
    )
    for _ in range(3):
        assert values(run(plans.replay_range_loads), "close") == [1, 3, 4]
    assert values(plans.point_in_time_metrics(spark, inputs.dir), "close_price") == [
        1,
        2,
    ]
    assert values(plans.preview_load_changes(spark, inputs.dir), "days_added") == [1]
    assert plans.mart_change_feed(spark, inputs.dir).isEmpty()

    inputs.land(feed_loads=[load(2, "A", "2024-02-01", "2024-02-02")])
    assert values(plans.mart_change_feed(spark, inputs.dir), "change_type") == [
        "delete"
    ]
    pending = plans.preview_load_changes(spark, inputs.dir, pending_only=True)
    assert values(pending, "load_id", "days_dropped") == [(2, 1)]
