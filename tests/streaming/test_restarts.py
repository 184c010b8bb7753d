"""Tests that streaming output is independent of batching, input order and restarts."""

import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from closebook.cli import JOBS
from closebook.plans.symbols import onboard_symbols
from closebook.schemas import INPUTS
from closebook.sources.inputs import FILES_PER_BATCH_SETTING
from closebook.specs import load_sql
from closebook.streaming.loads import catch_up_loads, stream_csv_staging
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.rows import (
    make_bar,
    make_csv_file,
    make_feed_bar,
    load,
    values,
    make_watchlist,
)

# (job name, streaming source, table whose write the test interrupts)
STREAMS = [
    ("catch_up_loads", "feed_loads", "raw"),
    ("catch_up_loads", "feed_loads", "mart"),
    ("stream_csv_staging", "csv_batches", "streamed_rejected_files"),
    ("stream_latest_close", "vendor_bars", "board"),
    ("stream_distinct_bars", "vendor_bars", "bar_versions"),
    ("stream_feed_monitor", "vendor_bars", "feed_monitor"),
    ("stream_move_alerts", "vendor_bars", "move_alerts"),
]


@pytest.mark.parametrize("name, source, table", STREAMS)
def test_restart_does_not_lose_or_duplicate_rows(
    run, inputs, awkward_dir, interrupt, setting, name, source, table
):
    tables = {
        input_name: pq.read_table(f"{awkward_dir}/{input_name}.parquet").to_pylist()
        for input_name in INPUTS
    }
    rows = tables.pop(source)
    random.Random(4).shuffle(rows)
    inputs.land(**tables, **{source: rows[0::3]})
    inputs.land(**{source: rows[1::3]})
    setting(FILES_PER_BATCH_SETTING, 1)

    interrupt(table, 2)
    with pytest.raises(StreamingQueryException, match="interrupted"):
        run(JOBS[name])
    inputs.land(**{source: rows[2::3]})
    assert_same_rows(run(JOBS[name]), run_sql(load_sql(name), awkward_dir))


def test_csv_stream_stages_files_once_and_quarantines_invalid_data(
    run, inputs, warehouse
):
    # Synthetic files: one has an invalid date, the other a truncated line.
    lines = "2024-01-02,1,1,1,1.005,1,A", "2024-02-30,1,1,1,2,1,A"
    inputs.land(
        csv_batches=[
            make_csv_file(1, "sound.csv", *lines),
            make_csv_file(2, "cut.csv", "2024-01"),
        ]
    )
    run(stream_csv_staging)
    assert values(run(stream_csv_staging), "close_price") == [Decimal("1.01")]
    assert values(
        warehouse.quarantine("streamed_rejected_files").read(), "file_id"
    ) == [2]
    assert values(warehouse.quarantine("streamed_undated_bars").read(), "date") == [
        "2024-02-30"
    ]


def test_load_does_not_duplicate_bars_added_by_onboarding(run, inputs):
    inputs.land(
        watchlists=make_watchlist("A"),
        feed_loads=[load(1, "A", "2024-06-01", "2024-06-10")],
    )
    inputs.land(vendor_bars=[make_feed_bar("A", "2024-06-03", 1, load_id=1)])
    run(onboard_symbols)
    assert values(run(catch_up_loads), "close_price") == [1]


def test_late_arriving_bars_are_applied_once(run, inputs, warehouse):
    out_of_range_bar = make_feed_bar("A", "2024-01-02", 3, load_id=1)
    inputs.land(
        raw_bars=[make_bar("A", "2024-05-31", 7), make_bar("A", "2024-06-03", 1)]
    )
    inputs.land(
        feed_loads=[load(1, "A", "2024-06-01", "2024-06-10")],
        vendor_bars=[out_of_range_bar],
    )
    assert values(run(catch_up_loads), "close_price") == [3, 7]
    inputs.land(vendor_bars=[make_feed_bar("A", "2024-06-03", 2, load_id=1)])
    assert values(run(catch_up_loads), "close_price") == [2, 3, 7]
    assert values(warehouse.applied_loads.read(), "load_id") == [1]
