import re

import pytest

from closebook.analytics.periods import latest_performance
from closebook.plans.history import (
    compact_raw_history,
    purge_date_range,
    replay_range_loads,
    upsert_latest_bars,
)
from closebook.plans.revisions import build_close_versions
from closebook.schemas import VENDOR_BARS
from tests.support.comparison import physical_plan
from tests.support.rows import (
    make_bar,
    make_feed_bar,
    make_df,
    make_history,
    load,
    values,
)


def test_retrying_interrupted_replay_leaves_no_stale_partition(run, inputs, interrupt):
    inputs.land(
        raw_bars=[make_bar("A", "2024-01-15", 1), make_bar("A", "2024-02-15", 2)]
    )
    run(replay_range_loads)
    inputs.land(feed_loads=[load(1, "A", "2024-02-01", "2024-02-29")])
    interrupt("raw", 1)
    with pytest.raises(OSError):
        run(replay_range_loads)
    assert values(run(replay_range_loads), "close") == [1]


def test_purge_is_atomic_and_idempotent(run, inputs, warehouse, interrupt):
    bars = [
        make_bar("A", "2024-01-30", 1),
        make_bar("A", "2024-01-31", 2),
        make_bar("B", "2024-01-31", 3),
    ]
    inputs.land(raw_bars=bars)
    interrupt("raw", 2)
    with pytest.raises(OSError):
        run(purge_date_range, symbols=["A"])
    assert values(warehouse.raw.read(), "close") == [1, 2, 3]
    for _ in range(2):
        assert values(run(purge_date_range, symbols=["A"]), "close") == [1, 3]


def test_upsert_is_idempotent(run, inputs, warehouse):
    inputs.land(
        raw_bars=[*make_history("A", [1, 2]), make_bar("A", "NaT", 3)],
        vendor_bars=[
            make_feed_bar("A", "2024-01-02", 30, load_id=1),
            make_feed_bar("A", "2024-01-02", 20, load_id=2),
            make_feed_bar("A", "2024-01-03", 40, load_id=1),
            make_feed_bar("A", None, 50, load_id=1),
        ],
    )
    merged_df = run(upsert_latest_bars)
    assert values(merged_df, "close", "action") == [
        (1, "kept"),
        (20, "updated"),
        (40, "inserted"),
    ]
    assert values(run(upsert_latest_bars), "close", "load_id") == [
        (1, None),
        (20, 2),
        (40, 1),
    ]
    quarantined_df = warehouse.quarantine("upsert_latest_bars/undated_bars").read()
    assert values(quarantined_df, "close", "reason") == [
        (3, "invalid date"),
        (50, "missing date"),
    ]


def test_compaction_keeps_highest_volume_variant_and_quarantines_others(
    run, inputs, warehouse
):
    conflicting_bars = [
        make_bar("A", "2024-01-01", 7, volume=None),
        *[make_bar("A", "2024-01-01", 9, volume=5)] * 2,
    ]
    inputs.land(
        raw_bars=[*make_history("A", [1, 2]), *conflicting_bars, make_bar("A", None, 3)]
    )
    assert values(run(compact_raw_history), "close", "copies", "variants") == [
        (1, 4, 3),
        (2, 1, 1),
    ]
    rejected_df = warehouse.quarantine("losing_variants").read()
    assert values(rejected_df, "close", "copies") == [(7, 1), (9, 2)]
    assert values(
        warehouse.quarantine("compact_raw_history/undated_bars").read(), "close"
    ) == [3]


def test_jobs_read_current_history_from_warehouse_in_data_dir(spark, inputs):
    inputs.land(raw_bars=make_history("A", [1, 2], start="2024-01-30"))
    assert values(latest_performance(spark, inputs.dir), "close_price") == [2]
    purge_date_range(spark, inputs.dir, symbols=["A"], root=inputs.dir)
    assert values(latest_performance(spark, inputs.dir), "close_price") == [1]


@pytest.mark.parametrize("loads_per_range", [2, 4096])
def test_close_versions_are_merged_across_load_ranges(spark, loads_per_range):
    closes = {1: 5, 2: 5, 3: 5, 4: 6, 5: 5, 9: 5, 10: 7}
    feed = [
        make_feed_bar("A", "2024-01-02", close, load_id)
        for load_id, close in closes.items()
    ]
    versions = build_close_versions(make_df(spark, feed, VENDOR_BARS), loads_per_range)
    assert values(versions, *versions.columns[2:]) == [
        (1, 5, 1, 4, 3),
        (2, 6, 4, 5, 1),
        (3, 5, 5, 10, 2),
        (4, 7, 10, None, 1),
    ]
    plan = physical_plan(versions)
    assert re.search(r"hashpartitioning\(symbol\S+ report_date\S+ range_no", plan)
