"""Check that task count, not task size, grows with the input for any shuffle partition setting."""

import re
from contextlib import ExitStack
from pathlib import Path

import pytest

from closebook import session
from closebook.analytics.trailing import yearly_highs_lows
from closebook.models.anomalies import bar_anomaly_scores
from closebook.operators.crowding import SkewStrategy
from closebook.plans.revisions import mart_change_feed
from closebook.quality.coverage import staging_drift
from closebook.sources import archive
from closebook.sources.inputs import read_input
from closebook.specs import load_sql
from tests.support.comparison import (
    assert_same_rows,
    physical_plan,
    run_sql,
    get_hash_shuffles,
)
from tests.support.rows import (
    make_build_run,
    make_feed_bar,
    make_history,
    load,
    make_watchlist,
    weekdays,
)

TASKS = 20
TICKERS = [f"T{n}" for n in range(40)]


@pytest.fixture(autouse=True)
def large_market(spark, inputs, monkeypatch):
    """Set up a market whose raw bars are `TASKS` times the target task size."""
    days = weekdays(6)
    inputs.land(
        raw_bars=[
            row for ticker in TICKERS for row in make_history(ticker, [3, 1, 4, 1, 5])
        ],
        vendor_bars=[
            make_feed_bar(ticker, d, n + 1, n)
            for n, ticker in enumerate(TICKERS)
            for d in days
        ],
        feed_loads=[
            load(n, ticker, days[2], days[-1]) for n, ticker in enumerate(TICKERS)
        ],
        build_runs=[make_build_run(n, f"2024-01-0{n}", "2024-01-04") for n in (1, 3)],
        watchlists=make_watchlist(*TICKERS),
        report_sheet=[],
    )
    input_bytes = session.estimate_input_bytes(
        read_input(spark, inputs.dir, "raw_bars")
    )
    monkeypatch.setattr(
        session, "HELD_BYTES_PER_TASK", input_bytes // TASKS, raising=False
    )
    monkeypatch.setattr(archive, "SHELF_BYTES", input_bytes // TASKS, raising=False)


def count_column_shuffles(df, column):
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput.*", physical_plan(df), re.MULTILINE
    )
    return sum(f"{column}#" in columns for columns in exchange_inputs)


def count_archive_files(warehouse):
    return len(list(Path(warehouse.root, "archive").rglob("*.csv")))


def test_staging_drift_partition_count_scales_with_input(spark, inputs):
    drift_df = staging_drift(spark, inputs.dir)
    scaled_shuffle_keys = [
        keys
        for keys, num_partitions in get_hash_shuffles(drift_df)
        if num_partitions >= TASKS
    ]
    assert scaled_shuffle_keys == ["ticker", "ticker", "ticker, year"]
    assert_same_rows(drift_df, run_sql(load_sql("staging_drift"), inputs.dir))


def test_yearly_highs_lows_partition_count_scales_with_input(spark, inputs):
    highs_lows_df = yearly_highs_lows(spark, inputs.dir)
    assert dict(get_hash_shuffles(highs_lows_df))["ticker"] >= TASKS
    assert_same_rows(highs_lows_df, run_sql(load_sql("yearly_highs_lows"), inputs.dir))


def test_scored_bars_are_shuffled_once(run, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert count_column_shuffles(run(bar_anomaly_scores), "volume") == 1


def test_skew_handling_does_not_change_anomaly_scores(run, inputs, monkeypatch):
    reloaded_bars = [
        make_feed_bar("T1", d, 2 + n % 3, n)
        for n in range(50, 60)
        for d in [*weekdays(8), None]
    ]
    inputs.land(vendor_bars=reloaded_bars * 2, raw_bars=make_history("T1", [2, 7, 2]))
    expected = run(bar_anomaly_scores).toArrow()
    monkeypatch.setattr(SkewStrategy, "of", lambda *tables: SkewStrategy(("T1", "T2")))
    assert_same_rows(run(bar_anomaly_scores), expected)


def test_change_feed_compares_marts_in_one_shuffle(spark, inputs):
    changes_df = mart_change_feed(spark, inputs.dir)
    assert [keys for keys, _ in get_hash_shuffles(changes_df)][-2:] == [
        "ticker",
        "ticker, year",
    ]
    assert_same_rows(changes_df, run_sql(load_sql("mart_change_feed"), inputs.dir))


def test_task_size_is_restored_when_last_overlapping_context_exits(spark, setting):
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(session.limit_task_size(spark))
        second.enter_context(session.limit_task_size(spark))
        first.close()
        assert int(spark.conf.get(conf_key)) == session.SMALL_TASK_BYTES
    assert spark.conf.get(conf_key, None) is None
    setting(conf_key, "2MB")
    with session.limit_task_size(spark):
        assert int(spark.conf.get(conf_key)) == 2 << 20
    assert spark.conf.get(conf_key) == "2MB"


def count_write_tasks(table):
    return len({Path(file).name.split("-")[1] for file in table.read().inputFiles()})


def count_last_shuffle_rows(df):
    df.collect()
    last_stage = df._jdf.queryExecution().executedPlan().executedPlan().plan()
    return int(
        str(last_stage.collectLeaves().head().getRuntimeStatistics().rowCount().get())
    )


@pytest.mark.parametrize("crowded", [(), ("T0", "T1")])
def test_change_feed_does_not_shuffle_unchanged_mart_rows(
    spark, inputs, monkeypatch, crowded
):
    inputs.land(raw_bars=make_history("T0", range(1, 2001), start="2010-01-04"))
    # Deleting dates shifts the unchanged rows that follow them into different slices.
    inputs.land(
        raw_bars=make_history("T1", [5] * 200, start="2010-01-04"),
        feed_loads=[load(99, "T1", "2010-01-04", "2010-01-20")],
    )
    monkeypatch.setattr(session, "HELD_BYTES_PER_TASK", 50_000)
    monkeypatch.setattr(
        SkewStrategy, "of", lambda *tables: SkewStrategy(crowded, slice_rows=60)
    )
    changes_df = mart_change_feed(spark, inputs.dir)
    assert count_column_shuffles(changes_df, "is_new") == 1
    assert count_last_shuffle_rows(changes_df) < 1000
    assert_same_rows(changes_df, run_sql(load_sql("mart_change_feed"), inputs.dir))
