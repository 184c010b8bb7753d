"""Check Spark physical plans for the optimizations that keep jobs efficient on large inputs."""

import re

import pytest

from closebook.analytics.market import top_movers
from closebook.cli import JOBS
from closebook.defaults import REPORT_INTERVAL
from closebook.operators.closing import compute_metrics_from_raw
from closebook.operators.staging import stage_bars
from closebook.sources.inputs import read_input
from tests.support.comparison import physical_plan


def count_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_closing_metrics_read_three_columns_with_one_shuffle_and_sort(
    spark, market_dir
):
    plan = physical_plan(
        compute_metrics_from_raw(read_input(spark, market_dir, "raw_bars"))
    )
    assert (count_nodes(plan, "Exchange"), count_nodes(plan, "Sort")) == (1, 1)
    assert "ReadSchema: struct<date:string,close:double,ticker:string>" in plan
    assert not re.search("Join|Python|Arrow", plan)


def test_staging_parses_dates_once_with_interval_filter(spark, market_dir):
    plan = physical_plan(
        stage_bars(read_input(spark, market_dir, "raw_bars"), REPORT_INTERVAL)
    )
    assert plan.count("RLIKE") == 1


@pytest.mark.parametrize(
    "name, unit",
    [
        ("close_streaks", "week"),
        ("max_drawdown", "week"),
        ("trend_swings", "week"),
        ("yearly_highs_lows", "week"),
        ("period_bars", "report_date"),
    ],
)
def test_analytics_deduplicate_then_shuffle_once_by_ticker(
    spark, market_dir, name, unit
):
    plan = physical_plan(JOBS[name](spark, market_dir))
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+", "", plan)
    )
    assert shuffle_keys == [f"ticker, {unit}", "ticker"]
    assert plan.index("partial_max") < plan.index("hashpartitioning")
    assert "GreaterThanOrEqual(close,0.005)" in plan


def test_top_movers_apply_limit_before_shuffle(spark, market_dir):
    assert re.search(
        r"row_number\(\), 10, Partial", physical_plan(top_movers(spark, market_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "point_in_time_metrics",
        "preview_load_changes",
        "missing_sessions",
        "watchlist_index",
    ],
)
def test_jobs_do_not_require_broadcast_or_cartesian_joins(
    spark, market_dir, setting, name
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = physical_plan(JOBS[name](spark, market_dir))
    assert not re.search("Broadcast|Cartesian", plan)
