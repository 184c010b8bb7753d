import math
from collections import defaultdict

import pandas as pd
import pytest

from closebook.analytics.sketches import (
    QUANTILES,
    approx_feed_counts,
    approx_return_quantiles,
    estimate_feed_counts,
)
from closebook.sources.inputs import read_input
from closebook.specs import load_sql
from tests.support.comparison import run_sql
from tests.support.markets import make_sector_market


def test_quantiles_are_within_rank_error(spark, inputs):
    listings = [{"symbol": f"S{n}.0", "exchange_code": "EAST"} for n in range(10)]
    inputs.land(
        raw_bars=make_sector_market(sectors=10, members=60, days=45), listings=listings
    )
    returns = run_sql(load_sql("daily_returns"), inputs.dir).to_pylist()
    exchanges = {row["symbol"]: row["exchange_code"] for row in listings}
    groups = defaultdict(list)
    for row in sorted(returns, key=lambda row: row["daily_return"]):
        month = row["report_date"].replace(day=1)
        groups[exchanges.get(row["ticker"]), month].append(row["daily_return"])

    estimates = approx_return_quantiles(spark, inputs.dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        sorted_returns = groups[row.exchange_code, row.month_start]
        count = len(sorted_returns)
        assert row.return_count == count
        for name, quantile in QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.002) * count), 1)
            max_rank = min(math.ceil((quantile + 0.002) * count) + 1, count)
            assert (
                sorted_returns[min_rank - 1]
                <= row[name]
                <= sorted_returns[max_rank - 1]
            )


@pytest.mark.parametrize("data", ["market_dir", "awkward_dir"])
def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    feed = pd.read_parquet(f"{data_dir}/vendor_bars.parquet")
    feed = feed.assign(fetch_date=feed.fetched_at.dt.date, day=feed.bar_time.dt.date)

    def count_distinct_bars(rows):
        return len(rows[["symbol", "day"]].dropna().drop_duplicates())

    estimates = sorted(approx_feed_counts(spark, data_dir).collect())
    assert [row.fetch_date for row in estimates] == sorted(feed.fetch_date.unique())
    for row in estimates:
        daily = feed[feed.fetch_date == row.fetch_date]
        cumulative = feed[feed.fetch_date <= row.fetch_date]
        exact = (
            daily.symbol.nunique(),
            count_distinct_bars(daily),
            count_distinct_bars(cumulative),
        )
        assert row.bar_rows == len(daily)
        assert row[2:] == pytest.approx(exact, rel=0.05)

    bars = read_input(spark, data_dir, "vendor_bars")
    with_duplicates = sorted(
        estimate_feed_counts(bars.union(bars).repartition(3)).collect()
    )
    assert [row[2:] for row in with_duplicates] == [row[2:] for row in estimates]
