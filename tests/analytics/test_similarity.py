"""Tests that pairwise ticker comparisons give the same result regardless of tile size."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from closebook.analytics import clusters, renames
from closebook.analytics.clusters import cluster_by_similarity
from closebook.analytics.neighbours import (
    NeighbourSearchConfig,
    approx_similar_symbols,
    find_nearest_neighbours,
)
from closebook.analytics.renames import group_renamed_tickers
from closebook.analytics.watchlists import (
    compute_watchlist_indexes,
    compute_member_correlations,
)
from closebook.operators.daily import get_daily_closes, read_daily_closes
from closebook.operators.series import pair_tiles, return_profiles
from closebook.sources.inputs import read_input
from closebook.specs import load_sql
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.markets import profile_matrix, make_sector_market
from tests.support.rows import (
    make_history_from_returns,
    make_df,
    make_history,
    values,
    make_watchlist,
)


def check_and_compute_recall(neighbours, data_dir):
    """Validate ranks and similarities, and return recall@5 against the exact nearest neighbours."""
    profiles = profile_matrix(data_dir)
    similarity_matrix = profiles @ profiles.T
    hits = 0
    for ticker, rows in neighbours.toPandas().sort_values("place").groupby("ticker"):
        exact_scores = similarity_matrix[ticker].drop(ticker)
        assert rows.place.tolist() == list(range(1, len(rows) + 1))
        assert rows.neighbour.is_unique and rows.similarity.is_monotonic_decreasing
        np.testing.assert_allclose(
            rows.similarity, exact_scores[rows.neighbour], atol=1e-9
        )
        hits += (rows.similarity >= exact_scores.nlargest(5).min() - 1e-9).sum()
    return hits / (5 * len(profiles))


@pytest.mark.parametrize("data", ["market_dir", "awkward_dir"])
def test_single_cell_search_has_full_recall(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert (
        check_and_compute_recall(approx_similar_symbols(spark, data_dir), data_dir) == 1
    )


@pytest.mark.parametrize("sectors, members", [(20, 20), (400, 1)])
def test_multi_cell_search_has_at_least_90_percent_recall(
    spark, inputs, sectors, members
):
    inputs.land(raw_bars=make_sector_market(sectors, members))
    profiles = return_profiles(read_daily_closes(spark, inputs.dir))
    neighbours = find_nearest_neighbours(
        profiles, NeighbourSearchConfig(cell_series=50)
    )
    assert check_and_compute_recall(neighbours, inputs.dir) >= 0.9


def test_identical_histories_are_ranked_by_ticker(spark):
    returns = np.random.default_rng(1).normal(0, 0.02, 110)
    bars = make_df(
        spark,
        [
            row
            for ticker in "HGFEDCBA"
            for row in make_history_from_returns(ticker, returns)
        ],
    )
    neighbours = find_nearest_neighbours(
        return_profiles(get_daily_closes(bars)), NeighbourSearchConfig(cell_series=3)
    )
    assert values(neighbours.where("ticker = 'C'"), "place", "neighbour") == list(
        enumerate("ABDEF", 1)
    )


def test_clusters_are_merged_across_tiles(spark, inputs):
    inputs.land(raw_bars=make_sector_market(sectors=6, members=12))
    profiles = return_profiles(read_daily_closes(spark, inputs.dir))
    expected = run_sql(load_sql("correlation_clusters"), inputs.dir)
    assert_same_rows(cluster_by_similarity(profiles, block_series=10), expected)


def test_watchlist_metrics_handle_large_list_and_skewed_symbol(spark, inputs):
    large_watchlist = make_watchlist(
        "FLAT", *(f"S{n}.{sector}" for n in range(6) for sector in range(4))
    )
    pair_watchlists = [
        row
        for n in range(2, 700)
        for row in make_watchlist("S0.0", f"S{n % 6}.1", list_id=n)
    ]
    inputs.land(
        raw_bars=make_sector_market(4, 6), watchlists=large_watchlist + pair_watchlists
    )
    tables = read_daily_closes(spark, inputs.dir), read_input(
        spark, inputs.dir, "watchlists"
    )
    expected = run_sql(load_sql("watchlist_correlations"), inputs.dir)
    assert_same_rows(compute_member_correlations(*tables, block_members=5), expected)
    assert_same_rows(
        compute_watchlist_indexes(*tables),
        run_sql(load_sql("watchlist_index"), inputs.dir),
    )


def test_renames_are_linked_when_unrelated_tickers_share_bars(spark):
    bars = make_history("OLD", range(1, 41))
    renamed = [{**row, "ticker": "NEW"} for row in bars[20:]] + make_history(
        "NEW", [7], "2024-06-03"
    )
    unrelated = [{**row, "ticker": f"A{n % 2}"} for n, row in enumerate(bars[2:])]
    groups = group_renamed_tickers(make_df(spark, bars + renamed + unrelated * 2))
    assert values(groups, "ticker", "current_ticker", "group_size") == [
        ("A0", "A0", 1),
        ("A1", "A1", 1),
        ("NEW", "NEW", 2),
        ("OLD", "NEW", 2),
    ]


def test_shared_placeholder_bars_count_as_overlap_but_yield_no_candidates(
    spark, monkeypatch
):
    candidate_pairs = []
    find_candidates = renames._suspected_pairs

    def spy_find_candidates(*args):
        candidate_pairs.extend(values(find_candidates(*args), "ticker", "other"))
        return find_candidates(*args)

    monkeypatch.setattr(renames, "_suspected_pairs", spy_find_candidates)
    monkeypatch.setattr(renames, "_HOLDERS_PER_TASK", 1)
    bars = [
        row
        for n in range(40)
        for row in make_history(f"T{n:02}", [1] * 19 + [2 + n // 2])
    ]
    assert values(
        group_renamed_tickers(make_df(spark, bars)), "ticker", "current_ticker"
    ) == [(f"T{n:02}", f"T{n - n % 2:02}") for n in range(40)]
    assert len(candidate_pairs) == 19


def test_each_tile_runs_in_a_separate_task(spark, monkeypatch):
    captured_tiles = []

    def spy_pair_tiles(*args, **kwargs):
        captured_tiles.append(pair_tiles(*args, **kwargs))
        return captured_tiles[-1]

    def get_partition_id(tile):
        return pa.table({"task": [TaskContext.get().partitionId()]})

    monkeypatch.setattr(clusters, "pair_tiles", spy_pair_tiles)
    identical_profiles = spark.range(60).selectExpr(
        "string(id) AS ticker", "array(1) days", "array(1D) values"
    )
    assert (
        values(cluster_by_similarity(identical_profiles, block_series=12), "link_count")
        == [59] * 60
    )
    assert values(
        captured_tiles[0].applyInArrow(get_partition_id, "task long"), "task"
    ) == list(range(15))
