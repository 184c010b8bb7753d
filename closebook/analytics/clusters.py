"""Ticker clustering by connected components of the return correlation graph."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.joins import skew_join
from closebook.operators.components import (
    find_connected_components,
    merge_roots,
    with_root,
)
from closebook.operators.daily import read_daily_closes
from closebook.operators.series import (
    distinct_pair_mask,
    iter_dot_products,
    compute_block_sizing,
    pair_tiles,
    return_profiles,
)
from closebook.session import materialize


def cluster_by_similarity(
    profiles: DataFrame, threshold: float = 0.6, block_series: int | None = None
) -> DataFrame:
    """Find connected components of profiles linked by a dot product of at least `threshold`.

    One missed edge can split a cluster, so the search is exact: it uses block matrix
    multiplication, which is quadratic in the number of tickers. To avoid materializing every edge,
    each tile emits one row per linked ticker, with its degree and its component root in that tile.
    """

    def summarise_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("ticker")
        degrees = np.zeros(tile.num_rows, dtype=np.int64)
        roots = np.arange(tile.num_rows)
        for rows, columns, similarity in iter_dot_products(tile):
            row_idx, col_idx = np.nonzero(
                (similarity >= threshold) & distinct_pair_mask(rows, columns)
            )
            endpoints = rows[row_idx], columns[col_idx]
            degrees += np.bincount(np.concatenate(endpoints), minlength=tile.num_rows)
            roots = merge_roots(roots, *endpoints)
        tickers = tile["ticker"]
        summary = pa.table(
            {"ticker": tickers, "hub": tickers.take(roots), "links": degrees}
        )
        return summary.filter(degrees > 0)

    all_profiles = materialize(profiles)
    num_series, block_capacity = compute_block_sizing(all_profiles)
    num_blocks = max(math.ceil(num_series / (block_series or block_capacity)), 1)
    tiles = pair_tiles(all_profiles, blocks=num_blocks)
    summaries = materialize(
        tiles.applyInArrow(summarise_tile, "ticker string, hub string, links long")
    )

    link_counts = summaries.groupBy("ticker").agg(F.sum("links").alias("link_count"))
    components = find_connected_components(summaries.select("ticker", "hub"))
    cluster_sizes = components.groupBy("root").agg(
        F.expr("count(*) + 1 AS cluster_size")
    )
    tickers = with_root(
        all_profiles.select("ticker").join(link_counts, "ticker", "left"), components
    )
    tickers = skew_join(tickers, cluster_sizes, ["root"], "left")
    tickers = tickers.fillna({"cluster_size": 1, "link_count": 0})
    return tickers.selectExpr(
        "ticker", "root AS cluster_ticker", "cluster_size", "link_count"
    )


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers that are transitively linked by return correlations of at least 0.6.

    A cluster behaves like a single position. Each row has the ticker's link count, the smallest
    ticker in its cluster and the cluster size.
    """
    return cluster_by_similarity(return_profiles(read_daily_closes(spark, data_dir)))
