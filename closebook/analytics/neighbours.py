"""Approximate nearest neighbour search over return profiles by locality-sensitive hashing (LSH).

Random hyperplanes hash tickers into buckets of about one block each, and tickers are compared
within a bucket. Similar profiles collide more often, so adding hash tables improves recall.
The number of tables needed depends on the data, so recall is estimated over all tickers after each
pass: neighbours seen only once indicate how many remain unseen (Good, 1953).
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.joins import skew_join
from closebook.operators.daily import read_daily_closes
from closebook.operators.series import (
    as_matrix,
    count_blocks,
    day_axis,
    iter_dot_products,
    compute_block_sizing,
    pair_tiles,
    return_profiles,
)
from closebook.session import materialize

# Smaller buckets would cost more to shuffle than they save in computation.
_MIN_BUCKET_SIZE = 128
_MATCH_SCHEMA = pa.schema(
    {"ticker": pa.string(), "neighbour": pa.string(), "similarity": pa.float64()}
)


@dataclass(frozen=True)
class NeighbourSearchConfig:
    """Settings for the LSH nearest neighbour search.

    Each pass adds `cuts_per_pass` hash tables. The search stops once a `recall` fraction of all
    top-k slots hold a neighbour seen at least twice. `cell_series` is the target bucket size, which
    defaults to about the number of series that fit in a block.
    """

    neighbours: int = 5
    recall: float = 0.92
    cuts_per_pass: int = 8
    cell_series: int | None = None


def find_nearest_neighbours(
    profiles: DataFrame, config: NeighbourSearchConfig = NeighbourSearchConfig()
) -> DataFrame:
    """Return approximate nearest neighbours as `ticker, place, neighbour, similarity`.

    A true neighbour may be missed, but the reported similarities are exact.
    """
    all_profiles = materialize(profiles)
    num_series, block_capacity = compute_block_sizing(all_profiles)
    bucket_size = config.cell_series or max(block_capacity, _MIN_BUCKET_SIZE)
    num_planes = math.ceil(math.log2(max(num_series / bucket_size, 1)))
    expected_matches = num_series * min(config.neighbours, num_series - 1)
    axis, top_matches = day_axis(all_profiles), None

    for seed in itertools.count():
        buckets = materialize(
            _assign_lsh_buckets(
                all_profiles, axis, config.cuts_per_pass, num_planes, seed
            )
        )
        buckets = skew_join(
            buckets, count_blocks(buckets, "cell", bucket_size), ["cell"]
        )
        candidates = _top_matches_in_buckets(
            all_profiles.hint("merge").join(buckets, "ticker"), config.neighbours
        )
        top_matches = materialize(
            _rank_matches(
                (
                    top_matches.drop("place").union(candidates)
                    if top_matches
                    else candidates
                ),
                config,
            )
        )
        if (
            top_matches.filter("meetings > 1").count()
            >= config.recall * expected_matches
        ):
            return top_matches.select("ticker", "place", "neighbour", "similarity")


def approx_similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's five most similar tickers across the market, as peers or proxies.

    `similarity` is the dot product of two return profiles, which approximates their correlation.
    Tickers with fewer than 100 returns or with constant returns are excluded.
    """
    return find_nearest_neighbours(return_profiles(read_daily_closes(spark, data_dir)))


def _assign_lsh_buckets(
    profiles: DataFrame, axis: np.ndarray, num_tables: int, num_planes: int, seed: int
) -> DataFrame:
    """Return one `ticker, cell` row per ticker and hash table.

    `cell` is the bucket ID, encoding the table index and the sign of each random projection.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normals = np.random.default_rng(seed).standard_normal(
            (len(axis), num_tables * num_planes)
        )
        for batch in batches:
            sign_bits = (as_matrix(batch, axis) @ normals > 0).reshape(
                len(batch), num_tables, num_planes
            )
            bucket_ids = (
                sign_bits @ (1 << np.arange(num_planes))
            ) * num_tables + np.arange(num_tables)
            tickers = batch["ticker"].take(np.repeat(np.arange(len(batch)), num_tables))
            yield pa.record_batch({"ticker": tickers, "cell": bucket_ids.ravel()})

    return profiles.mapInArrow(hash_batches, "ticker string, cell long")


def _top_matches_in_buckets(
    bucketed_profiles: DataFrame, num_neighbours: int
) -> DataFrame:
    """Return each ticker's top matches per bucket tile, with a `meetings` collision count of 1."""

    def top_matches_in_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("ticker")
        orientations = [tile]
        if not tile["is_row"].equals(tile["is_column"]):
            orientations.append(
                tile.rename_columns({"is_row": "is_column", "is_column": "is_row"})
            )
        tickers = tile["ticker"]
        matches = [_MATCH_SCHEMA.empty_table()]
        for rows, columns, similarity in itertools.chain(
            *map(iter_dot_products, orientations)
        ):
            # Round so that identical profiles tie exactly, regardless of matrix position.
            similarity = similarity.round(12)
            # Take one extra match because a ticker may match itself.
            for _ in range(min(num_neighbours + 1, len(columns))):
                best_cols = similarity.argmax(axis=1)
                best_idx = np.arange(len(rows)), best_cols
                match = [
                    tickers.take(rows),
                    tickers.take(columns[best_cols]),
                    similarity[best_idx],
                ]
                matches.append(pa.table(match, schema=_MATCH_SCHEMA))
                similarity[best_idx] = -np.inf
        return pa.concat_tables(matches).combine_chunks()

    tiles = pair_tiles(bucketed_profiles, "cell")
    matches = tiles.applyInArrow(
        top_matches_in_tile, "ticker string, neighbour string, similarity double"
    )
    return matches.filter("ticker != neighbour").withColumn("meetings", F.lit(1))


def _rank_matches(matches: DataFrame, config: NeighbourSearchConfig) -> DataFrame:
    rank_window = Window.partitionBy("ticker").orderBy(
        F.desc("similarity"), "neighbour"
    )
    return (
        matches.groupBy("ticker", "neighbour")
        .agg(
            F.max("similarity").alias("similarity"), F.sum("meetings").alias("meetings")
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= config.neighbours)
        .withColumn("place", F.col("place").cast("long"))
    )
