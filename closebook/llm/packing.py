"""Sequence packing with the sum-of-squares bin packing algorithm (Csirik et al., 2006)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.arrays import counts_to_parent_indices, concat_ranges, split_batches
from closebook.llm.corpus import select_id_and_text
from closebook.llm.tokens import (
    ENCODED_BYTES,
    to_binary_array,
    read_vocabulary,
    broadcast_encoder,
)
from closebook.session import materialize

SEQUENCE_LENGTH = 4096


def tokenize_and_split(
    docs: DataFrame,
    *,
    tokenizer_file: str | None = None,
    end_id: int = 1,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it if it exceeds `capacity` tokens.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (token offset in the
    document), `length` and `ids` (little-endian 32-bit). Only a document's last piece can be
    shorter than `capacity`. Null or empty text yields just `end_id`. Rows are not deduplicated,
    and `doc_id` is passed through.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, read_vocabulary(tokenizer_file))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size=ENCODED_BYTES):
            token_ids, counts = get_encoder().encode(batch["text"])
            terminated_ids = np.insert(token_ids, np.cumsum(counts), end_id)
            yield _build_piece_batch(
                batch["doc_id"], terminated_ids, counts + 1, capacity
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_id_and_text(docs).mapInArrow(tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int = SEQUENCE_LENGTH,
    pieces_per_shard: int = 100_000,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, overwriting those columns if present.

    Pieces are hash-partitioned evenly into shards, independent of their ids or contents, and each
    shard is packed using only the lengths. Each shard leaves about one sequence partially filled.
    Pieces of equal `length` are interchangeable. Both columns are null if `length` is null or
    outside [1, `capacity`].
    """
    length = F.col("length").cast("long").alias("length")
    indexed_pieces = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("serial"),
            length,
            F.struct("*").alias("piece"),
        )
    )
    n_shards = max(1, math.ceil(indexed_pieces.count() / pieces_per_shard))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("serial", "ascending")])
        bins, offsets = pack_by_sum_of_squares(shard["length"].to_numpy(), capacity)
        sequence_ids = bins * n_shards + shard["shard"].to_numpy()
        return pa.table(
            {"serial": shard["serial"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        indexed_pieces.filter(F.col("length").between(1, capacity))
        .select(
            "serial",
            "length",
            F.pmod(F.xxhash64("serial"), F.lit(n_shards)).alias("shard"),
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, "serial long, sequence_id long, offset long")
    )
    packed = indexed_pieces.join(assignments.hint("shuffle_hash"), "serial", "left")
    piece = F.col("piece").dropFields("sequence_id", "offset")
    return packed.withColumn("piece", piece).select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with `ids`, `doc_ids` and `offsets`."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def pack_by_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in input order and return each item's bin and offset within that bin.

    Let N(g) be the number of open bins with remaining capacity (gap) g. Each item goes to the bin
    that minimizes the sum of N(g)^2. This keeps gap sizes varied, so later items tend to find an
    exact fit. Ties go to the tightest bin. Moving a bin from gap g to gap h changes the sum by
    `remove_cost[g] + add_cost[h]`; new bins (gap `capacity`) and full bins (gap 0) are not counted.
    """
    infeasible_cost = 1 << 30
    remove_cost = np.full(capacity + 1, infeasible_cost, np.int32)
    add_cost = np.ones(capacity + 1, np.int32)
    remove_cost[capacity] = add_cost[0] = 0
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]

    def update_costs(gap: int) -> None:
        count = len(bins_by_gap[gap])
        remove_cost[gap] = 1 - 2 * count if count else infeasible_cost
        add_cost[gap] = 1 + 2 * count

    bins, offsets = np.empty((2, len(lengths)), np.int64)
    n_bins = 0
    for i, length in enumerate(lengths.tolist()):
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        gap = new_gap + length
        if gap == capacity:
            bin_id, n_bins = n_bins, n_bins + 1
        else:
            bin_id = bins_by_gap[gap].pop()
            update_costs(gap)
        if new_gap:
            bins_by_gap[new_gap].append(bin_id)
            update_costs(new_gap)
        bins[i], offsets[i] = bin_id, capacity - gap
    return bins, offsets


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    pieces_per_doc = -(-doc_lengths // capacity)
    doc_indices = counts_to_parent_indices(pieces_per_doc)
    piece_indices = concat_ranges(0, pieces_per_doc)
    lengths = np.minimum(doc_lengths[doc_indices] - piece_indices * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": to_binary_array(token_ids, lengths),
        }
    )
