"""Self-join documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical texts and count their copies.
2. Shuffle the LSH subtrees as 64-bit bucket keys. Most texts share no bucket and are pruned here.
3. Compare each large candidate group with its consensus shingle set. Texts close to it form a core
   that is provably a clique, so links within it are counted without pairwise comparison.
4. Assign the texts to blocks of bounded size, usually co-locating similar texts.
5. Pair each block with itself and with other blocks to form tiles. A tile receives only texts that
   share a subtree across the pair. One task searches its tries and verifies the candidate pairs.
6. Emit link counts and a spanning forest per tile, never the full list of pairs. The connected
   components of these forests are the duplicate clusters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.joins import skew_join
from closebook.llm.arrays import split_batches
from closebook.llm.corpus import (
    KEY_TYPE,
    document_key,
    select_key_and_text,
    materialize_lookup,
    exclude_documents,
)
from closebook.llm.lsh_forest import LSHForest
from closebook.operators.components import (
    find_connected_components,
    merge_roots,
    with_root,
)
from closebook.session import materialize, repartition_for_compute

TEXTS_PER_BLOCK = 512
# Long texts occupy multiple slots (`places`) in a block, which also bounds its size in bytes.
_BYTES_PER_PLACE = 4096
# Number of texts used to build a group's consensus. Affects performance only, not the links.
_NUM_REFERENCE_TEXTS = 5


def jaccard_join(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    *,
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id`, `class_id` and `n_links` for each row of `docs`.

    `n_links` counts the other rows that `forest` considers similar, including exact copies and
    duplicate rows. `class_id` is the lowest id in the row's connected component, and is null only
    if all ids in it are null. Null, empty and blank texts are duplicates of each other. Every link
    is verified exactly. Pairs at the threshold are found with the forest's recall, and more similar
    pairs with higher probability.
    """
    doc_keys, texts = _deduplicate_texts(docs, forest)
    clustered = _cluster_duplicate_texts(docs, texts, forest, block_texts)
    class_ids = clustered.groupBy("root").agg(F.min("first_id").alias("class_id"))
    labeled = skew_join(clustered, class_ids, ["root"]).select(
        "digest", "class_id", "n_links"
    )
    return doc_keys.join(labeled, "digest", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    *,
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Keep one row of `docs`, with all its columns, per `jaccard_join` cluster.

    The row with the lowest id is kept, nulls last. Ties are broken by the text digest, then by a
    hash of the whole row.
    """
    doc_keys, texts = _deduplicate_texts(docs, forest)
    roots = _cluster_duplicate_texts(docs, texts, forest, block_texts).select(
        "digest", "root"
    )
    key = F.struct("doc_id", "digest").alias("key")
    members = materialize(doc_keys.join(roots, "digest").groupBy(key, "root").count())
    sort_key = F.struct(F.col("key.doc_id").isNull(), "key", "count")
    canonical = (
        members.groupBy("root").agg(F.min(sort_key).alias("first")).select("first.*")
    )

    # If a canonical key occurs more than once, drop all of its rows and add one back afterwards.
    to_drop = members.join(canonical.filter("count = 1"), "key", "left_anti")
    retained_docs = exclude_documents(docs, to_drop)
    duplicate_keys = materialize_lookup(canonical.filter("count > 1").select("key"))
    if duplicate_keys.isEmpty():
        return retained_docs
    deduplicated = (
        docs.select(document_key(docs).alias("key"), F.struct("*").alias("row"))
        .join(duplicate_keys, "key")
        .groupBy("key")
        .agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
    )
    return retained_docs.union(deduplicated.select("row.*"))


def _deduplicate_texts(
    docs: DataFrame, forest: LSHForest
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `doc_id` and `digest`, and one row per distinct text with its subtrees."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            offsets = forest.trees * np.arange(len(batch) + 1)
            subtrees = pa.ListArray.from_arrays(
                offsets, forest.subtrees(batch["text"]).ravel()
            )
            yield batch.drop_columns("text").append_column("subtrees", subtrees)

    slots = F.greatest(F.octet_length("text") / _BYTES_PER_PLACE, F.lit(1.0))
    schema = f"key {KEY_TYPE}, places double, subtrees array<long>"
    signatures = (
        select_key_and_text(docs)
        .withColumn("places", slots)
        .mapInArrow(compute_signatures, schema)
    )
    rows = materialize(signatures.select("key.*", "places", "subtrees"))
    texts = rows.groupBy("digest", "places", "subtrees").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    return rows.select("doc_id", "digest"), materialize(texts)


def _cluster_duplicate_texts(
    docs: DataFrame, texts: DataFrame, forest: LSHForest, block_texts: int
) -> DataFrame:
    """Return `first_id`, `n_links` and cluster `root` for texts with an exact or near duplicate."""

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, forest)

    candidates = _with_cores(docs, _find_candidates(texts), forest, block_texts)
    tile_rows = (
        _with_texts(docs, _route_to_blocks(_assign_blocks(candidates, block_texts)))
        .select(
            "key.digest", "text", "copies", "block", F.explode("meets").alias("other")
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )
    tiles = repartition_for_compute(tile_rows, "low", "high").groupBy("low", "high")
    tile_edges = tiles.applyInArrow(
        search_tile, "digest binary, joins binary, links long"
    )
    edges = materialize(tile_edges.union(_links_within_cores(candidates)))

    link_counts = edges.groupBy("digest").agg(F.sum("links").alias("links"))
    n_links = (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links")
    vertices = texts.join(link_counts, "digest", "left").select(
        "digest", "first_id", n_links
    )
    components = find_connected_components(edges.select("digest", "joins"))
    return materialize(with_root(vertices.filter("n_links > 0"), components, "digest"))


def _find_candidates(texts: DataFrame) -> DataFrame:
    """Return texts that share `subtrees` with other texts, each with the `key` of a source row.

    `leader` is the minimum digest hash across a text's LSH buckets. Similar texts usually have the
    same leader, so it serves as a grouping key.
    """
    exploded = texts.withColumn("subtree", F.explode("subtrees"))
    shared_buckets = (
        exploded.groupBy("subtree")
        .agg(F.min(F.xxhash64("digest")).alias("leader"), F.count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    key = F.struct(F.col("first_id").alias("doc_id"), "digest").alias("key")
    return materialize(
        exploded.join(materialize_lookup(shared_buckets), "subtree")
        .groupBy(key, "copies", "places")
        .agg(
            F.min("leader").alias("leader"), F.collect_list("subtree").alias("subtrees")
        )
    )


def _with_texts(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    return (
        select_key_and_text(docs)
        .join(materialize_lookup(keys_df), "key")
        .dropDuplicates(["key"])
    )


def _with_cores(
    docs: DataFrame, candidates: DataFrame, forest: LSHForest, block_texts: int
) -> DataFrame:
    """Add `core`: the leader for texts in the core of a group larger than a block, otherwise null.

    Each group is checked in block-sized partitions, with its reference texts replicated to each.
    """

    def find_core_members(part: pa.Table) -> pa.Table:
        in_core = forest.in_core(
            part["text"].combine_chunks(), part["is_model"].to_numpy()
        )
        return part.filter(in_core & part["is_home"].to_numpy()).select(["key", "core"])

    sizes = candidates.groupBy("leader").agg(
        F.ceil(F.sum("places") / block_texts).alias("parts")
    )
    large_groups = materialize(sizes.filter("parts > 1"))
    if large_groups.isEmpty():
        return candidates.withColumn("core", F.lit(None).cast("long"))

    members = skew_join(candidates, large_groups, ["leader"])
    members = members.selectExpr(
        "key", "leader AS core", "parts", "pmod(hash(key), parts) AS home"
    )
    # Spark applies the window group limit before the shuffle, so no task receives a whole group.
    rank = F.row_number().over(Window.partitionBy("core").orderBy("key"))
    top_ranked = members.withColumn("rank", rank).filter(
        F.col("rank") <= _NUM_REFERENCE_TEXTS
    )
    references = top_ranked.selectExpr("key", "true AS is_model")
    replicated = (
        _with_texts(
            docs, members.join(references, "key", "left").fillna({"is_model": False})
        )
        .withColumn(
            "part", F.expr("explode(if(is_model, sequence(0, parts - 1), array(home)))")
        )
        .withColumn("is_home", F.col("part") == F.col("home"))
    )
    parts = repartition_for_compute(replicated, "core", "part").groupBy("core", "part")
    cores = parts.applyInArrow(find_core_members, f"key {KEY_TYPE}, core long")
    return materialize(candidates.join(cores, "key", "left"))


def _links_within_cores(candidates: DataFrame) -> DataFrame:
    members = candidates.filter("core IS NOT NULL").select(
        "core", "key.digest", "copies"
    )
    cores = members.groupBy("core").agg(
        F.expr("min(digest) AS joins"), F.expr("sum(copies) AS n")
    )
    return skew_join(members, cores, ["core"]).selectExpr(
        "digest", "joins", "n - copies"
    )


def _assign_blocks(candidates: DataFrame, block_texts: int) -> DataFrame:
    """Assign each text to a `block`. Each core gets dedicated blocks.

    Candidate groups are hashed by leader into bundles of about half a block. Bundles larger than a
    block are split by hash.
    """
    total_slots = candidates.agg(F.sum(F.ceil("places"))).first()[0] or 1
    bundle = F.pmod(
        F.xxhash64("leader"), F.lit(math.ceil(2 * total_slots / block_texts))
    )
    bundled = candidates.withColumn("bundle", F.xxhash64(bundle, "core"))
    parts = bundled.groupBy("bundle").agg(
        F.ceil(F.sum("places") / block_texts).alias("parts")
    )
    block = F.xxhash64("bundle", F.pmod(F.hash("key.digest"), F.col("parts")))
    return skew_join(bundled, parts, ["bundle"]).withColumn("block", block)


def _route_to_blocks(candidates: DataFrame) -> DataFrame:
    """List in `meets` the blocks that share a subtree with each text, excluding its own core's."""
    exploded = candidates.withColumn("subtree", F.explode("subtrees"))
    target_blocks = (
        exploded.groupBy("subtree")
        .agg(F.array_sort(F.collect_set(F.struct("block", "core"))).alias("present"))
        .withColumn("core", F.explode(F.array_distinct("present.core")))
        .selectExpr(
            "subtree",
            "struct(core) AS side",
            "filter(present, other -> (other.core = core) IS NOT TRUE).block AS blocks",
        )
        .filter("size(blocks) > 0")
    )
    return (
        skew_join(
            exploded.withColumn("side", F.struct("core")),
            target_blocks,
            ["subtree", "side"],
        )
        .groupBy("key", "copies", "block")
        .agg(F.array_distinct(F.flatten(F.collect_set("blocks"))).alias("meets"))
    )


def _search_tile(tile: pa.Table, forest: LSHForest) -> pa.Table:
    """Return each linked text's count of linked rows and lowest connected digest in this tile."""
    tile = tile.sort_by("digest")
    blocks = tile["block"].to_numpy()
    is_single_block = tile["low"][0] == tile["high"][0]
    pair_mask = (blocks[:, None] != blocks) | is_single_block
    adjacency = forest.links(tile["text"].combine_chunks(), pair_mask) > 0

    link_counts = adjacency @ tile["copies"].to_numpy()
    roots = merge_roots(np.arange(len(tile)), *np.nonzero(np.triu(adjacency)))
    digests = tile["digest"]
    edges = pa.table(
        {"digest": digests, "joins": digests.take(roots), "links": link_counts}
    )
    return edges.filter(link_counts > 0)
