"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

Long chains converge in roughly a logarithmic number of iterations. Every step is an aggregation and
a join, so the neighbours of a high-degree node are never collected into a list. Before the first
iteration, each batch of edges is contracted locally, which resolves most small components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.joins import skew_join
from closebook.session import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Return the connected components of a two-column edge list as `node, root` rows.

    The root of a component is its smallest node, and has no row of its own.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    edges = edges.filter("node != root").distinct()
    edges = materialize(edges.mapInArrow(_contract_batches, edges.schema))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def with_root(
    df: DataFrame, components: DataFrame, join_key: str = "ticker"
) -> DataFrame:
    """Add the `root` of each row's component. An isolated node is its own root."""
    joined = df.join(components.withColumnRenamed("node", join_key), join_key, "left")
    return joined.withColumn("root", F.coalesce("root", join_key))


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union edges `src[i]`-`dst[i]` into a copy of `roots`, each node's smallest connected index."""
    roots = roots.copy()
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = pa.concat_arrays(batch.columns).unique().sort()
        src, dst = (
            pc.index_in(endpoints, nodes).to_numpy() for endpoints in batch.columns
        )
        roots = merge_roots(np.arange(len(nodes)), src, dst)
        components = pa.record_batch({"node": nodes, "root": nodes.take(roots)})
        yield components.filter(roots != np.arange(len(nodes)))


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = skew_join(
        edges, _min_neighbors(edges).toDF("root", "lowest"), ["root"], "left"
    )
    return joined.selectExpr("node", "coalesce(lowest, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, _min_neighbors(edges), ["node"])
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (vertex, is_upper)"
    )
    vertices = endpoints.groupBy("vertex").agg(
        F.expr("bool_or(is_upper) AND count(*) > 1 AS unsettled")
    )
    return vertices.filter("unsettled").isEmpty()
