"""Mutual bootstrapping on a graph of patterns and instances (Riloff and Jones, AAAI 1999).

Labels propagate iteratively from labelled instances to the patterns they occur in, and from
high-confidence patterns to their other instances. Each iteration uses two joins and two
aggregations, so the neighbours of a high-degree node are never collected in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.joins import skew_join
from closebook.session import materialize


@dataclass(frozen=True)
class BootstrapConfig:
    """Confidence threshold and smoothing parameters for pattern scoring.

    A pattern's confidence for a kind is the summed confidence of its distinct instances of that
    kind, divided by `labelled count + unknown_weight * unlabelled count + doubt`. Instances of other
    kinds count fully as negatives, and the smoothing term `doubt` penalizes low-support patterns.
    """

    min_confidence: float = 0.75
    unknown_weight: float = 0.25
    doubt: float = 2.0


def label_instances(
    graph: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return `instance`, `kind` and `confidence` for the seeds and all instances labelled from them.

    `graph` has columns `instance` and `pattern`, and `seeds` has `instance` and `kind`. Duplicate
    rows are ignored. Each instance inherits the kind and confidence of its highest-scoring pattern,
    with ties resolved to the kind that sorts last. Confidence decays with each hop from the seeds.
    Propagation stops when an iteration adds no new labels.
    """
    edges = graph.distinct()
    pattern_sizes = edges.groupBy("pattern").agg(F.count("*").alias("size"))
    max_confidence = F.col("size") / (F.col("size") + config.doubt)
    candidate_patterns = pattern_sizes.filter(max_confidence >= config.min_confidence)
    edges = materialize(skew_join(edges, candidate_patterns, ["pattern"]))

    labels = materialize(
        seeds.groupBy("instance").agg(
            F.max("kind").alias("kind"), F.lit(1.0).alias("confidence")
        )
    )
    while not (
        new_labels := materialize(_propagate_labels(edges, labels, config))
    ).isEmpty():
        labels = labels.unionByName(new_labels)
    return labels


def _propagate_labels(
    edges: DataFrame, labels: DataFrame, config: BootstrapConfig
) -> DataFrame:
    confident_patterns = _select_confident_patterns(
        edges.join(labels, "instance"), config
    )
    return (
        skew_join(edges, confident_patterns, ["pattern"])
        .groupBy("instance")
        .agg(F.max(F.struct("confidence", "kind")).alias("best"))
        .select("instance", "best.kind", "best.confidence")
        .join(labels, "instance", "left_anti")
    )


def _select_confident_patterns(
    labelled_edges: DataFrame, config: BootstrapConfig
) -> DataFrame:
    # Sum as decimals so that pattern selection is deterministic regardless of row order.
    support = F.sum(F.col("confidence").cast("decimal(7, 6)")).cast("double")
    support_by_kind = labelled_edges.groupBy("pattern", "size", "kind").agg(
        support.alias("support"), F.count("*").alias("labelled")
    )
    patterns = support_by_kind.groupBy("pattern", "size").agg(
        F.max(F.struct("support", "kind")).alias("best"),
        F.sum("labelled").alias("labelled"),
    )
    unlabelled_count = F.col("size") - F.col("labelled")
    smoothed_count = (
        F.col("labelled") + config.unknown_weight * unlabelled_count + config.doubt
    )
    scored_patterns = patterns.select(
        "pattern",
        "best.kind",
        (F.col("best.support") / smoothed_count).alias("confidence"),
    )
    return scored_patterns.filter(F.col("confidence") >= config.min_confidence)
