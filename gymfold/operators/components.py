"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
Each iteration merges every node into the neighbour with the lowest hash, which is expected to
shrink the graph by a constant factor regardless of topology: a million-node chain needs only a few
more iterations than a thousand-node chain. Adjacency lists are never collected, so high-degree
nodes are not a bottleneck.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from gymfold.operators.joins import lookup
from gymfold.sources.scratch import get_size_bound, sized


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``, ``b`` with its ``component``.

    A component is identified by its minimum node id. Nodes with only self-loops are omitted.
    """
    edges = _normalize_edges(edges)
    contractions: list[DataFrame] = []
    while get_size_bound(edges):
        contractions.append(_merge_into_neighbours(edges, seed=len(contractions)))
        edges = _normalize_edges(
            relabel(relabel(edges, "a", contractions[-1]), "b", contractions[-1])
        )
    if not contractions:
        return edges.toDF("node", "component")

    labels = contractions.pop()
    if not contractions:
        # The first iteration ranks by node id, so its labels are already the minimum ids.
        return labels
    for contraction in reversed(contractions):
        labels = relabel(contraction, "component", labels)
    labels = sized(labels)
    min_nodes = labels.groupBy("component").agg(F.min("node")).toDF("node", "component")
    return sized(relabel(labels, "component", min_nodes))


def contract_local_components(edges: DataFrame) -> DataFrame:
    """Shrink an integer edge list without a shuffle, preserving its connected components.

    Each component within a record batch is replaced by a star centred on its minimum node id.
    """

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, src = np.unique(
                np.append(batch["a"], batch["b"]), return_inverse=True
            )
            dst = np.roll(src, len(batch))
            roots = np.arange(len(nodes))
            while (roots[src] != roots[dst]).any():
                np.minimum.at(roots, roots[src], roots[dst])
                roots = roots[roots]
            yield pa.record_batch({"a": nodes, "b": nodes[roots]})

    return edges.where("a != b").mapInArrow(contract_batches, "a long, b long")


def relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component. Unlabelled nodes are left unchanged."""
    mapping = labels.select(col("node").alias(column), col("component").alias("_label"))
    joined = lookup(rows, mapping, column)
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return sized(ordered.where("a < b").distinct())


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = array("a", "b")
    # The first iteration ranks by node id, so a star centred on its minimum contracts in one step.
    priority = xxhash64("near", lit(seed)) if seed else col("near")
    return sized(
        edges.withColumn("node", explode(endpoints))
        .select("node", explode(endpoints).alias("near"))
        .groupBy("node")
        .agg(min_by("near", priority).alias("component"))
    )
