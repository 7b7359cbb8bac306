"""Near-duplicate embedding detection using an inverted multi-index and exact verification.

Identical vectors are collapsed into one *point*. Each point is assigned to its nearest cell and
adaptively probes the next nearest ones, based on its distances to them. Nearby cells are grouped
into a *region*, which each point probes at most once; dense regions are split into bounded-size
*comparison groups*. Each group is compared with tiled matrix multiplication and emits only link
counts and a spanning forest, never the matching pairs.

A dense cluster of near-duplicates would still have quadratic cost. However, all points within half
the threshold angle of an *anchor* are within the full angle of one another. They form a *clique*,
whose links are counted without pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from gymfold.llm.corpus import map_values
from gymfold.llm.multi_index import MultiIndex
from gymfold.llm.ragged import RaggedArray
from gymfold.operators.components import connected_components, relabel
from gymfold.operators.joins import lookup, salted_lookup
from gymfold.sources.scratch import self_contained, stage

_POINTS_PER_CELL = 64
_MIN_CENTRES, _MAX_CENTRES = 4, 4096
_CELLS_PER_REGION = 16
_BLOCK_ROWS = 1024
_CLIQUE_SAMPLES = 8
_NO_CLIQUE = -1
# Eight buckets form a run, so a typical region is one group and no group exceeds sixteen buckets.
_RUN_BITS = 3

Value = TypeVar("Value", Column, np.generic)


@dataclass(frozen=True)
class _SearchPlan:
    index: MultiIndex
    slack: float
    anchors: np.ndarray


@self_contained
def near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    min_cosine: float = 0.93,
    recall: float = 0.99,
    sample_size: int = 20_000,
    sample_queries: int = 1024,
    tile_size: int = 1024,
) -> DataFrame:
    """Link vectors of equal ``label`` and length with cosine similarity of at least ``min_cosine``.

    The codebooks are fitted on at most ``sample_size`` vectors, and all vectors are indexed. Each
    probes enough cells to reach ``recall`` on two calibration sets: the true neighbours of
    ``sample_queries`` vectors, found by brute force over all rows, and synthetic neighbours exactly
    at the threshold. With a recall of 1, every cell that could contain a neighbour is probed and
    the result is exact. Similarities are verified in double precision, so no pair below the
    threshold is linked.

    Returns one row per ``vec_id`` with ``n_links`` (the number of other vectors linked directly),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (true if that id is
    its own). A row has no links if its label or id is null, or if its ``embedding`` is null, empty,
    all zeros, or contains a null or non-finite value. Duplicate ids are resolved by keeping the
    greatest row by label and embedding. Other columns are ignored.
    """
    if not (0 < min_cosine < 1 and 0 < recall <= 1):
        raise ValueError(
            "The cosine must lie between 0 and 1, and the recall above 0 and up to 1."
        )
    vectors = _deduplicate_by_id(embeddings)
    valid_vectors = vectors.where("block IS NOT NULL")
    point_aggs = F.min("vec_id").alias("id"), F.count("*").alias("copies")
    points = stage(
        valid_vectors.groupBy("digest", "block", "embedding").agg(*point_aggs)
    )
    plan = _plan_search(points, min_cosine, recall, sample_size, sample_queries)
    assignments = stage(_place(points, plan, min_cosine))
    groups = _assign_comparison_groups(assignments, tile_size).join(
        points.drop("block", "digest").hint("merge"), "id"
    )
    matches = stage(_compare(groups, min_cosine))

    members = assignments.where(col("clique") != _NO_CLIQUE)
    clique_aggs = F.min("id").alias("root"), F.sum("copies").alias("total")
    cliques = lookup(
        members, members.groupBy("block", "clique").agg(*clique_aggs), "block", "clique"
    )
    links = matches.union(cliques.select("id", "root", col("total") - col("copies")))
    labels = connected_components(links.select("id", "root").toDF("a", "b"))
    link_counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    point_results = relabel(
        points.join(link_counts, "id", "left"), "id", labels.hint("merge")
    )
    vector_results = salted_lookup(
        vectors, point_results, "digest", spread_by=["vec_id"]
    )
    return vector_results.selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(id, vec_id) AS component_id",
        "coalesce(id = vec_id, true) AS kept",
    )


def _deduplicate_by_id(embeddings: DataFrame) -> DataFrame:
    """Keep one row per ``vec_id``, and add its blocking key and content hash.

    Only vectors in the same ``block`` are compared; it is null for invalid rows. Identical vectors
    in a block share a 128-bit ``digest``, which is the join key for their results.
    """
    deduplicated = embeddings.groupBy("vec_id").agg(
        F.max(struct("label", "embedding")).alias("row")
    )
    is_valid = expr(
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('infinity'))"
    )
    block = when(is_valid, struct("label", size("embedding").alias("length")))
    hashes = (xxhash64(lit(seed), "block", "embedding") for seed in range(2))
    keyed = deduplicated.select("vec_id", "row.*").select(
        "vec_id", block.alias("block"), "embedding"
    )
    return keyed.withColumn("digest", when(isnotnull("block"), struct(*hashes)))


def _unit_vectors(embeddings: pa.ListArray, dimensions: int) -> np.ndarray:
    """L2-normalise each vector, then zero-pad or truncate it to ``dimensions``."""
    rows = RaggedArray.from_arrow(embeddings)
    values = rows.values.astype(np.float64)
    values /= rows.spread(rows.like(np.abs(values)).reduce(np.maximum))
    values /= rows.spread(np.sqrt(rows.like(values**2).reduce(np.add)))
    columns = rows.spread(rows.sizes) - rows.remaining
    in_bounds = columns < dimensions
    matrix = np.zeros((len(rows), dimensions))
    matrix[rows.owners[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix


def _plan_search(
    points: DataFrame,
    min_cosine: float,
    recall: float,
    sample_size: int,
    sample_queries: int,
) -> _SearchPlan:
    keyed = points.select("id", xxhash64("block").alias("block"), "embedding")
    rows = keyed.orderBy(xxhash64("id")).limit(sample_size).toArrow()
    if not len(rows):
        return _SearchPlan(
            MultiIndex(np.zeros((1, 1)), np.zeros((1, 1))), 0, np.zeros((0, 2))
        )
    embeddings = rows["embedding"].combine_chunks()
    sample = _unit_vectors(
        embeddings, max(2, int(np.median(embeddings.value_lengths())))
    )
    max_block_size = points.groupBy("block").count().agg(F.max("count")).head()[0]
    n_centroids = min(
        max(math.isqrt(max_block_size // _POINTS_PER_CELL), _MIN_CENTRES), _MAX_CENTRES
    )
    index = MultiIndex.fit(sample, n_centroids)

    slack = index.exact_slack(math.sqrt(2 - 2 * min_cosine))
    if recall < 1:
        queries = sample[:sample_queries]
        ground_truth = _true_neighbours(
            keyed, rows.slice(0, sample_queries), index, min_cosine
        )
        slack = max(
            np.quantile(
                index.excess(queries[query_idx], cells),
                recall,
                weights=weights,
                method="inverted_cdf",
            )
            for query_idx, cells, weights in (
                ground_truth,
                _borderline_neighbours(queries, index, min_cosine),
            )
            if len(query_idx)
        )
    return _SearchPlan(index, slack + 1e-9, _find_anchors(sample, min_cosine))


def _true_neighbours(
    points: DataFrame, queries: pa.Table, index: MultiIndex, min_cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's neighbours in its block by brute force, and return the fraction per cell."""
    ids = queries["id"].to_numpy()[:, None]
    blocks = queries["block"].to_numpy()[:, None]
    query_vectors = _unit_vectors(
        queries["embedding"].combine_chunks(), index.dimensions
    )

    def count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_BLOCK_ROWS):
                vectors = _unit_vectors(chunk["embedding"], index.dimensions)
                is_candidate = (blocks == chunk["block"].to_numpy()) & (
                    ids != chunk["id"].to_numpy()
                )
                query_idx, row_idx = np.nonzero(
                    is_candidate & (query_vectors @ vectors.T >= min_cosine)
                )
                hits = pa.table(
                    {"query": query_idx, "cell": index.cells(vectors)[row_idx]}
                )
                grouped = hits.group_by(["query", "cell"], use_threads=False)
                yield from grouped.aggregate([([], "count_all")]).to_batches()

    hits = points.mapInArrow(count_neighbours, "query long, cell long, count_all long")
    totals = hits.groupBy("query", "cell").sum("count_all").toArrow()
    query_idx, cells, counts = (column.to_numpy() for column in totals.columns)
    return query_idx, cells, counts / np.bincount(query_idx, counts)[query_idx]


def _borderline_neighbours(
    queries: np.ndarray, index: MultiIndex, min_cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate worst-case neighbours by rotating queries by the threshold angle in random directions."""
    query_idx = np.resize(np.arange(len(queries)), 4 * max(len(queries), _BLOCK_ROWS))
    parallel = queries[query_idx]
    orthogonal = np.random.default_rng(0).normal(size=parallel.shape)
    orthogonal -= parallel * (orthogonal * parallel).sum(axis=1, keepdims=True)
    orthogonal *= math.sqrt(1 - min_cosine**2) / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )
    return (
        query_idx,
        index.cells(min_cosine * parallel + orthogonal),
        np.ones(len(query_idx)),
    )


def _clique_cosine_threshold(min_cosine: float) -> float:
    """Return the cosine of half the threshold angle, plus a margin for rounding error."""
    return math.sqrt((1 + min_cosine) / 2) + 1e-9


def _find_anchors(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    anchors = []
    unassigned = np.ones(len(sample), bool)
    for i, vector in enumerate(sample[:_BLOCK_ROWS]):
        is_neighbour = unassigned & (
            sample @ vector >= _clique_cosine_threshold(min_cosine)
        )
        if unassigned[i] and is_neighbour.sum() >= _CLIQUE_SAMPLES:
            vector_sum = sample[is_neighbour].sum(axis=0)
            anchors.append(vector_sum / np.linalg.norm(vector_sum))
            unassigned &= sample @ anchors[-1] < min_cosine
    return np.reshape(anchors, (-1, sample.shape[1]))


def _place(points: DataFrame, plan: _SearchPlan, min_cosine: float) -> DataFrame:
    """Assign each point its ``clique`` and ``cells``, the first cells of its home and probed regions."""

    def assign_batch(embeddings: pa.ListArray) -> list[pa.Array | np.ndarray]:
        vectors = _unit_vectors(embeddings, plan.index.dimensions)
        probed_cells = np.column_stack(list(plan.index.traverse(vectors, plan.slack)))
        regions = plan.index.regions(probed_cells, _CELLS_PER_REGION)
        # Only the point in the lower region probes the other's, so a pair is compared at most once.
        cells = np.sort(np.maximum(regions, regions[:, :1]), axis=1)
        is_distinct = np.diff(cells, axis=1, prepend=-1) > 0
        threshold = np.full(len(vectors), _clique_cosine_threshold(min_cosine))
        clique = (
            np.column_stack([threshold, vectors @ plan.anchors.T]).argmax(axis=1)
            + _NO_CLIQUE
        )
        return [
            RaggedArray.of_sizes(
                cells[is_distinct], is_distinct.sum(axis=1)
            ).to_arrow(),
            clique,
        ]

    columns = "cells array<long>, clique long", ["block", "id", "copies"]
    return map_values(points, col("embedding"), lambda: assign_batch, *columns)


def _assign_comparison_groups(assignments: DataFrame, tile_size: int) -> DataFrame:
    """Replicate each point's ``id`` to every comparison group (``sheet``) that needs it.

    A region's points are divided into segments (``crowds``) by ``clique`` and by whether it is
    their ``home`` region. Each segment is hashed into buckets (``party``) of about ``tile_size``
    points, numbered consecutively within the region. A tile compares two buckets, or one bucket
    with itself, and a group contains the tiles between two runs of consecutive buckets.
    """
    probes = assignments.select(
        "block", "id", "clique", posexplode("cells").alias("turn", "cell")
    )
    probes = probes.withColumn("home", col("turn") == 0)
    cumulative_window = Window.partitionBy("block", "cell").orderBy("clique", "home")
    segments = (
        probes.groupBy("block", "cell", "clique", "home")
        .agg(ceil(F.count("*") / tile_size).alias("parties"))
        .withColumn("start", F.sum("parties").over(cumulative_window) - col("parties"))
        .groupBy("block", "cell")
        .agg(collect_list(struct("clique", "home", "start", "parties")).alias("crowds"))
    )

    def get_run(bucket: Column) -> Column:
        return shiftright(bucket, _RUN_BITS)

    def get_segment_runs(segment: Column) -> Column:
        return sequence(
            get_run(segment.start), get_run(segment.start + segment.parties - 1)
        )

    own_segment = expr("filter(crowds, c -> c.clique = clique AND c.home = home)[0]")
    candidates = F.filter(
        "crowds",
        lambda c: _should_compare(col("clique"), col("home"), c.clique, c.home),
    )
    runs = get_run(col("party")), col("run")
    group_key = struct(
        "block", "cell", least(*runs).alias("low"), greatest(*runs).alias("high")
    )
    # Force a sort-merge join: Spark estimates the probes' size from the compressed file and would broadcast them.
    return (
        salted_lookup(
            probes,
            segments.hint("merge"),
            "block",
            "cell",
            spread_by=["id"],
            how="inner",
        )
        .withColumn(
            "party", own_segment.start + pmod(xxhash64("id"), own_segment.parties)
        )
        .withColumn(
            "run",
            explode(array_distinct(flatten(transform(candidates, get_segment_runs)))),
        )
        .select("id", group_key.alias("sheet"), "party", "clique", "home")
    )


def _should_compare(
    clique: Value, is_home: Value, other_clique: Value, other_is_home: Value
) -> Value:
    """Return whether two segments need to be compared.

    Pairs with neither side in its home region are handled elsewhere, and links within a clique are
    already known.
    """
    return (is_home | other_is_home) & (
        (clique != other_clique) | (clique == _NO_CLIQUE)
    )


def _iter_tiles(group: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of both buckets of each tile.

    Buckets from the same run are compared only in the group that pairs that run with itself.
    """
    bucket_ids, clique, is_home = (
        group[name].to_numpy() for name in ("party", "clique", "home")
    )
    group_key = group["sheet"][0].as_py()
    run = bucket_ids >> _RUN_BITS
    buckets = [
        np.flatnonzero(bucket_ids == bucket_id) for bucket_id in np.unique(bucket_ids)
    ]
    for a, b in combinations_with_replacement(buckets, 2):
        i, j = a[0], b[0]
        in_group = (run[i], run[j]) == (group_key["low"], group_key["high"])
        if in_group and _should_compare(clique[i], is_home[i], clique[j], is_home[j]):
            yield a, b


def _compare(groups: DataFrame, min_cosine: float) -> DataFrame:
    """Return the number of ``links`` and the component ``root`` of each linked point, per group."""

    def compare_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        embeddings = group["embedding"].combine_chunks()
        copies = group["copies"].to_numpy()
        vectors = _unit_vectors(embeddings, len(embeddings[0]))
        link_counts = np.zeros(len(group), np.int64)
        roots = np.arange(len(group))
        for a, b in _iter_tiles(group):
            is_match = vectors[a] @ vectors[b].T >= min_cosine
            rows, columns = np.nonzero(np.triu(is_match, 1) if a is b else is_match)
            src = np.append(a[rows], b[columns])
            dst = np.append(b[columns], a[rows])
            link_counts += np.bincount(src, copies[dst], len(group)).astype(np.int64)
            roots = _component_roots(len(group), roots[src], roots[dst])[roots]
        ids = group["id"].to_numpy().astype(np.int64)
        return pa.table({"id": ids, "root": ids[roots], "links": link_counts}).filter(
            link_counts > 0
        )

    return groups.groupBy("sheet").applyInArrow(
        compare_group, "id long, root long, links long"
    )


def _component_roots(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = np.arange(count)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        roots = roots[roots]
    return roots
