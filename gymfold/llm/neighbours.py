"""Cosine nearest-neighbour search using multiprobe cross-polytope LSH with exact reranking.

Vectors are hashed for all LSH tables in a single pass. The tables are then searched sequentially,
so only one is on disk at a time. For each table, vectors are grouped by bucket with the queries
that probe that bucket, and compared in tiles of bounded size. Each tile emits only the top k per
query rather than all pairs, and only the top k are carried over to the next table.

A query's current k-th score is a lower bound on the cosine similarity of its true neighbours, which
determines how many buckets it must probe to reach the target recall. Queries in dense regions need
few probes, and queries with distant neighbours need many. No training step is required.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count_if,
    dense_rank,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from gymfold.llm.corpus import map_values
from gymfold.llm.cross_polytope import CrossPolytopeLSH, ProbeSchedule
from gymfold.llm.ragged import RaggedArray
from gymfold.operators.joins import lookup, union_all
from gymfold.sources.scratch import self_contained, stage

# Adjacent buckets form a cell. A query is shuffled once per cell, with a bitmask of probed buckets.
_CELL_BITS = 2
_INITIAL_PROBES = 16
_PROBES_PER_BATCH = 1 << 18
_VALUES_PER_BATCH = 1 << 21
_NO_SCORE_THRESHOLD = -2.0
# Well above the floating-point difference between a matrix product and a sequential sum.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class _SearchPlan:
    polytopes: CrossPolytopeLSH
    schedule: ProbeSchedule
    k: int
    max_probes: int
    tile_size: int


@self_contained
def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    *,
    k: int = 5,
    recall: float = 0.98,
    tables: int = 6,
    bucket_size: int = 64,
    max_probes: int = 65_536,
    tile_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Find each query's approximate ``k`` nearest ``embeddings``, excluding the query's own id.

    Both inputs need ``vec_id`` and ``embedding``. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``, the double-precision cosine similarity of the original vectors. Ties
    are broken by lowest id. If there are ``k`` or fewer candidates, all are returned.

    The first of the ``tables`` only establishes initial score thresholds. The rest are probed so
    that each true neighbour is found with a probability of about ``recall`` or higher; use
    ``compute_recall`` to measure the actual recall. A query that needs more than ``max_probes`` in
    one table falls back to brute-force search. A recall of 1 gives exact results. ``bucket_size``
    is the target average bucket size. Oversized buckets are never truncated, but split into tiles
    of about ``tile_size`` rows per side.

    Rows are skipped if the id is null, or if the vector is null, empty, all zeros or contains a
    null or non-finite value. Shorter vectors are zero-padded. Rows with the same id are treated as
    one item and scored by the nearest vector. An empty input gives an empty result. Other columns
    are ignored, regardless of their names.
    """
    if not (
        0 < recall <= 1
        and tables >= 2
        and min(k, bucket_size, max_probes, tile_size) >= 1
    ):
        raise ValueError(
            "The recall lies above 0 and up to 1, with two tables and sizes from 1."
        )
    vectors = _filter_valid_vectors(embeddings)
    active_queries = stage(_filter_valid_vectors(queries))
    dimensions, num_distinct = _estimate_width_and_count(vectors, active_queries)
    lsh = CrossPolytopeLSH.sized_for(
        dimensions, math.ceil(num_distinct / bucket_size), seed
    )
    bucketed = _with_lsh_buckets(_cap_duplicate_vectors(vectors, k), lsh, tables)
    table_recall = 1 - (1 - recall) ** (1 / (tables - 1))
    plan = _SearchPlan(
        lsh, lsh.schedule(table_recall, max_probes), k, max_probes, tile_size
    )

    top_k, exact_results = None, []
    for table in range(tables):
        probes = stage(_plan_probes(active_queries, top_k, plan, table))
        active_queries = probes.where("cells IS NOT NULL")
        fallback_queries = probes.where("cells IS NULL")
        if lsh.buckets > max_probes and not fallback_queries.isEmpty():
            exact_results.append(
                _brute_force_search(bucketed, fallback_queries, k, tile_size)
            )
        top_k = _search_table(bucketed, active_queries, top_k, plan, table)
    return _rank_neighbours(union_all([top_k, *exact_results]), k)


def exact_neighbours(
    embeddings: DataFrame, queries: DataFrame, *, k: int = 5, tile_size: int = 2048
) -> DataFrame:
    """Compute the ground truth for ``nearest_neighbours`` with a tiled brute-force search."""
    return _brute_force_search(
        _filter_valid_vectors(embeddings), _filter_valid_vectors(queries), k, tile_size
    )


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if ``exact`` is empty."""
    hits = exact.join(
        retrieved.select("query_id", "vec_id"), ["query_id", "vec_id"], "left_semi"
    )
    num_expected = exact.count()
    return hits.count() / num_expected if num_expected else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select(col("vec_id").cast("long"), "embedding").where(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('infinity'))"
    )


def _cap_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` lowest ids for each distinct vector.

    Identical vectors tie on score, so this is enough even if one of the ids is the query's own.
    """
    id_rank = dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct_df = vectors.distinct()
    return (
        distinct_df.withColumn("place", id_rank)
        .where(col("place") <= k + 1)
        .drop("place")
    )


def _estimate_width_and_count(
    vectors: DataFrame, queries: DataFrame
) -> tuple[int, int]:
    """Return the maximum dimension of both inputs and the approximate distinct ``vectors`` count."""
    combined = union_all([vectors.withColumn("digest", xxhash64("embedding")), queries])
    max_width = coalesce(F.max(size("embedding")), lit(1))
    return tuple(combined.agg(max_width, approx_count_distinct("digest")).head())


@self_contained
def _with_lsh_buckets(df: DataFrame, lsh: CrossPolytopeLSH, tables: int) -> DataFrame:
    """Add a bucket column per LSH table, so bucket sizes can be counted without reading vectors."""

    def assign_buckets(embeddings: pa.ListArray) -> list[np.ndarray]:
        vectors = _unit_vectors(embeddings, lsh.width)
        return [lsh.home(vectors, table) for table in range(tables)]

    bucket_schema = ", ".join(f"home_{table} long" for table in range(tables))
    return map_values(
        df, col("embedding"), lambda: assign_buckets, bucket_schema, df.columns
    )


def _plan_probes(
    queries: DataFrame, top_k: DataFrame | None, plan: _SearchPlan, table: int
) -> DataFrame:
    """Add each query's current k-th score (``floor``), the ``cells`` to probe and their ``masks``.

    ``cells`` and ``masks`` are null for queries that would exceed the probe limit.
    """
    queries = queries.select("vec_id", "embedding")
    if top_k is None:
        queries = queries.withColumn("floor", lit(_NO_SCORE_THRESHOLD))
    else:
        thresholds = top_k.where(col("rank") == plan.k).select("query_id", "score")
        queries = queries.join(thresholds.toDF("vec_id", "floor"), "vec_id", "left")

    def add_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probe_counts = plan.schedule.probes_for(batch["floor"].to_numpy())
            if table == 0:
                probe_counts = np.minimum(
                    probe_counts, min(_INITIAL_PROBES, plan.max_probes)
                )
            for count in np.unique(probe_counts).tolist():
                group, step = batch.filter(probe_counts == count), max(
                    1, _PROBES_PER_BATCH // count
                )
                for chunk in (
                    group.slice(start, step) for start in range(0, len(group), step)
                ):
                    cells, masks = _probed_cells(chunk["embedding"], plan, table, count)
                    yield chunk.append_column("cells", cells).append_column(
                        "masks", masks
                    )

    queries = queries.fillna({"floor": _NO_SCORE_THRESHOLD})
    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in queries.dtypes)
    return queries.mapInArrow(
        add_probes, f"{input_schema}, cells array<long>, masks array<long>"
    )


def _probed_cells(
    embeddings: pa.ListArray, plan: _SearchPlan, table: int, num_probes: int
) -> list[pa.Array]:
    if num_probes > plan.max_probes:
        return [pa.nulls(len(embeddings), pa.list_(pa.int64()))] * 2
    vectors = _unit_vectors(embeddings, plan.polytopes.width)
    buckets = np.sort(plan.polytopes.probes(vectors, table, num_probes), axis=1)
    cells, bit_offsets = np.divmod(buckets, 1 << _CELL_BITS)
    is_first = np.diff(cells, axis=1, prepend=-1) != 0
    masks = np.bitwise_or.reduceat(1 << bit_offsets.ravel(), np.flatnonzero(is_first))
    return [
        RaggedArray.of_sizes(flat, is_first.sum(axis=1)).to_arrow()
        for flat in (cells[is_first], masks)
    ]


@self_contained
def _search_table(
    vectors: DataFrame,
    queries: DataFrame,
    top_k: DataFrame | None,
    plan: _SearchPlan,
    table: int,
) -> DataFrame:
    """Search one LSH table and merge the results into the running top k."""
    cell = f"shiftright(home_{table}, {_CELL_BITS}) AS cell"
    mask = f"shiftleft(1L, INT(home_{table} % {1 << _CELL_BITS})) AS mask"
    members = vectors.selectExpr("vec_id", "embedding", cell, mask)
    probes = inline(arrays_zip("cells", "masks")).alias("cell", "mask")
    combined = union_all(
        [members, queries.select("vec_id", "embedding", "floor", probes)]
    )
    candidates = _top_k_per_tile(_assign_tiles(combined, plan.tile_size), plan.k)
    return _rank_neighbours(
        candidates if top_k is None else union_all([candidates, top_k]), plan.k
    )


@self_contained
def _brute_force_search(
    vectors: DataFrame, queries: DataFrame, k: int, tile_size: int
) -> DataFrame:
    queries = queries.select(
        "vec_id", "embedding", lit(_NO_SCORE_THRESHOLD).alias("floor")
    )
    combined = union_all([vectors, queries]).withColumns(
        {"cell": lit(0), "mask": lit(1)}
    )
    return _rank_neighbours(_top_k_per_tile(_assign_tiles(combined, tile_size), k), k)


def _assign_tiles(df: DataFrame, tile_size: int) -> DataFrame:
    """Hash-partition each cell's queries (rows with a non-null ``floor``) and members into blocks.

    A tile pairs one query block with one member block, so each row is replicated once per block on
    the other side. Members of cells that no query probes are dropped.
    """
    is_query = isnotnull("floor")
    sides = {"query_party": is_query, "member_party": ~is_query}
    aggs = (
        ceil(count_if(on_side) / tile_size).alias(f"n_{side}")
        for side, on_side in sides.items()
    )
    block_counts = stage(
        df.groupBy("cell").agg(*aggs).where("n_query_party * n_member_party > 0")
    )
    tiled = lookup(df, block_counts, "cell", how="inner")
    for side, on_side in sides.items():
        count = col(f"n_{side}")
        own_block = array(pmod(xxhash64("vec_id"), count))
        all_blocks = sequence(lit(0), count - 1)
        tiled = tiled.withColumn(
            side, explode(when(on_side, own_block).otherwise(all_blocks))
        )
    return tiled.select(*df.columns, *sides)


def _top_k_per_tile(tiled: DataFrame, k: int) -> DataFrame:
    def search_tile(tile: pa.Table) -> pa.Table:
        ids, masks, thresholds = (
            tile[name].to_numpy() for name in ("vec_id", "mask", "floor")
        )
        vectors = _to_scaled_matrix(tile["embedding"].combine_chunks())
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        pairs = [np.zeros((2, 0), np.int64)]
        for bit in np.unique(masks[np.isnan(thresholds)]):
            queries = np.flatnonzero(~np.isnan(thresholds) & (masks & bit > 0))
            members = np.flatnonzero(np.isnan(thresholds) & (masks == bit))
            members = members[ids[members].argsort()]
            cosines = unit_vectors[queries] @ unit_vectors[members].T
            rows, cols = _top_k_candidates(
                cosines, ids[queries], ids[members], thresholds[queries], k
            )
            pairs.append(np.stack([queries[rows], members[cols]]))
        query_idx, member_idx = np.concatenate(pairs, axis=1)
        scored = (
            ids[query_idx],
            ids[member_idx],
            _cosine_similarities(vectors, query_idx, member_idx),
        )
        return _top_k_per_query(
            pa.table(list(scored), names=["query_id", "vec_id", "score"]), k
        )

    tiles = tiled.groupBy("cell", "query_party", "member_party")
    return tiles.applyInArrow(search_tile, "query_id long, vec_id long, score double")


def _top_k_candidates(
    cosines: np.ndarray,
    query_ids: np.ndarray,
    member_ids: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of entries that may be among their row's top ``k`` ids, allowing for rounding."""
    cosines[query_ids[:, None] == member_ids] = -np.inf
    max_per_id = np.maximum.reduceat(
        cosines, np.unique(member_ids, return_index=True)[1], axis=1
    )
    if max_per_id.shape[1] > k:
        thresholds = np.maximum(thresholds, np.partition(max_per_id, -k, axis=1)[:, -k])
    return np.nonzero(cosines >= thresholds[:, None] - _ROUNDING_TOLERANCE)


def _cosine_similarities(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute cosines with a fixed summation order, so a pair gets the same score in every tile."""
    norms = np.sqrt(np.cumsum(vectors**2, axis=1)[:, -1])
    dots = np.zeros(len(left))
    step = max(1, _VALUES_PER_BATCH // vectors.shape[1])
    for batch in (slice(start, start + step) for start in range(0, len(left), step)):
        dots[batch] = np.cumsum(vectors[left[batch]] * vectors[right[batch]], axis=1)[
            :, -1
        ]
    return dots / (norms[left] * norms[right])


def _top_k_per_query(pairs: pa.Table, k: int) -> pa.Table:
    scores = pairs.group_by(["query_id", "vec_id"], use_threads=False).aggregate(
        [("score", "max")]
    )
    sort_keys = [
        ("query_id", "ascending"),
        ("score", "descending"),
        ("vec_id", "ascending"),
    ]
    scores = scores.rename_columns({"score_max": "score"}).sort_by(sort_keys)
    query_ids = scores["query_id"].to_numpy()
    return scores.filter(
        np.arange(len(scores)) - np.searchsorted(query_ids, query_ids) < k
    )


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


def _to_scaled_matrix(embeddings: pa.ListArray, width: int = 0) -> np.ndarray:
    """Build a zero-padded matrix, scaling each row so that squaring cannot overflow.

    The scale factors are powers of two, so scaling is exact.
    """
    rows = RaggedArray.from_arrow(embeddings)
    matrix = np.zeros((len(rows), max(width, rows.sizes.max())))
    matrix[np.arange(matrix.shape[1]) < rows.sizes[:, None]] = rows.values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _unit_vectors(embeddings: pa.ListArray, width: int) -> np.ndarray:
    vectors = _to_scaled_matrix(embeddings, width)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
