from __future__ import annotations

import math
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from gymfold.llm import embedding_dedup
from gymfold.llm.embedding_dedup import near_duplicate_vectors
from gymfold.llm.multi_index import MultiIndex
from gymfold.llm.queries import duplicate_embeddings
from gymfold.sources.scratch import stage
from tests.llm.support import (
    collect_by_id,
    find_connected_components,
    rotate_vectors,
    normalize_vectors,
)
from tests.support.compare import assert_rows, collect_rows, collect_values

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def table(spark, vectors: np.ndarray, labels: np.ndarray):
    columns = {
        "vec_id": np.arange(len(vectors)),
        "embedding": list(vectors),
        "label": labels,
    }
    return stage(spark.createDataFrame(pa.table(columns)))


def compute_expected_components(vectors: np.ndarray, labels: np.ndarray) -> list[dict]:
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    return [
        {
            "vec_id": n,
            "n_links": int(adjacency[n].sum()) - 1,
            "component_id": component_id,
            "kept": n == component_id,
        }
        for n, component_id in find_connected_components(
            range(len(vectors)), np.argwhere(adjacency).tolist()
        ).items()
    ]


def test_traversal_visits_each_cell_once_in_distance_order():
    vectors = np.random.default_rng(1).normal(size=(300, 7))
    index = MultiIndex.fit(vectors, 5)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert np.array_equal(
        np.column_stack(list(index.traverse(vectors))), distances.argsort(axis=1)
    )


def test_high_recall_just_above_threshold_and_no_links_below(spark):
    rng = np.random.default_rng(2)
    originals = normalize_vectors(rng.normal(size=(3000, 64)))
    cosines = np.tile([0.9300001, 0.94, 0.9299999], 1000)
    vectors = np.concatenate([originals, 3 * rotate_vectors(originals, cosines, rng)])
    rows_by_id = collect_by_id(
        near_duplicate_vectors(table(spark, vectors, np.zeros(6000, int))), "vec_id"
    )
    linked = np.array([rows_by_id[3000 + n]["component_id"] == n for n in range(3000)])
    assert linked[cosines > 0.93].mean() > 0.97 and not linked[cosines < 0.93].any()
    assert sum(row["n_links"] for row in rows_by_id.values()) == 2 * linked.sum()


def test_full_recall_finds_all_borderline_pairs(spark):
    rng = np.random.default_rng(5)
    originals = normalize_vectors(rng.normal(size=(20_000, 64)))
    vectors = np.concatenate(
        [originals, rotate_vectors(originals, np.full(20_000, 0.9301), rng)]
    )
    result_df = near_duplicate_vectors(
        table(spark, vectors, np.zeros(40_000, int)), recall=1
    )
    assert (
        result_df.where("n_links = 1 AND component_id = vec_id % 20000").count()
        == 40_000
    )


def test_duplicate_embeddings_query_reports_link_counts(spark, tmp_path):
    rng = np.random.default_rng(6)
    centres = normalize_vectors(rng.normal(size=(1000, 64)))[
        rng.integers(1000, size=8000)
    ]
    vectors = rotate_vectors(centres, rng.uniform(0.95, 1, 8000), rng)
    labels = np.arange(8000) % 3
    table(spark, vectors, labels).write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = np.array(
        collect_values(duplicate_embeddings(spark, tmp_path), "n_links", "vec_id")
    )[::20]
    expected = (
        (vectors[::20] @ vectors.T >= 0.93) & (labels[::20, None] == labels)
    ).sum(axis=1) - 1
    assert (actual <= expected).all() and actual.sum() > 0.97 * expected.sum() > 500


def test_groups_dense_clusters_duplicates_and_chains_with_small_tiles(either_path):
    rng = np.random.default_rng(3)
    centres = normalize_vectors(rng.normal(size=(200, 16)))
    cluster = rotate_vectors(centres[[0] * 300], rng.uniform(0.965, 1, 300), rng)
    chain = np.zeros((12, 16))
    chain[:, :2] = [[math.cos(n / 4), math.sin(n / 4)] for n in range(12)]
    vectors = rng.permutation(
        np.concatenate([centres, centres[:40], cluster, cluster[:50], chain])
    )
    labels = rng.choice([1, 1, 1, 2], len(vectors))
    result_df = near_duplicate_vectors(
        table(either_path, vectors, labels), recall=1, tile_size=40
    )
    assert_rows(result_df, compute_expected_components(vectors, labels))


def test_skewed_cell_is_split_into_groups_that_compare_each_pair_once(spark):
    # Points with id >= 150 probe cell 1 but are not members of it. Every third point is in a clique.
    cells_expr = "if(id < 150, array(1L), array(0L, 1L)) AS cells"
    points_df = spark.range(240).selectExpr(
        "0 block", "id", "if(id % 3 = 0, 0L, -1L) clique", cells_expr
    )
    groups = defaultdict(list)
    for row in collect_rows(
        embedding_dedup._assign_comparison_groups(points_df, tile_size=4).where(
            "sheet.cell = 1"
        )
    ):
        groups[row["sheet"]["low"], row["sheet"]["high"]].append(row)
    compared_pairs = [
        sorted((rows[left]["id"], rows[right]["id"]))
        for rows in groups.values()
        for a, b in embedding_dedup._iter_tiles(pa.Table.from_pylist(rows))
        for left, right in (combinations(a, 2) if a is b else product(a, b))
    ]
    expected_pairs = [
        [a, b] for a, b in combinations(range(240), 2) if a < 150 and (a % 3 or b % 3)
    ]
    assert sorted(compared_pairs) == expected_pairs
    assert max(len({row["party"] for row in rows}) for rows in groups.values()) <= 16


def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    row_counts = []
    original_compare = embedding_dedup._compare
    vectors = 1 + rng.normal(0, 0.02, (4000, 16))

    def compare_spy(tiled_df, *args):
        row_counts.append(tiled_df.count())
        return original_compare(tiled_df, *args)

    monkeypatch.setattr(embedding_dedup, "_compare", compare_spy)
    result_df = near_duplicate_vectors(table(spark, vectors, np.zeros(4000, int)))
    assert result_df.groupBy("n_links", "component_id").count().collect() == [
        (3999, 0, 4000)
    ]
    assert row_counts == [0]


def test_comparison_plan_has_no_broadcast(spark, staged_plans):
    vectors = np.random.default_rng(7).normal(size=(500, 16))
    near_duplicate_vectors(table(spark, vectors, np.zeros(500, int)))
    (comparison_plan,) = (
        plan for plan in staged_plans if "FlatMapGroupsInArrow" in plan
    )
    assert "Broadcast" not in comparison_plan


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(1, [1e200, 1e200], 1), (2, [1e-200, 1e-200], 1), (2, [1e-200, 1e-200], 1)]
    rows += [(3, [1.0, 1.0, 0.0], 1), (4, [1.0, 1.0, 0.1], 1), (5, [1.0, 1.0, 9.0], 1)]
    rows += [
        (6, [1.0, 1.0], None),
        (7, [1.0, 1.0], None),
        (8, [2.0], 1),
        (None, [1.0, 1.0], 1),
    ]
    components = {n: {2: 1, 4: 3}.get(n, n) for n, *_ in rows}
    expected = [
        {
            "vec_id": n,
            "n_links": int(n in range(5)),
            "component_id": component_id,
            "kept": n == component_id,
        }
        for n, component_id in components.items()
    ]
    colliding_columns_df = spark.createDataFrame(rows, EMBEDDING_SCHEMA).selectExpr(
        "*", "1 AS id", "'x' AS kept"
    )
    assert_rows(near_duplicate_vectors(colliding_columns_df), expected)


def test_empty_input_returns_empty_result(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], EMBEDDING_SCHEMA)).isEmpty()


def test_rejects_out_of_range_min_cosine(spark):
    with pytest.raises(ValueError, match="cosine"):
        near_duplicate_vectors(
            spark.createDataFrame([], EMBEDDING_SCHEMA), min_cosine=93
        )
