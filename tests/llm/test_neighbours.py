from __future__ import annotations

import math
from functools import partial
from itertools import product

import numpy as np
import pytest

from gymfold.llm import neighbours
from gymfold.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from gymfold.llm.neighbours import exact_neighbours, compute_recall, nearest_neighbours
from tests.llm.support import rotate_vectors, normalize_vectors
from tests.support.compare import assert_rows, collect_rows
from tests.support.sessions import SMALL_GROUP_CONF, create_session, started

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def table(spark, vectors: np.ndarray):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA)


def compute_expected_neighbours(
    vectors: np.ndarray, every: int, k: int = 5
) -> list[dict]:
    result = []
    unit_vectors = normalize_vectors(vectors)
    for query_id in range(0, len(vectors), every):
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        neighbour_ids = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ][:k]
        for rank, n in enumerate(neighbour_ids, 1):
            result.append(
                {"query_id": query_id, "rank": rank, "vec_id": n, "score": scores[n]}
            )
    return result


def make_random_vectors() -> np.ndarray:
    return np.random.default_rng(1).normal(size=(12_000, 48))


def make_skewed_vectors() -> np.ndarray:
    """Generate vectors where a third are duplicates of one vector and a third cluster around another."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(300, 24))
    cluster = centres[1] + rng.normal(0, 0.05, (300, 24))
    return rng.permutation(np.concatenate([centres, centres[[0] * 300], cluster]))


def search(spark, vectors: np.ndarray, every: int, settings=None, **options):
    vectors_df = table(create_session(spark, settings), vectors)
    return nearest_neighbours(
        vectors_df, vectors_df.where(vectors_df.vec_id % every == 0), **options
    )


def search_odd_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(10 + n, vector) for n, vector in enumerate(invalid_vectors)] + [
        (None, [1.0, 0.0])
    ]
    rows += [(1, [1e200, 0.0]), (2, [1e-200]), (2, [1e-200]), (2, [0.0, 1.0])]
    rows += [(3, [-4.0, 0.0, 3.0])]
    colliding_columns = (
        f"7 AS {name}" for name in ("score", "rank", "query_id", "cell", "floor")
    )
    vectors_df = spark.createDataFrame(rows, EMBEDDING_SCHEMA).selectExpr(
        "*", *colliding_columns
    )
    return nearest_neighbours(vectors_df, vectors_df, tables=2)


def search_nothing(spark):
    empty_df = spark.createDataFrame([], EMBEDDING_SCHEMA)
    return nearest_neighbours(empty_df, empty_df, tables=2)


@pytest.fixture(scope="module")
def searches(spark):
    search_skewed = partial(
        search, vectors=make_skewed_vectors(), every=3, tables=2, tile_size=40
    )
    jobs = {
        "scattered": partial(search, vectors=make_random_vectors(), every=20),
        "every bucket": partial(search_skewed, recall=1, settings=SMALL_GROUP_CONF),
        "too many probes": partial(search_skewed, recall=1, max_probes=4),
        "odd": search_odd_vectors,
        "empty": search_nothing,
    }
    with started(spark, jobs) as futures:
        yield futures


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    assert np.allclose(hadamard_transform(np.eye(16)), matrix / 4)


def test_probes_start_at_nearest_signed_axes_and_are_ordered_by_distance():
    lsh = CrossPolytopeLSH.sized_for(50, buckets=1000)
    assert (lsh.axes, lsh.buckets) == ((64, 4), 1024)
    vectors = normalize_vectors(np.random.default_rng(3).normal(size=(20, 64)))
    probes, (first, second) = lsh.probes(vectors, 1, 90), lsh.rotated(vectors, 1)
    assert np.allclose(first @ first.T, vectors @ vectors.T, atol=1e-5)
    assert np.array_equal(probes[:, 0], lsh.home(vectors, 1))
    for probed_buckets, a, b in zip(probes, first, second):
        bucket_scores = np.array([x + y for x, y in product([*a, *-a], [*b, *-b])])
        assert np.array_equal(
            bucket_scores[probed_buckets], np.sort(bucket_scores)[::-1][:90]
        )


@pytest.mark.parametrize(("cosine", "share_probed"), [(0.4, 0.1), (0.9, 0.001)])
def test_probe_schedule_meets_target_recall_with_actual_rotations(cosine, share_probed):
    rng = np.random.default_rng(4)
    lsh = CrossPolytopeLSH.sized_for(64, buckets=16_000)
    (n_probes,) = lsh.schedule(0.5, 4096).probes_for(np.array([cosine + 1e-9]))
    queries = normalize_vectors(rng.normal(size=(1500, 64)))
    neighbour_buckets = lsh.home(rotate_vectors(queries, np.full(1500, cosine), rng), 2)
    assert (lsh.probes(queries, 2, n_probes) == neighbour_buckets[:, None]).any(
        axis=1
    ).mean() > 0.46
    assert n_probes < share_probed * lsh.buckets


def test_high_recall_and_exact_scores_on_random_vectors(searches):
    vectors = normalize_vectors(make_random_vectors())
    result_df = searches["scattered"].result()
    vectors_df = table(result_df.sparkSession, make_random_vectors())
    exact_df = exact_neighbours(vectors_df, vectors_df.where("vec_id % 20 = 0"))
    assert_rows(exact_df, compute_expected_neighbours(make_random_vectors(), 20))
    assert 0.97 < compute_recall(result_df, exact_df) < 1
    result_rows = sorted(
        collect_rows(result_df), key=lambda row: (row["query_id"], -row["score"])
    )
    assert [row["rank"] for row in result_rows] == [1, 2, 3, 4, 5] * 600
    for row in result_rows:
        cosine = vectors[row["query_id"]] @ vectors[row["vec_id"]]
        assert row["score"] == pytest.approx(cosine, rel=1e-12)


@pytest.mark.parametrize("name", ["every bucket", "too many probes"])
def test_full_recall_is_exact_with_duplicates_and_dense_clusters(searches, name):
    assert_rows(
        searches[name].result(), compute_expected_neighbours(make_skewed_vectors(), 3)
    )


def test_skewed_bucket_is_split_into_small_tiles(spark):
    bucket_df = spark.range(6000).selectExpr(
        "id AS vec_id", "0 AS cell", "if(id < 900, 0, NULL) floor"
    )
    tiles = neighbours._assign_tiles(bucket_df, 100).groupBy(
        "query_party", "member_party"
    )
    sizes_df = tiles.agg({"floor": "count", "*": "count"}).select(
        "`count(floor)`", "`count(1)`"
    )
    assert (
        sum(n_queries * (size - n_queries) for n_queries, size in sizes_df.collect())
        == 900 * 5100
    )
    assert max(size for _, size in sizes_df.collect()) < 280


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(searches):
    result_rows = sorted(searches["odd"].result().collect())
    assert [row[:3] for row in result_rows] == [
        (query_id, rank, neighbour_id)
        for query_id, neighbour_ids in ((1, [2, 3]), (2, [1, 3]), (3, [2, 1]))
        for rank, neighbour_id in enumerate(neighbour_ids, 1)
    ]
    assert [row.score for row in result_rows] == pytest.approx([1, -0.8, 1, 0, 0, -0.8])


def test_empty_input_returns_empty_result(searches):
    result_df = searches["empty"].result()
    assert result_df.isEmpty() and compute_recall(result_df, result_df) == 1
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
