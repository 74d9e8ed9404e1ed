import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from cotally import limits
from cotally.llm import plans
from cotally.llm.neighbours import find_exact_neighbours, find_nearest_neighbours
from cotally.llm.stable_hashing import HashTables, tune_lsh_params
from tests.llm.support import with_conflicting_columns
from tests.support import configured, data_dir, create_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def assert_recall_against_brute_force(
    neighbours, points: np.ndarray, query_indices: range, k: int, min_recall: float
) -> None:
    scores = points[query_indices] @ points.T
    scores[range(len(query_indices)), query_indices] = -np.inf
    ground_truth = np.argsort(-scores.round(9), axis=1, kind="stable")[:, :k]
    query_id, rank, vec_id, score = (
        np.reshape(column, (-1, k)) for column in zip(*collect_sorted_rows(neighbours))
    )
    assert (
        (query_id.T == query_indices).all()
        and (rank == np.arange(1, k + 1)).all()
        and (np.diff(score) <= 0).all()
    )
    assert score == pytest.approx(np.take_along_axis(scores, vec_id, axis=1), rel=1e-12)
    assert (
        np.mean(
            [
                len(set(actual) & set(expected))
                for actual, expected in zip(vec_id, ground_truth)
            ]
        )
        >= min_recall * k
    )


def test_nearest_embeddings_meets_target_recall(spark):
    sf_dir = data_dir("sf0.1")
    points = np.array(
        pq.read_table(f"{sf_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert_recall_against_brute_force(
        plans.nearest_embeddings(spark, sf_dir),
        points,
        range(0, len(points), 20),
        20,
        0.9,
    )


def test_recall_holds_beyond_tuning_sample_with_varying_norms_and_skewed_bucket(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(20, 16))[rng.integers(20, size=1_500)] + rng.normal(
        0, 0.3, (1_500, 16)
    )
    points *= rng.uniform(0.5, 2, (1_500, 1))
    points[:500] = points[0] + rng.normal(0, 1e-3, (500, 16))
    vectors = create_df(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    queries = vectors.filter("vec_id % 3 = 0")
    query_indices = range(0, 1_500, 3)
    with configured(spark, {limits.VECTOR_BLOCK.key: 100}):
        assert_recall_against_brute_force(
            find_nearest_neighbours(vectors, queries, 5, sample_queries=150).found,
            points,
            query_indices,
            5,
            0.9,
        )
        assert_recall_against_brute_force(
            find_exact_neighbours(vectors, queries, 5), points, query_indices, 5, 1
        )


def test_ignores_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (4, [-5.0, 0.0]),
        (5, [0.0, 1e-9]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 50_000,
    ]
    vectors = create_df(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])],
        VECTORS_SCHEMA,
    )
    vectors = with_conflicting_columns(vectors, "vector", "bucket", "score", "query_id")
    neighbours = find_nearest_neighbours(
        vectors, vectors.filter("vec_id = 1 OR vec_id >= 10")
    ).found
    assert collect_sorted_rows(neighbours) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 5, 0.0),
        (1, 4, 4, -5.0),
    ]


def test_breaks_ties_by_smallest_id(spark):
    vectors = create_df(
        spark, [(vec_id, [1.0, 2.0]) for vec_id in range(50)], VECTORS_SCHEMA
    )
    neighbours = find_exact_neighbours(
        vectors, vectors.filter("vec_id IN (1, 40)"), k=2
    )
    assert collect_sorted_rows(neighbours) == [
        (1, 1, 0, 5.0),
        (1, 2, 2, 5.0),
        (40, 1, 0, 5.0),
        (40, 2, 1, 5.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    assert (
        find_nearest_neighbours(
            create_df(spark, [], VECTORS_SCHEMA), create_df(spark, [], VECTORS_SCHEMA)
        ).found.count()
        == 0
    )


def test_probes_are_ordered_by_distance_to_bucket_boundaries():
    tables = HashTables(directions=np.eye(2)[None], shifts=np.zeros((1, 2)))
    offsets = np.array([(0, 0), (-1, 0), (0, 1), (-1, 1), (0, -1), (-1, -1), (1, 0)])
    assert (
        tables.probes(np.array([[0.1, 0.7]]), 7)[0].tolist()
        == tables.buckets(offsets + 0.5)[:, 0].tolist()
    )


def test_lsh_tuning_yields_few_candidates_for_large_clustered_table():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(2_100, 32))
    query_indices = np.repeat(np.arange(100), 5)
    neighbours = centres[query_indices] + rng.normal(0, 0.2, (500, 32))
    tables, n_probes, recall = tune_lsh_params(
        centres[:100],
        query_indices,
        neighbours,
        centres[100:],
        10**9,
        10**7,
        0.95,
        seed=1,
    )
    buckets = tables.buckets(centres[100:])
    candidate_fractions = [
        np.isin(buckets, probes).any(axis=1).mean()
        for probes in tables.probes(centres[:100], n_probes)
    ]
    assert (
        recall >= 0.95
        and n_probes > len(tables.shifts)
        and np.mean(candidate_fractions) < 0.001
    )
