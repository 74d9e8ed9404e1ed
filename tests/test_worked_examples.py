"""Test queries against hand-computed results on synthetic ratings.

The co-occurrence matrix for ``PATH_GRAPH_RATINGS`` has count 2 for item pair (1, 2) and count 1 for (2, 3).
"""

import math

import pytest
from pytest import approx

from cotally import limits
from cotally.plans import items, recommendations
from tests.support import configured, collect_sorted_rows, write_table

PATH_GRAPH_RATINGS = [
    ("a", 1, 5.0),
    ("a", 2, 3.0),
    ("b", 1, 1.0),
    ("b", 2, 2.0),
    ("c", 2, 4.0),
    ("c", 3, 2.0),
    ("d", 1, 4.0),
]
NEXT_WEEK_RATINGS = [("a", 3, 1.0), ("a", 1, 2.0), ("d", 3, 5.0)]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, ratings=PATH_GRAPH_RATINGS, latest_batch=()):
        rows = [(*row, None, 1) for row in ratings] + [
            (*row, None, 2) for row in latest_batch
        ]
        write_table(tmp_path, "ratings", rows)
        write_table(tmp_path, "target_users", [("d",), ("new",)])
        return query(spark, str(tmp_path))

    return run_query


def expected_middle_node_pagerank(initial_rank: float, n_iterations: int) -> float:
    """Return the middle node's PageRank. Both ends link only to it, so ``p' = 0.15 * initial_rank + 0.85 * (1 - p)``."""
    fixed_point = (0.15 * initial_rank + 0.85) / 1.85
    return fixed_point + (initial_rank - fixed_point) * (-0.85) ** n_iterations


def test_pagerank(run):
    outgoing_rank = 0.85 * expected_middle_node_pagerank(1 / 3, 19)
    expected = [
        0.05 + outgoing_rank * 2 / 3,
        expected_middle_node_pagerank(1 / 3, 20),
        0.05 + outgoing_rank / 3,
    ]
    assert [
        value for _, value in collect_sorted_rows(run(items.item_pagerank))
    ] == approx(expected)


def test_random_walk_recommends_multi_hop_items(run):
    expected = [
        ("d", 1, 2, approx(expected_middle_node_pagerank(0, 10))),
        ("d", 2, 3, approx(0.85 * expected_middle_node_pagerank(0, 9) / 3)),
    ]
    assert (
        collect_sorted_rows(run(recommendations.random_walk_recommendations))
        == expected
    )


def test_lift(run):
    assert collect_sorted_rows(run(items.item_pair_lift)) == [
        approx((*pair, 2, 2 / 3, 8 / 9)) for pair in ((1, 2), (2, 1))
    ]


def test_cosine_similarity(run):
    cosine_1_2 = 17 / math.sqrt(42 * 29)
    cosine_2_3 = 8 / math.sqrt(29 * 4)
    expected = [
        (1, 1, 2, cosine_1_2),
        (2, 1, 3, cosine_2_3),
        (2, 2, 1, cosine_1_2),
        (3, 1, 2, cosine_2_3),
    ]
    assert collect_sorted_rows(run(items.item_cosine_neighbours)) == [
        approx(row) for row in expected
    ]


@pytest.mark.parametrize(
    "settings", [{}, {limits.PAIR_BLOCK.key: 2}], ids=["paired", "with a hub"]
)
def test_cosine_neighbours_keep_tiny_dot_products_and_drop_zeros(spark, run, settings):
    tiny_ratings = [("a", 1, 1e-8), ("a", 2, 1e-8), ("b", 1, 5.0), ("c", 2, 5.0)]
    orthogonal_ratings = [
        ("d", 3, 3.0),
        ("d", 4, 1.0),
        ("e", 3, -1.0),
        ("e", 4, 3.0),
        ("f", 3, 0.7),
    ]
    with configured(spark, settings):
        neighbours = run(
            items.item_cosine_neighbours,
            tiny_ratings
            + orthogonal_ratings
            + [("d", item, 1.0) for item in range(10, 20)],
        )
        pairs = collect_sorted_rows(
            neighbours.filter("item_id < 10 AND other_item_id < 10").drop("rank")
        )
    assert pairs == [(*pair, approx(4e-18, abs=0)) for pair in ((1, 2), (2, 1))]


def test_recommendation_reasons(run):
    expected = [
        ("a", 1, 3, 3.0, 2, 3.0),
        ("b", 1, 3, 2.0, 2, 2.0),
        ("c", 1, 1, 8.0, 2, 8.0),
        ("d", 1, 2, 8.0, 1, 8.0),
    ]
    assert collect_sorted_rows(run(recommendations.recommendation_reasons)) == expected


def test_popularity_fallback(run):
    cold_start_rows = [("new", item, item, "popular", None) for item in (1, 2, 3)]
    expected = [
        ("d", 1, 2, "score", 8.0),
        ("d", 2, 3, "popular", None),
        *cold_start_rows,
    ]
    assert collect_sorted_rows(run(recommendations.recommend_with_fallback)) == expected


def test_rating_predictions(run):
    expected = [("a", 3, 1.0, 1, 3.0), ("d", 3, 5.0, 0, None)]
    assert (
        collect_sorted_rows(
            run(recommendations.predict_new_ratings, latest_batch=NEXT_WEEK_RATINGS)
        )
        == expected
    )


def test_backtest(run):
    """Both users later rated item 3, which was the only recommendation for ``a`` and was not recommended to ``d``."""
    rows = run(
        recommendations.recommender_backtest, latest_batch=NEXT_WEEK_RATINGS
    ).collect()
    assert {(row.n_users, row.n_hits) for row in rows} == {(2, 1)}


def test_saved_matrix_scoring_handles_user_ids_with_line_breaks(run):
    users = ["line\nfeed", "plain", "return\r", "\ufeffmark"]
    scores = run(
        recommendations.score_from_saved_matrix,
        latest_batch=[(user, 3, 2.0) for user in users],
    )
    assert collect_sorted_rows(scores) == [(user, 1, 2, 2.0) for user in users]
