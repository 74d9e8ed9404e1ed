"""Test that fitted models recover known structure in synthetic data."""

import random
from datetime import timedelta

import numpy as np
import pytest

from cotally import limits
from cotally.errors import NotConvergedWarning
from cotally.operators import factors, kmeans
from cotally.operators.cooccurrence import factored_cooccurrence
from cotally.operators.embeddings import fit_item_vectors, fit_word_vectors
from cotally.operators.groups import detect_communities
from cotally.operators.ratings import build_user_vectors
from cotally.operators.segments import segment_users
from cotally.operators.silhouette import mean_silhouette
from cotally.plans.recommendations import rating_factor_model
from cotally.plans.tweets import tweet_model_reuse
from cotally.plans.vectors import choose_k_by_silhouette, kmeans_fit
from tests.awkward import START
from tests.support import (
    RATINGS_SCHEMA,
    TIGHT_LIMITS,
    brute_force_silhouettes,
    configured,
    create_df,
    create_ratings_df,
    collect_sorted_rows,
    shuffle_files,
    write_table,
)

pytestmark = pytest.mark.filterwarnings("error::cotally.errors.NotConvergedWarning")

parametrize_limits = pytest.mark.parametrize(
    "settings", [{}, TIGHT_LIMITS], ids=["default", "tight"]
)


@pytest.fixture(scope="module")
def blobs(spark, tmp_path_factory):
    """Write ten imbalanced clusters plus some invalid vectors, and return the points, labels and data directory."""
    rng = np.random.default_rng(0)
    labels = np.repeat(np.arange(10), [300, 150, 80, 40, 40, 20, 20, 10, 5, 2])
    points = rng.normal(scale=6, size=(10, 16))[labels] + rng.normal(
        size=(len(labels), 16)
    )
    vectors = [*points.tolist(), None, [], [float("nan")] * 16, [None] * 16]
    input_dir = tmp_path_factory.mktemp("blobs")
    write_table(
        input_dir, "doc_vectors", [(i, 1, vector) for i, vector in enumerate(vectors)]
    )
    return points, labels, str(input_dir)


@pytest.fixture(scope="module")
def genre_baskets():
    """Return baskets of items 0 to 29, split into three genres of ten. User ``n`` rates only genre ``n % 3``."""
    rng = random.Random(0)
    return {
        str(n): [n % 3 * 10 + item for item in rng.sample(range(10), 6)]
        for n in range(1_200)
    }


def find_nearest_neighbours(vectors: dict) -> dict:
    keys = list(vectors)
    points = np.array(list(vectors.values()))
    normed = points / np.linalg.norm(points, axis=1, keepdims=True)
    return {
        key: keys[idx]
        for key, idx in zip(
            keys, (normed @ normed.T - 3 * np.eye(len(keys))).argmax(axis=1)
        )
    }


def test_kmeans_recovers_small_clusters_and_reports_correct_costs(spark, blobs):
    points, labels, input_dir = blobs
    ids, centres, counts, costs = zip(
        *collect_sorted_rows(kmeans_fit(spark, input_dir))
    )
    distances = ((points[:, None] - np.array(centres)) ** 2).sum(axis=2)
    assert ids == tuple(range(10)) and sorted(counts) == sorted(np.bincount(labels))
    assert costs == pytest.approx(
        np.bincount(distances.argmin(axis=1), distances.min(axis=1))
    )


def test_true_k_has_highest_silhouette(spark, blobs):
    points, _, input_dir = blobs
    rows = choose_k_by_silhouette(spark, input_dir).collect()
    assert {row.k for row in rows if row.chosen} == {10}
    for k in (5, 10, 15, 20):
        clusters = sorted(row for row in rows if row.k == k)
        labels = (
            ((points[:, None] - np.array([row.centre for row in clusters])) ** 2)
            .sum(axis=2)
            .argmin(axis=1)
        )
        assert [row.n_vectors for row in clusters] == np.bincount(
            labels, minlength=k
        ).tolist()
        assert clusters[0].silhouette == pytest.approx(
            brute_force_silhouettes(points, labels).mean()
        )


def test_kmeans_caps_centres_at_distinct_vector_count(spark):
    # The rare value 0.001 is so close to the many zeros that the initialization sample may miss it.
    vectors = spark.range(200_000).selectExpr(
        "array(CASE WHEN id = 0 THEN 0.001D ELSE double(id % 2) END) AS vector"
    )
    clusters = kmeans.fit(vectors, dims=1, k=4)
    assert collect_sorted_rows(clusters.select("centre", "n_vectors")) == [
        ([0.0], 99_999),
        ([0.001], 1),
        ([1.0], 100_000),
    ]
    assert {
        row.k for row in kmeans.choose_k(vectors, dims=1, ks=[2, 3, 4]).collect()
    } == {2, 3}


def test_kmeans_returns_no_centres_for_empty_input(spark):
    empty_df = create_df(spark, [], "vector array<double>")
    assert (
        kmeans.fit(empty_df, dims=2).isEmpty()
        and kmeans.choose_k(empty_df, dims=2).isEmpty()
    )


@pytest.mark.parametrize(
    "members, expected",
    [
        (
            [(0, [0.0, 0.0]), (0, [0.0, 2.0]), (1, [10.0, 0.0]), (1, [10.0, 2.0])],
            pytest.approx(98 / 102),
        ),
        ([(0, [0.1, 0.7])] * 3 + [(1, [0.1, 0.7])] * 7, 0),
        ([(0, [1.0, 1.0]), (0, [2.0, 2.0])], None),
        ([], None),
    ],
    ids=["apart", "all equal", "one cluster", "empty"],
)
def test_mean_silhouette_handles_typical_and_degenerate_cases(spark, members, expected):
    assignments = create_df(spark, members, "cluster_id int, vector array<double>")
    assert mean_silhouette(assignments).first().silhouette == expected


@parametrize_limits
def test_nearest_word_vectors_share_topic_even_for_rare_words(
    spark, genre_baskets, settings
):
    isolated_baskets = [[start, start + 1, start + 2] for start in (30, 40, 50)] * 5
    texts = [
        ([f"w{item}" for item in basket],)
        for basket in [*genre_baskets.values(), *isolated_baskets]
    ]
    with configured(spark, settings):
        tokens = create_df(
            spark, [*texts, ([],), (["rare"] * 4,)], "tokens array<string>"
        )
        rows = fit_word_vectors(tokens, dims=16).collect()
    assert (
        len(rows) == 39 and sum(row.cnt for row in rows) == 6 * len(genre_baskets) + 45
    )
    neighbours = find_nearest_neighbours(
        {int(row.word[1:]): row.vector for row in rows}
    )
    assert all(word // 10 == neighbour // 10 for word, neighbour in neighbours.items())


def test_nearest_item_vectors_share_genre(spark, genre_baskets):
    rows = fit_item_vectors(
        build_user_vectors(
            create_ratings_df(spark, {**genre_baskets, "crawler": range(600)})
        )
    ).collect()
    assert (
        len(rows) == 30
        and sum(row.n_users for row in rows) == 6 * len(genre_baskets) + 30
    )
    neighbours = find_nearest_neighbours({row.item_id: row.vector for row in rows})
    assert all(item // 10 == neighbour // 10 for item, neighbour in neighbours.items())


@pytest.mark.parametrize(
    "unsold", [[], range(1_000, 3_000)], ids=["paired", "as a hub"]
)
def test_communities_are_robust_to_popular_item_and_shared_account(
    spark, genre_baskets, unsold
):
    baskets = {user: [*basket, 99] for user, basket in genre_baskets.items()}
    baskets |= {"guest": [*range(30), *unsold] * 9, "pair": [50, 51], "loner": [60]}
    labels = {
        item: label
        for item, label, _ in detect_communities(
            build_user_vectors(create_ratings_df(spark, baskets))
        ).collect()
    }
    assert labels.pop(99) in (0, 10, 20)
    assert [labels.pop(item) for item in unsold] == [1_000] * len(unsold)
    assert labels == {
        **{item: item // 10 * 10 for item in range(30)},
        50: 50,
        51: 50,
        60: 60,
    }


def test_communities_match_with_and_without_hubs(spark, genre_baskets):
    hub_baskets = {
        "one": [*range(5), *range(100, 220)],
        "other": [*range(25, 30), *range(190, 330)],
    }
    vectors = build_user_vectors(
        create_ratings_df(
            spark, {**dict(list(genre_baskets.items())[:150]), **hub_baskets}
        )
    )
    expected = collect_sorted_rows(detect_communities(vectors))
    with configured(spark, {limits.PAIR_BLOCK.key: 16}):
        assert factored_cooccurrence(vectors).hubs.select("hub").distinct().count() == 2
        assert collect_sorted_rows(detect_communities(vectors)) == expected
    assert len({label for _, label, _ in expected}) < 8


def test_community_detection_warns_when_not_converged(spark):
    with pytest.warns(NotConvergedWarning):
        detect_communities(
            build_user_vectors(create_ratings_df(spark, {"u": [1, 2]})),
            max_iterations=1,
        )


def test_segments_meet_quality_bounds_on_large_catalogue(spark):
    """Every user has a favourite and 70 items that nobody else rated, 70,010 items in all."""
    favourites = spark.range(1_000).selectExpr(
        "string(id) AS user_id", "id % 10 AS item_id", "5D AS rating"
    )
    long_tail = spark.range(70_000).selectExpr("string(id % 1000)", "id + 10", "0.5D")
    rows = segment_users(build_user_vectors(favourites.union(long_tail))).collect()
    segment_by_user = {int(row.user_id): row.segment_id for row in rows}

    users = np.arange(1_000)
    gram_matrix = np.maximum(
        (users[:, None] % 10 == users % 10) * 25 / (25 + 70 * 0.25), np.eye(1_000)
    )
    _, labels = np.unique(
        [segment_by_user[user] for user in users], return_inverse=True
    )
    weights = np.eye(labels.max() + 1)[labels] / np.bincount(labels)
    distances = (
        1 - 2 * gram_matrix @ weights + np.diag(weights.T @ gram_matrix @ weights)
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert distances[users, labels].mean() <= 0.95 * (1 - gram_matrix.mean())


@parametrize_limits
def test_segments_match_genres(spark, genre_baskets, settings):
    ratings = create_ratings_df(spark, genre_baskets).union(
        create_df(spark, [("indifferent", 1, 0.0), ("0", 29, 0.0)], RATINGS_SCHEMA)
    )
    with configured(spark, settings):
        rows = segment_users(build_user_vectors(ratings), k=3).collect()
    assert {row.user_id: row.n_items for row in rows} == {
        **dict.fromkeys(genre_baskets, 6),
        "0": 7,
    }
    assert (
        len({(int(row.user_id) % 3, row.segment_id) for row in rows})
        == len({row.segment_id for row in rows})
        == 3
    )


def test_factor_model_beats_bias_only_baseline_on_held_out_ratings(spark):
    rng = np.random.default_rng(0)
    biases = rng.normal(scale=0.4, size=(300, 1)) + rng.normal(scale=0.4, size=80)
    interactions = np.outer(rng.choice([-1, 1], 300), rng.choice([-1, 1], 80))
    rows = [
        (str(user), item, float(value))
        for (user, item), value in np.ndenumerate(3 + biases + interactions)
    ]
    random.Random(0).shuffle(rows)
    model = factors.fit_factors(
        build_user_vectors(create_df(spark, rows[6_000:], RATINGS_SCHEMA))
    )

    held_out = create_df(spark, [*rows[:6_000], ("stranger", 999, 1.0)], RATINGS_SCHEMA)
    predictions = factors.predict(model, held_out).collect()
    errors = [row.predicted - row.rating for row in predictions if row.known]
    assert (
        len(errors) == 6_000
        and np.sqrt(np.mean(np.square(errors))) < 0.5 * interactions.std()
    )
    assert [row.predicted for row in predictions if not row.known] == [model.mean]


def test_factor_model_is_scale_invariant_and_warns_when_not_converged(spark):
    rng = random.Random(0)
    rows = [
        (str(user), item, float(rng.randint(1, 5)))
        for user in range(12)
        for item in rng.sample(range(9), 5)
    ]
    predictions = []
    for scale in (1, 20):
        ratings = create_df(
            spark,
            [(user, item, scale * rating) for user, item, rating in rows],
            RATINGS_SCHEMA,
        )
        with pytest.warns(NotConvergedWarning):
            model = factors.fit_factors(build_user_vectors(ratings), max_iterations=1)
        predictions.append(
            [
                row[-1] / scale
                for row in collect_sorted_rows(factors.predict(model, ratings))
            ]
        )
    assert (
        predictions[0] == pytest.approx(predictions[1]) and len(set(predictions[0])) > 1
    )


def test_factor_model_iterations_do_not_shuffle_ratings_or_users(spark):
    item_expr = "pmod(hash(id), 30) AS item_id"
    rating_expr = "pmod(hash(id, 1), 5) AS rating"
    vectors = build_user_vectors(
        spark.range(40_000).selectExpr("id DIV 4 AS user_id", item_expr, rating_expr)
    )
    with configured(spark, {limits.BROADCAST_BYTES.key: 0}), shuffle_files(
        spark
    ) as shuffle_sizes:
        with pytest.warns(NotConvergedWarning):
            model = factors.fit_factors(vectors, tolerance=-1, max_iterations=3)
    assert (
        model.users.count() == 10_000 and 0 < sum(shuffle_sizes.values()) < 50 * 40_000
    )


def test_factor_model_is_unchanged_when_user_exceeds_tile_limit(spark):
    rng = random.Random(0)
    rows = [
        (str(user), item, float(rng.randint(1, 5)))
        for user in range(60)
        for item in rng.sample(range(20), 4)
    ]
    ratings = create_df(
        spark,
        rows + [("crawler", item, float(item % 5)) for item in range(90)],
        RATINGS_SCHEMA,
    )
    predictions = []
    for settings in ({}, {limits.TILE_RATINGS.key: 20}):
        with configured(spark, settings), pytest.warns(NotConvergedWarning):
            model = factors.fit_factors(
                build_user_vectors(ratings), tolerance=-1, max_iterations=2
            )
        predictions.append(
            [row[-1] for row in collect_sorted_rows(factors.predict(model, ratings))]
        )
    assert predictions[0] == pytest.approx(predictions[1], rel=1e-9)


def test_factor_model_predicts_null_without_training_data(spark):
    model = factors.fit_factors(
        build_user_vectors(create_df(spark, [], RATINGS_SCHEMA))
    )
    assert collect_sorted_rows(
        factors.predict(model, create_df(spark, [("u", 1, 4.0)], RATINGS_SCHEMA))
    ) == [("u", 1, 4.0, False, None)]


def test_factor_model_excludes_latest_ratings_from_training(spark, tmp_path):
    history = [(f"u{n % 7}", n % 5, float(n % 4), None, 1) for n in range(20)]
    predictions = []
    for value in (1.0, 5.0):
        latest_batch = [
            (user, item, value, None, 2)
            for user, item in [("u0", 0), ("u0", 1), ("u0", 9), ("new", 1)]
        ]
        write_table(tmp_path / str(value), "ratings", history + latest_batch)
        rows = collect_sorted_rows(
            rating_factor_model(
                spark, f"{tmp_path}/{value}", f"{tmp_path}/factors{value}"
            )
        )
        assert [row[:4] for row in rows] == [
            ("new", 1, value, False),
            ("u0", 1, value, True),
            ("u0", 9, value, False),
        ]
        predictions.append([row[4] for row in rows])
    assert predictions[0] == pytest.approx(predictions[1])
    assert spark.read.parquet(f"{tmp_path}/factors1.0/users").count() == 7


def test_saved_tweet_model_labels_exactly_the_last_week(spark, tmp_path):
    # Synthetic tweets. Training uses only the older ones, so "fresh" is out of vocabulary regardless of frequency.
    latest = START + timedelta(days=30)
    week = timedelta(hours=168)
    posts = [(START, text) for text in ["sun sea", "rain wind", "sun wind"] * 5]
    posts += [
        (latest - week - timedelta(microseconds=1), "sun"),
        (None, "sun"),
        (latest + week, ""),
    ]
    posts += [
        (latest - week, "SUN the sea"),
        (latest, "fresh " * 9),
        (latest, "sun sea"),
    ]
    tweets = [
        (i, 0, posted_at, None, "author", text)
        for i, (posted_at, text) in enumerate(posts)
    ]
    write_table(tmp_path, "tweets", tweets + tweets[-1:])
    write_table(tmp_path, "stopword_lines", [(0, "tweets", "the")])

    first, unknown, last = sorted(tweet_model_reuse(spark, str(tmp_path)).collect())
    assert [(row.tweet_id, row.n_known) for row in (first, unknown, last)] == [
        (18, 2),
        (19, 0),
        (20, 2),
    ]
    assert first[1:] == last[1:] and first.centre == pytest.approx(first.vector)
    assert unknown.vector == [0.0] * 100
