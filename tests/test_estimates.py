"""Tests that approximate queries stay within their error bounds, compared with brute-force results."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cotally.operators import quantiles
from cotally.operators.item_sets import estimate_frequent_pairs
from cotally.operators.ratings import build_user_vectors
from cotally.operators.silhouette import estimate_euclidean_silhouettes
from cotally.operators.similar_users import find_similar_users
from cotally.operators.word_sketches import (
    estimate_common_words,
    estimate_vocabulary_overlap,
)
from cotally.plans import recommendations, recommendations_sql, words, words_sql
from tests.support import (
    TIGHT_LIMITS,
    brute_force_silhouettes,
    configured,
    create_df,
    create_ratings_df,
    collect_sorted_rows,
    run_sql,
    shuffle_files,
)


@pytest.fixture(scope="module")
def long_tailed_words():
    rng = np.random.default_rng(0)
    return {
        name: [f"é{rank}" for rank in rng.zipf(1.15, size)]
        for name, size in (("a", 60_000), ("b", 9_000))
    }


@pytest.fixture(scope="module")
def corpora(spark, long_tailed_words):
    lines = [
        (name, " ".join(tokens[i::50]))
        for name, tokens in long_tailed_words.items()
        for i in range(50)
    ]
    return create_df(
        spark, [*lines, ("a", None), ("silent", "the")], "corpus string, text string"
    )


@pytest.fixture(scope="module")
def stopwords(spark):
    return create_df(spark, [("the",)], "word string")


def test_common_word_estimates_stay_within_bounds_when_sketch_overflows(
    corpora, stopwords, long_tailed_words
):
    exact_counts = Counter(long_tailed_words["a"]) & Counter(long_tailed_words["b"])
    max_error = 0.002 * 69_000
    estimates = {
        word: cnt
        for _, word, cnt in estimate_common_words(
            corpora, "a", "b", stopwords, 5, 0.002
        ).collect()
    }
    assert len(estimates) == 5 and all(
        abs(cnt - exact_counts[word]) <= max_error for word, cnt in estimates.items()
    )
    max_omitted_count = max(
        cnt for word, cnt in exact_counts.items() if word not in estimates
    )
    assert (
        max_omitted_count
        <= min(exact_counts[word] for word in estimates) + 2 * max_error
    )


def test_common_word_estimates_are_exact_on_small_input(spark, awkward_dir):
    expected = run_sql(words_sql.TOP_COMMON_WORDS, awkward_dir).to_pylist()
    assert collect_sorted_rows(words.approx_common_words(spark, awkward_dir)) == sorted(
        tuple(row.values()) for row in expected
    )


def test_vocabulary_estimates_are_within_five_percent(
    corpora, stopwords, long_tailed_words
):
    vocab_a, vocab_b = (set(tokens) for tokens in long_tailed_words.values())
    (row,) = estimate_vocabulary_overlap(corpora, stopwords).collect()
    assert (row.est_a, row.est_b, row.est_either) == pytest.approx(
        (len(vocab_a), len(vocab_b), len(vocab_a | vocab_b)), rel=0.05
    )
    assert row.est_shared == pytest.approx(
        len(vocab_a & vocab_b), abs=0.05 * len(vocab_a | vocab_b)
    )


@pytest.mark.parametrize("sample_support", [400, 10**6])
def test_frequent_pairs_are_found_with_and_without_sampling(spark, sample_support):
    rng = random.Random(0)
    baskets = {
        f"u{n}": rng.choices(range(12), [1 / (i + 1) for i in range(12)], k=4)
        for n in range(20_000)
    }
    support = Counter(
        pair
        for basket in baskets.values()
        for pair in combinations(sorted(set(basket)), 2)
    )
    estimates = {
        (a, b): n
        for a, b, n in estimate_frequent_pairs(
            create_ratings_df(spark, baskets), 0.1, sample_support
        ).collect()
    }
    assert {pair for pair, n in support.items() if n >= 2_400} <= set(estimates)
    assert all(
        support[pair] >= 1_600 and n == pytest.approx(support[pair], rel=0.2)
        for pair, n in estimates.items()
    )


@pytest.mark.parametrize(
    "settings, recall",
    [({}, 0.95), ({**TIGHT_LIMITS, "spark.cotally.pairBlock": 40}, 0.95), ({}, 0.9999)],
    ids=["default", "tight", "two waves"],
)
def test_find_similar_users_has_no_false_positives_and_high_recall(
    spark, settings, recall
):
    rng = random.Random(0)
    baskets = {f"u{n}": rng.sample(range(25), rng.randint(3, 9)) for n in range(200)}
    baskets |= {f"copy{n}": [0, 1, 2, 3, 4, 4] for n in range(900)}
    baskets |= {
        "near the copies": [0, 1, 2, 3, 90, 91, 92],
        "vast": range(100, 160),
        "large": range(100, 135),
    }
    item_sets = {
        user: set(basket) for user, basket in baskets.items() if len(set(basket)) >= 5
    }
    jaccard = {
        (u, v): len(item_sets[u] & item_sets[v]) / len(item_sets[u] | item_sets[v])
        for u in item_sets
        for v in item_sets
        if u != v
    }
    expected_counts = Counter(
        u for (u, _), similarity in jaccard.items() if similarity >= 0.5
    )

    with configured(spark, settings):
        matches = collect_sorted_rows(
            find_similar_users(
                build_user_vectors(create_ratings_df(spark, baskets)), recall=recall
            )
        )
    match_counts = Counter(user for user, _, _ in set(matches))
    assert all(
        0.5 <= similarity == jaccard[user, other] for user, other, similarity in matches
    )
    assert (
        max(match_counts.values()) == match_counts["near the copies"] == 5
        and match_counts["vast"] == match_counts["large"] == 1
    )
    assert (
        len(matches)
        == match_counts.total()
        >= 0.9 * sum(min(n, 5) for n in expected_counts.values())
    )


def test_identical_users_are_matched_without_shuffling_all_pairs(spark):
    ratings_df = spark.range(6_000).selectExpr(
        "id DIV 5 AS user_id", "id % 15 AS item_id", "4D AS rating"
    )
    with shuffle_files(spark) as shuffle_sizes:
        matches = collect_sorted_rows(
            find_similar_users(build_user_vectors(ratings_df))
        )
    assert len(set(matches)) == 5 * 1_200 and all(
        a != b and a % 3 == b % 3 and similarity == 1 for a, b, similarity in matches
    )
    assert 0 < sum(shuffle_sizes.values()) < 2_000 * 1_200


def test_matches_at_similarity_threshold_are_found_with_bounded_shuffle_per_user(spark):
    # Users 2n and 2n + 1 share four of their eight items.
    item_expr = "id DIV 12 * 8 + id % 6 + id DIV 6 % 2 * 2 AS item_id"
    ratings_df = spark.range(6 * 33_000).selectExpr(
        "id DIV 6 AS user_id", item_expr, "4D AS rating"
    )
    with shuffle_files(spark) as shuffle_sizes:
        matches = collect_sorted_rows(
            find_similar_users(build_user_vectors(ratings_df))
        )
    assert len(set(matches)) == len(matches) >= 0.93 * 33_000 and all(
        b == a ^ 1 and similarity == 0.5 for a, b, similarity in matches
    )
    assert 0 < sum(shuffle_sizes.values()) < 2_000 * 33_000


def test_score_percentiles_are_within_rank_error_bound(spark, awkward_dir):
    scores = run_sql(recommendations_sql.CANDIDATE_SCORES, awkward_dir)[
        "score"
    ].to_numpy()
    estimates = collect_sorted_rows(
        recommendations.approx_score_percentiles(spark, awkward_dir)
    )
    assert [row[:2] for row in estimates] == [
        (percentile, len(scores)) for percentile in (25, 50, 75, 90, 99)
    ]
    for percentile, _, estimate in estimates:
        assert (
            100 * np.mean(scores < estimate) - 0.1
            <= percentile
            <= 100 * np.mean(scores <= estimate) + 0.1
        )


def test_percentiles_stay_accurate_after_multilevel_merge(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "_SUMMARIES_PER_MERGE", 4)
    rng = np.random.default_rng(0)
    partitions = [rng.lognormal(i % 7, size=rng.integers(1, 40_000)) for i in range(40)]
    summaries_df = spark.createDataFrame(
        pa.Table.from_batches(map(quantiles.summary_of, partitions))
    )
    values = np.concatenate(partitions)
    estimates = collect_sorted_rows(
        quantiles.estimate_percentiles(summaries_df, [1, 50, 99])
    )
    assert [row[1] for row in estimates] == [len(values)] * 3
    assert [100 * np.mean(values < row[2]) for row in estimates] == pytest.approx(
        [1, 50, 99], abs=0.04
    )


@pytest.mark.parametrize(
    "settings",
    [{}, TIGHT_LIMITS | {"spark.cotally.vectorBlock": 900}],
    ids=["default", "tight"],
)
def test_euclidean_silhouette_estimates_are_robust_to_outliers(spark, settings):
    rng = np.random.default_rng(0)
    labels = np.repeat([0, 1, 2], [2_500, 300, 1])
    offsets = (
        rng.normal(size=(len(labels), 2))
        * np.where(np.arange(len(labels)) < 3, 400, 1)[:, None]
    )
    points = offsets + 3 * labels[:, None]
    rows = zip(
        range(len(labels)),
        labels.tolist(),
        points.tolist(),
        (offsets**2).sum(axis=1).tolist(),
    )
    assignments_df = create_df(
        spark,
        list(rows),
        "id bigint, cluster_id bigint, vector array<double>, sq_distance double",
    )
    exact_scores = brute_force_silhouettes(points, labels, squared=False)
    with configured(spark, settings):
        estimates = collect_sorted_rows(
            estimate_euclidean_silhouettes(assignments_df, "id", 2)
        )
    assert estimates == [
        (c, sum(labels == c), pytest.approx(exact_scores[labels == c].mean(), abs=0.03))
        for c in range(3)
    ]
