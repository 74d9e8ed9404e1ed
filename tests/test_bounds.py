"""Tests that fitted models meet their quality thresholds on the sample tables."""

import pytest

from cotally.plans import items, recommendations, tweets
from tests import measures
from tests.support import data_dir


@pytest.fixture
def figures(spark):
    def compute_metrics(query, metric_fn, dataset: str) -> list[float]:
        return list(
            metric_fn(
                query(spark, data_dir(dataset)).toArrow().to_pandas(), data_dir(dataset)
            ).values()
        )

    return compute_metrics


def test_frequent_words_are_nearest_to_cooccurring_words(figures):
    assert (
        figures(tweets.word_vectors_fit, measures.word_vector_quality, "sf0.1")[0] >= 75
    )


def test_popular_items_are_nearest_to_top_cooccurring_items(figures):
    assert (
        figures(items.item_vectors_fit, measures.item_vector_quality, "sf0.1")[0] >= 70
    )


def test_factor_model_outperforms_mean_baseline(figures):
    assert (
        figures(recommendations.rating_factor_model, measures.factor_quality, "sf0.01")[
            0
        ]
        <= 0.9
    )


def test_segments_converge_and_explain_some_variance(figures):
    nearest_centroid_rate, cost_ratio, _ = figures(
        recommendations.user_segments, measures.segment_quality, "sf0.01"
    )
    assert nearest_centroid_rate >= 0.95 and cost_ratio <= 0.95
