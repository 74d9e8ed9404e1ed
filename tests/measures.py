"""Brute-force quality metrics for models fitted on a folder of tables. Metric names include their thresholds."""

import re

import numpy as np
import pandas as pd

from cotally.plans import ratings_sql
from tests.support import run_sql


def table(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def sq_distances(points, centroids):
    return np.maximum(
        (points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1),
        0,
    )


def nearest_by_cosine(points):
    normalized = points / np.linalg.norm(points, axis=1, keepdims=True)
    return (normalized @ normalized.T - 3 * np.eye(len(points))).argmax(1)


def compute_centroids(points, labels):
    unique_labels, labels = np.unique(labels, return_inverse=True)
    return (
        np.stack(
            [points[labels == label].mean(0) for label in range(len(unique_labels))]
        ),
        labels,
    )


def load_rating_matrix(folder, values=False, only=None):
    ratings = run_sql(ratings_sql.USER_VECTORS, folder).to_pandas()
    ratings = ratings if only is None else ratings[ratings.item_id.isin(only)]
    (user_idx, user_ids), (item_idx, item_ids) = pd.factorize(
        ratings.user_id
    ), pd.factorize(ratings.item_id)
    matrix = np.zeros((len(user_ids), len(item_ids)), np.float32)
    matrix[user_idx, item_idx] = ratings.rating if values else 1
    return matrix, user_ids, item_ids


def word_vector_quality(result, folder):
    top_words = result.nlargest(100, "cnt")
    texts = table(folder, "tweets").text.dropna()
    token_sets = [
        set(re.split(r"[ \t-\r]", text.lower().rstrip(" \t\n\v\f\r"))) for text in texts
    ]
    occurrences = np.array(
        [[word in tokens for word in top_words.word.tolist()] for tokens in token_sets],
        float,
    )
    lift = (
        occurrences.T
        @ occurrences
        * len(occurrences)
        / np.outer(occurrences.sum(0), occurrences.sum(0))
    )
    neighbours = nearest_by_cosine(np.stack(top_words.vector))
    return {
        "related neighbours (>= 75)": (
            lift[np.arange(len(top_words)), neighbours] > 1
        ).sum()
    }


def item_vector_quality(result, folder):
    top_items = result.nlargest(100, "n_users")
    matrix, _, item_ids = load_rating_matrix(folder, only=top_items.item_id)
    interactions = matrix[:, item_ids.get_indexer(top_items.item_id)]
    top_cooccurring = np.argsort(
        -(
            interactions.T @ interactions / interactions.sum(0)
            - 2 * np.eye(len(top_items))
        ),
        axis=1,
    )[:, :20]
    return {
        "good neighbours (>= 70)": (
            top_cooccurring == nearest_by_cosine(np.stack(top_items.vector))[:, None]
        ).sum()
    }


def factor_quality(result, folder):
    ratings = table(folder, "ratings")
    train_mean = (
        ratings[ratings.batch_no < ratings.batch_no.max()]
        .groupby(["user_id", "item_id"])
        .rating.max()
        .mean()
    )
    mse_ratio = ((result.predicted - result.actual) ** 2).mean() / (
        (train_mean - result.actual) ** 2
    ).mean()
    return {"error / error of the mean (<= 0.9)": np.sqrt(mse_ratio)}


def segment_quality(result, folder):
    matrix, user_ids, _ = load_rating_matrix(folder, values=True)
    points = matrix[user_ids.get_indexer(result.user_id)]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    centroids, labels = compute_centroids(points, result.segment_id)
    distances = sq_distances(points, centroids)
    total_sum_of_squares = sq_distances(points, points.mean(0, keepdims=True)).sum()
    return {
        "nearest own mean (>= 0.95)": np.mean(distances.argmin(1) == labels),
        "cost / overall (<= 0.95)": distances[np.arange(len(points)), labels].sum()
        / total_sum_of_squares,
        "smallest segment": np.bincount(labels).min(),
    }
