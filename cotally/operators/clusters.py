"""Cluster assignment and summary statistics for a ``(cluster_id, centre)`` centroid table."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from cotally.functions.vectors import (
    extract_finite_rows,
    is_finite_vector,
    find_nearest_centroids,
    to_matrix,
)
from cotally.operators.joins import fan_out_join
from cotally.operators.ranking import top_k_per_group
from cotally.operators.vector_blocks import min_over_clusters
from cotally.operators.words import frequency_order
from cotally.sources.scratch import materialize


def filter_finite_vectors(df: DataFrame, dims: int) -> DataFrame:
    """Return the rows whose ``vector`` consists of exactly ``dims`` finite values."""
    return df.filter(is_finite_vector("vector", dims))


def assign_clusters(df: DataFrame, centres: DataFrame) -> DataFrame:
    """Add the ``cluster_id`` of the centroid nearest to ``vector`` and the ``sq_distance`` to it.

    Ties are broken by lowest ID. Both columns are null if the vector is non-finite or its dimension differs from
    that of the centroids.
    """
    result_schema = "nearest struct<sq_distance: double, cluster_id: bigint>"
    centres = centres.selectExpr("bigint(cluster_id) AS cluster_id", "centre")
    assignments = min_over_clusters(
        df, ["vector"], centres, _assign_nearest_centroid, result_schema
    )
    return assignments.select(*df.columns, "nearest.cluster_id", "nearest.sq_distance")


def summarize_clusters(vectors: DataFrame, centres: DataFrame, dims: int) -> DataFrame:
    """Return ``(cluster_id, n_vectors, cost, radius, drift)`` for every cluster, including empty ones.

    ``drift`` is the distance from the centroid to the mean of its vectors, i.e. how far a refit would move it.
    """
    mean_exprs = ", ".join(f"avg(vector[{dim}])" for dim in range(dims))
    cluster_stats = (
        assign_clusters(filter_finite_vectors(vectors, dims).select("vector"), centres)
        .groupBy("cluster_id")
        .agg(
            expr("count(*) AS n_vectors"),
            expr("sum(sq_distance) AS cost"),
            expr("sqrt(max(sq_distance)) AS radius"),
            expr(f"array({mean_exprs}) AS mean"),
        )
    )
    return centres.join(cluster_stats, "cluster_id", "left").selectExpr(
        "cluster_id",
        "coalesce(n_vectors, 0) AS n_vectors",
        "coalesce(cost, 0) AS cost",
        "radius",
        "sqrt(aggregate(zip_with(mean, centre, (m, c) -> (m - c) * (m - c)), 0D, (sum, x) -> sum + x)) AS drift",
    )


def get_top_words(assignments: DataFrame, k: int = 20) -> DataFrame:
    """Return ``(cluster_id, rank, word, cnt)`` for the ``k`` most frequent non-empty ``tokens`` per cluster."""
    counts = (
        assignments.selectExpr("cluster_id", "explode_outer(tokens) AS word")
        .filter("word != ''")
        .groupBy("cluster_id", "word")
        .agg(expr("count(*) AS cnt"))
    )
    return top_k_per_group(counts, ["cluster_id"], frequency_order(), k)


def get_most_central_rows(
    assignments: DataFrame, id_column: str, k: int = 5
) -> DataFrame:
    """Return the ``k`` rows nearest to each centroid, ranked by ``sq_distance`` to nine decimals, then by lowest ID."""
    return top_k_per_group(
        assignments, ["cluster_id"], [F.round("sq_distance", 9), id_column], k
    )


def _assign_nearest_centroid(centres: pa.Table, vectors: pa.Array) -> pa.StructArray:
    cluster_id = np.zeros(len(vectors), np.int64)
    sq_distance = np.zeros(len(vectors))
    is_valid = np.zeros(len(vectors), bool)
    if len(centres):
        centroid_matrix = to_matrix(centres["centre"])
        is_valid, points = extract_finite_rows(vectors, centroid_matrix.shape[1])
        nearest_idx, sq_distance[is_valid] = find_nearest_centroids(
            points, centroid_matrix
        )
        cluster_id[is_valid] = centres["cluster_id"].to_numpy()[nearest_idx]
    nearest = pa.StructArray.from_arrays(
        [sq_distance, cluster_id],
        ["sq_distance", "cluster_id"],
        mask=pa.array(~is_valid),
    )
    return pa.StructArray.from_arrays([nearest], ["nearest"])


def compute_weekly_trends(tweets: DataFrame, centres: DataFrame) -> DataFrame:
    """Return ``(week, cluster_id, n_tweets, n_authors, share, mean_polarity)`` per cluster for every week with tweets.

    ``tweets`` must have ``cluster_id``, ``posted_at``, ``author`` and ``polarity``. Weeks start on Monday in UTC.
    """
    epoch_day_expr = "floor(unix_seconds(posted_at) / 86400)"
    tweets_with_week = tweets.withColumn(
        "week",
        expr(
            f"date_from_unix_date(int({epoch_day_expr} - pmod({epoch_day_expr} + 3, 7)))"
        ),
    )
    agg_exprs = (
        "count(*) AS n_tweets",
        "count(DISTINCT author) AS n_authors",
        "avg(polarity) AS mean_polarity",
    )
    weekly_stats = materialize(
        tweets_with_week.groupBy("week", "cluster_id").agg(*map(expr, agg_exprs))
    )
    weekly_totals = weekly_stats.groupBy("week", lit(0).alias("report")).agg(
        expr("sum(n_tweets) AS total")
    )
    clusters = centres.selectExpr("bigint(cluster_id) AS cluster_id", "0 AS report")
    trends = fan_out_join(materialize(weekly_totals), clusters, ["report"])
    trends = trends.join(weekly_stats, ["week", "cluster_id"], "left").fillna(
        0, ["n_tweets", "n_authors"]
    )
    return trends.selectExpr(
        "week",
        "cluster_id",
        "n_tweets",
        "n_authors",
        "n_tweets / total AS share",
        "mean_polarity",
    )
