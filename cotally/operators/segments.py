"""User segmentation by k-means over sparse rating vectors.

Vectors and centroids stay in long format, one row per item, so neither the catalogue nor a basket must fit in memory.
"""

import warnings

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cotally.errors import NotConvergedWarning
from cotally.operators import kmeans
from cotally.operators.clusters import assign_clusters
from cotally.operators.joins import lookup
from cotally.sources.scratch import materialize, get_size

_INIT_PROJECTION_DIMS = 32


def segment_users(
    vectors: DataFrame,
    k: int = 10,
    max_iterations: int = 50,
    tolerance: float = 0.02,
    seed: int = 42,
) -> DataFrame:
    """Return ``(user_id, n_items, segment_id)`` for every user with a non-zero rating.

    Each user's ratings are L2-normalized. Lloyd's algorithm stops when the fraction of users closer to another
    segment's centroid than to their own is at most ``tolerance``.
    """
    vectors = materialize(vectors)
    stats = vectors.groupBy("user_id").agg(
        expr("count(*) AS n_items"), expr("sqrt(sum(rating * rating)) AS norm")
    )
    users = materialize(stats.filter("norm > 0"))
    if not get_size(users).rows:
        return users.selectExpr("user_id", "n_items", "0 AS segment_id")
    ratings_with_norms = lookup(vectors.filter("rating != 0"), users, ["user_id"])
    normalized = materialize(
        ratings_with_norms.selectExpr("user_id", "item_id", "rating / norm AS value")
    )

    segments = _init_segments(normalized, k, seed)
    for iteration in range(max_iterations):
        assignments = materialize(
            _assign_nearest_means(normalized, segments), as_table=iteration % 2 == 1
        )
        if (
            assignments.filter("nearest != segment_id").count()
            <= tolerance * get_size(users).rows
        ):
            break
        segments = assignments.selectExpr("user_id", "nearest AS segment_id")
    else:
        warnings.warn(
            f"the segments still change after {max_iterations} iterations",
            NotConvergedWarning,
        )
    return users.join(segments, "user_id").select("user_id", "n_items", "segment_id")


def _init_segments(normalized: DataFrame, k: int, seed: int) -> DataFrame:
    """Compute the initial segments by clustering a random projection of the vectors."""
    sums = ", ".join(
        f"round(sum(value * xxhash64({seed}, {dim}, item_id)) / 1E19, 6)"
        for dim in range(_INIT_PROJECTION_DIMS)
    )
    projected = materialize(
        normalized.groupBy("user_id").agg(expr(f"array({sums}) AS vector"))
    )
    centroids = kmeans.fit(projected, _INIT_PROJECTION_DIMS, k, seed=seed)
    return materialize(
        assign_clusters(projected, centroids).selectExpr(
            "user_id", "int(cluster_id) AS segment_id"
        )
    )


def _assign_nearest_means(normalized: DataFrame, segments: DataFrame) -> DataFrame:
    """Return ``(user_id, segment_id, nearest)``. A unit vector's nearest mean minimizes ``|m|^2 - 2 dot(v, m)``."""
    segments = materialize(segments)
    sizes = dict(segments.groupBy("segment_id").count().collect())
    members = lookup(normalized, segments, ["user_id"])
    totals = (
        expr(f"sum(if(segment_id = {segment}, value, 0)) AS total_{segment}")
        for segment in sorted(sizes)
    )
    sums = materialize(members.groupBy("item_id").agg(*totals))
    sq_norms = sums.selectExpr(
        *(f"sum(pow(total_{segment} / {size}, 2))" for segment, size in sizes.items())
    ).first()
    costs = ", ".join(
        f"struct(round({sq_norm}D - 2 * sum(value * total_{segment}) / {size}, 9) AS cost, {segment} AS id)"
        for (segment, size), sq_norm in zip(sizes.items(), sq_norms)
    )
    by_user = lookup(members, sums, ["item_id"]).groupBy("user_id", "segment_id")
    return by_user.agg(expr(f"array_min(array({costs})).id AS nearest"))
