"""Silhouette coefficients for rows with a finite ``vector`` and a ``cluster_id``, without an all-pairs comparison.

A row's silhouette is ``(b - a) / max(a, b)``, where ``a`` is its mean distance to the other members of
its cluster and ``b`` is the minimum mean distance to another cluster. It is 0 in a singleton cluster or if
``a = b``, and null if there is no other cluster.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cotally import limits
from cotally.functions.vectors import approx_sq_distances, sq_distances, to_matrix
from cotally.operators.joins import lookup
from cotally.operators.sampling import hash_fraction
from cotally.operators.vector_blocks import min_over_clusters
from cotally.sources.scratch import materialize

_SILHOUETTE = """CASE WHEN other = double('infinity') THEN NULL
                      WHEN own = double('infinity') OR own = other THEN 0D
                      ELSE (other - own) / greatest(own, other) END AS silhouette"""

_POINTS_PER_PRODUCT = 256


def with_silhouettes(assigned: DataFrame) -> DataFrame:
    """Add each row's exact ``silhouette`` under squared Euclidean distance.

    The mean squared distance from a point to a cluster is its squared distance to the cluster's mean plus
    the cluster's variance, so one pass computes those moments and a second pass scores the rows.
    """

    def distance_fn(
        clusters: pa.Table, vectors: pa.Array, cluster_ids: pa.Array
    ) -> pa.StructArray:
        distances = (
            sq_distances(to_matrix(vectors), to_matrix(clusters["mean"]))
            + clusters["variance"].to_numpy()
        )
        return _to_distance_struct(distances, clusters, cluster_ids)

    input_cols = ["vector", "cluster_id"]
    df = min_over_clusters(
        assigned,
        input_cols,
        _compute_cluster_moments(assigned),
        distance_fn,
        "own double, other double",
    )
    return df.selectExpr(*assigned.columns, _SILHOUETTE)


def mean_silhouette(assigned: DataFrame) -> DataFrame:
    """Return a single row ``(n_vectors, n_clusters, silhouette)`` under squared Euclidean distance."""
    return with_silhouettes(assigned).selectExpr(
        "count(*) AS n_vectors",
        "count(DISTINCT cluster_id) AS n_clusters",
        "avg(silhouette) AS silhouette",
    )


def estimate_euclidean_silhouettes(
    assigned: DataFrame,
    id_column: str,
    dims: int,
    n_landmarks: int = 1_024,
    n_samples: int = 25_000,
) -> DataFrame:
    """Estimate ``(cluster_id, n_vectors, est_silhouette)`` under Euclidean distance, where moments do not suffice.

    Each cluster is represented by about ``n_landmarks`` members, importance-sampled to favour a larger
    ``sq_distance`` and weighted by inverse probability, so outliers are neither missed nor overweighted. About
    ``n_samples`` members per cluster are scored against the landmarks. The standard error is about 0.005
    at any size, and results for small clusters are exact.
    """
    assigned = materialize(
        assigned.select(
            id_column, "cluster_id", "vector", expr("sqrt(sq_distance) AS reach")
        )
    )
    cluster_stats = materialize(
        assigned.groupBy("cluster_id").agg(
            expr("count(*) AS n_vectors"), expr("avg(reach) AS mean_reach")
        )
    )
    members = lookup(assigned, cluster_stats, ["cluster_id"])
    inclusion_prob = f"least({n_landmarks} / n_vectors * (1 + coalesce(try_divide(reach, mean_reach), 1)) / 2, 1)"
    landmarks = (
        members.withColumn("chance", expr(inclusion_prob))
        .filter(hash_fraction(id_column, seed=1) < col("chance"))
        .groupBy("cluster_id", "n_vectors")
        .agg(expr("collect_list(struct(vector, 1 / chance AS weight)) AS landmarks"))
    )

    def distance_fn(
        clusters: pa.Table, vectors: pa.Array, cluster_ids: pa.Array
    ) -> pa.StructArray:
        points = to_matrix(vectors, dims)
        distances = np.empty((len(points), len(clusters)))
        for column, landmark_set in enumerate(clusters["landmarks"]):
            coords = to_matrix(landmark_set.values.field("vector"))
            weights = landmark_set.values.field("weight").to_numpy()
            # Centre on one landmark to keep the matrix product numerically stable far from the origin.
            origin = coords[0]
            coords = coords - coords[0]
            weights = weights / weights.sum()
            for start in range(0, len(points), _POINTS_PER_PRODUCT):
                chunk = slice(start, start + _POINTS_PER_PRODUCT)
                distances[chunk, column] = (
                    np.sqrt(approx_sq_distances(points[chunk] - origin, coords))
                    @ weights
                )
        return _to_distance_struct(distances, clusters, cluster_ids)

    spark = assigned.sparkSession
    samples = members.filter(
        hash_fraction(id_column, seed=2) < n_samples / col("n_vectors")
    )
    samples = samples.repartition(spark.sparkContext.defaultParallelism, id_column)
    block_size = max(limits.BROADCAST_BYTES.of(spark) // (8 * dims * n_landmarks), 1)
    return (
        min_over_clusters(
            samples,
            ["vector", "cluster_id"],
            landmarks,
            distance_fn,
            "own double, other double",
            block_size,
        )
        .selectExpr("cluster_id", "n_vectors", _SILHOUETTE)
        .groupBy("cluster_id", "n_vectors")
        .agg(expr("avg(silhouette) AS est_silhouette"))
    )


def compute_intra_inter_distances(
    distances: np.ndarray, labels: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``a`` and ``b`` from each point's mean distance to each cluster; undefined values are infinite.

    ``labels`` holds the column index of each point's cluster, or -1. A point's zero distance to itself is excluded.
    """
    is_own_cluster = labels[:, None] == np.arange(len(sizes))
    without_self = distances * (sizes / np.maximum(sizes - 1, 1))
    return (
        without_self.min(axis=1, where=is_own_cluster & (sizes > 1), initial=np.inf),
        distances.min(axis=1, where=~is_own_cluster & (sizes > 0), initial=np.inf),
    )


def _to_distance_struct(
    distances: np.ndarray, clusters: pa.Table, cluster_ids: pa.Array
) -> pa.StructArray:
    labels = (
        pc.index_in(cluster_ids, clusters["cluster_id"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    return pa.StructArray.from_arrays(
        compute_intra_inter_distances(
            distances, labels, clusters["n_vectors"].to_numpy()
        ),
        ["own", "other"],
    )


def _compute_cluster_moments(assigned: DataFrame) -> DataFrame:
    """Return ``(cluster_id, n_vectors, mean, variance)``. The mean of identical vectors is exactly that vector."""
    return (
        assigned.selectExpr("cluster_id", "posexplode_outer(vector) AS (dim, x)")
        .groupBy("cluster_id", "dim")
        .agg(
            expr("count(*) AS n_vectors"),
            expr("least(greatest(avg(x), min(x)), max(x)) AS mean"),
            expr("var_pop(x) AS variance"),
        )
        .groupBy("cluster_id", "n_vectors")
        .agg(
            expr("sort_array(collect_list(struct(dim, mean))).mean AS mean"),
            expr("sum(variance) AS variance"),
        )
    )
