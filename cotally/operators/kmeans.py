"""K-means over a column of finite dense vectors.

Each iteration is a single scan that does not shuffle the data: every task sums its vectors by nearest
centre, and only those partial sums are collected. Spark ML's ``KMeans`` is not used because it can neither
start from given centres nor fit several values of k in the same scans.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, rand

from cotally import limits
from cotally.functions.vectors import (
    from_matrix,
    find_nearest_centroids,
    approx_sq_distances,
    sq_distances,
    sq_norms,
    sum_rows_by_label,
    to_matrix,
)
from cotally.operators.clusters import assign_clusters
from cotally.operators.joins import collect_if_small
from cotally.operators.silhouette import compute_intra_inter_distances

_INIT_SAMPLE_SIZE = 4_096
_INIT_TRIALS = 4
_INIT_CANDIDATES = 8
_INIT_ITERATIONS = 25


class Clustering(NamedTuple):
    """Cluster centres with the count, sum and total squared distance of the vectors assigned to each."""

    centres: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    costs: np.ndarray

    @classmethod
    def empty(cls, dims: int) -> "Clustering":
        return cls(np.empty((0, dims)), np.empty(0), np.empty((0, dims)), np.empty(0))

    @property
    def means(self) -> np.ndarray:
        """The cluster means, used as the next centres. An empty cluster keeps its current centre."""
        return np.divide(
            self.sums,
            self.counts[:, None],
            out=self.centres.copy(),
            where=self.counts[:, None] > 0,
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the clusters as a ``(cluster_id, centre, n_vectors, cost)`` DataFrame."""
        return create_centres_df(
            spark, self.centres, n_vectors=self.counts.astype(np.int64), cost=self.costs
        )


class Points:
    """Wrapper around a DataFrame's ``vector`` column, which is scanned once per iteration."""

    def __init__(self, df: DataFrame, dims: int):
        self.rows, self.dims = df.select("vector"), dims
        self._n_tasks = self.rows.rdd.getNumPartitions()
        self._max_bytes = limits.BROADCAST_BYTES.of(df.sparkSession)

    def total(self, aggregate_batch: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum ``aggregate_batch(matrix)`` over all batches of vectors."""
        dims = self.dims
        zero = aggregate_batch(np.empty((0, dims))).astype(np.float64)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(
                (
                    aggregate_batch(to_matrix(batch["vector"], dims))
                    for batch in batches
                ),
                zero,
            )
            yield pa.record_batch(
                {"slot": np.arange(zero.size), "value": total.ravel()}
            )

        partial_sums = self.rows.mapInArrow(
            aggregate_partition, "slot bigint, value double"
        )
        if 2 * zero.nbytes * self._n_tasks > self._max_bytes:
            partial_sums = partial_sums.groupBy("slot").agg(
                F.sum("value").alias("value")
            )
        sums = partial_sums.toArrow()
        return zero + np.bincount(
            sums["slot"].to_numpy(), sums["value"].to_numpy(), zero.size
        ).reshape(zero.shape)

    def cluster(self, *centre_sets: np.ndarray) -> list[Clustering]:
        """Assign every vector to its nearest centre in each set of centres, in a single scan."""

        def compute_cluster_stats(points: np.ndarray) -> np.ndarray:
            stats = []
            for centres in centre_sets:
                labels, sq_distance = find_nearest_centroids(points, centres)
                terms = np.column_stack([np.ones(len(points)), sq_distance, points])
                stats.append(sum_rows_by_label(labels, terms, len(centres)))
            return np.concatenate(stats)

        totals = np.split(
            self.total(compute_cluster_stats),
            np.cumsum([len(centres) for centres in centre_sets]),
        )
        return [
            Clustering(centres, t[:, 0], t[:, 2:], t[:, 1])
            for centres, t in zip(centre_sets, totals)
        ]


def create_centres_df(
    spark: SparkSession, centres: np.ndarray, **columns: np.ndarray | pa.Array
) -> DataFrame:
    """Create a ``(cluster_id, centre, *columns)`` DataFrame. IDs start at 0 unless ``cluster_id`` is passed."""
    table = {
        "cluster_id": np.arange(len(centres)),
        "centre": from_matrix(centres),
        **columns,
    }
    return spark.createDataFrame(pa.table(table))


def collect_centres(centres: DataFrame, dims: int) -> pa.Table:
    """Collect the centres, sorted by ID. K-means sends them to every task, so they must fit in a broadcast."""
    table = collect_if_small(
        centres, max(limits.BROADCAST_BYTES.default // (8 * dims), 1)
    )
    if table is None or not len(table):
        raise ValueError(
            "k-means needs at least one centre, and no more than fit in a broadcast"
        )
    return table.sort_by("cluster_id")


def explode_centres(centres: DataFrame) -> DataFrame:
    """Return the centres in long format as ``(cluster_id, dim, coordinate, n_vectors)``; ``dim`` is 1-based."""
    exploded = centres.selectExpr(
        "cluster_id", "posexplode(centre) AS (position, coordinate)", "n_vectors"
    )
    return exploded.selectExpr(
        "cluster_id", "position + 1 AS dim", "coordinate", "n_vectors"
    )


def refine_centres(
    vectors: DataFrame,
    centres: DataFrame,
    dims: int,
    max_iterations: int = 50,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Run Lloyd's algorithm from the given centres and return ``(cluster_id, centre, n_vectors)``.

    Stops once no centre moves further than ``tolerance``. The algorithm is deterministic and preserves cluster IDs.
    """
    initial = collect_centres(centres, dims)
    positions = to_matrix(initial["centre"], dims)
    with _cached_points(vectors, dims) as points:
        for _ in range(max_iterations):
            (model,) = points.cluster(positions)
            positions = model.means
            if np.sqrt(sq_norms(positions - model.centres)).max() <= tolerance:
                break
    counts = model.counts.astype(np.int64)
    return create_centres_df(
        vectors.sparkSession,
        positions,
        cluster_id=initial["cluster_id"],
        n_vectors=counts,
    )


def fit(
    vectors: DataFrame, dims: int, k: int = 10, max_iterations: int = 50, seed: int = 42
) -> DataFrame:
    """Fit ``min(k, distinct vectors)`` clusters and return ``(cluster_id, centre, n_vectors, cost)``."""
    with _cached_points(vectors, dims) as points:
        return _fit_all(points, [k], max_iterations, seed)[k].to_frame(
            vectors.sparkSession
        )


def choose_k(
    vectors: DataFrame,
    dims: int,
    ks: Sequence[int] = (5, 10, 15, 20),
    max_iterations: int = 50,
    seed: int = 42,
) -> DataFrame:
    """Fit and score a model for each k that has enough distinct vectors.

    Returns ``(k, cluster_id, centre, n_vectors, silhouette, chosen)``. ``chosen`` marks the highest mean
    silhouette under squared Euclidean distance; ties go to the smaller k.
    """
    with _cached_points(vectors, dims) as points:
        models = {
            k: model
            for k, model in _fit_all(points, ks, max_iterations, seed).items()
            if len(model.centres) == k
        }
        scores = dict(
            zip(models, _compute_mean_silhouettes(points, list(models.values())))
        )
    best_k = min(scores, key=lambda k: (-scores[k], k), default=None)

    def to_df(k: int, model: Clustering) -> DataFrame:
        score_cols = lit(float(scores.get(k, 0))).alias("silhouette"), lit(
            k == best_k
        ).alias("chosen")
        return (
            model.to_frame(vectors.sparkSession)
            .select(lit(k).alias("k"), "*", *score_cols)
            .drop("cost")
        )

    return reduce(
        DataFrame.union,
        (to_df(k, model) for k, model in models.items()),
        to_df(0, Clustering.empty(dims)),
    )


@contextmanager
def _cached_points(vectors: DataFrame, dims: int) -> Iterator[Points]:
    cached_df = vectors.select("vector").persist()
    try:
        yield Points(cached_df, dims)
    finally:
        cached_df.unpersist()


def _fit_all(
    points: Points,
    ks: Sequence[int],
    max_iterations: int,
    seed: int,
    tolerance: float = 2e-4,
) -> dict[int, Clustering]:
    """Fit a model for each k, iterating until the relative cost reduction is within ``tolerance``.

    Full scans dominate the runtime, so several initialisations are evaluated on a small weighted sample.
    The best one then needs only a few iterations over the full dataset.
    """
    sample, weights = _sample_coreset(points, seed)
    if not len(sample):
        return dict.fromkeys(ks, Clustering.empty(points.dims))
    rng = np.random.default_rng(seed)
    distinct_vectors = np.unique(sample, axis=0)
    active_centres = {}
    for k in ks:
        if len(distinct_vectors) <= k:
            active_centres[k] = _add_missing_centres(points, distinct_vectors, k)
        else:
            trials = [_fit_sample(sample, weights, k, rng) for _ in range(_INIT_TRIALS)]
            active_centres[k] = min(trials, key=lambda trial: trial.costs.sum()).centres

    models = {}
    for _ in range(max_iterations):
        models.update(zip(active_centres, points.cluster(*active_centres.values())))
        active_centres = {
            k: model.means
            for k, model in models.items()
            if not _has_converged(model, tolerance)
        }
        if not active_centres:
            break
    return models


def _has_converged(model: Clustering, tolerance: float) -> bool:
    cost = model.costs.sum()
    return (
        cost == 0
        or model.counts @ sq_norms(model.means - model.centres) <= tolerance * cost
    )


def _sample_coreset(points: Points, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Sample a lightweight coreset (Bachem, Lucic and Krause, 2018), oversampling vectors far from the mean."""
    dims = points.dims
    n, sq_norm_sum, *sums = points.total(
        lambda x: np.array([len(x), sq_norms(x).sum(), *x.sum(axis=0)])
    )
    mean = np.array(sums) / max(n, 1)
    scatter = max(
        sq_norm_sum - n * mean @ mean, 1e-12 * sq_norm_sum, np.finfo(float).tiny
    )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            importance = (
                1 / n + sq_norms(to_matrix(batch["vector"], dims) - mean) / scatter
            ) / 2
            probability = np.minimum(_INIT_SAMPLE_SIZE * importance, 1)
            is_sampled = batch["luck"].to_numpy() < probability
            yield pa.record_batch(
                {"vector": batch["vector"], "weight": 1 / probability}
            ).filter(is_sampled)

    df = points.rows.withColumn("luck", rand(seed))
    sample = df.mapInArrow(
        sample_partition, df.withColumnRenamed("luck", "weight").schema
    ).toArrow()
    return to_matrix(sample["vector"], dims), sample["weight"].to_numpy()


def _fit_sample(
    sample: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> Clustering:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007) and Lloyd iterations on the weighted sample.

    Centres are updated to their cluster means after each selection, and the farthest point is always a
    candidate. Otherwise a second centre in a large cluster would be preferred over a small, distant cluster.
    """

    def cluster_sample(centres: np.ndarray) -> Clustering:
        labels, sq_distance = find_nearest_centroids(sample, centres)
        membership = (labels == np.arange(len(centres))[:, None]) * weights
        return Clustering(
            centres,
            membership.sum(axis=1),
            membership @ sample,
            membership @ sq_distance,
        )

    model = cluster_sample(sample[:1])
    while len(model.centres) < k:
        sq_dist = find_nearest_centroids(sample, model.means)[1]
        candidates = [
            sq_dist.argmax(),
            *rng.choice(
                len(sample), _INIT_CANDIDATES, p=weights * sq_dist / (weights @ sq_dist)
            ),
        ]
        costs = (
            np.minimum(sq_dist, approx_sq_distances(sample[candidates], sample))
            @ weights
        )
        model = cluster_sample(
            np.vstack([model.means, sample[candidates[costs.argmin()]]])
        )
    for _ in range(_INIT_ITERATIONS):
        if _has_converged(model, 1e-4):
            break
        model = cluster_sample(model.means)
    return model


def _add_missing_centres(points: Points, centres: np.ndarray, k: int) -> np.ndarray:
    """Add the farthest unsampled vectors as centres if the sample had fewer than ``k`` distinct vectors."""
    if len(centres) == k:
        return centres
    unsampled = assign_clusters(
        points.rows, create_centres_df(points.rows.sparkSession, centres)
    ).filter("sq_distance > 0")
    farthest = (
        unsampled.distinct()
        .orderBy(desc("sq_distance"), "vector")
        .limit(k - len(centres))
    )
    return np.concatenate(
        [centres, to_matrix(farthest.toArrow()["vector"], points.dims)]
    )


def _compute_mean_silhouettes(points: Points, models: list[Clustering]) -> np.ndarray:
    """Compute every model's mean silhouette in a single scan, reusing the cluster moments from fitting."""
    moments = [
        (
            model.means,
            np.maximum(
                model.costs / np.maximum(model.counts, 1)
                - sq_norms(model.means - model.centres),
                0,
            ),
        )
        for model in models
    ]
    model_stats = [
        (model.centres, model.counts, *moment) for model, moment in zip(models, moments)
    ]

    def score_batch(batch: np.ndarray) -> np.ndarray:
        partial_scores = []
        for centres, counts, means, variances in model_stats:
            a, b = compute_intra_inter_distances(
                sq_distances(batch, means) + variances,
                find_nearest_centroids(batch, centres)[0],
                counts,
            )
            mask = np.isfinite(a + b) & (a != b)
            partial_scores.append(
                ((b - a)[mask] / np.maximum(a, b)[mask]).sum() / counts.sum()
            )
        return np.array(partial_scores)

    return points.total(score_batch)
