"""Queries that cluster document vectors and evaluate cluster quality."""

from pyspark.sql import DataFrame, SparkSession

from cotally.operators import clusters, kmeans, silhouette
from cotally.sources.scratch import new_scratch_path
from cotally.sources.store import Store
from cotally.sources.tables import (
    EMBEDDING_DIMS,
    LEXICON_DIMS,
    read_table,
    save_table,
    stream_table,
)
from cotally.streaming.clusters import CENTRES, update_centres


def cluster_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to the nearest given centre. Invalid vectors get a null assignment."""
    assigned = clusters.assign_clusters(
        read_table(spark, data_dir, "doc_vectors"), _read_centres(spark, data_dir)
    )
    return assigned.select("vec_id", "cluster_id", "sq_distance")


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each cluster's size, spread and drift to check whether the given centres still fit the data."""
    return clusters.summarize_clusters(
        read_table(spark, data_dir, "doc_vectors"),
        _read_centres(spark, data_dir),
        LEXICON_DIMS,
    )


def kmeans_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit k-means with k=10 and save the cluster centres, sizes and costs as a table."""
    centres = kmeans.fit(_read_vectors(spark, data_dir), LEXICON_DIMS)
    return save_table(centres.coalesce(1), output or new_scratch_path(spark, "centres"))


def kmeans_from_given_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means initialized with the given centres and return one row per centre and dimension."""
    return kmeans.explode_centres(
        kmeans.refine_centres(
            _read_vectors(spark, data_dir), _read_centres(spark, data_dir), LEXICON_DIMS
        )
    )


def choose_k_by_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centres for k = 5, 10, 15 and 20, flagging the k with the best silhouette score."""
    return kmeans.choose_k(_read_vectors(spark, data_dir), LEXICON_DIMS)


def silhouette_per_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's silhouette score to identify borderline and misassigned documents."""
    return silhouette.with_silhouettes(_assign_vectors(spark, data_dir)).select(
        "vec_id", "cluster_id", "silhouette"
    )


def silhouette_of_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score of the embeddings, using their labels as cluster IDs."""
    labelled = read_table(spark, data_dir, "embeddings").filter("label IS NOT NULL")
    assigned = labelled.selectExpr(
        "label AS cluster_id", "CAST(embedding AS array<double>) AS vector"
    )
    return silhouette.mean_silhouette(
        clusters.filter_finite_vectors(assigned, EMBEDDING_DIMS)
    )


def approx_euclidean_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cluster's mean silhouette score using Euclidean (not squared) distance."""
    return silhouette.estimate_euclidean_silhouettes(
        _assign_vectors(spark, data_dir), "vec_id", LEXICON_DIMS
    )


def stream_kmeans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the vector files, update the given centres on each micro-batch and return the final centres."""
    output = output or new_scratch_path(spark, "centres")
    vector_stream = stream_table(spark, data_dir, "doc_vectors")
    update_centres(vector_stream, _read_centres(spark, data_dir), LEXICON_DIMS, output)
    return kmeans.explode_centres(Store(spark, output).read(CENTRES))


def _read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.filter_finite_vectors(
        read_table(spark, data_dir, "doc_vectors"), LEXICON_DIMS
    )


def _read_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "given_centres")


def _assign_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.assign_clusters(
        _read_vectors(spark, data_dir), _read_centres(spark, data_dir)
    )
