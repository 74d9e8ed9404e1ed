"""Streaming clustering: tweet labelling with a fixed model, and incremental k-means centre updates."""

import warnings

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from cotally.errors import LateRowsWarning
from cotally.functions.vectors import from_matrix, to_matrix
from cotally.operators.clusters import filter_finite_vectors
from cotally.operators.kmeans import Points, collect_centres
from cotally.operators.tweet_model import TweetModel, predict
from cotally.sources.scratch import materialize, get_size
from cotally.sources.store import Store, Table
from cotally.streaming.runner import start_store_sink

TWEET_CLUSTERS = Table(
    "tweet_clusters", "tweet_id bigint, cluster_id bigint, sq_distance double"
)

# Vectors staged for assignment, and vectors that arrived after their batch closed. ``arrival`` orders micro-batches.
PENDING_VECTORS = Table(
    "waiting_vectors", "arrival bigint, batch_no bigint, vector array<double>"
)
LATE_VECTORS = Table("late_vectors", PENDING_VECTORS.schema)

# ``total`` sums the centre's vectors up to ``batch_no`` and ``arrival``; ``previous`` is the centre before that batch.
CENTRES = Table(
    "centres",
    "cluster_id bigint, centre array<double>, n_vectors bigint, total array<double>, "
    "previous array<double>, batch_no bigint, arrival bigint",
)


def label_tweets(
    tweets: DataFrame, model: TweetModel, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate tweets by ID, with no watermark, and append their cluster assignments to ``TWEET_CLUSTERS``."""
    model = model._replace(word_vectors=materialize(model.word_vectors))

    def append_predictions(store: Store, batch_id: str, batch_df: DataFrame) -> None:
        store.commit(batch_id, merge={TWEET_CLUSTERS: predict(batch_df, model)})

    unique_tweets = (
        tweets.filter("text IS NOT NULL")
        .select("tweet_id", "text")
        .dropDuplicates(["tweet_id"])
    )
    return start_store_sink(unique_tweets, output_dir, append_predictions, interval)


def update_centres(
    vectors: DataFrame, centres: DataFrame, dims: int, output_dir: str
) -> None:
    """Process the available ``(batch_no, vector)`` stream, updating ``CENTRES`` to each cluster's running mean.

    All available rows are first staged in ``PENDING_VECTORS``, so the result does not depend on file or micro-batch
    boundaries. Whole batches are then assigned in ascending order, each using the centres from before that batch.
    Vectors are never reassigned, and the centres are committed after each batch.

    The latest batch stays open for more rows. Late rows for an earlier batch can no longer be assigned in order:
    they are written to ``LATE_VECTORS`` and trigger a :class:`LateRowsWarning`.
    """

    def stage_batch(store: Store, batch_id: str, batch_df: DataFrame) -> None:
        staged_df = batch_df.withColumn(
            "arrival", lit(store.version())
        ).sortWithinPartitions("batch_no")
        store.commit(batch_id, merge={PENDING_VECTORS: staged_df})

    store = Store(vectors.sparkSession, output_dir)
    start_store_sink(
        filter_finite_vectors(vectors, dims).select("batch_no", "vector"),
        store,
        stage_batch,
    ).awaitTermination()
    if store.is_empty(CENTRES):
        store.commit(
            "given centres", replace={CENTRES: _init_centre_state(centres, dims)}
        )
    pending_df = store.read(PENDING_VECTORS)
    if (max_arrival := pending_df.selectExpr("max(arrival)").first()[0]) is None:
        return

    state = collect_centres(store.read(CENTRES), dims)
    new_df = pending_df.filter(
        col("arrival") > coalesce(lit(state["arrival"][0].as_py()), lit(-1))
    )
    is_late = coalesce(col("batch_no") < state["batch_no"][0].as_py(), lit(False))
    late_df = materialize(new_df.filter(is_late))
    late_merge = {}
    if get_size(late_df).rows:
        warnings.warn(
            f"{get_size(late_df).rows} vectors came after their batch was closed",
            LateRowsWarning,
        )
        late_merge = {LATE_VECTORS: late_df}
    for (batch_no,) in (
        new_df.filter(~is_late)
        .select("batch_no")
        .distinct()
        .orderBy("batch_no")
        .toLocalIterator()
    ):
        state = _update_centre_state(
            state, Points(new_df.filter(col("batch_no") == batch_no), dims), batch_no
        )
        state_df = (
            store.spark.createDataFrame(state)
            .withColumn("arrival", lit(max_arrival))
            .coalesce(1)
        )
        store.commit(
            f"batch-{batch_no}-as-of-{max_arrival}",
            merge=late_merge,
            replace={CENTRES: state_df},
        )
        late_merge = {}
    store.commit(
        f"all-as-of-{max_arrival}",
        merge=late_merge,
        replace={PENDING_VECTORS: pending_df.limit(0)},
    )
    store.purge()


def _init_centre_state(centres: DataFrame, dims: int) -> DataFrame:
    defaults = (
        "0L AS n_vectors",
        f"array_repeat(0D, {dims}) AS total",
        "bigint(NULL) AS batch_no",
        "-1L AS arrival",
    )
    return centres.selectExpr("cluster_id", "centre", "centre AS previous", *defaults)


def _update_centre_state(state: pa.Table, points: Points, batch_no: int) -> pa.Table:
    """Return the ``CENTRES`` state after applying a new batch, or additional rows of the latest batch."""
    last_batch_no = state["batch_no"][0].as_py()
    is_new_batch = last_batch_no is None or batch_no > last_batch_no
    (batch_stats,) = points.cluster(
        to_matrix(state["centre" if is_new_batch else "previous"])
    )
    running_stats = batch_stats._replace(
        counts=state["n_vectors"].to_numpy() + batch_stats.counts.astype(np.int64),
        sums=to_matrix(state["total"]) + batch_stats.sums,
    )
    return pa.table(
        {
            "cluster_id": state["cluster_id"],
            "centre": from_matrix(running_stats.means),
            "n_vectors": running_stats.counts,
            "total": from_matrix(running_stats.sums),
            "previous": from_matrix(running_stats.centres),
            "batch_no": np.full(len(state), batch_no),
        }
    )
