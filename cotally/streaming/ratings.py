"""Streaming jobs for ratings. They apply the same merges as the batch jobs, once per micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cotally import limits
from cotally.jobs.merges import (
    USER_VECTORS,
    merge_cooccurrence,
    merge_current_ratings,
    read_stored_factored_matrix,
    read_user_rows,
)
from cotally.operators.records import parse_rating_lines
from cotally.operators.scoring import score_top_items
from cotally.sources.scratch import materialize
from cotally.sources.store import Store, Table
from cotally.streaming.runner import read_appended, start_parquet_sink, start_store_sink

RECOMMENDATIONS = Table(
    "recommendations", "user_id string, rank int, item_id bigint, score double"
)

_INGESTED_SCHEMA = "line_id bigint, user_id string, item_id bigint, rating double, line string, problem string, status string"


def ingest_rating_lines(
    lines: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Parse incoming ``(line_id, line)`` rows; see :func:`read_accepted_ratings` and :func:`read_rejected_lines`.

    Accepted and rejected rows are partitions of one sink, so a single commit writes each line to exactly one of them.
    """
    parsed_df = parse_rating_lines(lines).selectExpr(
        "line_id",
        "user_id",
        "item_id",
        "rating",
        "if(problem IS NULL, NULL, line) AS line",
        "problem",
        "if(problem IS NULL, 'accepted', 'rejected') AS status",
    )
    return start_parquet_sink(parsed_df, output_dir, interval, partition_by=["status"])


def read_accepted_ratings(spark: SparkSession, output_dir: str) -> DataFrame:
    accepted_df = read_appended(spark, output_dir, _INGESTED_SCHEMA).filter(
        "status = 'accepted'"
    )
    return accepted_df.select("line_id", "user_id", "item_id", "rating")


def read_rejected_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    return (
        read_appended(spark, output_dir, _INGESTED_SCHEMA)
        .filter("status = 'rejected'")
        .select("line_id", "line", "problem")
    )


def track_current_ratings(
    ratings: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert ratings into :data:`cotally.jobs.merges.CURRENT_RATINGS`, tolerating late and duplicate rows."""
    return start_store_sink(ratings, output_dir, merge_current_ratings, interval)


def track_cooccurrence(
    ratings: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the co-occurrence matrix read by :func:`cotally.jobs.merges.read_stored_matrix`."""
    return start_store_sink(ratings, output_dir, merge_cooccurrence, interval)


def track_recommendations(
    ratings: DataFrame,
    users: DataFrame,
    output_dir: str,
    k: int = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Update the matrix (huge baskets are stored as hubs) and recompute ``RECOMMENDATIONS`` for ``users`` per batch."""

    def refresh_recommendations(
        store: Store, batch_id: str, batch_df: DataFrame
    ) -> None:
        merge_cooccurrence(
            store, f"{batch_id}-matrix", batch_df, limits.HUB_ITEMS.of(store.spark)
        )
        rated_df = materialize(read_user_rows(store, USER_VECTORS, users))
        top_k = score_top_items(
            rated_df,
            read_stored_factored_matrix(store, rated_df.select("item_id").distinct()),
            k,
        )
        store.commit(batch_id, replace={RECOMMENDATIONS: top_k})

    return start_store_sink(ratings, output_dir, refresh_recommendations, interval)
