"""Queries that ingest, profile and upsert ratings."""

from pyspark.sql import DataFrame, SparkSession

from cotally.jobs.ingest import ingest_ratings
from cotally.jobs.merges import CURRENT_RATINGS, merge_current_ratings
from cotally.operators import ratings
from cotally.sources.scratch import new_scratch_path
from cotally.sources.store import Store
from cotally.sources.tables import (
    read_table,
    split_latest_batch,
    stream_table,
    table_path,
)
from cotally.streaming.ratings import (
    read_accepted_ratings,
    ingest_rating_lines,
    track_current_ratings,
)


def user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum rating and source row count for each user-item pair."""
    return ratings.build_user_vectors(read_table(spark, data_dir, "ratings"))


def user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rated items as an array in ascending order, including duplicates."""
    return ratings.baskets(user_vectors(spark, data_dir))


def ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ratings for data quality issues, skew and expected recommender output sizes."""
    return ratings.profile_ratings(read_table(spark, data_dir, "ratings"))


def ratings_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest raw rating lines and return each line's parsed values or rejection reason."""
    output = output or new_scratch_path(spark, "ratings")
    ingest_ratings(
        spark, table_path(data_dir, "rating_lines"), output, source_format="parquet"
    )
    schema = (
        "line_id bigint, user_id string, item_id bigint, rating double, problem string"
    )
    return spark.read.schema(schema).parquet(f"{output}/accepted", f"{output}/rejected")


def user_vectors_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest batch into the earlier ratings and label each row inserted, updated or unchanged."""
    store = Store(spark, new_scratch_path(spark, "current_ratings"))
    earlier_batches, latest_batch = split_latest_batch(
        read_table(spark, data_dir, "ratings")
    )
    merge_current_ratings(store, "earlier", earlier_batches)
    before = store.read(CURRENT_RATINGS).toDF(
        "user_id", "item_id", "old_rating", "old_rated_at"
    )
    merge_current_ratings(store, "newest", latest_batch)
    outcome_expr = """CASE WHEN old_rating IS NULL THEN 'inserted'
                      WHEN old_rating = rating AND old_rated_at <=> rated_at THEN 'unchanged'
                      ELSE 'updated' END AS outcome"""
    after = store.read(CURRENT_RATINGS).join(before, ["user_id", "item_id"], "left")
    return after.selectExpr("user_id", "item_id", "rating", "rated_at", outcome_expr)


def stream_ratings_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the rating line files as a stream and return the accepted ratings."""
    output = output or new_scratch_path(spark, "ratings")
    ingest_rating_lines(
        stream_table(spark, data_dir, "rating_lines"), output
    ).awaitTermination()
    return read_accepted_ratings(spark, output)


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the rating files and return the latest rating for each user-item pair."""
    output = output or new_scratch_path(spark, "current_ratings")
    track_current_ratings(
        stream_table(spark, data_dir, "ratings"), output
    ).awaitTermination()
    return Store(spark, output).read(CURRENT_RATINGS)
