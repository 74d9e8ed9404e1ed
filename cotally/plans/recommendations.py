"""Queries that generate and evaluate item recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from cotally.jobs.recommender import refresh_active_users, write_list_changes
from cotally.operators import evaluation, factors, ratings, recommend, walks
from cotally.operators.cooccurrence import cooccurrence, matrix_rows
from cotally.operators.ranking import top_k_per_group
from cotally.operators.segments import segment_users
from cotally.operators.similar_users import find_similar_users
from cotally.plans.ratings import user_vectors
from cotally.sources.scratch import materialize, new_scratch_path
from cotally.sources.store import Store
from cotally.sources.tables import (
    read_table,
    split_latest_batch,
    stream_table,
    table_path,
)
from cotally.sources.text_files import read_scores, write_matrix_rows
from cotally.streaming.ratings import RECOMMENDATIONS, track_recommendations


def recommend_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 unrated items by co-occurrence score."""
    return recommend.top_items(user_vectors(spark, data_dir))


def recommend_nonzero_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all nonzero candidate scores for every user."""
    return recommend.nonzero_scores(user_vectors(spark, data_dir))


def recommend_target_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full catalogue for the target users, using ratings from all users."""
    return recommend.dense_scores(
        user_vectors(spark, data_dir), _read_target_users(spark, data_dir)
    )


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 items per target user, falling back to popular items for cold-start users and short lists."""
    return recommend.top_items_with_fallback(
        user_vectors(spark, data_dir), _read_target_users(spark, data_dir)
    )


def recommend_from_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 items per target user based on the ratings of their 20 most similar users."""
    return recommend.top_items_from_neighbours(
        user_vectors(spark, data_dir), _read_target_users(spark, data_dir)
    )


def random_walk_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 items per target user by a random walk on the co-occurrence graph from their rated items."""
    return walks.top_items_by_walk(
        user_vectors(spark, data_dir), _read_target_users(spark, data_dir)
    )


def recommendation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top recommendation and the three rated items that contribute most to its score."""
    return recommend.explain_recommendations(user_vectors(spark, data_dir))


def item_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users for each item by recommendation score."""
    return recommend.top_users_per_item(user_vectors(spark, data_dir))


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each item's appearances in users' top 10 lists to measure catalogue coverage and popularity bias."""
    return evaluation.compute_item_exposure(user_vectors(spark, data_dir))


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of all candidate scores to help choose a score threshold."""
    return evaluation.score_percentiles(user_vectors(spark, data_dir))


def recommender_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest recommendations from earlier batches against the items users first rated in the latest batch."""
    return evaluation.backtest(*_read_history_and_recent(spark, data_dir))


def predict_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest batch's first-time ratings with predictions from co-occurrence in earlier batches."""
    return evaluation.predict_ratings(*_read_history_and_recent(spark, data_dir))


def rating_factor_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit user and item factors on earlier batches, save them and predict the latest batch's new ratings."""
    output = output or new_scratch_path(spark, "factors")
    history, recent = _read_history_and_recent(spark, data_dir)
    history = materialize(history)
    model = factors.fit_factors(history)
    model.users.write.parquet(f"{output}/users")
    model.items.write.parquet(f"{output}/items")
    return factors.predict(model, evaluation.get_new_ratings(history, recent))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into 10 segments using k-means on their rating vectors."""
    return segment_users(user_vectors(spark, data_dir))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five neighbours with Jaccard similarity >= 0.5 for each user with at least five items."""
    return find_similar_users(user_vectors(spark, data_dir))


def score_from_saved_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the earlier batches' matrix as text and use it to refresh the top 10 for users in the latest batch."""
    output = output or new_scratch_path(spark, "refresh")
    history, _ = _read_history_and_recent(spark, data_dir)
    write_matrix_rows(matrix_rows(cooccurrence(history)), f"{output}/matrix")
    refresh_active_users(
        spark,
        f"{output}/matrix",
        table_path(data_dir, "ratings"),
        f"{output}/scores",
        k=10,
    )
    return top_k_per_group(
        read_scores(spark, f"{output}/scores"),
        ["user_id"],
        [desc("score"), "item_id"],
        10,
    )


def recommendation_changes_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each user's top 10 before and after the latest batch and return the ranking changes."""
    output = output or new_scratch_path(spark, "list_changes")
    write_list_changes(spark, table_path(data_dir, "ratings"), output)
    return spark.read.parquet(f"{output}/changes")


def stream_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the rating files and return the most recently published top 10 for each target user."""
    output = output or new_scratch_path(spark, "recommendations")
    rating_stream = stream_table(spark, data_dir, "ratings")
    track_recommendations(
        rating_stream, _read_target_users(spark, data_dir), output
    ).awaitTermination()
    return Store(spark, output).read(RECOMMENDATIONS)


def _read_target_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "target_users")


def _read_history_and_recent(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    earlier_batches, latest_batch = split_latest_batch(
        read_table(spark, data_dir, "ratings")
    )
    return ratings.build_user_vectors(earlier_batches), ratings.build_user_vectors(
        latest_batch
    )
