"""Aggregate a ratings log of ``(user_id, item_id, rating)`` to one row per user and item.

Rows with a null in any of the three columns are skipped. Any value is a valid rating, including zero and
negative values. ID columns keep their input types.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cotally.sources.scratch import materialize

_IS_COMPLETE = "user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL"


def filter_complete_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.filter(_IS_COMPLETE)


def build_user_vectors(ratings: DataFrame) -> DataFrame:
    """Return each user-item pair's highest rating and row count as ``(user_id, item_id, rating, n_rows)``.

    This is the input to every recommender. It deduplicates repeated ratings of the same item before
    anything is grouped or joined by user.
    """
    pairs = filter_complete_ratings(ratings).groupBy("user_id", "item_id")
    return pairs.agg(expr("max(rating) AS rating"), expr("count(*) AS n_rows"))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest ``(user_id, item_id, rating, rated_at)`` for each user-item pair. Supports streaming.

    Null timestamps count as oldest and ties go to the higher rating, so the result is independent of arrival order.
    """
    return (
        filter_complete_ratings(ratings)
        .groupBy("user_id", "item_id")
        .agg(expr("max(struct(rated_at, rating)) AS latest"))
        .select("user_id", "item_id", "latest.rating", "latest.rated_at")
    )


def count_raters_per_item(vectors: DataFrame) -> DataFrame:
    """Return the number of users who rated each item as ``(item_id, n_raters)``."""
    return vectors.groupBy("item_id").agg(expr("count(*) AS n_raters"))


def count_items_per_user(vectors: DataFrame) -> DataFrame:
    """Return the number of items each user rated as ``(user_id, n_items)``."""
    return vectors.groupBy("user_id").agg(expr("count(*) AS n_items"))


def count_users(vectors: DataFrame) -> int:
    return vectors.select("user_id").distinct().count()


def baskets(vectors: DataFrame) -> DataFrame:
    """Return ``(user_id, item_ids, n_rows, n_items)``, with one item ID per rating row in ascending order.

    Duplicates are shuffled as counts and only expanded in the output row. That row necessarily holds a whole
    basket, so this is an export format; no other operator depends on it.
    """
    return vectors.groupBy("user_id").agg(
        expr(
            """flatten(transform(sort_array(collect_list(struct(item_id, n_rows))),
                                 entry -> array_repeat(entry.item_id, int(entry.n_rows)))) AS item_ids"""
        ),
        expr("sum(n_rows) AS n_rows"),
        expr("count(*) AS n_items"),
    )


def profile_ratings(ratings: DataFrame) -> DataFrame:
    """Return a single-row profile of data quality, skew and the expected sizes of the pair and score outputs.

    No pairs are generated. An item has a co-occurrence matrix row unless all its raters rated nothing else.
    The dense score count is the number of users times the number of such items, minus those items' ratings.
    """
    vectors = materialize(build_user_vectors(ratings))
    user_stats = vectors.groupBy("user_id").agg(
        expr("count(*) AS size"),
        expr("min(item_id) AS item_id"),
        expr("count_if(n_rows > 1) AS repeated"),
    )
    # Group single-item users by their item and aggregate all other users into one row.
    segment_stats = materialize(
        user_stats.groupBy(expr("if(size = 1, item_id, NULL) AS only_item")).agg(
            expr("count(*) AS n_users"),
            expr("sum(repeated) AS n_repeated"),
            expr("max(size) AS largest_basket"),
            expr("sum(size * (size - 1)) AS n_item_pairs"),
        )
    )
    item_stats = (
        count_raters_per_item(vectors)
        .join(
            segment_stats.selectExpr("only_item AS item_id", "n_users AS n_loners"),
            "item_id",
            "left",
        )
        .selectExpr(
            "1 AS item",
            "if(n_raters > coalesce(n_loners, 0), n_raters, NULL) AS matrix_raters",
        )
    )
    row_stats = ratings.selectExpr(
        "count(*) AS n_rows", f"count_if(NOT ({_IS_COMPLETE})) AS n_skipped"
    )
    stats = row_stats.unionByName(segment_stats, allowMissingColumns=True).unionByName(
        item_stats, allowMissingColumns=True
    )
    return stats.selectExpr(
        "sum(n_rows) AS n_rows",
        "sum(n_skipped) AS n_skipped",
        "sum(n_users) AS n_users",
        "count(item) AS n_items",
        "sum(n_repeated) AS n_repeated",
        "max(largest_basket) AS largest_basket",
        "sum(n_item_pairs) AS n_item_pairs",
        "sum(n_users) * count(matrix_raters) - sum(matrix_raters) AS n_dense_scores",
    ).fillna(0)
