"""Recommendations from co-occurrence scores and from similar users.

``vectors`` is the result of :func:`cotally.operators.ratings.build_user_vectors`, and ``users`` is a DataFrame
of ``user_id``. Passing ``users`` only limits who is scored; all users' ratings still contribute to the scores.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, expr

from cotally.operators.cooccurrence import (
    FactoredMatrix,
    factored_cooccurrence,
    with_cell_terms,
)
from cotally.operators.joins import fan_out_join, is_small, lookup
from cotally.operators.partitioning import get_task_count
from cotally.operators.ranking import top_k_per_group, with_rank
from cotally.operators.ratings import count_items_per_user, count_raters_per_item
from cotally.operators.scoring import (
    all_scores,
    score_top_items,
    score_top_users,
    partition_by_user_group,
    with_user_group,
)
from cotally.sources.scratch import materialize, get_partition_spec

# Largest k for which lists are pivoted to one column per rank; every row is evaluated against each column.
_MAX_RANK_COLUMNS = 25


def distinct_users(users: DataFrame) -> DataFrame:
    return users.select("user_id").dropna().distinct()


def filter_by_users(vectors: DataFrame, users: DataFrame | None) -> DataFrame:
    """Return the vectors of the given users, or all vectors if ``users`` is None."""
    return (
        vectors
        if users is None
        else lookup(vectors, distinct_users(users), ["user_id"], "left_semi")
    )


def prepare_scoring_inputs(
    vectors: DataFrame, users: DataFrame | None
) -> tuple[DataFrame, FactoredMatrix]:
    """Return the target users' vectors and the co-occurrence matrix rows for only the items they rated."""
    vectors = materialize(vectors)
    target_vectors = materialize(filter_by_users(vectors, users))
    return target_vectors, factored_cooccurrence(
        vectors, rows_of=None if users is None else target_vectors
    )


def dense_scores(
    vectors: DataFrame, users: DataFrame | None = None, ordered: bool = False
) -> DataFrame:
    """Return ``(user_id, item_id, score)`` for every unrated item with any co-occurrence, including zero scores."""
    vectors, catalogue = materialize(vectors), None
    if users is not None:
        multi_item_vectors = lookup(
            vectors,
            count_items_per_user(vectors).filter("n_items > 1"),
            ["user_id"],
            "left_semi",
        )
        catalogue = multi_item_vectors.select("item_id").distinct()
    return all_scores(
        *prepare_scoring_inputs(vectors, users),
        with_zeros=True,
        ordered=ordered,
        catalogue=catalogue,
    )


def nonzero_scores(
    vectors: DataFrame, users: DataFrame | None = None, ordered: bool = False
) -> DataFrame:
    """Like :func:`dense_scores`, but omit zero scores, whose count grows with users times items."""
    if users is None and not ordered:
        vectors = partition_by_user_group(vectors)
    return all_scores(*prepare_scoring_inputs(vectors, users), ordered=ordered).filter(
        "score != 0"
    )


def top_items(
    vectors: DataFrame, users: DataFrame | None = None, k: int = 10
) -> DataFrame:
    """Return each user's top ``k`` candidate items as ``(user_id, rank, item_id, score)``."""
    if users is None:
        vectors = partition_by_user_group(vectors)
    return score_top_items(*prepare_scoring_inputs(vectors, users), k)


def diff_recommendations(
    old: DataFrame, new: DataFrame, k: int | None = None
) -> DataFrame:
    """Return ``(user_id, item_id, old_rank, new_rank, change)`` where two results of :func:`top_items` differ.

    If the ``k`` used for both results is given, short lists are shuffled as one row per user instead of one per item.
    """
    join_keys = ["user_id", "item_id"]
    change_expr = "CASE WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NULL THEN 'removed' ELSE 'moved' END AS change"
    old = old.selectExpr(*join_keys, "rank AS old_rank")
    new = new.selectExpr(*join_keys, "rank AS new_rank")
    joined = (
        _match_lists_by_pivot(old, new, k)
        if k and k <= _MAX_RANK_COLUMNS
        else old.join(new, join_keys, "full")
    )
    return joined.filter("old_rank IS DISTINCT FROM new_rank").selectExpr(
        "*", change_expr
    )


def top_users_per_item(vectors: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` highest-scoring users for each item as ``(item_id, rank, user_id, score)``."""
    vectors = materialize(vectors)
    return score_top_users(vectors, factored_cooccurrence(vectors), k)


def top_items_with_fallback(
    vectors: DataFrame, users: DataFrame, k: int = 10
) -> DataFrame:
    """Return ``(user_id, rank, item_id, source, score)``: positive scores first, then popular items as a fallback.

    For a user who rated ``n`` items, the ``n + k`` most popular items include ``k`` unrated ones. Users with
    fewer than ``k`` recommendations therefore join only those popularity ranks, not the whole catalogue.
    """
    vectors = materialize(vectors)
    users = materialize(distinct_users(users))
    target_vectors, matrix = prepare_scoring_inputs(vectors, users)
    scored = materialize(score_top_items(target_vectors, matrix, k).filter("score > 0"))

    popularity = with_rank(
        count_raters_per_item(vectors), [desc("n_raters"), "item_id"]
    )
    fallback_ranks = (
        users.join(scored.filter(f"rank = {k}"), "user_id", "left_anti")
        .join(count_items_per_user(target_vectors), "user_id", "left")
        .selectExpr(
            "user_id", f"explode(sequence(1L, coalesce(n_items, 0) + {k})) AS place"
        )
    )
    excluded_items = target_vectors.select("user_id", "item_id").union(
        scored.select("user_id", "item_id")
    )
    fallback_items = lookup(
        fallback_ranks, popularity.selectExpr("rank AS place", "item_id"), ["place"]
    ).join(excluded_items, ["user_id", "item_id"], "left_anti")
    candidates = scored.selectExpr(
        "user_id", "item_id", "'score' AS source", "score", f"rank - {k} AS place"
    ).union(
        fallback_items.selectExpr(
            "user_id", "item_id", "'popular'", "double(NULL)", "place"
        )
    )
    return top_k_per_group(candidates, ["user_id"], ["place"], k).drop("place")


def explain_recommendations(vectors: DataFrame, k: int = 3) -> DataFrame:
    """Find the rated items that contribute most to each user's top recommendation.

    Returns ``(user_id, rank, item_id, score, because_item_id, contribution)``. Unless there are hubs, the ratings
    stay partitioned by user group, and the top recommendations and their matrix cells are shuffled to match.
    """
    vectors = partition_by_user_group(vectors)
    cells, hubs = factored_cooccurrence(vectors)
    matrix = FactoredMatrix(materialize(cells), hubs)
    top_recs = materialize(score_top_items(vectors, matrix, 1).drop("rank"))
    partition_spec = get_partition_spec(vectors) if hubs is None else None
    user_keys = ["user_id", partition_spec.column] if partition_spec else ["user_id"]
    ratings = vectors.selectExpr(*user_keys, "item_id AS other_item_id", "rating")
    if partition_spec:
        joined = ratings.join(
            partition_spec.deal(with_user_group(top_recs, partition_spec)).hint(
                "shuffle_hash"
            ),
            user_keys,
        )
    else:
        joined = lookup(ratings, top_recs, user_keys)
    terms = with_cell_terms(joined, matrix, partition_spec)
    if hubs is not None:
        terms = terms.groupBy(*joined.columns).agg(expr("sum(cnt) AS cnt"))
    terms = terms.selectExpr(
        *user_keys,
        "item_id",
        "score",
        "other_item_id AS because_item_id",
        "rating * cnt AS contribution",
    )
    ranked = top_k_per_group(
        terms, user_keys, [desc("contribution"), "because_item_id"], k
    )
    return ranked.select(
        "user_id", "rank", "item_id", "score", "because_item_id", "contribution"
    )


def find_nearest_users(
    vectors: DataFrame, target_vectors: DataFrame, k: int = 20
) -> DataFrame:
    """Return each target user's exact nearest neighbours as ``(user_id, rank, other_user_id, similarity)``.

    Similarity is the Jaccard index of two baskets. Users whose items are a subset of the target user's are
    excluded because they provide no new candidates. This takes one pass over the raters of each target user's
    items; to find neighbours for all users, see :mod:`cotally.operators.similar_users`.

    The size of the join on shared items is computed first, so that the number of tasks can scale with it.
    """
    vectors = materialize(vectors)
    basket_sizes = materialize(count_items_per_user(vectors))
    targets = materialize(
        lookup(target_vectors.select("user_id", "item_id"), basket_sizes, ["user_id"])
    )
    raters = lookup(
        vectors.selectExpr("user_id AS other_user_id", "item_id"),
        count_raters_per_item(targets),
        ["item_id"],
    )
    # A task buffers each pair three times: in the partial and final aggregations, and in the ranking sort.
    n_tasks = get_task_count(
        vectors.sparkSession,
        3 * raters.selectExpr("coalesce(sum(n_raters), 0)").first()[0],
    )
    raters = raters.drop("n_raters")
    if is_small(targets):
        # Repartition by rater before joining the target users, so all rows for a user pair are in one task.
        rater_sizes = basket_sizes.toDF("other_user_id", "other_n_items").hint("merge")
        raters = raters.repartition(n_tasks, "other_user_id").join(
            rater_sizes, "other_user_id"
        )
        shared_items = fan_out_join(raters, targets, ["item_id"])
    else:
        raters = lookup(raters, basket_sizes, ["other_user_id"], prefix="other_")
        shared_items = fan_out_join(raters, targets, ["item_id"]).repartition(
            n_tasks, "user_id", "other_user_id"
        )
    similarities = (
        shared_items.groupBy("user_id", "n_items", "other_user_id", "other_n_items")
        .agg(expr("count(*) AS shared"))
        .filter("other_n_items > shared")
        .selectExpr(
            "user_id",
            "other_user_id",
            "shared / (n_items + other_n_items - shared) AS similarity",
        )
    )
    return top_k_per_group(
        similarities, ["user_id"], [desc("similarity"), "other_user_id"], k
    )


def top_items_from_neighbours(
    vectors: DataFrame, users: DataFrame, n_neighbours: int = 20, k: int = 10
) -> DataFrame:
    """Return ``(user_id, rank, item_id, score)``, scored by the similarity-weighted sum of neighbours' ratings."""
    vectors = materialize(vectors)
    target_vectors = materialize(filter_by_users(vectors, users))
    neighbours = find_nearest_users(vectors, target_vectors, n_neighbours).drop("rank")
    other_ratings = vectors.selectExpr("user_id AS other_user_id", "item_id", "rating")
    scores = (
        fan_out_join(other_ratings, neighbours, ["other_user_id"])
        .groupBy("user_id", "item_id")
        .agg(expr("sum(similarity * rating) AS score"))
        .join(target_vectors, ["user_id", "item_id"], "left_anti")
    )
    return top_k_per_group(
        scores, ["user_id"], [F.round("score", 9).desc(), "item_id"], k
    )


def _match_lists_by_pivot(old: DataFrame, new: DataFrame, k: int) -> DataFrame:
    """Return ``(user_id, item_id, old_rank, new_rank)``, pivoting by rank to allow map-side aggregation."""

    def pivot_by_rank(version: str) -> Column:
        items = (
            expr(f"max(if({version}_rank = {rank}, item_id, NULL))")
            for rank in range(1, k + 1)
        )
        return array(*items).alias(version)

    pivoted = (
        old.unionByName(new, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(pivot_by_rank("old"), pivot_by_rank("new"))
    )
    exploded = pivoted.selectExpr(
        "*", "explode(array_union(old, new)) AS item_id"
    ).filter("item_id IS NOT NULL")
    rank_exprs = (
        f"int(nullif(array_position({version}, item_id), 0)) AS {version}_rank"
        for version in ("old", "new")
    )
    return exploded.selectExpr("user_id", "item_id", *rank_exprs)
