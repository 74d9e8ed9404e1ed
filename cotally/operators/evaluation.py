"""Evaluation of the co-occurrence recommender: hit rate, rating prediction, exposure and score distribution.

``history`` and ``holdout`` are user vectors built from the earlier and the held-out ratings, respectively.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cotally.operators.cooccurrence import factored_cooccurrence, with_cell_terms
from cotally.operators.joins import fan_out_join
from cotally.operators.quantiles import estimate_percentiles
from cotally.operators.recommend import filter_by_users, top_items
from cotally.operators.scoring import score_top_items, summarise_scores
from cotally.sources.scratch import materialize


def get_new_ratings(history: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return ``(user_id, item_id, actual)`` for held-out user-item pairs that are not in ``history``."""
    new_ratings = holdout.join(history, ["user_id", "item_id"], "left_anti")
    return new_ratings.selectExpr("user_id", "item_id", "rating AS actual")


def backtest(
    history: DataFrame, holdout: DataFrame, cutoffs: Sequence[int] = (1, 5, 10)
) -> DataFrame:
    """Evaluate top-k recommendations against held-out ratings and return ``(k, n_users, n_hits, hit_rate, recall)``.

    Only users with both a rating history and newly rated items are included.
    """
    history = materialize(history)
    new_ratings = materialize(get_new_ratings(history, holdout))
    returning_user_vectors = materialize(filter_by_users(history, new_ratings))
    recommendations = score_top_items(
        returning_user_vectors, factored_cooccurrence(history), max(cutoffs)
    )
    user_hits = (
        new_ratings.join(recommendations, ["user_id", "item_id"], "left")
        .groupBy("user_id")
        .agg(
            expr("count(*) AS n_new"),
            *(expr(f"count_if(rank <= {k}) AS hits_{k}") for k in cutoffs),
        )
        .join(returning_user_vectors.select("user_id").distinct(), "user_id")
    )
    metric_exprs = ", ".join(
        f"""struct({k} AS k, count(*) AS n_users, coalesce(sum(hits_{k}), 0) AS n_hits,
                   avg(double(hits_{k} > 0)) AS hit_rate, sum(hits_{k}) / sum(n_new) AS recall)"""
        for k in cutoffs
    )
    return user_hits.selectExpr(f"array({metric_exprs}) AS lines").selectExpr(
        "inline(lines)"
    )


def predict_ratings(history: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return ``(user_id, item_id, actual, weight, predicted)`` for each new user-item pair in ``holdout``.

    The prediction is the mean of the user's earlier ratings, weighted by how often each item
    co-occurs with the new one. It is null if none co-occur.
    """
    history = materialize(history)
    new_ratings = materialize(get_new_ratings(history, holdout))
    past_ratings = history.selectExpr("user_id", "item_id AS other_item_id", "rating")
    rating_terms = (
        with_cell_terms(
            fan_out_join(past_ratings, new_ratings, ["user_id"]),
            factored_cooccurrence(history, rows_of=new_ratings),
        )
        .select("user_id", "item_id", "actual", "cnt", "rating")
        .unionByName(new_ratings, allowMissingColumns=True)
    )
    return rating_terms.groupBy("user_id", "item_id", "actual").agg(
        expr("coalesce(sum(cnt), 0) AS weight"),
        expr("sum(cnt * rating) / sum(cnt) AS predicted"),
    )


def compute_item_exposure(vectors: DataFrame, k: int = 10) -> DataFrame:
    """Count the top-k lists that include each item and that rank it first.

    Returns ``(item_id, n_raters, n_lists, n_first)``.
    """
    vectors = materialize(vectors)
    return (
        top_items(vectors, k=k)
        .select("item_id", "rank")
        .unionByName(vectors.select("item_id"), allowMissingColumns=True)
        .groupBy("item_id")
        .agg(
            expr("count_if(rank IS NULL) AS n_raters"),
            expr("count(rank) AS n_lists"),
            expr("count_if(rank = 1) AS n_first"),
        )
    )


def score_percentiles(
    vectors: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of all candidate scores and return ``(percentile, n_scores, est_score)``.

    Scores are summarized within each task, so individual scores are never shuffled.
    """
    vectors = materialize(vectors)
    summaries = summarise_scores(vectors, factored_cooccurrence(vectors))
    return estimate_percentiles(summaries, percentiles).toDF(
        "percentile", "n_scores", "est_score"
    )
