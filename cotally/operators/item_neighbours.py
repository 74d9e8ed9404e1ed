"""Item-item similarity by raw co-occurrence, lift and cosine similarity of ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from cotally.operators.cooccurrence import (
    FactoredMatrix,
    cooccurrence,
    factored_cooccurrence,
    sum_cells,
    with_cell_terms,
    with_hub_terms,
    with_item_values,
)
from cotally.operators.joins import salt_hot_keys, detect_hot_keys, lookup
from cotally.operators.pairs import estimate_pair_tasks
from cotally.operators.partitioning import get_task_count
from cotally.operators.ranking import top_k_per_group
from cotally.operators.ratings import count_users, count_raters_per_item
from cotally.operators.scoring import score_top_items
from cotally.sources.scratch import materialize, get_size


def top_cooccurring_items(vectors: DataFrame, k: int = 10) -> DataFrame:
    """Return ``(item_id, rank, other_item_id, cnt)`` for the ``k`` largest cells in each co-occurrence matrix row."""
    vectors = materialize(vectors)
    matrix = factored_cooccurrence(vectors)
    if matrix.hubs is None:
        return _top_k_per_item(matrix.cells, vectors, [desc("cnt"), "other_item_id"], k)
    items = vectors.select("item_id").distinct()
    return _get_top_k_cells(items, matrix, k).withColumn(
        "cnt", col("cnt").cast("bigint")
    )


def frequent_pairs(vectors: DataFrame, min_users: int) -> DataFrame:
    """Return the item pairs with at least ``min_users`` shared raters, in both directions.

    The output schema is ``(item_id, other_item_id, cnt, n_raters, other_n_raters)``.

    A pair is never more frequent than either item, so infrequent items are pruned before pairing. The same applies to
    hubs: they add to the counts of other users' pairs, and only items in at least ``min_users`` hubs form new pairs.
    """
    vectors = materialize(vectors)
    frequent_items = materialize(
        count_raters_per_item(vectors).filter(f"n_raters >= {min_users}")
    )
    pruned_vectors = lookup(
        vectors.select("user_id", "item_id"), frequent_items, ["item_id"], "left_semi"
    )
    cells, hubs = factored_cooccurrence(pruned_vectors, "1L")
    if hubs is not None:
        cells = materialize(cells)
        total_counts = sum_cells(
            cells.unionByName(with_hub_terms(cells.drop("cnt"), hubs))
        )
        baskets = hubs.selectExpr("hub AS user_id", "item_id")
        pruned_baskets = lookup(
            baskets,
            count_raters_per_item(baskets).filter(f"n_raters >= {min_users}"),
            ["item_id"],
            "left_semi",
        )
        all_counts = total_counts.unionByName(
            cooccurrence(pruned_baskets, "1L").filter(f"cnt >= {min_users}")
        )
        cells = all_counts.groupBy("item_id", "other_item_id").agg(
            expr("max(cnt) AS cnt")
        )
    return with_item_values(cells.filter(f"cnt >= {min_users}"), frequent_items)


def pair_lift(vectors: DataFrame, min_users: int = 2) -> DataFrame:
    """Return ``(item_id, other_item_id, n_users, confidence, lift)`` for pairs with at least ``min_users`` raters."""
    vectors = materialize(vectors)
    lift = (
        f"cnt * {count_users(vectors)}D / (double(n_raters) * other_n_raters) AS lift"
    )
    return frequent_pairs(vectors, min_users).selectExpr(
        "item_id",
        "other_item_id",
        "cnt AS n_users",
        "cnt / n_raters AS confidence",
        lift,
    )


def cosine_neighbours(vectors: DataFrame, k: int = 10) -> DataFrame:
    """Return ``(item_id, rank, other_item_id, cosine)`` for each item's top ``k`` neighbours by cosine similarity.

    Only pairs with a positive dot product qualify, however small; the sign is checked before normalisation. Cosines
    are ranked at nine decimals, so that floating-point noise does not decide ties.
    """
    vectors = materialize(vectors.filter("rating != 0"))
    norms = materialize(
        vectors.groupBy("item_id").agg(expr("sqrt(sum(rating * rating)) AS length"))
    )
    dot_products, hubs = factored_cooccurrence(vectors, "rating")
    if hubs is not None:
        dot_products = _compute_candidate_dot_products(
            FactoredMatrix(materialize(dot_products), hubs), norms, k
        )
    cosines = with_item_values(dot_products.filter("cnt > 0"), norms).selectExpr(
        "item_id", "other_item_id", "cnt / length / other_length AS cosine"
    )
    order = [F.round("cosine", 9).desc(), "other_item_id"]
    if hubs is None:
        return _top_k_per_item(cosines, vectors, order, k)
    return top_k_per_group(cosines, ["item_id"], order, k)


def _top_k_per_item(
    cells: DataFrame, vectors: DataFrame, order: list[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` cells in each row of the matrix built from the materialized ``vectors``.

    When a row is spread over many tasks, each holds too few of its cells for a partial top-k to prune any. Ranking
    therefore uses as many tasks as counting did, and a popular item's row is first ranked in salted blocks.
    """
    n_tasks = estimate_pair_tasks(vectors, "user_id", "item_id")
    if n_tasks > get_task_count(cells.sparkSession):
        hot_items = detect_hot_keys(
            vectors.select("user_id", "item_id"),
            ["item_id"],
            get_size(vectors).rows // n_tasks + 1,
        )
        if hot_items is not None:
            salted = salt_hot_keys(cells, hot_items, ["item_id"], "block").repartition(
                n_tasks, "item_id", "block"
            )
            cells = top_k_per_group(salted, ["item_id", "block"], order, k).drop(
                "block", "rank"
            )
        cells = cells.repartition(n_tasks, "item_id")
    return top_k_per_group(cells, ["item_id"], order, k)


def _compute_candidate_dot_products(
    dot_products: FactoredMatrix, norms: DataFrame, k: int
) -> DataFrame:
    """Return the unnormalised dot products of each item's top candidate neighbours.

    Selects ``2 * k`` candidates, because normalised terms that cancel out can leave a rounding error.
    """
    hubs = lookup(dot_products.hubs, norms, ["item_id"]).selectExpr(
        "hub", "item_id", "weight / length AS weight"
    )
    cells = with_item_values(dot_products.cells, norms).withColumn(
        "cnt", expr("cnt / length / other_length")
    )
    candidates = _get_top_k_cells(
        norms, FactoredMatrix(cells, materialize(hubs)), 2 * k, decimals=9
    )
    return sum_cells(
        with_cell_terms(candidates.select("item_id", "other_item_id"), dot_products)
    )


def _get_top_k_cells(
    items: DataFrame, matrix: FactoredMatrix, k: int, decimals: int | None = None
) -> DataFrame:
    """Return the top ``k`` cells in each item's row without enumerating hub pairs.

    An item's row equals the scores of a synthetic user who rated only that item, with a rating of 1.
    """
    synthetic_users = items.selectExpr("item_id AS user_id", "item_id", "1 AS rating")
    return score_top_items(synthetic_users, matrix, k, decimals).toDF(
        "item_id", "rank", "other_item_id", "cnt"
    )
