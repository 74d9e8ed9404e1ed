"""Frequent itemset mining: sets of items that many users rate together."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    sort_array,
    xxhash64,
)

from cotally.operators.item_neighbours import frequent_pairs
from cotally.operators.joins import lookup
from cotally.operators.partitioning import get_task_count
from cotally.operators.ratings import (
    filter_complete_ratings,
    count_users,
    count_raters_per_item,
)
from cotally.operators.sampling import hash_fraction
from cotally.sources.scratch import materialize, get_size


def find_frequent_itemsets(
    vectors: DataFrame, min_share: float = 0.005, min_users: int = 5, max_size: int = 4
) -> DataFrame:
    """Return ``(items, n_users)`` for the itemsets of two to ``max_size`` items that meet the minimum support.

    Uses the level-wise Apriori search (Agrawal and Srikant, 1994): only frequent itemsets are extended, by
    one more item from the same basket. Baskets are pruned to their frequent items, of which there are at most
    (mean basket size) / ``min_share``, regardless of dataset or account size. Items are sorted rarest
    first, which minimises the number of candidate extensions. Each level is one scan of the baskets in
    which only counts are shuffled. FP-growth would send all baskets with a popular item to one task, and
    cannot limit the itemset size.
    """
    vectors = materialize(vectors)
    min_support = max(
        min_users, math.ceil(Fraction(str(min_share)) * count_users(vectors))
    )
    baskets = materialize(
        lookup(
            vectors,
            count_raters_per_item(vectors).filter(f"n_raters >= {min_support}"),
            ["item_id"],
        )
        .repartition(get_task_count(vectors.sparkSession), "user_id")
        .groupBy("user_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(n_raters, item_id))).item_id AS basket"
            )
        )
        .filter("size(basket) > 1")
        .select("basket")
    )

    candidates = baskets.selectExpr("basket", "posexplode(basket) AS (reached, item_1)")
    item_cols = ["item_1"]
    levels = []
    for size in range(2, max_size + 1):
        item_cols.append(f"item_{size}")
        candidates = (
            candidates.selectExpr(
                "*", f"posexplode(basket) AS (place, {item_cols[-1]})"
            )
            .filter("place > reached")
            .selectExpr("basket", "place AS reached", *item_cols)
        )
        counts = candidates.groupBy(*item_cols).agg(expr("count(*) AS n_users"))
        frequent_itemsets = materialize(counts.filter(f"n_users >= {min_support}"))
        levels.append(
            frequent_itemsets.select(
                sort_array(array(*item_cols)).alias("items"), "n_users"
            )
        )
        if size == max_size or get_size(frequent_itemsets).rows <= size:
            break
        candidates = lookup(candidates, frequent_itemsets, item_cols, "left_semi")
    return reduce(DataFrame.union, levels)


def estimate_frequent_pairs(
    ratings: DataFrame, min_share: float = 0.005, sample_support: int = 2_000
) -> DataFrame:
    """Return ``(item_id, other_item_id, est_users)`` for pairs rated by roughly ``min_share`` of users or more.

    Pairs are counted on a hash-based sample of users, sized so that a pair at the threshold appears about
    ``sample_support`` times. Its relative error is then ``1 / sqrt(sample_support)``, 2.2% by default,
    and the pairing cost stops growing with the data. With too few users to need sampling, the counts are exact.
    """
    user_items = filter_complete_ratings(ratings).select("user_id", "item_id")
    n_users = user_items.select(
        hll_sketch_estimate(hll_sketch_agg(xxhash64("user_id"), 16))
    ).first()[0]
    sample_rate = min(1.0, sample_support / max(min_share * n_users, 1))
    sample = user_items.filter(hash_fraction("user_id") < sample_rate).distinct()
    pairs = frequent_pairs(sample, math.ceil(min_share * n_users * sample_rate)).filter(
        "item_id < other_item_id"
    )
    return pairs.selectExpr(
        "item_id", "other_item_id", f"bigint(round(cnt / {sample_rate}D)) AS est_users"
    )
