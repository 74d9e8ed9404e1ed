"""Find similar users for every user, using MinHash LSH banding (Broder, 1997) with exact verification.

Two users hash to the same bucket of a band with probability ``similarity ** band_width``. Only users
who share a bucket are compared, so an item that everyone rated does not make everyone a candidate.
A basket is shuffled once per band, and the number of bands does not grow with the user count. Pairs are
verified in the task that holds their bucket, so no candidates are shuffled, only each user's top matches.

Bands are processed in rounds, and only users who still need matches are queried in the next round.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, dense_rank, desc, expr, lit

from cotally import limits
from cotally.functions.vectors import from_matrix
from cotally.operators.basket_tiles import MATCHES_SCHEMA, search_tile
from cotally.operators.joins import fan_out_join, detect_hot_keys, lookup
from cotally.operators.partitioning import (
    hash_block_id,
    explode_block_ids,
    get_task_count,
)
from cotally.operators.ratings import count_items_per_user
from cotally.sources.scratch import materialize, get_size

# Another hash per band would multiply the band count and shuffle size, only to save much cheaper comparisons.
_MAX_BAND_WIDTH = 4

_BANDS_PER_ROUND = 48

# Above this user count, most users find their matches within a few bands, so the first rounds end at these offsets.
_LARGE_USER_COUNT = 32_768
_EARLY_ROUND_ENDS = (2, 12)


def find_similar_users(
    vectors: DataFrame,
    threshold: float = 0.5,
    k: int = 5,
    min_items: int = 5,
    recall: float = 0.95,
) -> DataFrame:
    """Return up to ``k`` matches ``(user_id, other_user_id, similarity)`` per user with at least ``min_items`` items.

    A match has a Jaccard similarity of at least ``threshold``, and the value returned is exact. For a
    user left with fewer than ``k`` matches, each match is found with probability at least ``recall``.
    """
    spark = vectors.sparkSession
    vectors = materialize(vectors)
    basket_sizes = materialize(
        count_items_per_user(vectors).filter(f"n_items >= {min_items}")
    )
    user_items = lookup(vectors.select("user_id", "item_id"), basket_sizes, ["user_id"])
    max_array_size = limits.PAIR_BLOCK.of(spark)
    band_width = min(
        max(round(math.log10(get_size(basket_sizes).rows + 1)), 3), _MAX_BAND_WIDTH
    )
    n_bands = max(
        math.ceil(-math.log(1 - recall) / threshold**band_width), _BANDS_PER_ROUND
    )
    # Multiplying a well-mixed hash by a random odd number is a cheap permutation of it.
    bands = np.random.default_rng(0).integers(
        2**64, size=(n_bands, band_width), dtype=np.uint64
    ) | np.uint64(1)

    # Surrogate keys follow user id order, so ties break the same way with either key.
    baskets = materialize(
        user_items.filter(f"n_items <= {max_array_size}")
        .repartitionByRange(get_task_count(spark, get_size(vectors).rows), "user_id")
        .groupBy("user_id")
        .agg(expr("collect_list(item_id) AS items"))
        .sortWithinPartitions("user_id")
        .selectExpr(
            "user_id AS name",
            "monotonically_increasing_id() AS user_id",
            "sort_array(items) AS items",
        )
    )
    id_mapping = materialize(baskets.select("user_id", "name"))
    matches = _join_both_users(
        _match_in_rounds(baskets.drop("name"), bands, threshold, k), id_mapping
    ).selectExpr("name AS user_id", "other_name AS other_user_id", "similarity")
    if get_size(baskets).rows < get_size(basket_sizes).rows:
        matches = matches.union(
            _match_large_baskets(user_items, max_array_size, threshold)
        )
    return _top_k_matches(matches, k).drop("rank")


def _lsh_buckets(bands: np.ndarray) -> Column:
    """Return an array column with the LSH bucket of ``items`` for each band."""

    @arrow_udf("array<int>")
    def compute_buckets(item_hashes: pa.Array) -> pa.Array:
        hashes = item_hashes.flatten().to_numpy().view(np.uint64)
        starts = item_hashes.offsets.to_numpy()[:-1] - item_hashes.offsets[0].as_py()
        minhashes = (
            np.minimum.reduceat(band[:, None] * hashes, starts, axis=1)
            for band in bands
        )
        return from_matrix(
            np.stack([band.sum(axis=0) for band in minhashes], axis=1).astype(np.int32)
        )

    return compute_buckets(expr("transform(items, item -> xxhash64(item))"))


def _match_in_rounds(
    baskets: DataFrame, bands: np.ndarray, threshold: float, k: int
) -> DataFrame:
    """Compare query users (those with fewer than ``k`` matches) with the other members of their buckets.

    A bucket with more query users than fit in a tile is first salted into sub-buckets, which matches its many similar
    users at linear cost. Only users who still need matches are then compared with the full bucket.
    """
    spark = baskets.sparkSession
    n_users, mean_items = baskets.selectExpr(
        "count(*)", "coalesce(avg(size(items)), 1)"
    ).first()
    tile_size = math.ceil(limits.TILE_RATINGS.of(spark) / mean_items)

    def search(tile: pa.Table) -> pa.Table:
        return search_tile(tile, threshold, k)

    def update_matches(
        matches: DataFrame, members: DataFrame, n_members: int
    ) -> DataFrame:
        n_tasks = get_task_count(spark, n_members)
        tile = hash_block_id(["bucket"], max(math.ceil(n_members / tile_size), n_tasks))
        tiles = (
            members.withColumn("tile", tile)
            .repartitionById(n_tasks, "tile")
            .groupBy("tile")
        )
        return materialize(
            _top_k_matches(
                matches.drop("rank").union(tiles.applyInArrow(search, MATCHES_SCHEMA)),
                k,
            )
        )

    def detect_hot_buckets(members: DataFrame) -> DataFrame | None:
        return (
            detect_hot_keys(members.select("bucket", "user_id"), ["bucket"], tile_size)
            if n_users > tile_size
            else None
        )

    matches = spark.createDataFrame([], f"{MATCHES_SCHEMA}, rank int").limit(0)
    early_ends = _EARLY_ROUND_ENDS if n_users > _LARGE_USER_COUNT else ()
    for round_bands in np.split(
        bands, [*early_ends, *range(_BANDS_PER_ROUND, len(bands), _BANDS_PER_ROUND)]
    ):
        n_members = n_users * len(round_bands)
        repartitioned = baskets.repartition(get_task_count(spark, n_members), "user_id")
        members = _build_bucket_members(repartitioned, round_bands, matches, k)
        if (hot_buckets := detect_hot_buckets(members)) is not None:
            if (
                hot_query_buckets := detect_hot_buckets(members.filter("searches"))
            ) is not None:
                salted_key = F.hash(
                    "bucket", hash_block_id(["bucket", "user_id"], "n_blocks")
                )
                salted = (
                    members.filter("searches")
                    .join(hot_query_buckets, "bucket")
                    .withColumn("bucket", salted_key)
                    .drop("n_blocks")
                )
                matches = update_matches(matches, salted, n_members)
                members = _build_bucket_members(repartitioned, round_bands, matches, k)
                hot_query_buckets = detect_hot_buckets(members.filter("searches"))
            members = _split_skewed_buckets(members, hot_buckets, hot_query_buckets)
        matches = update_matches(matches, members, n_members)
    return matches


def _build_bucket_members(
    baskets: DataFrame, bands: np.ndarray, matches: DataFrame, k: int
) -> DataFrame:
    """Return ``(bucket, user_id, items, searches)`` per user and band. Users with ``k`` matches are candidates only."""
    completed = matches.filter(f"rank = {k}").select("user_id", "rank").hint("merge")
    flagged = baskets.join(completed, "user_id", "left").selectExpr(
        "user_id", "items", "rank IS NULL AS searches"
    )
    bucketed = materialize(flagged.withColumn("buckets", _lsh_buckets(bands)))
    return bucketed.selectExpr("explode(buckets) AS bucket", *flagged.columns)


def _split_skewed_buckets(
    members: DataFrame, hot_buckets: DataFrame, hot_query_buckets: DataFrame | None
) -> DataFrame:
    """Split the members of ``hot_buckets`` and the query users of ``hot_query_buckets`` into blocks.

    Each (query block, member block) pair gets its own bucket.
    """
    n_blocks = "coalesce(n_blocks, 1)"
    df = members.withColumn("turn", lit(0))
    if hot_query_buckets is not None:
        df = members.join(hot_query_buckets, "bucket", "left").withColumn(
            "turn", explode_block_ids(n_blocks)
        )
        in_query_block = col("turn") == hash_block_id(["user_id"], n_blocks)
        df = df.withColumn("searches", col("searches") & in_query_block).drop(
            "n_blocks"
        )
    return (
        df.join(hot_buckets, "bucket", "left")
        .withColumn("own", hash_block_id(["bucket", "user_id"], n_blocks))
        .withColumn(
            "block",
            expr(
                f"explode(if(searches, sequence(0, int({n_blocks}) - 1), array(own)))"
            ),
        )
        .withColumn("bucket", F.hash("bucket", "turn", "block"))
        .select(*members.columns)
    )


def _match_large_baskets(
    user_items: DataFrame, max_array_size: int, threshold: float
) -> DataFrame:
    """Run an exact similarity join for baskets too large for one row; only other large baskets can match them."""
    large_baskets = user_items.filter(f"n_items > {max_array_size}")
    candidates = user_items.filter(
        f"n_items >= {max_array_size * threshold}"
    ).selectExpr("item_id", "user_id AS other_user_id", "n_items AS other_n_items")
    return _symmetrize_matches(
        fan_out_join(candidates, large_baskets, ["item_id"])
        .filter("(other_n_items, other_user_id) < (n_items, user_id)")
        .groupBy("user_id", "other_user_id")
        .agg(expr("count(*) / (max(n_items + other_n_items) - count(*)) AS similarity"))
        .filter(col("similarity") >= threshold)
    )


def _join_both_users(pairs: DataFrame, users: DataFrame) -> DataFrame:
    return lookup(
        lookup(pairs, users, ["user_id"]),
        users,
        ["other_user_id"],
        prefix="other_",
        skewed_like=pairs,
    )


def _symmetrize_matches(matches: DataFrame) -> DataFrame:
    both_directions = "stack(2, user_id, other_user_id, other_user_id, user_id) AS (user_id, other_user_id)"
    return matches.selectExpr(both_directions, "similarity")


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return each user's top ``k`` distinct matches. Duplicates share a rank, so tasks can prune before the shuffle."""
    rank = dense_rank().over(
        Window.partitionBy("user_id").orderBy(desc("similarity"), "other_user_id")
    )
    return matches.withColumn("rank", rank).filter(f"rank <= {k}").distinct()
