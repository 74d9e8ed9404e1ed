"""Item association queries: the co-occurrence matrix, similarities and the item graph."""

from pyspark.sql import DataFrame, SparkSession

from cotally.jobs.merges import (
    HALF_MATRIX,
    delete_users,
    merge_cooccurrence,
    read_stored_matrix,
)
from cotally.operators import (
    cooccurrence,
    groups,
    item_neighbours,
    item_sets,
    ratings,
    walks,
)
from cotally.operators.embeddings import fit_item_vectors
from cotally.plans.ratings import user_vectors
from cotally.sources.scratch import materialize, new_scratch_path
from cotally.sources.store import Store
from cotally.sources.tables import read_table, split_latest_batch, stream_table
from cotally.streaming.ratings import track_cooccurrence


def item_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-occurrence matrix with one row per non-zero cell."""
    return cooccurrence.cooccurrence(user_vectors(spark, data_dir))


def cooccurring_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item in the co-occurrence matrix with its neighbour count and total weight."""
    return cooccurrence.matrix_items(
        cooccurrence.factored_cooccurrence(user_vectors(spark, data_dir))
    )


def also_rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 co-occurring items for each item."""
    return item_neighbours.top_cooccurring_items(user_vectors(spark, data_dir))


def cooccurrence_recent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence from each user's 20 most recently rated items, so heavy users cannot dominate."""
    return cooccurrence.recent_cooccurrence(read_table(spark, data_dir, "ratings"))


def item_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confidence and lift of each item pair, to adjust co-occurrence for popularity."""
    return item_neighbours.pair_lift(user_vectors(spark, data_dir))


def item_cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's 10 nearest neighbours by cosine similarity of their ratings."""
    return item_neighbours.cosine_neighbours(user_vectors(spark, data_dir))


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of size 2 to 4 rated by at least 5 users and at least 0.5% of all users."""
    return item_sets.find_frequent_itemsets(user_vectors(spark, data_dir)).selectExpr(
        "array_join(CAST(items AS array<string>), ',') AS item_set",
        "size(items) AS n_items",
        "n_users",
    )


def approx_frequent_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs rated by roughly 0.5% of users or more, without computing the full matrix."""
    return item_sets.estimate_frequent_pairs(read_table(spark, data_dir, "ratings"))


def parts_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5 parts that most often appear in the same order as each part."""
    line_items = read_table(spark, data_dir, "lineitem")
    orders = ratings.build_user_vectors(
        line_items.selectExpr(
            "l_orderkey AS user_id", "l_partkey AS item_id", "1 AS rating"
        )
    )
    neighbours = item_neighbours.top_cooccurring_items(orders.drop("rating"), k=5)
    return neighbours.toDF("part_id", "rank", "other_part_id", "cnt")


def cooccurrence_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the matrix of the earlier batches, merge the latest batch, and return each cell's old and new count."""
    store = Store(spark, new_scratch_path(spark, "cooccurrence"))
    earlier_batches, latest_batch = split_latest_batch(
        read_table(spark, data_dir, "ratings")
    )
    merge_cooccurrence(store, "earlier", earlier_batches)
    before = store.read(HALF_MATRIX).withColumnRenamed("cnt", "old_cnt")
    merge_cooccurrence(store, "newest", latest_batch)
    after = store.read(HALF_MATRIX).join(before, ["item_id", "other_item_id"], "left")
    return cooccurrence.symmetrize(after).selectExpr(
        "item_id", "other_item_id", "coalesce(old_cnt, 0) AS old_cnt", "cnt"
    )


def erase_users_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store all ratings and their matrix, delete the target users, and return remaining cells' old and new counts."""
    store = Store(spark, output or new_scratch_path(spark, "cooccurrence"))
    merge_cooccurrence(store, "all ratings", read_table(spark, data_dir, "ratings"))
    before = materialize(store.read(HALF_MATRIX).withColumnRenamed("cnt", "old_cnt"))
    delete_users(store, read_table(spark, data_dir, "target_users"))
    return cooccurrence.symmetrize(
        before.join(store.read(HALF_MATRIX), ["item_id", "other_item_id"])
    )


def stream_cooccurrence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process the rating files as a stream and return the stored matrix."""
    output = output or new_scratch_path(spark, "cooccurrence")
    track_cooccurrence(
        stream_table(spark, data_dir, "ratings"), output
    ).awaitTermination()
    return read_stored_matrix(Store(spark, output))


def item_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the item graph. Co-occurrence recommendations never cross components."""
    return groups.find_item_components(user_vectors(spark, data_dir))


def item_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's graph community, identified by its smallest item ID, and the community's size."""
    return groups.detect_communities(user_vectors(spark, data_dir))


def item_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's centrality in the co-occurrence graph with 20 PageRank iterations."""
    return walks.pagerank(user_vectors(spark, data_dir))


def item_vectors_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train embeddings for items in at least 5 baskets. Items that share baskets get similar vectors."""
    return fit_item_vectors(user_vectors(spark, data_dir))
