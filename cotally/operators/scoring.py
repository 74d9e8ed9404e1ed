"""Score items by multiplying user vectors by a co-occurrence matrix.

``score(u, i)`` is the sum of ``rating(u, j) * cnt(j, i)`` over the items ``j`` that ``u`` rated. A user's
*candidates* are the unrated items with at least one term in that sum.

A join on ``j`` followed by an aggregation would shuffle every term, hundreds per rating, and send all raters
of a popular item to one task. This module uses block matrix multiplication instead. Users are hash-partitioned
into groups of bounded size. Each group receives the matrix rows it needs once, split into column stripes if
there are too many cells. Each (group, stripe) pair is a tile. A tile's scores are final, so terms are never
shuffled and top-k filtering happens before any scores leave the task.

*Heavy* users, whose ratings would overflow a group, are excluded from the tiles. A single user reads each cell
only once, so the join and aggregation are cheaper for these users and distribute their work across all tasks.

Vectors from :func:`partition_by_user_group` are already partitioned by group. When each group is a single tile,
that partitioning is reused and only the matrix rows are shuffled or broadcast.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    desc,
    expr,
    lit,
    row_number,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from cotally import limits
from cotally.operators.cooccurrence import FactoredMatrix
from cotally.operators.joins import (
    broadcast_if_small,
    fan_out_join,
    detect_hot_keys,
    is_small,
    lookup,
    skew_join,
)
from cotally.operators.partitioning import (
    hash_block_id,
    explode_block_ids,
    get_task_count,
)
from cotally.operators.quantiles import SUMMARY_SCHEMA, summary_of
from cotally.operators.ranking import top_k_per_group
from cotally.operators.sampling import hash_fraction
from cotally.operators.score_tiles import Scores, Tile, coalesce_batches
from cotally.sources.scratch import (
    PartitionSpec,
    materialize,
    materialize_partitioned,
    get_partition_spec,
    get_size,
)

Matrix = DataFrame | FactoredMatrix

# Below this many ratings and cells per group, task overhead outweighs the extra parallelism.
_MIN_GROUP_ROWS = 10_000
# Number of groups one task replicates a matrix row to when the matrix is too large to broadcast.
_GROUPS_PER_ROW_COPY = 64
# Ratings sampled per full group to estimate the number of groups.
_SAMPLES_PER_GROUP = 1_000

_MAX_TASKS = 100_000
_SCORES_PER_SUMMARY = 4_000_000


def partition_by_user_group(vectors: DataFrame) -> DataFrame:
    """Materialize the vectors with one ``user_group`` per partition, so that pairing and scoring share a shuffle.

    Sizes are estimated from a hash-based sample, which Spark pushes down to the scan, before any aggregation by user
    and item. The estimates only affect partitioning. A heavy user would not fit in any group, so if there is one the
    vectors are materialized without repartitioning.
    """
    spark = vectors.sparkSession
    rows_per_group = limits.TILE_RATINGS.of(spark)
    fraction = min(_SAMPLES_PER_GROUP / rows_per_group, 1.0)
    counts = (
        vectors.filter(hash_fraction("user_id", "item_id") < fraction)
        .groupBy("user_id")
        .count()
    )
    n_ratings, max_basket_size = (
        (n or 0) / fraction
        for n in counts.selectExpr("sum(count)", "max(count)").first()
    )
    if max_basket_size > rows_per_group / 2:
        return materialize(vectors)
    spec = PartitionSpec(
        "user_group", max(get_task_count(spark), math.ceil(n_ratings / rows_per_group))
    )
    return materialize_partitioned(with_user_group(vectors, spec), spec)


def with_user_group(df: DataFrame, spec: PartitionSpec) -> DataFrame:
    """Add the group that :func:`partition_by_user_group` assigns to each row's user."""
    return df.withColumn(spec.column, hash_block_id(["user_id"], spec.n_parts))


def all_scores(
    vectors: DataFrame,
    matrix: Matrix,
    with_zeros: bool = False,
    ordered: bool = False,
    catalogue: DataFrame | None = None,
) -> DataFrame:
    """Return ``(user_id, item_id, score)`` for every candidate of every user.

    ``with_zeros`` adds a score of 0 for all other unrated items in ``catalogue`` (by default, the matrix's items).
    ``ordered`` returns rows sorted by user and item. It range-partitions users, which usually avoids a global sort.
    """
    product = _TiledProduct(vectors, matrix, with_zeros, ordered, catalogue)
    scores = product.scores(lambda tile: tile.all_scores(with_zeros))
    return (
        scores.orderBy("user_id", "item_id")
        if ordered and product.splits_users
        else scores
    )


def score_top_items(
    vectors: DataFrame, matrix: Matrix, k: int = 10, decimals: int | None = None
) -> DataFrame:
    """Return ``(user_id, rank, item_id, score)`` for each user's top ``k`` candidates; ties go to the lower item id.

    With ``decimals``, scores of the same sign are tied if they are equal when rounded to that many places.
    """
    product = _TiledProduct(vectors, matrix)
    local_top_k = product.scores(
        lambda tile: tile.best_per_user(k, decimals), ranked=not product.splits_users
    )
    if not product.splits_users:
        return local_top_k
    sort_key = expr(
        "score" if decimals is None else f"rint(score * 1e{decimals}) - int(score <= 0)"
    )
    return top_k_per_group(local_top_k, ["user_id"], [sort_key.desc(), "item_id"], k)


def score_top_users(vectors: DataFrame, matrix: Matrix, k: int = 10) -> DataFrame:
    """Return ``(item_id, rank, user_id, score)`` for each item's top ``k`` users; ties go to the lower user id."""
    local_top_k = _TiledProduct(vectors, matrix).scores(
        lambda tile: tile.best_per_item(k)
    )
    return top_k_per_group(local_top_k, ["item_id"], [desc("score"), "user_id"], k)


def summarise_scores(vectors: DataFrame, matrix: Matrix) -> DataFrame:
    """Summarise the candidate scores for :func:`cotally.operators.quantiles.estimate_percentiles`."""

    def summarise(batches: Iterator[tuple[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        return (
            summary_of(scores)
            for (scores,) in coalesce_batches(batches, _SCORES_PER_SUMMARY)
        )

    def summarise_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return summarise((batch["score"].to_numpy(),) for batch in batches)

    product = _TiledProduct(vectors, matrix)
    summaries = product.map_tiles(
        lambda tile: summarise(tile.score_values()), SUMMARY_SCHEMA
    )
    if product.heavy_scores is None:
        return summaries
    return summaries.union(
        product.heavy_scores.select("score").mapInArrow(summarise_rows, SUMMARY_SCHEMA)
    )


class _TiledProduct:
    """Ratings and matrix rows, keyed by ``(item_id, hub)`` and partitioned into tiles.

    ``hub`` is 0 for real items. A hub is treated as a synthetic item: its matrix row is its basket, and a user's
    rating of it is the weighted sum of their ratings in that basket.
    """

    def __init__(
        self,
        vectors: DataFrame,
        matrix: Matrix,
        with_zeros: bool = False,
        by_range: bool = False,
        catalogue: DataFrame | None = None,
    ):
        spark = vectors.sparkSession
        vectors, spec = materialize(vectors), get_partition_spec(vectors)
        cells, hubs = (
            matrix if isinstance(matrix, FactoredMatrix) else FactoredMatrix(matrix)
        )
        rating_columns = "user_id", "item_id", "0 AS hub", "double(rating) AS rating"
        ratings = vectors.selectExpr(*rating_columns)
        cells = cells.selectExpr(
            "item_id", "0 AS hub", "other_item_id", "double(cnt) AS cnt"
        )
        if hubs is not None:
            hub_ratings, hub_cells = _hubs_as_items(vectors, hubs)
            vectors = ratings = materialize(ratings.union(hub_ratings))
            cells = cells.union(hub_cells)

        self._cells = materialize(cells)
        self._zeros = None
        if with_zeros:
            all_items = catalogue or self._cells.select("other_item_id").distinct()
            self._zeros = all_items.toDF("other_item_id").withColumn("cnt", lit(0.0))

        n_ratings = get_size(vectors).rows
        n_cells = get_size(self._cells).rows
        heavy_threshold = math.ceil(limits.TILE_RATINGS.of(spark) / 2)
        heavy_users = (
            detect_hot_keys(ratings, ["user_id"], heavy_threshold)
            if n_ratings > heavy_threshold
            else None
        )
        self.heavy_scores = None
        if heavy_users is not None:
            self.heavy_scores = self._scores_by_join(
                materialize(ratings.join(heavy_users, "user_id", "left_semi"))
            )
            ratings = ratings.join(heavy_users, "user_id", "left_anti")

        self._n_groups = max(
            math.ceil(n_ratings / limits.TILE_RATINGS.of(spark)),
            min(get_task_count(spark), (n_ratings + n_cells) // _MIN_GROUP_ROWS + 1),
        )
        self._parts = None
        can_colocate = spec and heavy_users is None and not (with_zeros or by_range)
        if by_range:
            range_partitioned = ratings.repartitionByRange(self._n_groups, "user_id")
            self._ratings = materialize(
                range_partitioned.withColumn("user_group", spark_partition_id())
            )
        elif can_colocate and hubs is None and spec.n_parts <= 2 * self._n_groups:
            # Reuse the existing partitions as tiles, unless the table is small enough to need far fewer.
            self._parts, self._n_groups = spec, spec.n_parts
            self._ratings = vectors.selectExpr(*rating_columns, "user_group")
        else:
            self._ratings = ratings.withColumn(
                "user_group", hash_block_id(["user_id"], self._n_groups)
            )
        self._needed = self._ratings.select("item_id", "hub", "user_group").distinct()

        self._stripes, self._most_stripes, self._n_tiles = None, 1, self._n_groups
        if n_cells > limits.TILE_CELLS.of(spark) or catalogue is not None:
            self._plan_stripes(limits.TILE_CELLS.of(spark))
        self.splits_users = self._stripes is not None or heavy_users is not None
        if can_colocate and hubs is not None and self._stripes is None:
            # Hub ratings enlarge the groups, so repartition the ratings, keeping the matrix rows out of that shuffle.
            self._parts = PartitionSpec("user_group", self._n_groups)
            self._ratings = self._parts.deal(self._ratings)
        self._in_place = self._parts is not None and self._stripes is None

    def scores(
        self, score_fn: Callable[[Tile], Iterator[Scores]], ranked: bool = False
    ) -> DataFrame:
        """Apply ``score_fn`` to each tile and union the results with all scores for heavy users."""
        rank = ["0 AS rank"] if ranked else []
        schema = self._ratings.selectExpr(
            "user_id", *rank, "item_id", "rating AS score"
        ).schema
        tile_scores = self.map_tiles(
            lambda tile: tile.with_ids(score_fn(tile), ranked), schema
        )
        return (
            tile_scores
            if self.heavy_scores is None
            else tile_scores.union(self.heavy_scores)
        )

    def map_tiles(
        self, func: Callable[[Tile], Iterator[pa.RecordBatch]], schema: StructType | str
    ) -> DataFrame:
        def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from func(Tile(pa.Table.from_batches(list(batches))))

        if self._in_place:
            return self.tile_rows().groupBy("tile").applyInArrow(process_tile, schema)
        n_tasks = min(self._n_tiles, _MAX_TASKS)
        # Unstriped groups are evenly sized, so assign each task a contiguous range of them. Hashing would cause skew.
        range_id = expr(f"int(tile * {n_tasks} DIV {self._n_tiles})")
        rows = self.tile_rows().withColumn(
            "task",
            range_id if self._stripes is None else hash_block_id(["tile"], n_tasks),
        )
        return (
            rows.repartitionById(n_tasks, "task")
            .groupBy("task", "tile")
            .applyInArrow(process_tile, schema)
        )

    def tile_rows(self) -> DataFrame:
        """Return the ratings (non-null ``user_id``) and matrix rows (non-empty cell arrays), tagged by ``tile``."""
        if self._in_place:
            return self._beside_ratings(self._matrix_rows())
        # Use empty arrays rather than nulls: Spark's Arrow writer takes quadratic time on consecutive null arrays.
        ratings = self._with_stripes(self._ratings).selectExpr(
            "*", "array() AS other_item_id", "array() AS cnt"
        )
        matrix_rows = self._with_stripes(self._matrix_rows()).withColumn(
            "stripe", expr("stripe % n_stripes")
        )
        rows = ratings.withColumn("stripe", explode_block_ids("n_stripes")).unionByName(
            matrix_rows, True
        )
        tile_expr = f"user_group * {self._most_stripes}L + stripe AS tile"
        return rows.selectExpr(tile_expr, "* EXCEPT (user_group, stripe, n_stripes)")

    def _beside_ratings(self, matrix_rows: DataFrame) -> DataFrame:
        """Join each matrix row to its item's first rating in each group. Unlike a union, this keeps partitioning."""
        if is_small(self._cells):
            join_keys, matrix_rows = ["item_id", "hub"], broadcast(matrix_rows)
        else:
            join_keys, matrix_rows = ["user_group", "item_id", "hub"], self._parts.deal(
                matrix_rows
            ).hint("merge")
        rater_no = row_number().over(
            Window.partitionBy("user_group", "item_id", "hub").orderBy("item_id")
        )
        ratings = self._ratings.withColumn("rater_no", rater_no)
        join_condition = [expr(f"rated.{key} = matrix.{key}") for key in join_keys] + [
            expr("rater_no = 1")
        ]
        joined = ratings.alias("rated").join(
            matrix_rows.alias("matrix"), join_condition, "left"
        )
        cells = (
            f"coalesce({name}, array()) AS {name}" for name in ("other_item_id", "cnt")
        )
        return joined.selectExpr(
            "rated.user_group AS tile",
            "user_id",
            "rated.item_id",
            "rated.hub",
            "rating",
            *cells,
        )

    def _plan_stripes(self, cells_per_tile: int) -> None:
        """Set each group's stripe count from the cells it needs. Powers of two let all share the finest striping."""
        self._zeros = self._zeros and materialize(self._zeros)
        n_zeros = get_size(self._zeros).rows if self._zeros else 0
        if get_size(self._cells).rows + n_zeros <= cells_per_tile:
            return
        self._needed = materialize(self._needed)
        row_lengths = self._cells.groupBy("item_id", "hub").agg(
            expr("count(*) AS n_cells")
        )
        n_tiles = (
            f"greatest((coalesce(sum(n_cells), 0) + {n_zeros}) / {cells_per_tile}, 1)"
        )
        groups = lookup(self._needed, row_lengths, ["item_id", "hub"], "left").groupBy(
            "user_group"
        )
        stripes = materialize(
            groups.agg(expr(f"int(pow(2, ceil(log2({n_tiles})))) AS n_stripes"))
        )
        max_stripes, total_stripes = stripes.selectExpr(
            "max(n_stripes)", "sum(n_stripes)"
        ).first()
        if max_stripes and max_stripes > 1:
            self._stripes, self._most_stripes, self._n_tiles = (
                stripes,
                max_stripes,
                total_stripes,
            )

    def _with_stripes(self, df: DataFrame) -> DataFrame:
        if self._stripes is None:
            return df.withColumn("n_stripes", lit(1))
        return df.join(broadcast_if_small(self._stripes), "user_group")

    def _matrix_rows(self) -> DataFrame:
        """Return the matrix rows each group needs, as parallel item and count arrays per stripe.

        Groups scored in place share a small matrix by broadcast, so it is not replicated for them.
        """
        rows = self._nested(self._cells, "item_id", "hub")
        if not is_small(self._cells):
            rows = skew_join(
                self._needed,
                materialize(rows),
                ["item_id", "hub"],
                block=_GROUPS_PER_ROW_COPY,
            )
        elif not self._in_place:
            rows = self._needed.join(broadcast(rows), ["item_id", "hub"])
        if self._zeros is None:
            return rows
        # An extra row with a null item_id lists the items each tile must output even if they have no terms.
        return rows.unionByName(
            self._nested(self._zeros).withColumn(
                "user_group", explode_block_ids(self._n_groups)
            ),
            True,
        )

    def _nested(self, cells: DataFrame, *row_keys: str) -> DataFrame:
        striped = cells.groupBy(
            *row_keys,
            hash_block_id(["other_item_id"], self._most_stripes).alias("stripe"),
        )
        return striped.agg(
            expr("collect_list(struct(other_item_id, cnt)) AS cells")
        ).select(*row_keys, "stripe", "cells.other_item_id", "cells.cnt")

    def _scores_by_join(self, ratings: DataFrame) -> DataFrame:
        """Compute ``(user_id, item_id, score)`` with a join, partially aggregating terms before the shuffle."""
        terms = fan_out_join(self._cells, ratings, ["item_id", "hub"]).selectExpr(
            "user_id", "other_item_id", "rating * cnt"
        )
        if self._zeros is not None:
            users = ratings.selectExpr("user_id", "0 AS hub").distinct()
            zeros = fan_out_join(
                materialize(self._zeros.withColumn("hub", lit(0))), users, ["hub"]
            )
            terms = terms.union(zeros.select("user_id", "other_item_id", "cnt"))
        sums = (
            terms.toDF("user_id", "item_id", "term")
            .groupBy("user_id", "item_id")
            .agg(expr("sum(term) AS score"))
        )
        return sums.join(ratings.filter("hub = 0"), ["user_id", "item_id"], "left_anti")


def _hubs_as_items(vectors: DataFrame, hubs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the users' hub ratings and the hubs' matrix cells. An arbitrary item provides their dummy ``item_id``."""
    dummy_id = lit(hubs.first().item_id).cast(hubs.schema["item_id"].dataType)
    overlaps = fan_out_join(
        vectors.select("user_id", "item_id", "rating"), hubs, ["item_id"]
    )
    ratings = overlaps.groupBy("user_id", "hub").agg(
        expr("sum(double(rating) * weight) AS rating")
    )
    return ratings.select("user_id", dummy_id, "hub", "rating"), hubs.select(
        dummy_id, "hub", "item_id", "weight"
    )
