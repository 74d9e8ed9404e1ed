"""A latent-factor model of ratings, fitted by variational alternating least squares (Lim and Teh, 2007).

A rating is predicted as ``mean + user offset + item offset + user factors . item factors``. Each side is a ridge
regression on the other that accounts for the other's posterior uncertainty. The regularisation penalties are estimated
during fitting, so they suit any scale and density of ratings without tuning.

Spark ML's ALS has no offsets, needs 32-bit ids and solves a popular item from all its ratings in one task. Here the
normal equations are plain sums, which Spark computes with partial aggregation regardless of skew.

Users are partitioned into tiles once. In each iteration a tile receives only the rows of the items its users rated,
solves its users and returns one partial sum per item, so neither ratings nor users are shuffled again.
"""

import math
import warnings
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, greatest, least, lit

from cotally import limits
from cotally.errors import NotConvergedWarning
from cotally.functions.vectors import from_matrix, to_matrix
from cotally.operators.factor_tiles import (
    Ridge,
    Solution,
    item_sums,
    build_normal_equations,
    user_weights,
)
from cotally.operators.joins import detect_hot_keys, lookup
from cotally.operators.partitioning import hash_block_id, get_task_count
from cotally.sources.scratch import materialize, get_size

# Noise floor as a fraction of the rating variance; it keeps the penalties positive even in a perfect fit.
_MIN_NOISE = 0.01

# Maximum number of raters for a rare item, and of items for a small basket.
_FEW = 128


class FactorModel(NamedTuple):
    """A fitted model. ``users`` and ``items`` hold an id, ``offset`` and ``factors``; the rest are rating statistics."""

    users: DataFrame
    items: DataFrame
    mean: float | None
    lowest: float | None
    highest: float | None


class _SideState(NamedTuple):
    """Current fit of the user side or the item side of the model.

    ``table`` holds each id's ``weights`` (the offset followed by the factors) and, for items, their ``moments``.
    ``variances`` is the mean square of each weight, ``complexity`` the KL divergence from the prior in nats, and
    ``sq_error`` the expected squared error over all ratings.
    """

    table: DataFrame
    variances: np.ndarray
    complexity: float
    sq_error: float


class _Tiles(NamedTuple):
    """Ratings partitioned into tiles.

    ``baskets`` is ``(tile, user_id, items, excess)``, and ``uses`` maps tiles to items as ``(used_by, item_id)``.
    Users with too many ratings for a tile keep one row per rating in ``heavy`` and are fitted by distributed joins.
    """

    baskets: DataFrame
    uses: DataFrame
    n_tasks: int
    heavy: DataFrame | None


def fit_factors(
    vectors: DataFrame,
    rank: int = 4,
    tolerance: float = 0.002,
    max_iterations: int = 50,
    seed: int = 42,
) -> FactorModel:
    """Fit the model to user vectors until the evidence lower bound gains less than ``tolerance`` nats per rating.

    Warns if it does not converge within ``max_iterations``. Users and items with few ratings stay near the mean.
    """
    if rank < 1 or max_iterations < 1:
        raise ValueError("rank and max_iterations must be positive")
    vectors = materialize(vectors)
    n_ratings = max(get_size(vectors).rows, 1)
    summary = vectors.selectExpr(
        "avg(rating)", "min(rating)", "max(rating)", "stddev_pop(rating)"
    ).first()
    mean, scale = summary[0], summary[3] or 1.0
    ratings = vectors.selectExpr(
        "user_id", "item_id", f"(rating - {mean or 0}D) / {scale}D AS excess"
    )

    def build_ridge(side: _SideState, other: _SideState) -> Ridge:
        return Ridge(side.variances, other.sq_error / n_ratings + _MIN_NOISE)

    users = items = _SideState(
        _init_item_factors(ratings, rank, seed),
        np.array([1 / 4] + [1 / 8] * rank),
        0.0,
        n_ratings / 2,
    )
    loss = math.inf
    with _partition_into_tiles(ratings, n_ratings) as tiles:
        for _ in range(max_iterations):
            users, equations = _fit_users(tiles, items.table, build_ridge(users, items))
            item_solutions = _solve_normal_equations(
                equations, "item_id", build_ridge(items, users)
            )
            items = _build_side_state(
                item_solutions, item_solutions, build_ridge(items, users)
            )
            data_loss = math.log(items.sq_error / n_ratings + _MIN_NOISE) / 2
            prev_loss, loss = (
                loss,
                data_loss + (users.complexity + items.complexity) / n_ratings,
            )
            if prev_loss - loss < tolerance:
                break
        else:
            warnings.warn(
                f"the factors were still improving after {max_iterations} iterations",
                NotConvergedWarning,
                2,
            )
        user_table = materialize(users.table)

    offset = f"weights[0] * {scale}D AS offset"
    factors = (
        f"transform(slice(weights, 2, {rank}), x -> x * {math.sqrt(scale)}D) AS factors"
    )
    tables = user_table.selectExpr("user_id", offset, factors), items.table.selectExpr(
        "item_id", offset, factors
    )
    return FactorModel(*tables, *summary[:3])


def predict(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Add ``known`` and ``predicted`` to ``(user_id, item_id)`` rows. An unknown user or item contributes zero."""
    joined = pairs.withColumns(
        {"u_user_id": col("user_id"), "i_item_id": col("item_id")}
    )
    joined = lookup(joined, model.users, ["u_user_id"], "left", "u_")
    joined = lookup(joined, model.items, ["i_item_id"], "left", "i_")
    dot_product = "aggregate(zip_with(u_factors, i_factors, (u, i) -> u * i), 0D, (total, x) -> total + x)"
    prediction = (
        expr(
            f"coalesce(u_offset, 0) + coalesce(i_offset, 0) + coalesce({dot_product}, 0)"
        )
        + model.mean
    )
    return joined.select(
        *pairs.columns,
        expr("u_offset IS NOT NULL AND i_offset IS NOT NULL AS known"),
        least(greatest(prediction, lit(model.lowest)), lit(model.highest)).alias(
            "predicted"
        ),
    )


def _init_item_factors(ratings: DataFrame, rank: int, seed: int) -> DataFrame:
    """Initialise each item with its damped mean as the offset, and random factors."""
    random_factors = (f"hash({seed}, {i}, item_id) / pow(2, 32)" for i in range(rank))
    weights = expr(
        f"array(sum(excess) / (count(*) + 2), {', '.join(random_factors)}) AS weights"
    )
    moments = ", ".join(
        f"weights[{i}] * weights[{j}]" for i, j in zip(*np.triu_indices(rank + 1))
    )
    return (
        ratings.groupBy("item_id")
        .agg(weights)
        .selectExpr("*", f"array({moments}) AS moments")
    )


@contextmanager
def _partition_into_tiles(ratings: DataFrame, n_ratings: int) -> Iterator[_Tiles]:
    """Partition user baskets into tiles, persisted for the duration of the context.

    Small baskets that share a rare item tend to be co-located, so the item is replicated to fewer tiles.
    """
    spark = ratings.sparkSession
    ratings_per_tile = limits.TILE_RATINGS.of(spark)
    n_tasks = get_task_count(spark, n_ratings)
    n_tiles = n_tasks * math.ceil(n_ratings / ratings_per_tile / n_tasks)
    hot_items = detect_hot_keys(ratings, ["item_id"], _FEW)
    hot_users = detect_hot_keys(ratings, ["user_id"], ratings_per_tile)
    light, heavy = ratings, None
    if hot_users is not None:
        light = ratings.join(hot_users, "user_id", "left_anti")
        heavy = materialize(ratings.join(hot_users, "user_id", "left_semi"))
    light = (
        light.withColumn("n_blocks", lit(None))
        if hot_items is None
        else light.join(hot_items, "item_id", "left")
    )
    rare_item_hash = f"if(count(*) <= {_FEW}, min(xxhash64(item_id)) FILTER (WHERE n_blocks IS NULL), NULL)"
    partition_key = expr(f"coalesce({rare_item_hash}, xxhash64(user_id)) AS anchor")
    baskets = (
        light.repartition(n_tasks, "user_id")
        .groupBy("user_id")
        .agg(expr("collect_list(struct(item_id, excess)) AS rated"), partition_key)
        .withColumn("tile", hash_block_id(["anchor"], n_tiles))
        .selectExpr(
            "tile", "user_id", "rated.item_id AS items", "rated.excess AS excess"
        )
        .repartitionById(n_tasks, "tile")
        .sortWithinPartitions("tile")
        .persist()
    )
    try:
        tile_items = materialize(
            baskets.selectExpr(
                "tile AS used_by", "explode(items) AS item_id"
            ).distinct()
        )
        yield _Tiles(baskets, tile_items, n_tasks, heavy)
    finally:
        baskets.unpersist()


def _fit_users(
    tiles: _Tiles, items: DataFrame, ridge: Ridge
) -> tuple[_SideState, DataFrame]:
    """Fit the users with the items fixed, and return the user state and the items' new normal equations.

    The user table is evaluated lazily.
    """
    item_rows = tiles.uses.join(
        items.select("item_id", "weights", "moments").hint("merge"), "item_id"
    )
    cogrouped = tiles.baskets.groupBy("tile").cogroup(
        item_rows.repartitionById(tiles.n_tasks, "used_by").groupBy("used_by")
    )
    user_type = dict(tiles.baskets.dtypes)["user_id"]
    item_type = dict(items.dtypes)["item_id"]
    users = cogrouped.applyInArrow(
        partial(user_weights, ridge=ridge),
        f"user_id {user_type}, weights array<double>",
    )
    terms = cogrouped.applyInArrow(
        partial(item_sums, ridge=ridge),
        f"item_id {item_type}, sums array<double>, figures array<double>",
    )
    sums = _sum_elementwise("sums", ridge.n_sums)
    heavy_users = None
    if tiles.heavy is not None:
        user_terms = _with_equation_terms(lookup(tiles.heavy, items, ["item_id"]))
        heavy_users = _solve_normal_equations(
            user_terms.groupBy("user_id").agg(sums), "user_id", ridge
        )
        users = users.union(heavy_users.select(*users.columns))
        item_terms = _with_equation_terms(
            lookup(tiles.heavy, heavy_users, ["user_id"])
        ).select("item_id", "sums")
        terms = terms.unionByName(item_terms, allowMissingColumns=True)
    equations = materialize(
        terms.groupBy("item_id").agg(sums, _sum_elementwise("figures", ridge.n_figures))
    )
    fit_stats = (
        equations
        if heavy_users is None
        else equations.select("figures").union(heavy_users.select("figures"))
    )
    return _build_side_state(users, fit_stats, ridge), equations


def _with_equation_terms(df: DataFrame) -> DataFrame:
    """Add a ``sums`` column with each rating's contribution to the normal equations."""

    @arrow_udf("array<double>")
    def compute_terms(
        ratings: pa.Array, weights: pa.Array, moments: pa.Array
    ) -> pa.Array:
        row_idx = np.arange(len(ratings))
        return from_matrix(
            build_normal_equations(
                row_idx,
                ratings.to_numpy(),
                row_idx,
                to_matrix(weights),
                to_matrix(moments),
            )
        )

    return df.withColumn("sums", compute_terms("excess", "weights", "moments"))


def _solve_normal_equations(equations: DataFrame, key: str, ridge: Ridge) -> DataFrame:
    """Solve the equations in each key's ``sums`` and return ``(key, weights, moments, figures)``."""

    @arrow_udf("weights array<double>, moments array<double>, figures array<double>")
    def solve_batch(sums: pa.Array) -> pa.Array:
        solution = ridge.solve(to_matrix(sums, ridge.n_sums))
        return pa.StructArray.from_arrays(
            [from_matrix(field) for field in solution], Solution._fields
        )

    return materialize(
        equations.select(key, solve_batch("sums").alias("solution")).select(
            key, "solution.*"
        )
    )


def _build_side_state(
    table: DataFrame, fit_stats: DataFrame, ridge: Ridge
) -> _SideState:
    n_keys, sq_error, log_det, *sq_weights = fit_stats.select(
        _sum_elementwise("figures", ridge.n_figures)
    ).first()[0]
    if not n_keys:
        return _SideState(table, ridge.variances, 0.0, 0.0)
    variances = np.array(sq_weights) / n_keys
    return _SideState(
        table, variances, (n_keys * np.log(variances).sum() - log_det) / 2, sq_error
    )


def _sum_elementwise(column: str, length: int) -> Column:
    """Return an aggregate expression for the element-wise sum of an array column."""
    return expr(
        f"array({', '.join(f'sum({column}[{i}])' for i in range(length))}) AS {column}"
    )
