"""Blockwise comparison of two vector tables, keeping only a few results per row."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, monotonically_increasing_id

from cotally import limits
from cotally.operators.joins import collect_if_small
from cotally.operators.partitioning import (
    hash_block_id,
    explode_block_ids,
    get_task_count,
)
from cotally.sources.scratch import materialize, get_size


def compare_blocks(
    left: DataFrame,
    right: DataFrame,
    compare_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    right_block_size: int | None = None,
) -> DataFrame:
    """Apply ``compare_fn`` to every pair of ``left`` and ``right`` blocks in parallel.

    Each side is hash-partitioned into blocks by its first column, which must be unique. Blocks may be empty.
    """
    spark = left.sparkSession
    left = materialize(left)
    right = materialize(right)
    block_size = limits.VECTOR_BLOCK.of(spark)
    n_blocks = {
        "left_block": max(math.ceil(get_size(left).rows / block_size), 1),
        "right_block": max(
            math.ceil(get_size(right).rows / (right_block_size or block_size)), 1
        ),
    }

    def group_blocks(df: DataFrame, block_col: str, other_block_col: str):
        # Assign new attribute IDs so that the same DataFrame can be used on both sides of the cogroup.
        return (
            df.toDF(*df.columns)
            .withColumn(block_col, hash_block_id(df.columns[:1], n_blocks[block_col]))
            .withColumn(other_block_col, explode_block_ids(n_blocks[other_block_col]))
            .repartition(get_task_count(spark), *n_blocks)
            .groupBy(*n_blocks)
        )

    lhs = group_blocks(left, "left_block", "right_block")
    rhs = group_blocks(right, "right_block", "left_block")
    return lhs.cogroup(rhs).applyInArrow(compare_fn, schema)


def min_over_clusters(
    df: DataFrame,
    input_cols: list[str],
    clusters: DataFrame,
    metric_fn: Callable[..., pa.StructArray],
    schema: str,
    block_size: int | None = None,
) -> DataFrame:
    """Add the metric columns in ``schema`` to ``df``, each holding its minimum over all ``clusters``.

    ``metric_fn(clusters, *columns)`` receives a subset of the clusters, sorted by their first column
    ``cluster_id``, and the values of ``input_cols``. It returns the minimums over that subset.

    Up to ``block_size`` clusters are sent in the UDF closure, which avoids shuffling ``df``. Larger sets are
    evaluated block by block and reduced to the minimum across blocks.
    """
    block_size = block_size or limits.VECTOR_BLOCK.of(df.sparkSession)
    local_clusters = collect_if_small(clusters, block_size)
    if local_clusters is not None:
        local_clusters = local_clusters.sort_by("cluster_id")

        @arrow_udf(schema)
        def compute_metrics(*columns: pa.Array) -> pa.Array:
            return metric_fn(local_clusters, *columns)

        return df.withColumn("measured", compute_metrics(*input_cols)).select(
            *df.columns, "measured.*"
        )

    def compute_block_metrics(rows: pa.Table, cluster_block: pa.Table) -> pa.Table:
        result = metric_fn(
            cluster_block.sort_by("cluster_id"),
            *(rows[name].combine_chunks() for name in input_cols),
        )
        return pa.Table.from_struct_array(result).append_column(
            "row_no", rows["row_no"]
        )

    indexed = materialize(df.select(monotonically_increasing_id().alias("row_no"), "*"))
    block_metrics = compare_blocks(
        indexed.select("row_no", *input_cols),
        clusters,
        compute_block_metrics,
        f"{schema}, row_no bigint",
        block_size,
    )
    metric_cols = block_metrics.columns[:-1]
    min_metrics = block_metrics.groupBy("row_no").agg(
        *(F.min(name).alias(name) for name in metric_cols)
    )
    return indexed.join(min_metrics, "row_no").select(*df.columns, *metric_cols)
