"""Top-k and ranking operators that never sort a whole table or a whole group in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    expr,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from cotally.sources.scratch import materialize

# monotonically_increasing_id() stores the row index in this many low bits and the partition ID in the rest.
_ROW_BITS = 33


def top_k(df: DataFrame, order_by: list[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with a leading 1-based ``rank`` column. Each task emits only its local top ``k``."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def top_k_per_group(
    df: DataFrame, group_cols: list[str], order_by: list[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, as the group columns, ``rank`` and the remaining columns.

    Every task limits each group to ``k`` rows before the shuffle, so a skewed group shuffles at most ``k``
    rows per task. Spark adds that step itself below ``windowGroupLimitThreshold``; otherwise it is added here.
    """

    def rank_and_limit(input_df: DataFrame, keys: list[str]) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn("rank", rank).filter(f"rank <= {k}")

    other_cols = [name for name in df.columns if name not in group_cols]
    if k >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df.withColumn("source_task", spark_partition_id()),
            [*group_cols, "source_task"],
        )
    return rank_and_limit(df, group_cols).select(*group_cols, "rank", *other_cols)


def with_rank(df: DataFrame, order_by: list[Column | str]) -> DataFrame:
    """Add a global 1-based row number as the ``rank`` column.

    The rows are range-partitioned and sorted. A row's rank is its position in its partition plus the
    sizes of all preceding partitions. The offsets table has only one row per partition.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("place", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("part", shiftright("place", _ROW_BITS))
    offsets = (
        sorted_df.groupBy("part")
        .count()
        .selectExpr("part", "sum(count) OVER (ORDER BY part) - count AS before")
    )
    rank = expr(f"before + place - shiftleft(part, {_ROW_BITS}) + 1 AS rank")
    return sorted_df.join(broadcast(offsets), "part").select(*df.columns, rank)
