"""Skew-tolerant running totals per key."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cotally import limits
from cotally.operators.joins import lookup
from cotally.operators.partitioning import get_task_count
from cotally.sources.scratch import materialize, get_size

_RANGES_PER_TASK = 3


def with_offsets(
    df: DataFrame, key: str, hash_col: str, weight: str = "1L", *tiebreakers: str
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``weight`` per key, ordered by the 64-bit hash in ``hash_col``.

    The hashes are uniform, so they can be range-partitioned evenly without sampling, with more ranges for larger
    keys. Running totals are computed within each range, and a small lookup table supplies each range's start offset.
    Neither the key nor the hash may be null.
    """
    spark, df = df.sparkSession, materialize(df)
    target_rows = math.ceil(
        get_size(df).rows / (_RANGES_PER_TASK * get_task_count(spark))
    )
    rows_per_range = max(min(target_rows, limits.KEY_ROWS.of(spark)), 1)
    range_counts = df.groupBy(key).agg(
        expr(f"ceil(count(*) / {rows_per_range}) AS n_ranges")
    )
    range_no = expr(
        f"floor((shiftright({hash_col}, 16) / pow(2, 48) + 0.5) * n_ranges)"
    )
    with_range = lookup(df, range_counts, [key]).withColumn("range_no", range_no)

    range_totals = with_range.groupBy(key, "range_no").agg(
        expr(f"sum({weight}) AS total")
    )
    range_start_expr = (
        f"sum(total) OVER (PARTITION BY {key} ORDER BY range_no) - total AS range_start"
    )
    with_range_start = lookup(
        with_range,
        range_totals.selectExpr(key, "range_no", range_start_expr),
        [key, "range_no"],
    )
    running_window = (
        Window.partitionBy(key, "range_no")
        .orderBy(hash_col, *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = (
        col("range_start") + F.sum(expr(weight)).over(running_window) - expr(weight)
    )
    return with_range_start.select(*df.columns, offset.alias("offset"))
