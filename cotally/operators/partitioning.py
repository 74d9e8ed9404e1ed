"""Partitioning helpers for stages where Spark's size estimates do not reflect the workload."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from cotally import limits


def get_task_count(spark: SparkSession, n_rows: float = 0) -> int:
    """Return the shuffle partition count, raised to use every core and keep ``n_rows`` within the per-task limit."""
    min_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return max(min_tasks, math.ceil(n_rows / limits.TASK_ROWS.of(spark)))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it has fewer partitions than cores; otherwise return it unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def hash_block_id(columns: list[str], n_blocks: int | str) -> Column:
    """Hash ``columns`` to a block ID below ``n_blocks`` (an integer or a column name), stable across retries."""
    return expr(
        f"int(pmod(xxhash64({', '.join(f'`{name}`' for name in columns)}), {n_blocks}))"
    )


def explode_block_ids(n_blocks: int | str) -> Column:
    """Generate one row for each block ID below ``n_blocks`` (an integer or a column name)."""
    return expr(f"explode(sequence(0, int({n_blocks}) - 1))")
