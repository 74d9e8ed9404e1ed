"""Generate within-group pairs in bounded blocks, as input to an aggregation.

``members`` has one row per group and key. A pair is ``(group, a, b)`` with ``a.key < b.key``, where ``a``
and ``b`` are structs of the key and the payload columns. Only members are shuffled. Pairs are produced in
a code-generated loop, so a downstream aggregation reduces them within the same task.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, collect_list, expr, lit, struct

from cotally import limits
from cotally.operators.joins import detect_hot_keys
from cotally.operators.partitioning import (
    hash_block_id,
    explode_block_ids,
    get_task_count,
)
from cotally.operators.sampling import hash_fraction
from cotally.sources.scratch import PartitionSpec, materialize, get_size

_SAMPLE_FRACTION = 1 / 32


def generate_group_pairs(
    members: DataFrame, group: str, key: str, payload: Sequence[str] = ()
) -> DataFrame:
    """Generate all pairs within each group, regardless of group size."""
    members = materialize(members)
    return generate_blocked_pairs(
        members, find_large_groups(members, group, key), group, key, payload
    )


def generate_all_pairs(df: DataFrame, key: str) -> DataFrame:
    """Return ``(a, b)`` for every pair of rows, e.g. for a pairwise report on per-corpus summaries."""
    payload = [name for name in df.columns if name != key]
    return generate_group_pairs(
        df.withColumn("report", lit(0)), "report", key, payload
    ).drop("report")


def find_large_groups(members: DataFrame, group: str, key: str) -> DataFrame | None:
    """Return ``(group, n_blocks)`` for groups in materialized ``members`` that exceed the block size, if any."""
    block_size = limits.PAIR_BLOCK.of(members.sparkSession)
    return (
        detect_hot_keys(members.select(group, key), [group], block_size)
        if get_size(members).rows > block_size
        else None
    )


def estimate_pair_tasks(members: DataFrame, group: str, key: str) -> int:
    """Estimate the task count needed to keep the members and their pairs within the per-task row limit.

    Both counts are extrapolated from a hash-based sample of the members. The estimate only affects partitioning.
    """
    sample_counts = (
        members.filter(hash_fraction(group, key) < _SAMPLE_FRACTION)
        .groupBy(group)
        .count()
    )
    row_count_expr = f"sum(count / {_SAMPLE_FRACTION}D * (1 + (count - 1) / {_SAMPLE_FRACTION}D / 2))"
    return get_task_count(
        members.sparkSession, sample_counts.selectExpr(row_count_expr).first()[0] or 0
    )


def sum_by_pair(terms: DataFrame, n_tasks: int) -> DataFrame:
    """Sum the last column, ``cnt``, grouped by all others. ``n_tasks`` comes from :func:`estimate_pair_tasks`.

    An aggregation uses the session's shuffle partition count regardless of the number of pairs. Using more
    partitions requires an explicit repartition, so the map-side partial aggregation must be explicit too.
    Its buffer is bounded by the per-task row limit.
    """
    keys = terms.columns[:-1]
    max_task_rows = limits.TASK_ROWS.of(terms.sparkSession)

    def aggregate_batches(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sums = (
            pa.Table.from_batches(buffer)
            .group_by(keys, use_threads=False)
            .aggregate([("cnt", "sum")])
        )
        return pa.table(
            [sums[name] for name in (*keys, "cnt_sum")], schema=buffer[0].schema
        ).to_batches()

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            if sum(map(len, buffer)) >= max_task_rows:
                buffer = aggregate_batches(buffer)
                if sum(map(len, buffer)) > max_task_rows / 2:
                    yield from buffer
                    buffer = []
            buffer.append(batch)
        if buffer:
            yield from aggregate_batches(buffer)

    if n_tasks > get_task_count(terms.sparkSession):
        terms = terms.mapInArrow(compute_partial_sums, terms.schema).repartition(
            n_tasks, *keys
        )
    return terms.groupBy(*keys).agg(expr("sum(cnt) AS cnt"))


def generate_blocked_pairs(
    members: DataFrame,
    large_groups: DataFrame | None,
    group: str,
    key: str,
    payload: Sequence[str] = (),
    n_tasks: int | None = None,
    partition_spec: PartitionSpec | None = None,
) -> DataFrame:
    """Generate all pairs within each group, given the result of :func:`find_large_groups`.

    Large groups are split into blocks by key, and each pair of blocks is shuffled to its own task, so no
    task holds more than two blocks of a group at a time. If the members are stored under a ``partition_spec``
    that keeps each group in one partition, the remaining groups are paired without a shuffle.
    """
    n_tasks = n_tasks or get_task_count(members.sparkSession)
    member = struct(key, *payload)

    def collect_members(df: DataFrame, *group_cols: str) -> DataFrame:
        # A fixed partition count stops Spark from coalescing partitions that are small now but grow when paired.
        grouped = df.repartition(n_tasks, *group_cols).groupBy(*group_cols)
        return grouped.agg(collect_list(member).alias("members"))

    small_groups = (
        members
        if large_groups is None
        else members.join(large_groups, group, "left_anti")
    )
    if partition_spec is None:
        tiles = collect_members(small_groups, group).selectExpr(
            group, "members AS side_a", "members AS side_b"
        )
    else:
        # A window sorts a partition once; an aggregation would buffer it in both its partial and final phases.
        window = (
            Window.partitionBy(group, partition_spec.column)
            .orderBy(key)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        tiles = small_groups.withColumn("side_a", collect_list(member).over(window))
        tiles = tiles.select(group, "side_a", array(member).alias("side_b"))
    if large_groups is not None:
        salted = members.join(large_groups, group).withColumn(
            "block", hash_block_id([key], "n_blocks")
        )
        blocks = collect_members(salted, group, "n_blocks", "block").withColumn(
            "partner", explode_block_ids("n_blocks")
        )
        side_a = blocks.selectExpr(
            group, "block AS block_a", "partner AS block_b", "members AS side_a"
        )
        side_b = blocks.selectExpr(
            group, "partner AS block_a", "block AS block_b", "members AS side_b"
        )
        join_keys = [group, "block_a", "block_b"]
        block_pairs = side_a.repartition(n_tasks, *join_keys).join(
            side_b.hint("merge"), join_keys
        )
        tiles = tiles.union(block_pairs.select(*tiles.columns))

    return (
        tiles.selectExpr(group, "explode(side_a) AS a", "side_b")
        .selectExpr(group, "a", "explode(side_b) AS b")
        .filter(f"a.{key} < b.{key}")
    )
