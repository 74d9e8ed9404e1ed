"""Skew-aware joins that keep tasks balanced when one key holds a large share of the rows."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id

from cotally import limits
from cotally.operators.partitioning import (
    hash_block_id,
    explode_block_ids,
    get_task_count,
)
from cotally.operators.sampling import hash_fraction
from cotally.sources.scratch import PartitionSpec, materialize, get_size

_PROBES_PER_BLOCK = 32


def is_small(materialized: DataFrame) -> bool:
    """Return whether a materialized table's measured size is within the broadcast threshold."""
    return get_size(materialized).bytes <= limits.BROADCAST_BYTES.of(
        materialized.sparkSession
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize a join side and add a broadcast or sort-merge join hint based on its measured size."""
    table = materialize(table)
    return table.hint("broadcast" if is_small(table) else "merge")


def collect_if_small(table: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect the table if it has at most ``max_rows`` rows, else return ``None``. Fetches at most one extra row."""
    head = table.limit(max_rows + 1).toArrow()
    return head if head.num_rows <= max_rows else None


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "inner",
    prefix: str = "",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a table with one row per key, using a broadcast join if it is small, else a salted join.

    ``prefix`` is prepended to the table's column names, so one table can serve several lookups. Pass ``skewed_like``
    to detect hot keys on a DataFrame that has the same keys as ``rows`` but is cheaper to read.
    """
    table = materialize(table)
    renamed = table.toDF(*(prefix + name for name in table.columns))
    if is_small(table):
        return rows.join(broadcast(renamed), keys, how)
    return salted_lookup(
        rows, renamed, keys, detect_lookup_hot_keys(skewed_like or rows, keys), how
    )


def lookup_in_partitions(
    rows: DataFrame, table: DataFrame, keys: list[str], spec: PartitionSpec | None
) -> DataFrame:
    """Run an inner :func:`lookup` that keeps ``rows`` partitioned by ``spec``. Partitions must be of bounded size.

    If the table is large, each partition receives only the rows matching its keys. The keys are deduplicated per
    partition, so no key is hot.
    """
    table = materialize(table)
    if spec is None or is_small(table):
        return lookup(rows, table, keys)
    distinct_keys = rows.select(*keys, spec.column).distinct()
    matched = spec.deal(distinct_keys.join(table.hint("merge"), keys))
    return rows.join(matched.hint("shuffle_hash"), distinct_keys.columns)


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    hot_keys: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a table with one row per key, salting ``hot_keys`` to spread them across tasks.

    Neither side is materialized. The salt comes from the row's source partition id, which is stable across retries
    and also separates exact duplicate rows.
    """
    if hot_keys is None:
        return rows.join(table.hint("merge"), keys, how)
    salt = expr("int(pmod(spark_partition_id(), coalesce(n_blocks, 1)))")
    salted = _with_salt(rows, hot_keys, keys, "salt", salt)
    replicated = replicate_hot_keys(table, hot_keys, keys, "salt")
    return salted.join(replicated.hint("merge"), [*keys, "salt"], how).drop("salt")


def detect_lookup_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame | None:
    """Detect the hot keys in ``rows`` for :func:`salted_lookup`, in one pass over only the key columns."""
    with_row_ids = rows.select(*keys, monotonically_increasing_id().alias("row_no"))
    return detect_hot_keys(with_row_ids, keys, limits.KEY_ROWS.of(rows.sparkSession))


def get_hot_keys_from_counts(
    counts: DataFrame, keys: list[str], count_col: str
) -> DataFrame | None:
    """Return the hot keys for :func:`salted_lookup` from precomputed per-key row counts."""
    n_blocks = (
        f"ceil({count_col} / {limits.KEY_ROWS.of(counts.sparkSession)}) AS n_blocks"
    )
    return _filter_multi_block_keys(counts.selectExpr(*keys, n_blocks))


def fan_out_join(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Join ``rows`` to a table with many rows per key, using a broadcast join if it is small, else a skew join."""
    table = materialize(table)
    if is_small(table):
        return rows.join(broadcast(table), keys)
    return skew_join(materialize(rows), table, keys)


def detect_hot_keys(rows: DataFrame, keys: list[str], block: int) -> DataFrame | None:
    """Return ``(*keys, n_blocks)``, with a join hint, for keys with over ``block`` rows; ``None`` if there are none.

    The rows must be distinct. Counting every key would need a shuffle as large as the data, so counts are
    estimated from a hash-based sample. They only control how work is partitioned and never affect
    results; a key of twice the block size is missed less than once in 100,000 times.
    """
    sample_rate = min(_PROBES_PER_BLOCK / block, 1.0)
    sample = rows.filter(hash_fraction(*rows.columns) < sample_rate).groupBy(*keys)
    return _filter_multi_block_keys(
        sample.agg(
            expr(f"ceil(count(*) / {min(_PROBES_PER_BLOCK, block)}) AS n_blocks")
        )
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str = "inner",
    block: int | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join that splits each hot key across tasks.

    A key with more than ``block`` rows on one side is salted into blocks on that side, and each pair of left and
    right blocks gets its own join key. Other keys are not replicated. Both inputs are read twice. Only an inner join
    salts the right side, since the other join types need all of a key's right rows together.
    """
    block = block or limits.PAIR_BLOCK.of(left.sparkSession)
    left_hot_keys = detect_hot_keys(left, keys, block)
    right_hot_keys = detect_hot_keys(right, keys, block) if how == "inner" else None
    salt_cols = []
    if left_hot_keys is not None:
        salt_cols.append("left_block")
        left = salt_hot_keys(left, left_hot_keys, keys, "left_block")
        right = replicate_hot_keys(right, left_hot_keys, keys, "left_block")
    if right_hot_keys is not None:
        salt_cols.append("right_block")
        right = salt_hot_keys(right, right_hot_keys, keys, "right_block")
        left = replicate_hot_keys(left, right_hot_keys, keys, "right_block")
    # An explicit partition count stops AQE from coalescing partitions that are small now but grow in the join.
    repartitioned = left.repartition(
        get_task_count(left.sparkSession), *keys, *salt_cols
    )
    return repartitioned.join(right.hint("merge"), keys + salt_cols, how).drop(
        *salt_cols
    )


def salt_hot_keys(
    rows: DataFrame, hot_keys: DataFrame, keys: list[str], salt_col: str
) -> DataFrame:
    """Add a ``salt_col`` column that hashes each hot key's rows into its blocks."""
    return _with_salt(
        rows,
        hot_keys,
        keys,
        salt_col,
        hash_block_id(rows.columns, "coalesce(n_blocks, 1)"),
    )


def replicate_hot_keys(
    rows: DataFrame, hot_keys: DataFrame, keys: list[str], salt_col: str
) -> DataFrame:
    """Replicate each hot key's rows once per block, with the block id in a new ``salt_col`` column."""
    return _with_salt(
        rows, hot_keys, keys, salt_col, explode_block_ids("coalesce(n_blocks, 1)")
    )


def _filter_multi_block_keys(keys: DataFrame) -> DataFrame | None:
    hot_keys = materialize(keys.filter("n_blocks > 1"))
    return broadcast_if_small(hot_keys) if get_size(hot_keys).rows else None


def _with_salt(
    rows: DataFrame, hot_keys: DataFrame, keys: list[str], salt_col: str, block: Column
) -> DataFrame:
    return rows.join(hot_keys, keys, "left").select(
        *rows.columns, block.alias(salt_col)
    )
