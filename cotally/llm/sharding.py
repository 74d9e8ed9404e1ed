"""Pack indivisible groups of rows into shards using best-fit decreasing.

Spark computes each group's total size and counts the groups by size. Only that histogram is packed
(:mod:`.bin_packing`), which determines how many groups of each size go into each shard. Spark then ranks the groups
within each size and looks up their shard. The result matches a sequential pass over all groups, without collecting
them to the driver.

Sizes are rounded up to 14 significant bits for packing. That wastes at most 0.013% of a shard and bounds the
histogram at 418,000 rows for any input.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, greatest, lit, struct, xxhash64

from cotally.llm.bin_packing import best_fit_decreasing, fit_into
from cotally.llm.offsets import with_offsets
from cotally.operators.joins import get_hot_keys_from_counts, salted_lookup
from cotally.sources.scratch import materialize

_SIZE_BITS = 14
_MAX_SHARDS = 2_000_000


def assign_shards(
    df: DataFrame,
    size_column: str,
    group_column: str,
    *,
    capacity: int | None = None,
    n_shards: int | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns, keeping rows with the same ``group_column`` value in one shard.

    With ``capacity``, each shard's total size is capped at that value, using as few shards as the heuristic can.
    With ``n_shards``, the smallest capacity that fits into that many shards is used, which balances their sizes.
    A group that exceeds the capacity gets its own shard. Slots are contiguous and ordered by a hash of the id.

    Null or negative sizes count as 0, and each group counts as at least 1. Null group keys form a single group.
    Groups of equal size are ordered by hash, and duplicate rows get separate slots. Empty input gives empty output.
    All columns are shuffled, so pass a hash in place of a long group key. Existing ``shard`` and ``slot`` columns
    are replaced.
    """
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    # A hash collision only puts two groups in the same shard.
    keyed_rows = materialize(
        df.select(struct("*").alias("row"), xxhash64(group_column).alias("group_key"))
    )
    total = F.sum(greatest(col("row")[size_column].cast("bigint"), lit(0)))
    groups = keyed_rows.groupBy("group_key").agg(
        greatest(total, lit(1)).alias("total"), expr("count(*) AS n_rows")
    )
    shift_sql = f"greatest(length(bin(total)) - {_SIZE_BITS}, 0)"
    rounded_size_sql = (
        f"shiftleft(shiftright(total - 1, {shift_sql}) + 1, {shift_sql}) AS size"
    )
    groups = materialize(groups.selectExpr("group_key", "n_rows", rounded_size_sql))

    hot_keys = get_hot_keys_from_counts(groups, ["group_key"], "n_rows")
    assigned = salted_lookup(
        keyed_rows, _pack_groups(groups, capacity, n_shards), ["group_key"], hot_keys
    )
    hashed = assigned.select(
        "row", "shard", xxhash64(col("row")[id_column], "group_key").alias("draw")
    )
    passthrough_columns = [
        col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    return with_offsets(hashed, "shard", "draw").select(
        *passthrough_columns, "shard", col("offset").alias("slot")
    )


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`assign_shards` as one Parquet file per ``shard=<number>/``, in slot order."""
    assigned.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(output_dir)


def _pack_groups(
    groups: DataFrame, capacity: int | None, n_shards: int | None
) -> DataFrame:
    """Bin-pack the groups by size and return ``(group_key, shard)`` assignments."""
    size_counts = (
        groups.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    sizes = size_counts["size"].to_numpy()
    counts = size_counts["count"].to_numpy()
    histogram = list(zip(sizes.tolist(), counts.tolist()))
    if (
        n_shards
        or sum(min(size, capacity) * n_groups for size, n_groups in histogram)
        / capacity
    ) > _MAX_SHARDS:
        raise ValueError(f"that would make more than {_MAX_SHARDS:,} shards")
    packing = (
        fit_into(histogram, n_shards)
        if n_shards
        else best_fit_decreasing(histogram, capacity)
    )
    n_larger = np.cumsum(counts) - counts
    starts = np.array(packing.starts)
    shards = np.array(packing.bins, np.int32)

    @arrow_udf("int")
    def lookup_shard(size: pa.Array, offset: pa.Array) -> pa.Array:
        global_rank = (
            n_larger[np.searchsorted(-sizes, -size.to_numpy())] + offset.to_numpy()
        )
        return pa.array(shards[np.searchsorted(starts, global_rank, side="right") - 1])

    return with_offsets(groups, "size", "group_key").select(
        "group_key", lookup_shard("size", "offset").alias("shard")
    )
