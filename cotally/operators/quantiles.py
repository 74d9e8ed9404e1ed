"""Approximate percentiles for values too numerous to materialize as rows.

A *summary* is a quantile sketch that represents ``n`` values by a fixed number of evenly spaced order
statistics. Building or merging summaries adds a rank error of at most ``n / (2 * _SUMMARY_POINTS)``.
They are merged in a tree with high fan-in, so even 10^17 values pass through only five such steps, and
a percentile's rank error stays below 0.04%.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, monotonically_increasing_id

from cotally.functions.vectors import from_matrix, to_matrix
from cotally.operators.partitioning import hash_block_id
from cotally.sources.scratch import materialize, get_size

SUMMARY_SCHEMA = "n bigint, points array<double>"

_SUMMARY_POINTS = 8_192
_SUMMARIES_PER_MERGE = 512


def summary_of(numbers: np.ndarray) -> pa.RecordBatch:
    """Build a single-row quantile summary of a non-empty array."""
    ranks = (_quantile_midpoints() * len(numbers)).astype(np.int64)
    return pa.record_batch(
        {"n": [len(numbers)], "points": from_matrix(np.sort(numbers)[None, ranks])}
    )


def estimate_percentiles(summaries: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Merge the summaries and return ``(percentile, n, value)``. Empty input produces no rows."""
    summaries = _materialize_with_ids(summaries)
    while get_size(summaries).rows > 1:
        n_merges = math.ceil(get_size(summaries).rows / _SUMMARIES_PER_MERGE)
        summaries = _materialize_with_ids(
            summaries.groupBy(hash_block_id(["no"], n_merges)).applyInArrow(
                _merge_summaries, SUMMARY_SCHEMA
            )
        )
    value_expr = f"points[int(least(percentile * {_SUMMARY_POINTS} / 100, {_SUMMARY_POINTS - 1}))] AS value"
    exploded = summaries.withColumn("percentile", explode(lit(list(percentiles))))
    return exploded.selectExpr("percentile", "n", value_expr)


def _materialize_with_ids(summaries: DataFrame) -> DataFrame:
    return materialize(summaries.withColumn("no", monotonically_increasing_id()))


def _merge_summaries(summaries: pa.Table) -> pa.Table:
    counts = summaries["n"].to_numpy()
    points = to_matrix(summaries["points"]).ravel()
    order = np.argsort(points)
    cumulative_weights = np.cumsum(
        np.repeat(counts / counts.sum() / _SUMMARY_POINTS, _SUMMARY_POINTS)[order]
    )
    merged = points[order[np.searchsorted(cumulative_weights, _quantile_midpoints())]]
    return pa.table({"n": [counts.sum()], "points": from_matrix(merged[None])})


def _quantile_midpoints() -> np.ndarray:
    return (np.arange(_SUMMARY_POINTS) + 0.5) / _SUMMARY_POINTS
