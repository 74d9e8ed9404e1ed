"""Deterministic hash-based sampling that is stable across task retries and repartitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def hash_fraction(*columns: str, seed: int = 0) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seed and the column values."""
    quoted_cols = ", ".join(f"`{name}`" for name in columns)
    return expr(f"shiftrightunsigned(xxhash64({seed}, {quoted_cols}), 11) / pow(2, 53)")
