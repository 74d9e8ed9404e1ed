"""Helpers for quoting arbitrary column names and avoiding name collisions."""

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """Quote a column name so Spark treats dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def get_unused_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate
