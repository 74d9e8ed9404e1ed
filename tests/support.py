"""Helpers shared by the tests."""

import os
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cotally import limits
from cotally.sources.tables import SCHEMAS

RATINGS_SCHEMA = "user_id string, item_id bigint, rating double"

# Limits low enough that a few hundred rows trigger the plans for very large, heavily skewed data.
TIGHT_LIMITS = {
    limits.BROADCAST_BYTES.key: 0,
    limits.INLINE_WORDS.key: 1,
    limits.PAIR_BLOCK.key: 3,
    limits.HUB_ITEMS.key: 4,
    limits.KEY_ROWS.key: 8,
    limits.SHARE_EDGES.key: 10,
    limits.TILE_RATINGS.key: 40,
    limits.TILE_CELLS.key: 150,
    limits.VECTOR_BLOCK.key: 3,
    limits.SHARD_TOKENS.key: 500,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    # Disable codegen: these plans have many stages, and compiling each would take far longer than running it.
    "spark.sql.codegen.wholeStage": False,
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}


def data_dir(name: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@contextmanager
def configured(spark, settings):
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


@contextmanager
def shuffle_files(spark):
    """Yield a dict that is populated on exit with the size in bytes of each shuffle file written in the block."""
    local_dirs = [
        Path(str(local_dir))
        for local_dir in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ]

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    file_sizes = {}
    yield file_sizes
    for path in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            file_sizes[path] = path.stat().st_size


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL over the tables in a folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, rows: list[tuple], schema: str):
    return spark.createDataFrame(create_arrow_table(rows, schema))


def create_ratings_df(spark, baskets: dict):
    """Create a DataFrame with a 4.0 rating for each item in each user's basket, plus a few rows with nulls."""
    rows = [(user, item, 4.0) for user, basket in baskets.items() for item in basket]
    return create_df(
        spark,
        [*rows, (None, 1, 4.0), ("no item", None, 4.0), ("no rating", 1, None)],
        RATINGS_SCHEMA,
    )


def write_table(folder, name: str, rows: list[tuple], part: str = "part-0") -> None:
    """Write the rows as one Parquet part file of the named table under `folder`."""
    path = Path(folder, f"{name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, SCHEMAS[name]), path / f"{part}.parquet")


def brute_force_silhouettes(
    points: np.ndarray, labels: np.ndarray, squared: bool = True
) -> np.ndarray:
    """Compute each point's exact silhouette score from its distances to all other points."""
    scores = np.zeros(len(points))
    for i, (point, label) in enumerate(zip(points, labels)):
        distances = np.linalg.norm(points - point, axis=1) ** (2 if squared else 1)
        if (n_other_members := np.count_nonzero(labels == label) - 1) > 0:
            a = distances[labels == label].sum() / n_other_members
            b = min(
                distances[labels == other_label].mean()
                for other_label in np.unique(labels)
                if other_label != label
            )
            scores[i] = (b - a) / max(a, b)
    return scores


def collect_sorted_rows(df) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        (tuple(row) for row in df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def read_text_lines(folder) -> list[str]:
    """Read the lines of all text part files in a folder, in filename order."""
    text = "".join(
        path.read_bytes().decode() for path in sorted(Path(folder).glob("part-*"))
    )
    return text.split("\n")[:-1]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        f.name
        for f in actual.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_list(f.type))
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_columns])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths().equals(expected_col.value_lengths()), name
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        assert actual_col.type == expected_col.type, name
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.fill_null(0),
                expected_col.fill_null(0),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(
                actual_col.drop_null(), expected_col.drop_null(), err_msg=name
            )
