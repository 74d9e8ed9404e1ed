"""Intermediate results stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from cotally.functions.columns import quoted
from cotally.sources.filesystem import FileSystem
from cotally.sources.tables import save_table


class TableSize(NamedTuple):
    """The measured size of a table; ``bytes`` is its uncompressed size in Spark's row format."""

    rows: int
    bytes: int


class PartitionSpec(NamedTuple):
    """A partitioning into ``n_parts`` partitions, where ``column`` holds each row's partition ID."""

    column: str
    n_parts: int

    def deal(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.n_parts, self.column)


_MATERIALIZED_SIZES: WeakKeyDictionary[DataFrame, TableSize] = WeakKeyDictionary()
_PARTITION_SPECS: WeakKeyDictionary[DataFrame, PartitionSpec] = WeakKeyDictionary()
# Maps each checkpoint directory created here to the value of spark.checkpoint.dir at creation time.
_APP_CHECKPOINT_DIRS: dict[str, str | None] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """A folder of this application's own under ``spark.checkpoint.dir``, which is removed when it ends.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if current_dir is not None and (
        configured_dir is None
        or _APP_CHECKPOINT_DIRS.get(current_dir) == configured_dir
    ):
        return current_dir
    if configured_dir is None and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    parent_dir = configured_dir or tempfile.mkdtemp(prefix="cotally-")
    sc.setCheckpointDir(parent_dir)
    checkpoint_dir = sc.getCheckpointDir()
    FileSystem(spark, checkpoint_dir).make_temporary(
        checkpoint_dir if configured_dir else parent_dir
    )
    _APP_CHECKPOINT_DIRS[checkpoint_dir] = configured_dir
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage. Its contents are deleted when the application exits."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
    FileSystem(spark, scratch_dir).make_temporary(scratch_dir)
    return f"{scratch_dir}/{label}"


def materialize(df: DataFrame, as_table: bool = False) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint, recording its size for :func:`get_size` in the same pass.

    An already materialized DataFrame is returned unchanged. Iterative self-joins must pass ``as_table=True``
    every few iterations: a checkpoint inherits the optimizer's size estimate, and a join multiplies the
    estimates of its inputs, so the estimate would otherwise grow until query planning hangs.
    """
    if df in _MATERIALIZED_SIZES:
        return df
    get_checkpoint_dir(df.sparkSession)
    observation = Observation()
    row_bytes = " + ".join(
        _bytes_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    metrics = F.expr("count(*) AS rows"), F.expr(
        f"coalesce(sum(8L + {row_bytes}), 0) AS bytes"
    )
    # A checkpoint retains column lineage, from which the optimizer can infer invalid filters in self-joins.
    # Passing the columns through a generator drops that lineage.
    observed_df = df.selectExpr("inline(array(struct(*)))").observe(
        observation, *metrics
    )
    if as_table:
        materialized_df = save_table(
            observed_df, new_scratch_path(df.sparkSession, "table")
        )
    else:
        materialized_df = observed_df.checkpoint()
    _MATERIALIZED_SIZES[materialized_df] = TableSize(**observation.get)
    return materialized_df


def materialize_partitioned(df: DataFrame, spec: PartitionSpec) -> DataFrame:
    """Like :func:`materialize`, but partitioned so joins and aggregations keyed on ``spec.column`` need no shuffle."""
    spark = df.sparkSession
    observation = Observation()
    get_checkpoint_dir(spark)
    row_bytes = " + ".join(
        _bytes_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    metrics = F.expr("count(*) AS rows"), F.expr(
        f"coalesce(sum(8L + {row_bytes}), 0) AS bytes"
    )
    observed_df = df.selectExpr("inline(array(struct(*)))").observe(
        observation, *metrics
    )
    # Disable AQE temporarily: checkpointing an adaptive plan loses its output partitioning.
    aqe_enabled = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        materialized_df = spec.deal(observed_df).checkpoint()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", aqe_enabled)
    _MATERIALIZED_SIZES[materialized_df], _PARTITION_SPECS[materialized_df] = (
        TableSize(**observation.get),
        spec,
    )
    return materialized_df


def get_size(materialized_df: DataFrame) -> TableSize:
    """Return the recorded size of a DataFrame returned by :func:`materialize`."""
    return _MATERIALIZED_SIZES[materialized_df]


def get_partition_spec(df: DataFrame) -> PartitionSpec | None:
    """Return the partition spec if ``df`` came from :func:`materialize_partitioned`, otherwise ``None``."""
    return _PARTITION_SPECS.get(df)


def _bytes_sql(expr: str, data_type: DataType) -> str:
    """Build SQL for the size of ``expr`` in bytes: an eight-byte slot plus any variable-length data."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "8",
                *(
                    _bytes_sql(f"{expr}.{quoted(f.name)}", f.dataType)
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_bytes = _bytes_sql("element", data_type.elementType)
        if element_bytes == "8":
            return f"16 + 8L * coalesce(array_size({expr}), 0)"
        return f"16 + coalesce(aggregate({expr}, 0L, (total, element) -> total + {element_bytes}), 0)"
    return "8"
