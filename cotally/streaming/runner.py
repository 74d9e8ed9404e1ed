"""Helpers for starting checkpointed streaming queries that resume exactly where they stopped.

Each query stores its output and checkpoint in one directory. Without a trigger ``interval``, it processes the
available files and stops, which suits scheduled runs. With one, such as ``"1 minute"``, it runs until stopped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cotally.sources.store import Store

# These streams have no watermark, so their state is unbounded and must be kept off the heap.
# Values already set on the session take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_store_sink(
    df: DataFrame,
    target: str | Store,
    commit_fn: Callable[[Store, str, DataFrame], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to ``commit_fn(store, batch_id, batch_df)``, which must finish by committing ``batch_id``.

    ``target`` is the store or its directory. On restart, Spark replays the last micro-batch with the same
    ID, and the commit is skipped if the store already has it.
    """
    store = target if isinstance(target, Store) else Store(df.sparkSession, target)

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        batch_id = f"micro-batch-{epoch_id}"
        if store.has(batch_id):
            # The replayed batch must still be evaluated, or the query's state store would miss these rows.
            batch_df.write.format("noop").mode("append").save()
        else:
            commit_fn(store, batch_id, batch_df)

    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start_query(df.sparkSession, writer, store.folder, interval)


def start_parquet_sink(
    df: DataFrame,
    output_dir: str,
    interval: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append the stream to the Parquet table ``output_dir/rows`` with exactly-once semantics."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", f"{output_dir}/rows")
        .partitionBy(*partition_by)
    )
    return _start_query(df.sparkSession, writer, output_dir, interval)


def read_appended(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """Read the rows committed by :func:`start_parquet_sink`."""
    return spark.read.schema(schema).parquet(f"{output_dir}/rows")


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        return writer.option("checkpointLocation", f"{output_dir}/progress").start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
