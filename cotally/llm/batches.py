"""Utilities for passing text to Python workers in size-limited Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured. A task needs many times the batch size in memory."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, "4m")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` using size-limited batches."""
    use_small_batches(df.sparkSession)
    return df.mapInArrow(func, schema)


def sanitize_utf8(text_column: Column | str) -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD and nulls with the empty string."""
    return coalesce(make_valid_utf8(text_column), lit(""))


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, list[int]]:
    """Split texts on ASCII whitespace and return the word dictionary, flattened word IDs and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    word_ids = words.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    empty_idx = np.flatnonzero(word_ids == pc.index(words.dictionary, "").as_py())
    return (
        words.dictionary,
        np.delete(word_ids, empty_idx),
        (offsets - np.searchsorted(empty_idx, offsets)).tolist(),
    )


def iter_key_groups(batches: Batches, key: str) -> Iterator[pa.Table]:
    """Yield one table per group of consecutive rows with the same integer ``key``. Groups may span batches."""
    pending_slices, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        boundaries = (
            [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            if len(keys)
            else []
        )
        for start, stop in zip(boundaries, boundaries[1:]):
            if pending_slices and keys[start] != current_key:
                yield pa.Table.from_batches(pending_slices)
                pending_slices = []
            pending_slices.append(batch.slice(start, stop - start))
            current_key = keys[start]
    if pending_slices:
        yield pa.Table.from_batches(pending_slices)
