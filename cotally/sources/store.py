"""Versioned Parquet tables with atomic, idempotent batch commits.

A commit writes new Parquet directories (parts), then a small manifest (the version file) listing the parts of
each table. Readers use the latest manifest, so a failure at any point leaves either the old or
the new snapshot readable. A store supports only one writer at a time.

The manifest also records committed batch IDs under ``deliveries``. IDs that differ only by consecutive numbers
are stored as one range, so the manifest does not grow with a stream's micro-batches.
"""

import json
import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from cotally.sources.filesystem import FileSystem

# Splits an ID into prefix, last number and suffix. Leading zeros stay in the prefix, so "week-07" != "week-7".
_NUMBERED_ID_PATTERN = re.compile(r"(.*?)(0|[1-9][0-9]*)([^0-9]*)", re.DOTALL)

# Part of the storage format: changing it would make lookups miss rows in existing tables.
_N_BUCKETS = 2**16
# A longer IN list prunes little and slows down query planning.
_MAX_LISTED_BUCKETS = 4_096


@dataclass(frozen=True)
class Table:
    """A table definition. ``combine`` reduces rows to one per key; without it, merges simply append.

    Files are clustered by a hash of the ``bucket_by`` column, which makes selective key lookups cheap.
    """

    name: str
    schema: str
    combine: Callable[[DataFrame], DataFrame] | None = None
    bucket_by: str | None = None


class Store:
    """A set of merge-on-read tables under one directory.

    A merge writes only the incoming batch, so its cost does not grow with the table. Reads combine it with
    earlier parts. When a table exceeds ``max_parts`` parts, the newest are compacted into one. An older part is
    included only if it is at most twice their combined size, so small batches do not rewrite a large table.
    """

    def __init__(self, spark: SparkSession, folder: str, max_parts: int = 8):
        self.spark = spark
        self.folder = folder
        self._max_parts = max_parts
        self._files = FileSystem(spark, folder)
        self._written: set[str] = set()

    def has(self, batch_id: str) -> bool:
        """Return whether the batch has been committed."""
        return _contains_batch(batch_id, self._current()["deliveries"])

    def is_empty(self, table: Table) -> bool:
        """Return whether the table has no commits yet."""
        return table.name not in self._current()["parts"]

    def version(self) -> int:
        """Return the number of commits so far."""
        return _count_batches(self._current()["deliveries"])

    def read(
        self,
        table: Table,
        filter_fn: Callable[[DataFrame], DataFrame] | None = None,
        buckets_of: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current snapshot, valid through the next commit. ``filter_fn`` filters keys before combining rows.

        If ``buckets_of`` lists those keys, the scan of a bucketed table skips row groups that cannot contain them.
        """
        parts = self._current()["parts"].get(table.name, [])
        df = self._parts(table, parts, buckets_of)
        df = filter_fn(df) if filter_fn else df
        return table.combine(df) if table.combine and len(parts) > 1 else df

    def commit(
        self,
        batch_id: str,
        *,
        merge: Mapping[Table, DataFrame] | None = None,
        replace: Mapping[Table, DataFrame] | None = None,
    ) -> None:
        """Merge rows (one per key) into some tables and overwrite others. No-op if the batch is already committed."""
        old_manifest = self._current()
        if _contains_batch(batch_id, old_manifest["deliveries"]):
            return
        parts = dict(old_manifest["parts"])
        for table, df in (merge or {}).items():
            parts[table.name] = self._compacted(
                table, [*parts.get(table.name, []), self._write(table, df)]
            )
        for table, df in (replace or {}).items():
            parts[table.name] = [self._write(table, df)]

        new_manifest = {
            "deliveries": _add_batch(batch_id, old_manifest["deliveries"]),
            "parts": parts,
        }
        staging_path = f"{self.folder}/versions/.draft-{uuid.uuid4().hex}"
        self._files.write_text(staging_path, json.dumps(new_manifest))
        self._files.rename(staging_path, f"{self.folder}/{_version_file(new_manifest)}")
        self._written.add(_version_file(new_manifest))
        self._discard_superseded(
            keep=_referenced_paths(old_manifest) | _referenced_paths(new_manifest)
        )

    def purge(self, *tables: Table) -> list[str]:
        """Delete superseded files written by this instance and return the tables' orphaned parts from earlier runs.

        The returned directories are unreferenced and safe to delete while the store has no active readers or writers.
        """
        live_paths = _referenced_paths(self._current())
        self._discard_superseded(keep=live_paths)
        table_names = (table.name for table in tables)
        all_parts = (
            f"{name}/{part}"
            for name in table_names
            for part in self._files.names(f"{self.folder}/{name}")
        )
        return [f"{self.folder}/{part}" for part in all_parts if part not in live_paths]

    def _compacted(self, table: Table, parts: list[str]) -> list[str]:
        if not table.combine or len(parts) <= self._max_parts:
            return parts
        sizes = [self._files.size(f"{self.folder}/{part}") for part in parts]
        start = len(parts) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return [
            *parts[:start],
            self._write(table, table.combine(self._parts(table, parts[start:]))),
        ]

    def _current(self) -> dict:
        version_files = [
            name
            for name in self._files.names(f"{self.folder}/versions")
            if name.endswith(".json")
        ]
        if not version_files:
            return {"deliveries": [], "parts": {}}
        return json.loads(
            self._files.read_text(f"{self.folder}/versions/{version_files[-1]}")
        )

    def _parts(
        self, table: Table, parts: list[str], buckets_of: DataFrame | None = None
    ) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], table.schema).limit(0)
        paths = [f"{self.folder}/{part}" for part in parts]
        if buckets_of is None or not table.bucket_by:
            return self.spark.read.schema(table.schema).parquet(*paths)
        df = self.spark.read.schema(f"{table.schema}, _bucket int").parquet(*paths)
        return _prune_buckets(df, table, buckets_of).drop("_bucket")

    def _write(self, table: Table, df: DataFrame) -> str:
        part = f"{table.name}/{uuid.uuid4().hex}"
        schema = StructType.fromDDL(table.schema)
        df = df.select(*schema.names).to(schema)
        if table.bucket_by:
            # Range-partition on all columns so that a skewed key is split across several files.
            sort_by = ["_bucket", *schema.names]
            df = (
                df.withColumn("_bucket", _bucket_id(table))
                .repartitionByRange(*sort_by)
                .sortWithinPartitions(*sort_by)
            )
        df.write.parquet(f"{self.folder}/{part}")
        self._written.add(part)
        return part

    def _discard_superseded(self, keep: set[str]) -> None:
        """Delete paths written by this instance that are not in ``keep``. Files from earlier runs are untouched."""
        for path in self._written - keep:
            self._files.discard(f"{self.folder}/{path}")
        self._written &= keep


def _bucket_id(table: Table) -> Column:
    key = col(table.bucket_by).cast(
        StructType.fromDDL(table.schema)[table.bucket_by].dataType
    )
    return pmod(xxhash64(key), lit(_N_BUCKETS)).cast("int")


def _prune_buckets(df: DataFrame, table: Table, keys_df: DataFrame) -> DataFrame:
    """Filter to the keys' buckets, plus rows written before bucketing. Skip pruning if there are too many buckets."""
    buckets = (
        keys_df.select(_bucket_id(table))
        .distinct()
        .limit(_MAX_LISTED_BUCKETS + 1)
        .toArrow()[0]
        .to_pylist()
    )
    if len(buckets) > _MAX_LISTED_BUCKETS:
        return df
    bucket_filter = (
        f"_bucket IN ({', '.join(map(str, buckets))})" if buckets else "false"
    )
    # Parquet prunes a long IN list using dictionaries and IS NULL using statistics, so an OR would prune nothing.
    return df.filter(bucket_filter).union(df.filter("_bucket IS NULL"))


def _to_batch_range(entry: str | dict) -> dict:
    """Normalize a manifest entry to a range from ``first`` to ``last``, with its prefix and suffix in ``around``."""
    if isinstance(entry, dict):
        return entry
    if match := _NUMBERED_ID_PATTERN.fullmatch(entry):
        return {
            "around": [match[1], match[3]],
            "first": int(match[2]),
            "last": int(match[2]),
        }
    return {"around": [entry], "first": 0, "last": 0}


def _contains_batch(batch_id: str, committed: list[str | dict]) -> bool:
    batch = _to_batch_range(batch_id)
    ranges = map(_to_batch_range, committed)
    return any(
        r["around"] == batch["around"] and r["first"] <= batch["first"] <= r["last"]
        for r in ranges
    )


def _add_batch(batch_id: str, committed: list[str | dict]) -> list[str | dict]:
    batch = _to_batch_range(batch_id)
    for index, id_range in enumerate(map(_to_batch_range, committed)):
        if (
            id_range["around"] == batch["around"]
            and id_range["last"] + 1 == batch["first"]
        ):
            return [
                *committed[:index],
                {**id_range, "last": batch["last"]},
                *committed[index + 1 :],
            ]
    return [*committed, batch_id]


def _count_batches(committed: list[str | dict]) -> int:
    return sum(r["last"] - r["first"] + 1 for r in map(_to_batch_range, committed))


def _version_file(manifest: dict) -> str:
    return f"versions/{_count_batches(manifest['deliveries']):010d}.json"


def _referenced_paths(manifest: dict) -> set[str]:
    return {
        _version_file(manifest),
        *(part for parts in manifest["parts"].values() for part in parts),
    }
