"""Exact deduplication by two-pass Bloom filtering.

The first pass inserts a hash of every text into a Bloom filter and keeps the words where a bit was set more than
once. Only filter words are shuffled in this pass. The second pass probes the filter: non-matching rows are unique and
skip the shuffle, and only the *duplicate candidates* are shuffled and compared by SHA-256.

Texts of any length are duplicates if they are identical; null is treated as empty. In each duplicate group, the row
with the largest ID is kept, with null IDs ranked lowest. Empty input produces an empty result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    row_number,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from cotally.llm.bloom import BloomFilter
from cotally.operators.joins import get_hot_keys_from_counts, salted_lookup
from cotally.sources.scratch import materialize


def find_duplicate_groups(
    docs_df: DataFrame, text_column: str = "text", id_column: str = "doc_id"
) -> DataFrame:
    """Return ``(id, keep_id, group_size, kept, text_sha256)`` for every row. Texts are read once and never shuffled.

    Other columns are ignored. See :func:`mark_duplicates` for how repeated rows are handled.
    """
    digests_df = materialize(
        docs_df.select(id_column, _digest(text_column).alias("text_sha256"))
    )
    return mark_duplicates(digests_df, "text_sha256", id_column).select(
        id_column,
        "keep_id",
        "group_size",
        "kept",
        expr("lower(hex(text_sha256)) AS text_sha256"),
    )


def mark_duplicates(
    df: DataFrame, content_column: str = "text", id_column: str = "doc_id"
) -> DataFrame:
    """Flag duplicates in a string or binary column by adding or replacing ``keep_id``, ``group_size`` and ``kept``.

    Every occurrence of a repeated row counts toward ``group_size``, and all rows whose ID equals ``keep_id`` are
    marked as kept.
    """
    candidates_df, unique_df = _split_duplicate_candidates(df, content_column)
    candidates_df = materialize(
        candidates_df.select(
            struct("*").alias("row"), _digest(content_column).alias("digest")
        )
    )
    keep_id = F.max(col("row")[id_column]).alias("keep_id")
    groups_df = materialize(
        candidates_df.groupBy("digest").agg(keep_id, expr("count(*) AS group_size"))
    )
    joined_df = salted_lookup(
        candidates_df,
        groups_df,
        ["digest"],
        get_hot_keys_from_counts(groups_df, ["digest"], "group_size"),
    )
    marked_df = joined_df.drop("digest").union(
        unique_df.select(struct("*"), id_column, lit(1))
    )
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in df.drop("keep_id", "group_size", "kept").columns
    ]
    is_kept = col("row")[id_column].eqNullSafe(col("keep_id"))
    return marked_df.select(
        *passthrough_columns, "keep_id", "group_size", is_kept.alias("kept")
    )


def drop_exact_duplicates(
    docs_df: DataFrame, text_column: str = "text", id_column: str = "doc_id"
) -> DataFrame:
    """Return exactly one row per distinct text, preserving all columns.

    Ties on the largest ID are broken by a hash of the non-text columns. Each task emits only its top-ranked row per
    text, so a duplicate group of any size shuffles at most one row per task.
    """
    candidates_df, unique_df = _split_duplicate_candidates(docs_df, text_column)
    tiebreaker = xxhash64(to_json(struct("*").dropFields(text_column)))
    keyed_df = candidates_df.select(
        struct("*"), _digest(text_column), id_column, tiebreaker
    ).toDF("row", "digest", "id", "others")
    rank = row_number().over(Window.partitionBy("digest").orderBy(desc("id"), "others"))
    return (
        keyed_df.withColumn("rank", rank)
        .filter("rank = 1")
        .select("row.*")
        .union(unique_df)
    )


def _split_duplicate_candidates(
    df: DataFrame, content_column: str
) -> tuple[DataFrame, DataFrame]:
    content_hash = xxhash64(_to_binary(content_column))
    return BloomFilter.of_repeated(df, content_hash).split(df, content_hash)


def _digest(content_column: str) -> Column:
    return unhex(sha2(_to_binary(content_column), 256))


def _to_binary(content_column: str) -> Column:
    return coalesce(col(content_column).cast("binary"), lit(b""))
