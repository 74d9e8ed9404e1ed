"""Queries on the links in stored web pages."""

from pyspark.sql import DataFrame, SparkSession

from cotally.jobs.links import write_manifest
from cotally.jobs.merges import DOWNLOAD_LIST, merge_download_list
from cotally.operators import links
from cotally.sources.scratch import new_scratch_path
from cotally.sources.store import Store
from cotally.sources.tables import (
    read_table,
    split_latest_batch,
    stream_table,
    table_path,
)
from cotally.streaming.links import queue_new_links, read_queued_links


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every double-quoted href from the ``pages`` table, regardless of file extension."""
    return links.extract_links(read_table(spark, data_dir, "pages"))


def link_manifest_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the manifest of compressed CSV files that the crawled pages link to."""
    output = output or new_scratch_path(spark, "manifest")
    write_manifest(spark, table_path(data_dir, "crawled_pages"), output)
    return spark.read.schema(
        "page_id bigint, link_no int, href string, file_name string"
    ).parquet(output)


def link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data file links added to or removed from each page since its previous fetch."""
    return links.diff_latest_fetches(read_table(spark, data_dir, "crawled_pages"))


def file_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct links that map to the same flattened file name."""
    return links.find_name_collisions(read_table(spark, data_dir, "crawled_pages"))


def resolved_download_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each page's latest data file links to absolute URLs, so that relative links can be fetched too."""
    return links.resolve_latest_links(read_table(spark, data_dir, "crawled_pages"))


def download_list_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the download list of the earlier crawls, upsert the latest batch, and flag newly inserted links."""
    store = Store(spark, new_scratch_path(spark, "download_list"))
    earlier_batches, latest_batch = split_latest_batch(
        read_table(spark, data_dir, "crawled_pages")
    )
    merge_download_list(store, "earlier", earlier_batches)
    existing_links = store.read(DOWNLOAD_LIST).selectExpr("href", "false AS is_new")
    merge_download_list(store, "newest", latest_batch)
    return (
        store.read(DOWNLOAD_LIST)
        .join(existing_links, "href", "left")
        .fillna({"is_new": True})
    )


def stream_new_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process the page files as a stream and return the deduplicated download queue."""
    output = output or new_scratch_path(spark, "download_queue")
    queue_new_links(
        stream_table(spark, data_dir, "crawled_pages"), output
    ).awaitTermination()
    return read_queued_links(spark, output)
