"""A download queue populated from a stream of crawled pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cotally.operators.links import DATA_SUFFIX, extract_absolute_links
from cotally.streaming.runner import read_appended, start_parquet_sink


def queue_new_links(
    pages: DataFrame,
    output_dir: str,
    suffix: str = DATA_SUFFIX,
    interval: str | None = None,
) -> StreamingQuery:
    """Extract absolute links from incoming pages, deduplicate them by ``href`` and append them to the queue."""
    unique_links = extract_absolute_links(pages.select("html"), suffix).dropDuplicates(
        ["href"]
    )
    return start_parquet_sink(unique_links, output_dir, interval)


def read_queued_links(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_appended(spark, output_dir, "href string, file_name string")
