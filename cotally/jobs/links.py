"""Job that builds a download manifest from a table of stored web pages, without fetching any links."""

from pyspark.sql import SparkSession

from cotally.operators.links import DATA_SUFFIX, build_manifest
from cotally.sources.output import publish


def write_manifest(
    spark: SparkSession, pages: str, output: str, suffix: str = DATA_SUFFIX
) -> None:
    """Write a manifest of the links ending in ``suffix`` from a Parquet table of ``(page_id, html)``."""

    def write(folder: str) -> None:
        build_manifest(spark.read.parquet(pages), suffix).write.parquet(folder)

    publish(
        spark,
        output,
        write,
        job="link_manifest",
        inputs=[pages],
        settings={"suffix": suffix},
    )
