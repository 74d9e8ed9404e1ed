"""Extract links to data files from stored web pages.

``pages`` has ``page_id`` and ``html``; the operators that track a page over time also need ``url`` and
``fetched_at``. Links are extracted during the scan, so the HTML is never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, desc, explode, expr, posexplode

from cotally.functions.urls import (
    flat_file_name,
    extract_hrefs,
    is_http_url,
    resolve_url,
)
from cotally.operators.joins import lookup
from cotally.operators.ranking import top_k_per_group
from cotally.sources.scratch import materialize

DATA_SUFFIX = ".csv.gz"


def extract_links(pages: DataFrame, suffix: str = "") -> DataFrame:
    """Return ``(page_id, link_no, href)`` for every link that ends in ``suffix``, numbered in document order."""
    links = pages.select(
        "page_id", posexplode(extract_hrefs("html", suffix)).alias("position", "href")
    )
    return links.selectExpr("page_id", "position + 1 AS link_no", "href")


def build_manifest(pages: DataFrame, suffix: str = DATA_SUFFIX) -> DataFrame:
    """Return each link to download and its target file name as ``(page_id, link_no, href, file_name)``."""
    return extract_links(pages, suffix).withColumn("file_name", flat_file_name("href"))


def extract_absolute_links(pages: DataFrame, suffix: str = DATA_SUFFIX) -> DataFrame:
    """Return one row per absolute HTTP(S) link, replacing ``html`` with ``href`` and ``file_name``."""
    return (
        pages.withColumn("href", explode(extract_hrefs("html", suffix)))
        .filter(is_http_url(col("href")))
        .withColumn("file_name", flat_file_name("href"))
        .drop("html")
    )


def build_download_list(pages: DataFrame, suffix: str = DATA_SUFFIX) -> DataFrame:
    """Return ``(href, file_name, first_seen, last_seen)`` for each distinct absolute link."""
    timestamp_exprs = ("fetched_at AS first_seen", "fetched_at AS last_seen")
    return combine_sightings(
        extract_absolute_links(pages, suffix).selectExpr("href", *timestamp_exprs)
    )


def combine_sightings(sightings: DataFrame) -> DataFrame:
    """Deduplicate download list rows by ``href``, keeping the earliest ``first_seen`` and latest ``last_seen``."""
    return sightings.groupBy("href").agg(
        flat_file_name("href").alias("file_name"),
        expr("min(first_seen) AS first_seen"),
        expr("max(last_seen) AS last_seen"),
    )


def find_name_collisions(pages: DataFrame, suffix: str = DATA_SUFFIX) -> DataFrame:
    """Return ``(href, file_name, n_hrefs)`` for distinct absolute links that map to the same file name."""
    links = materialize(extract_absolute_links(pages, suffix).select("href").distinct())
    links = links.withColumn("file_name", flat_file_name("href"))
    duplicate_names = (
        links.groupBy("file_name")
        .agg(expr("count(*) AS n_hrefs"))
        .filter("n_hrefs > 1")
    )
    return lookup(links, duplicate_names, ["file_name"]).select(
        "href", "file_name", "n_hrefs"
    )


def get_latest_fetches(
    pages: DataFrame, n: int, suffix: str = DATA_SUFFIX
) -> DataFrame:
    """Return ``(url, rank, links)`` for each URL's last ``n`` successful fetches; rank 1 is the latest."""
    fetches = pages.filter("html IS NOT NULL").select(
        "url",
        "fetched_at",
        "page_id",
        array_distinct(extract_hrefs("html", suffix)).alias("links"),
    )
    newest_first = [desc("fetched_at"), desc("page_id")]
    return top_k_per_group(fetches, ["url"], newest_first, n).select(
        "url", "rank", "links"
    )


def diff_latest_fetches(pages: DataFrame, suffix: str = DATA_SUFFIX) -> DataFrame:
    """Return ``(url, href, change)`` for links ``added`` or ``removed`` between a URL's last two fetches."""
    last_two_fetches = (
        get_latest_fetches(pages, 2, suffix)
        .groupBy("url")
        .agg(expr("min_by(links, rank) AS now"), expr("max_by(links, rank) AS before"))
    )
    diff_expr = "stack(2, 'added', array_except(now, before), 'removed', array_except(before, now))"
    return last_two_fetches.selectExpr(
        "url", f"{diff_expr} AS (change, links)"
    ).selectExpr("url", "explode(links) AS href", "change")


def resolve_latest_links(pages: DataFrame, suffix: str = DATA_SUFFIX) -> DataFrame:
    """Resolve the links in each URL's latest fetch to absolute URLs and return ``(url, href, address)``."""
    links = get_latest_fetches(pages, 1, suffix).selectExpr(
        "url", "explode(links) AS href"
    )
    return links.withColumn("address", resolve_url(col("url"), col("href")))
