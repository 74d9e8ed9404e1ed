"""Schemas and I/O helpers for the Parquet tables that the named queries read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cotally import limits

SCHEMAS = {
    "corpus_lines": "line_id bigint, corpus string, batch_no int, text string",
    "stopword_lines": "line_id bigint, list_name string, line string",
    "documents": "doc_id bigint, text string, lang string, source string",
    "ratings": "user_id string, item_id bigint, rating double, rated_at timestamp, batch_no int",
    "rating_lines": "line_id bigint, line string",
    "target_users": "user_id string",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
    "tweet_lines": "line_id bigint, line string",
    "tweets": (
        "tweet_id bigint, polarity int, posted_at timestamp, search_term string, author string, text string"
    ),
    "lexicon": "word string, vector array<double>",
    "doc_vectors": "vec_id bigint, batch_no int, vector array<double>",
    "given_centres": "cluster_id bigint, centre array<double>",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "crawled_pages": "page_id bigint, url string, fetched_at timestamp, batch_no int, html string",
    "pages": "page_id bigint, url string, html string",
}

# Vector dimensions. doc_vectors and given_centres share the lexicon's vector space.
LEXICON_DIMS = 16
EMBEDDING_DIMS = 64


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table's files as a stream, in arrival order."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", limits.MICRO_BATCH_BYTES.of(spark))
    # The file source requires a directory unless the path is a glob; this glob matches a file or a directory.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def read_stopword_list(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    """Read the ``line`` column of the named stopword list."""
    return (
        read_table(spark, data_dir, "stopword_lines")
        .filter(col("list_name") == list_name)
        .select("line")
    )


def split_latest_batch(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows from earlier batches and rows with the highest ``batch_no``."""
    latest_batch_no = df.selectExpr("coalesce(max(batch_no), 0)").first()[0]
    return df.filter(f"batch_no < {latest_batch_no}"), df.filter(
        f"batch_no = {latest_batch_no}"
    )


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
