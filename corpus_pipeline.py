"""Corpus pipeline from raw documents to token ids: quality filtering, deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. All stages except the
last return rows of ``docs`` with the schema unchanged, and return an empty DataFrame for empty input.

Run it with ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size, xxhash64

from cotally.llm import exact_dedup, mixing, near_dedup, pieces, plans, quality
from cotally.session import build_session
from cotally.sources.output import publish
from cotally.sources.scratch import new_scratch_path
from cotally.sources.tables import table_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the positive ``labels``. Null text is scored as empty."""
    return quality.keep_good(docs, plans.quality_model(spark, docs, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ``doc_id``. Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster. Rows with no words or a null id are retained."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match each source's target weight. Rows with no words are dropped."""
    return mixing.mix_documents(docs, plans.MIX_CONFIG)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return ``(doc_id, source, ids, n_tokens, lossless)``.

    ``lossless`` is true if the ids decode back to the text. Null text is treated as empty and encodes to just the
    BOS and EOS ids.
    """
    checksum = xxhash64(coalesce("text", lit("")))
    texts = docs.select("doc_id", "source", "text", checksum.alias("checksum"))
    encoded = pieces.encode(texts, plans.piece_model(spark), round_trip=True)
    n_tokens = size("ids").cast("bigint").alias("n_tokens")
    return encoded.select(
        "doc_id",
        "source",
        "ids",
        n_tokens,
        (checksum == col("checksum")).alias("lossless"),
    )


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each result as a Parquet table under ``output``.

    Tables are published atomically, so an interrupted run resumes after its last completed stage. Raises
    ``FileExistsError`` if the input has changed in the meantime; existing tables are never overwritten.
    """

    def write(stage: Callable[..., DataFrame], input_path: str, folder: str) -> None:
        stage(spark, spark.read.parquet(input_path), sf_dir).write.parquet(folder)

    output, input_path = output or new_scratch_path(spark, "corpus"), table_path(
        sf_dir, "documents"
    )
    for name, stage in STAGES:
        stage_path = f"{output}/{name}"
        inputs = [input_path, table_path(sf_dir, "labels")]
        publish(
            spark,
            stage_path,
            partial(write, stage, input_path),
            job=name,
            inputs=inputs,
        )
        input_path = stage_path
    return spark.read.parquet(input_path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder that gets one table per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
