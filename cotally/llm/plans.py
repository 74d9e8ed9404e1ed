"""Named queries that run the training-data operators on the tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, xxhash64

from cotally.llm import (
    exact_dedup,
    licenses,
    mixing,
    near_dedup,
    neighbours,
    pieces,
    quality,
    sharding,
    warc,
)
from cotally.llm.piece_model import PieceModel, load_piece_model
from cotally.llm.warc_files import read_chunks
from cotally.operators.joins import lookup
from cotally.operators.partitioning import ensure_min_parallelism
from cotally.sources.scratch import new_scratch_path
from cotally.sources.tables import read_table, table_path

# Weights cycle through 1, 2, 3 in source name order, and each source is capped at three epochs.
MIX_CONFIG = mixing.MixConfig(weights=(1, 2, 3), share=1.0, max_epochs=3)

N_SHARDS = 24
# Per-document storage overhead in a shard, in addition to the text.
_BYTES_PER_RECORD = 8

# Hold out the labels of 25% of the documents for testing.
_IS_HELD_OUT = "crc32(binary(string(doc_id))) % 4 = 2"
_LABELS_SCHEMA = "doc_id bigint, quality int"

_PIECE_MODEL_FILE = "piece_bpe_32k.model"


def quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Fit a quality classifier on ``docs`` using positive labels outside the holdout. Negative labels are unused."""
    labels = spark.read.schema(_LABELS_SCHEMA).parquet(table_path(data_dir, "labels"))
    trusted_docs = quality.sample_trusted_documents(
        docs, labels.filter(f"quality = 1 AND NOT {_IS_HELD_OUT}")
    )
    return quality.fit_quality_model(trusted_docs, docs)


def piece_model(spark: SparkSession, tokenizer_dir: str | None = None) -> PieceModel:
    """Load the 32k SentencePiece model from ``tokenizer_dir``, defaulting to the local path in ``TOKENIZER_DIR``."""
    model_dir = (
        tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    return load_piece_model(spark, f"{model_dir}/{_PIECE_MODEL_FILE}")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, from a model trained with positive labels only."""
    docs = ensure_min_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return quality.with_quality_score(
        docs, quality_model(spark, docs, data_dir)
    ).selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {quality.THRESHOLD}D) AS predicted",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by byte size, co-locating identical texts."""
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("bigint") + _BYTES_PER_RECORD).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64(text_bytes).alias("text_hash"),
    )
    return sharding.assign_shards(
        docs, "size", "text_hash", n_shards=N_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    return exact_dedup.find_duplicate_groups(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.75."""
    return near_dedup.find_near_duplicate_groups(
        ensure_min_parallelism(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    model = piece_model(spark, tokenizer_dir)
    docs = ensure_min_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return pieces.encode(docs, model, packed=True, round_trip=True).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, with revisit records for duplicate payloads, then read back the record index."""
    output = output or new_scratch_path(spark, "archives")
    warc.archive_pages(read_table(spark, data_dir, "pages"), output)
    records = warc.build_record_index(read_chunks(spark, output))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix, with its source's size and target."""
    mix = mixing.plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    return lookup(mix.documents, mix.sources, ["source_no"]).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, their most restrictive terms and the matched legal sentence ids."""
    scanned = licenses.scan_licenses(
        ensure_min_parallelism(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    return scanned.select("doc_id", "licenses", "terms", "sentence_ids")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is a multiple of 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    ).found
