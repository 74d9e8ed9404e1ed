"""Word vector training, text embedding and nearest-neighbour search.

A model is a plain ``(word, vector)`` table, whether trained here or imported.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cotally import limits
from cotally.errors import EmptyVocabularyError
from cotally.functions.columns import get_unused_column_name
from cotally.functions.vectors import from_matrix, sq_norms, to_matrix
from cotally.operators import skip_gram
from cotally.operators.joins import is_small, lookup
from cotally.operators.partitioning import hash_block_id, get_task_count
from cotally.operators.ranking import top_k_per_group
from cotally.operators.ratings import count_items_per_user
from cotally.operators.vector_blocks import compare_blocks
from cotally.sources.scratch import materialize, get_size

_ITEMS_PER_SENTENCE = 256

_EMBEDDING_SCHEMA = "n_known int, vector array<double>"


def fit_word_vectors(
    texts: DataFrame,
    dims: int = 100,
    window: int = 5,
    min_count: int = 5,
    epochs: int = 1,
    rate: float = 0.025,
    seed: int = 42,
) -> DataFrame:
    """Train skip-gram vectors for ``tokens`` seen at least ``min_count`` times and return ``(word, cnt, vector)``."""
    texts = materialize(texts)
    counts = (
        texts.selectExpr("explode(tokens) AS word")
        .groupBy("word")
        .agg(expr("count(*) AS cnt"))
    )
    vocabulary = materialize(counts.where(f"cnt >= {min_count}"))
    if not get_size(vocabulary).rows:
        raise EmptyVocabularyError(
            f"no token occurs {min_count} times or more, so there is nothing to learn"
        )
    return materialize(
        skip_gram.train(texts, vocabulary, dims, window, epochs, rate, seed)
    )


def fit_item_vectors(
    vectors: DataFrame, dims: int = 100, min_users: int = 5, seed: int = 42
) -> DataFrame:
    """Train item2vec embeddings and return ``(item_id, n_users, vector)``.

    Items are treated as words and baskets as sentences. Baskets are unordered, so item order is randomized
    (Barkan and Koenigstein, 2016). Large baskets are split into multiple sentences.
    """
    vectors = materialize(vectors)
    large_baskets = count_items_per_user(vectors).where(
        f"n_items > {_ITEMS_PER_SENTENCE}"
    )
    shuffled_items_expr = f"sort_array(collect_list(struct(xxhash64({seed}, user_id, item_id), string(item_id) AS token)))"
    sentences = (
        lookup(vectors, large_baskets, ["user_id"], "left")
        .groupBy(
            "user_id",
            hash_block_id(
                ["item_id"], f"coalesce(ceil(n_items / {_ITEMS_PER_SENTENCE}), 1)"
            ),
        )
        .agg(expr(f"{shuffled_items_expr}.token AS tokens"))
        .select("tokens")
    )
    try:
        model = fit_word_vectors(sentences, dims=dims, min_count=min_users, seed=seed)
    except EmptyVocabularyError:
        model = vectors.sparkSession.createDataFrame(
            [], "word string, cnt bigint, vector array<double>"
        )
    item_id = col("word").cast(vectors.schema["item_id"].dataType).alias("item_id")
    return model.select(item_id, col("cnt").alias("n_users"), "vector")


def embed_texts(texts: DataFrame, word_vectors: DataFrame, dims: int) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` and ``vector``, the sum of in-vocabulary token vectors divided by ``n_tokens``.

    A small model is copied to every Python worker and applied map-side. For a larger model, texts are split into
    shards of bounded size, and each shard receives only the word vectors it uses. Both paths give the same result.
    """
    word_vectors = materialize(word_vectors)
    embed_fn = (
        _embed_map_side if fits_in_worker_memory(word_vectors) else _embed_sharded
    )
    return embed_fn(texts, word_vectors, dims).selectExpr(
        *texts.columns, "size(tokens) AS n_tokens", "n_known", "vector"
    )


def fits_in_worker_memory(word_vectors: DataFrame) -> bool:
    """Return whether a materialized model is small enough for every Python worker to hold a copy."""
    max_bytes = limits.WORKER_MODEL_BYTES.of(word_vectors.sparkSession)
    return is_small(word_vectors) and get_size(word_vectors).bytes <= max_bytes


def find_nearest_words(word_vectors: DataFrame, k: int = 5) -> DataFrame:
    """Return each word's exact nearest neighbours as ``(word, rank, other_word, cosine)``, excluding zero vectors.

    Blocks of words are compared by matrix multiplication, and each tile emits only its top candidates per word.
    Neighbours are ranked by cosine similarity rounded to nine decimals, with ties broken by word in ascending order.
    """

    def normalize_rows(block: pa.Table) -> np.ndarray:
        points = to_matrix(block["vector"])
        points = points / np.abs(points).max(axis=1, keepdims=True)
        return points / np.sqrt(sq_norms(points))[:, None]

    def find_tile_candidates(
        query_block: pa.Table, candidate_block: pa.Table
    ) -> pa.Table:
        candidate_block = candidate_block.sort_by("word")
        query_idx = np.empty(0, int)
        candidate_idx = np.empty(0, int)
        cosine = np.empty(0)
        if len(query_block) and len(candidate_block):
            cosines = normalize_rows(query_block) @ normalize_rows(candidate_block).T
            # Keep k + 1 candidates because the query word itself may be among them.
            n_candidates = min(k + 1, len(candidate_block))
            sort_keys = np.arange(len(candidate_block)) - np.rint(cosines * 1e9) * len(
                candidate_block
            )
            candidate_idx = np.argpartition(sort_keys, n_candidates - 1, axis=1)[
                :, :n_candidates
            ].ravel()
            query_idx = np.repeat(np.arange(len(query_block)), n_candidates)
            cosine = cosines[query_idx, candidate_idx]
        return pa.table(
            {
                "word": query_block["word"].take(query_idx),
                "other_word": candidate_block["word"].take(candidate_idx),
                "cosine": cosine,
            }
        )

    nonzero_vectors = materialize(
        word_vectors.select("word", "vector").where("exists(vector, x -> x != 0)")
    )
    candidates = compare_blocks(
        nonzero_vectors,
        nonzero_vectors,
        find_tile_candidates,
        "word string, other_word string, cosine double",
    )
    order_by = [expr("rint(cosine * 1e9)").desc(), "other_word"]
    return top_k_per_group(
        candidates.where("word != other_word"), ["word"], order_by, k
    )


def _embed_map_side(texts: DataFrame, word_vectors: DataFrame, dims: int) -> DataFrame:
    vocabulary, embedding_matrix = _unpack_model(
        word_vectors.select("word", "vector").toArrow(), dims
    )

    @arrow_udf(_EMBEDDING_SCHEMA)
    def embed_tokens(tokens: pa.Array) -> pa.Array:
        return _mean_vectors(tokens, vocabulary, embedding_matrix)

    return texts.withColumn("embedding", embed_tokens("tokens")).select(
        *texts.columns, "embedding.*"
    )


def _embed_sharded(texts: DataFrame, word_vectors: DataFrame, dims: int) -> DataFrame:
    spark = texts.sparkSession
    shard_column = get_unused_column_name(texts, "shard")
    indexed_texts = materialize(
        texts.withColumn(shard_column, monotonically_increasing_id())
    )
    workload = (
        get_size(indexed_texts).rows
        + indexed_texts.selectExpr("coalesce(sum(array_size(tokens)), 0)").first()[0]
    )
    n_tasks = get_task_count(spark, workload)
    n_shards = max(math.ceil(workload / limits.EMBED_TOKENS.of(spark)), n_tasks)
    schema = StructType([*texts.schema, *StructType.fromDDL(_EMBEDDING_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def embed_shard(shard_texts: pa.Table, shard_vectors: pa.Table) -> pa.Table:
        embedding = _mean_vectors(
            shard_texts["tokens"].combine_chunks(), *_unpack_model(shard_vectors, dims)
        )
        return pa.table(
            [*shard_texts.drop_columns(shard_column).columns, *embedding.flatten()],
            schema=arrow_schema,
        )

    partitioned_texts = indexed_texts.withColumn(
        shard_column, hash_block_id([shard_column], n_shards)
    ).repartitionById(n_tasks, shard_column)
    shard_words = partitioned_texts.selectExpr(
        f"{shard_column} AS used_by", "explode(tokens) AS word"
    ).distinct()
    shard_words = shard_words.join(
        word_vectors.select("word", "vector").hint("merge"), "word"
    )
    vectors_by_shard = shard_words.repartitionById(n_tasks, "used_by").groupBy(
        "used_by"
    )
    return (
        partitioned_texts.groupBy(shard_column)
        .cogroup(vectors_by_shard)
        .applyInArrow(embed_shard, schema)
    )


def _unpack_model(model: pa.Table, dims: int) -> tuple[pa.Array, np.ndarray]:
    return model["word"].combine_chunks(), to_matrix(model["vector"], dims).T.copy()


def _mean_vectors(
    tokens: pa.Array, vocabulary: pa.Array, embedding_matrix: np.ndarray
) -> pa.StructArray:
    """Average the token vectors of each text, summing in token order so equal lists produce identical vectors."""
    lengths = tokens.value_lengths().fill_null(0).to_numpy()
    word_idx = pc.index_in(tokens.flatten(), vocabulary).fill_null(-1).to_numpy()
    text_idx = np.repeat(np.arange(len(tokens)), lengths)[word_idx >= 0]
    word_idx = word_idx[word_idx >= 0]
    sums = np.stack(
        [
            np.bincount(text_idx, dim_values[word_idx], len(tokens))
            for dim_values in embedding_matrix
        ],
        axis=1,
    )
    n_known = np.bincount(text_idx, minlength=len(tokens)).astype(np.int32)
    means = from_matrix(sums / np.maximum(lengths, 1)[:, None])
    return pa.StructArray.from_arrays([n_known, means], ["n_known", "vector"])
