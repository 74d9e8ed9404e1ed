"""Distributed skip-gram training with the model stored in a DataFrame.

The text is split into a few stages, and each stage into shards of bounded size. Each shard receives and trains only
the weights of the words it contains. The results are averaged across shards, weighted by the word's count in each.
No task loads the full vocabulary, so its size is unbounded and rare words are trained like any other.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cotally import limits
from cotally.functions.vectors import from_matrix, sq_norms
from cotally.operators.partitioning import hash_block_id, get_task_count
from cotally.sources.scratch import materialize

_STAGES_PER_PASS = 3
# Below this many tokens per shard, task overhead outweighs the gain in parallelism.
_MIN_SHARD_TOKENS = 10_000
_SENTENCE_TOKENS = 1_000
_BATCH_TOKENS = 192
_NEGATIVE_SAMPLES = 5


def train(
    texts: DataFrame,
    vocabulary: DataFrame,
    dims: int,
    window: int,
    passes: int,
    rate: float,
    seed: int,
) -> DataFrame:
    """Train word vectors on the ``tokens`` column of materialized ``texts``.

    Returns ``(word, cnt, vector)`` for each word in the ``(word, cnt)`` vocabulary.
    """
    spark = texts.sparkSession
    tokens_per_stage = vocabulary.selectExpr("sum(cnt)").first()[0] / _STAGES_PER_PASS
    n_shards = max(
        math.ceil(tokens_per_stage / limits.SHARD_TOKENS.of(spark)),
        min(math.ceil(tokens_per_stage / _MIN_SHARD_TOKENS), get_task_count(spark)),
    )
    offsets = f"sequence(1, size(tokens), {_SENTENCE_TOKENS})"
    sentences = (
        texts.selectExpr("tokens", "monotonically_increasing_id() AS text_no")
        .filter("size(tokens) > 1")
        .selectExpr(
            "text_no",
            f"posexplode(transform({offsets}, cut -> slice(tokens, cut, {_SENTENCE_TOKENS})))",
        )
        .selectExpr("col AS tokens", f"xxhash64({seed}, text_no, pos) AS draw")
        .withColumn("shard", hash_block_id(["draw"], n_shards))
    )
    # ``weights`` concatenates the word vector (randomly initialized) and the context vector (initialized to 0).
    init = f"transform(sequence(1, {2 * dims}), i -> float(if(i > {dims}, 0, hash({seed}, i, word) / 2E9 / {dims})))"
    model = vocabulary.withColumn("weights", expr(init))

    n_stages = passes * _STAGES_PER_PASS
    for stage in range(n_stages):
        shards = sentences.filter(
            f"pmod(draw, {_STAGES_PER_PASS}) = {stage % _STAGES_PER_PASS}"
        )
        shard_vocab = shards.selectExpr(
            "shard AS used_by", "explode(tokens) AS word"
        ).distinct()
        shard_vocab = shard_vocab.join(model.drop("cnt").hint("merge"), "word")
        vocab_groups = shard_vocab.repartitionById(n_shards, "used_by").groupBy(
            "used_by"
        )
        text_groups = shards.repartitionById(n_shards, "shard").groupBy("shard")
        train_fn = partial(
            _train_shard, window=window, rate=rate * (1 - stage / n_stages)
        )
        trained = text_groups.cogroup(vocab_groups).applyInArrow(
            train_fn, "word string, n_uses bigint, weights array<float>"
        )
        mean = Summarizer.mean(array_to_vector("weights"), col("n_uses").cast("double"))
        averaged = trained.groupBy("word").agg(
            vector_to_array(mean, "float32").alias("learned")
        )
        updated = model.join(averaged.hint("merge"), "word", "left")
        model = materialize(
            updated.selectExpr("word", "cnt", "coalesce(learned, weights) AS weights"),
            stage % 4 == 3,
        )
    # Summing word and context vectors also makes co-occurring words similar (Levy, Goldberg and Dagan, 2015).
    sum_expr = f"zip_with(slice(weights, 1, {dims}), slice(weights, {dims + 1}, {dims}), (a, b) -> double(a) + b)"
    return model.selectExpr("word", "cnt", f"{sum_expr} AS vector")


def _train_shard(
    sentences: pa.Table, rows: pa.Table, *, window: int, rate: float
) -> pa.Table:
    """Run one AdaGrad pass over a shard using in-batch negative sampling.

    Sharing negatives reduces each step to three matrix products (Ji, Satish, Li and Dubey, 2016). Closer context
    words get higher weights, as they would with a randomly sampled window size.
    """
    if not len(rows):
        return pa.table(
            {
                "word": rows["word"],
                "n_uses": np.empty(0, np.int64),
                "weights": rows["weights"],
            }
        )
    tokens = sentences.sort_by("draw")["tokens"].combine_chunks()
    word_ids = pc.index_in(tokens.flatten(), rows["word"])
    sentence_ids = pc.list_parent_indices(tokens).filter(word_ids.is_valid()).to_numpy()
    word_ids = word_ids.drop_null().to_numpy()
    weights = np.concatenate(
        [chunk.flatten() for chunk in rows["weights"].chunks]
    ).reshape(len(rows), -1)
    params = np.hsplit(weights, 2)
    sq_grad_sums = np.full((2, len(rows)), 1e-12, np.float32)

    for start in range(0, len(word_ids), _BATCH_TOKENS):
        words, local_ids = np.unique(
            word_ids[start : start + _BATCH_TOKENS + window], return_inverse=True
        )
        batch_sentence_ids = sentence_ids[start : start + len(local_ids)]
        pos, gap = np.nonzero(
            np.arange(_BATCH_TOKENS)[:, None] + np.arange(1, window + 1)
            < len(local_ids)
        )
        pair_weights = (
            batch_sentence_ids[pos] == batch_sentence_ids[pos + gap + 1]
        ) * (1 - gap / window)
        observed = np.bincount(
            local_ids[pos] * len(words) + local_ids[pos + gap + 1],
            pair_weights,
            len(words) ** 2,
        )
        observed = observed.astype(np.float32).reshape(len(words), -1)
        observed = observed + observed.T
        expected = np.outer(
            observed.sum(axis=0),
            np.bincount(local_ids).astype(np.float32) / len(local_ids),
        )

        vectors, contexts = (param[words] for param in params)
        probs = 0.5 + 0.5 * np.tanh(
            (vectors @ contexts.T - math.log(_NEGATIVE_SAMPLES)) / 2
        )
        error = observed - (observed + _NEGATIVE_SAMPLES * expected) * probs
        for param, sq_grad_sum, gradient in zip(
            params, sq_grad_sums, (error @ contexts, error.T @ vectors)
        ):
            sq_grad_sum[words] += sq_norms(gradient) / gradient.shape[1]
            param[words] += gradient * (rate / np.sqrt(sq_grad_sum[words]))[:, None]
    return pa.table(
        {
            "word": rows["word"],
            "n_uses": np.bincount(word_ids),
            "weights": from_matrix(weights),
        }
    )
