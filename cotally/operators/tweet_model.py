"""Text clustering pipeline: tokenize, fit word vectors, average them per text and assign the nearest centre."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from cotally.operators import kmeans
from cotally.operators.clusters import assign_clusters
from cotally.operators.embeddings import (
    embed_texts,
    fit_word_vectors,
    fits_in_worker_memory,
)
from cotally.operators.tweets import tokenize
from cotally.sources.scratch import materialize


class TweetModel(NamedTuple):
    """A fitted model: stopwords ``(word)``, word vectors ``(word, vector)`` and centres ``(cluster_id, centre)``."""

    stopwords: DataFrame
    word_vectors: DataFrame
    centres: DataFrame
    dims: int


def train(
    texts: DataFrame,
    stopwords: DataFrame,
    k: int = 10,
    dims: int = 100,
    min_count: int = 5,
    max_iterations: int = 50,
    seed: int = 42,
) -> tuple[TweetModel, DataFrame]:
    """Train word vectors on the ``text`` column and fit ``k`` clusters to the texts' mean vectors.

    Returns the model and its predictions for ``texts``, so the texts are embedded only once. The predictions
    match the output of :func:`predict`, without the ``tokens`` column.
    """
    tokens = materialize(tokenize(texts, stopwords).drop("n_dropped"))
    word_vectors = fit_word_vectors(tokens, dims=dims, min_count=min_count, seed=seed)
    embedded = materialize(embed_texts(tokens, word_vectors, dims).drop("tokens"))
    centres = kmeans.fit(embedded, dims, k, max_iterations, seed)
    return TweetModel(stopwords, word_vectors, centres, dims), assign_clusters(
        embedded, centres
    )


def predict(texts: DataFrame, model: TweetModel) -> DataFrame:
    """Assign each text to its nearest cluster.

    Adds ``tokens``, ``n_tokens``, ``n_known``, ``vector``, ``cluster_id`` and ``sq_distance``.
    """
    tokens = tokenize(texts, model.stopwords).drop("n_dropped")
    word_vectors = materialize(model.word_vectors)
    embedded = embed_texts(tokens, word_vectors, model.dims)
    # Running sharded embedding and cluster assignment in one stage would need two Python workers per task.
    return assign_clusters(
        embedded if fits_in_worker_memory(word_vectors) else materialize(embedded),
        model.centres,
    )
