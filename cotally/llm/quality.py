"""A quality classifier trained on trusted texts and an unlabelled corpus, without negative examples.

A ranking network is first trained to separate a sample of the positives from a sample of the corpus. Its scores on
the held-out positives and the rest of the corpus give the class prior: the fraction of the corpus that is as good as
the positives. The classifier then uses that prior to minimise the non-negative unbiased risk (:mod:`.pu_learning`).

A score depends only on the full text, so duplicate texts get equal scores. Null text is treated as empty in both
training and scoring. If either table has fewer than two rows, no classifier is trained and every text scores 1.
Other columns pass through unchanged.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, floor, lit, xxhash64

from cotally.functions.vectors import from_matrix, to_matrix
from cotally.llm.batches import sanitize_utf8, use_small_batches
from cotally.llm.pu_learning import (
    Network,
    estimate_best_bin_prior,
    non_negative_risk,
    origin_risk,
    train,
)
from cotally.llm.text_features import N_FEATURES, build_feature_matrix
from cotally.operators.sampling import hash_fraction

SAMPLE_ROWS = 20_000
THRESHOLD = 0.7

_SCORE_BINS = 1_000


class QualityModel(NamedTuple):
    """The classifier (``None`` if there was too little data) and the estimated fraction of good texts in the corpus."""

    network: Network | None
    prior: float


def sample_trusted_documents(
    docs: DataFrame, trusted_ids: DataFrame, max_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the documents for up to ``max_rows`` trusted ``doc_id`` values, sampled by hash. Texts are not shuffled."""
    sampled_ids = (
        trusted_ids.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    return docs.join(broadcast(sampled_ids), "doc_id", "left_semi")


def fit_quality_model(
    positives: DataFrame,
    corpus: DataFrame,
    max_rows: int = SAMPLE_ROWS,
    prior: float | None = None,
    seed: int = 42,
) -> QualityModel:
    """Fit a quality model on two ``(doc_id, text)`` tables. The ids are only used for sampling.

    The networks are trained on the features of at most ``max_rows`` rows per table. Passing a known ``prior`` skips
    the corpus scan that estimates it.
    """
    use_small_batches(corpus.sparkSession)
    trusted = _sample_features(positives, max_rows, seed)
    unlabelled = _sample_features(corpus, max_rows, seed + 1)
    if min(len(trusted), len(unlabelled)) < 2:
        return QualityModel(None, 1.0)
    if prior is None:
        prior = _estimate_prior(trusted, unlabelled, corpus, seed)
    return QualityModel(
        train(trusted, unlabelled, non_negative_risk(prior), seed), prior
    )


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the ``score`` column, with values from 0 to 1. Requires no shuffle."""
    use_small_batches(docs.sparkSession)
    return docs.withColumn("score", _score(model.network))


def keep_good(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to rows whose text scores at least ``threshold``, leaving their columns unchanged."""
    use_small_batches(docs.sparkSession)
    return docs.filter(_score(model.network) >= threshold)


def _estimate_prior(
    trusted: np.ndarray, unlabelled: np.ndarray, corpus: DataFrame, seed: int
) -> float:
    """Estimate the class prior, excluding the ranker's training rows because they would bias it downwards."""
    ranker = train(trusted[::2], unlabelled[::2], origin_risk, seed)

    def compute_histogram(features: np.ndarray) -> np.ndarray:
        return np.bincount(
            (ranker.scores(features) * _SCORE_BINS).astype(int),
            minlength=_SCORE_BINS + 1,
        )

    bins = (
        corpus.select(floor(_score(ranker) * _SCORE_BINS).alias("bin"))
        .groupBy("bin")
        .count()
        .toArrow()
    )
    corpus_counts = np.bincount(bins["bin"], bins["count"], _SCORE_BINS + 1)
    return estimate_best_bin_prior(
        compute_histogram(trusted[1::2]),
        corpus_counts - compute_histogram(unlabelled[::2]),
    )


def _score(network: Network | None) -> Column:
    if network is None:
        return lit(1.0)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(network.scores(build_feature_matrix(texts)))

    return score(sanitize_utf8("text"))


def _sample_features(docs: DataFrame, max_rows: int, seed: int) -> np.ndarray:
    """Collect features for the ``max_rows`` rows with the lowest hashes, after pre-filtering to roughly that many."""

    @arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        return from_matrix(build_feature_matrix(texts))

    hashed = docs.select(
        "text", hash_fraction("doc_id", "text", seed=seed).alias("draw")
    )
    candidates = hashed.filter(
        col("draw") * docs.count() < max_rows + 5 * max_rows**0.5
    )
    sample = candidates.select(
        "draw", featurize(sanitize_utf8("text")).alias("features")
    ).orderBy("draw", "features")
    return to_matrix(sample.limit(max_rows).toArrow()["features"], N_FEATURES)
