"""Approximate corpus comparisons using fixed-size sketches, for vocabularies too large to shuffle.

Each task builds one sketch per corpus. The sketches are merged with a two-level tree aggregation, so no
single task has to merge all the partial sketches of a large scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from cotally.operators.pairs import generate_all_pairs
from cotally.operators.ranking import top_k
from cotally.operators.words import drop_stopwords, explode_words

_TASKS_PER_MERGE = 512

# A frequent-items sketch that tracks m items has an error bound of 2.7 N / m, and may omit words with
# counts of up to twice that bound.
_TRACKED_ITEMS_PER_INVERSE_ERROR = 5.4

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14


def estimate_common_words(
    corpora: DataFrame,
    corpus_a: str,
    corpus_b: str,
    stopwords: DataFrame,
    k: int = 20,
    relative_error: float = 1e-4,
) -> DataFrame:
    """Estimate the top ``k`` words shared by two corpora using frequent-items sketches.

    Returns ``(rank, word, est_cnt)``. Every returned word occurs in both corpora. ``est_cnt`` differs from the
    smaller of its two counts by at most ``relative_error`` times the total number of non-stopword occurrences.
    """
    max_items_tracked = int(_TRACKED_ITEMS_PER_INVERSE_ERROR / relative_error)
    sketches = _build_corpus_sketches(
        corpora.filter(col("corpus").isin(corpus_a, corpus_b)),
        stopwords,
        build=f"approx_top_k_accumulate(word, {max_items_tracked})",
        merge=f"approx_top_k_combine(sketch, {max_items_tracked})",
    )
    shared_counts = (
        sketches.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_items_tracked})) AS (word, cnt)"
        )
        .groupBy("word")
        .agg(expr("min(cnt) AS est_cnt"), expr("count(*) AS n_corpora"))
        .filter(f"n_corpora = {len({corpus_a, corpus_b})}")
    )
    return top_k(shared_counts.select("word", "est_cnt"), [desc("est_cnt"), "word"], k)


def estimate_vocabulary_overlap(corpora: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Estimate the sizes of both vocabularies, their union and their intersection for each non-empty corpus pair."""
    sketches = _build_corpus_sketches(
        corpora,
        stopwords,
        build=f"hll_sketch_agg(word, {_HLL_LOG_REGISTERS})",
        merge="hll_union_agg(sketch)",
    )
    return (
        generate_all_pairs(sketches, "corpus")
        .selectExpr(
            "a.corpus AS corpus_a",
            "b.corpus AS corpus_b",
            "hll_sketch_estimate(a.sketch) AS est_a",
            "hll_sketch_estimate(b.sketch) AS est_b",
            "hll_sketch_estimate(hll_union(a.sketch, b.sketch)) AS est_either",
        )
        .selectExpr(
            "*",
            "greatest(least(est_a + est_b - est_either, est_a, est_b), 0) AS est_shared",
        )
    )


def _build_corpus_sketches(
    corpora: DataFrame, stopwords: DataFrame, build: str, merge: str
) -> DataFrame:
    return (
        drop_stopwords(explode_words(corpora, ["corpus"]), stopwords)
        .selectExpr("*", f"spark_partition_id() DIV {_TASKS_PER_MERGE} AS branch")
        .groupBy("corpus", "branch")
        .agg(expr(f"{build} AS sketch"))
        .groupBy("corpus")
        .agg(expr(f"{merge} AS sketch"))
    )
