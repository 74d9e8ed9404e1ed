"""Word counts and corpus comparisons.

``corpora`` has the columns ``corpus`` and ``text``, ``stopwords`` has ``word``, and ``counts`` is the
result of :func:`word_counts` by corpus. Counts are partially aggregated before the shuffle, so a frequent
word or a dominant corpus shuffles only one row per key and task. Ties are broken by word, ascending.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, desc, explode, expr

from cotally.functions.text import words
from cotally.operators.pairs import generate_all_pairs, generate_group_pairs
from cotally.operators.ranking import top_k, top_k_per_group, with_rank
from cotally.sources.scratch import materialize

Splitter = Callable[[str], Column]


def frequency_order() -> list[Column | str]:
    """Return the sort order for word rankings: count descending, then word ascending."""
    return [desc("cnt"), "word"]


def parse_stopwords(lines: DataFrame, split: Splitter = words) -> DataFrame:
    """Split each ``line`` of a stopword file into one row per ``word``."""
    return lines.select(explode(split("line")).alias("word"))


def explode_words(
    texts: DataFrame, keep_cols: Sequence[str] = (), split: Splitter = words
) -> DataFrame:
    """Return one ``(*keep_cols, word)`` row per word occurrence."""
    return texts.select(*keep_cols, explode(split("text")).alias("word"))


def drop_stopwords(df: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Remove rows whose ``word`` exactly matches a stopword."""
    return df.join(stopwords, "word", "left_anti")


def word_counts(
    texts: DataFrame, stopwords: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return word counts ``(*by, word, cnt)``, excluding stopwords."""
    filtered_words = drop_stopwords(explode_words(texts, by), stopwords)
    return filtered_words.groupBy(*by, "word").agg(expr("count(*) AS cnt"))


def count_shared_words(
    corpora: DataFrame,
    corpus_a: str,
    corpus_b: str,
    stopwords: DataFrame,
    split: Splitter = words,
) -> DataFrame:
    """Return ``(word, cnt_a, cnt_b, cnt)`` for words in both corpora, where ``cnt`` is the smaller count.

    Both corpora are counted in a single aggregation: one scan, one shuffle and no join between them.
    Also supports streaming DataFrames.
    """
    corpus = col("corpus")
    flagged = corpora.filter(corpus.isin(corpus_a, corpus_b)).withColumns(
        {"in_a": corpus == corpus_a, "in_b": corpus == corpus_b}
    )
    return (
        drop_stopwords(explode_words(flagged, ["in_a", "in_b"], split), stopwords)
        .groupBy("word")
        .agg(expr("count_if(in_a) AS cnt_a"), expr("count_if(in_b) AS cnt_b"))
        .selectExpr("*", "least(cnt_a, cnt_b) AS cnt")
        .filter("cnt > 0")
    )


def top_common_words(
    corpora: DataFrame,
    corpus_a: str,
    corpus_b: str,
    stopwords: DataFrame,
    k: int = 20,
    split: Splitter = words,
) -> DataFrame:
    """Return ``(rank, word, cnt)`` for the top ``k`` words shared by two corpora, ranked by the smaller count."""
    return top_k(
        count_shared_words(corpora, corpus_a, corpus_b, stopwords, split).select(
            "word", "cnt"
        ),
        frequency_order(),
        k,
    )


def rank_shared_counts(counts_a: DataFrame, counts_b: DataFrame) -> DataFrame:
    """Return ``(word, cnt_a, cnt_b, cnt, rank)`` for words present in both ``(word, cnt)`` DataFrames."""
    joined = counts_a.selectExpr("word", "cnt AS cnt_a").join(
        counts_b.selectExpr("word", "cnt AS cnt_b"), "word"
    )
    return with_rank(
        joined.selectExpr("*", "least(cnt_a, cnt_b) AS cnt"), frequency_order()
    )


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """Return each corpus's top ``k`` words and their relative frequency as ``(corpus, rank, word, cnt, share)``."""
    totals = counts.groupBy("corpus").agg(expr("sum(cnt) AS total"))
    top_counts = top_k_per_group(counts, ["corpus"], frequency_order(), k)
    return top_counts.join(totals, "corpus").selectExpr(
        "corpus", "rank", "word", "cnt", "cnt / total AS share"
    )


def top_words_in_all_corpora(
    corpora: DataFrame, stopwords: DataFrame, k: int = 20
) -> DataFrame:
    """Return ``(rank, word, cnt)`` for the top ``k`` words present in every corpus, ranked by minimum count."""
    n_corpora = corpora.select(count_distinct("corpus")).scalar()
    shared_counts = (
        word_counts(corpora, stopwords, ["corpus"])
        .groupBy("word")
        .agg(expr("min(cnt) AS cnt"), expr("count(*) AS n_corpora"))
        .filter(col("n_corpora") == n_corpora)
    )
    return top_k(shared_counts.select("word", "cnt"), frequency_order(), k)


def top_exclusive_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """Return ``(corpus, rank, word, cnt)`` for the ``k`` most frequent words unique to each corpus."""
    exclusive_counts = (
        counts.groupBy("word")
        .agg(
            expr("min(corpus) AS corpus"),
            expr("min(cnt) AS cnt"),
            expr("count(*) AS n_corpora"),
        )
        .filter("n_corpora = 1")
        .drop("n_corpora")
    )
    return top_k_per_group(exclusive_counts, ["corpus"], frequency_order(), k)


def top_words_by_source_count(
    texts: DataFrame, stopwords: DataFrame, group: str, source: str, k: int = 20
) -> DataFrame:
    """Return ``(group, rank, word, n_sources, cnt)`` for each group's top ``k`` words by number of sources.

    A word must occur in at least two sources, and ``cnt`` is its minimum count across them.
    """
    shared_counts = (
        word_counts(texts.dropna(subset=[group, source]), stopwords, [group, source])
        .groupBy(group, "word")
        .agg(expr("count(*) AS n_sources"), expr("min(cnt) AS cnt"))
        .filter("n_sources >= 2")
    )
    return top_k_per_group(
        shared_counts, [group], [desc("n_sources"), *frequency_order()], k
    )


def top_words_per_pair(counts: DataFrame, k: int = 20) -> DataFrame:
    """Return ``(corpus_a, corpus_b, rank, word, cnt)`` for the top ``k`` shared words of each corpus pair."""
    return top_k_per_group(
        _shared_counts_per_pair(counts), ["corpus_a", "corpus_b"], frequency_order(), k
    )


def compute_corpus_overlap(corpora: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Compute word overlap for every corpus pair, including pairs with no shared words.

    ``similarity`` is the weighted Jaccard index. Its denominator, the sum of the larger counts, equals the combined
    total minus the sum of the smaller counts, so words found in only one corpus never need to be paired.
    """
    counts = materialize(word_counts(corpora, stopwords, ["corpus"]))
    totals = (
        counts.select("corpus", "cnt")
        .union(corpora.selectExpr("corpus", "0L"))
        .groupBy("corpus")
        .agg(expr("sum(cnt) AS total"))
    )
    corpus_pairs = generate_all_pairs(totals, "corpus").selectExpr(
        "a.corpus AS corpus_a", "b.corpus AS corpus_b", "a.total + b.total AS total"
    )
    return (
        corpus_pairs.unionByName(
            _shared_counts_per_pair(counts), allowMissingColumns=True
        )
        .groupBy("corpus_a", "corpus_b")
        .agg(
            expr("count(word) AS shared_words"),
            expr("coalesce(sum(cnt), 0) AS shared_occurrences"),
            expr("max(total) AS total"),
        )
        .withColumn(
            "similarity",
            expr("try_divide(shared_occurrences, total - shared_occurrences)"),
        )
        .drop("total")
    )


def audit_stopwords(texts: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Count the occurrences each stopword removes and the case variants it misses: ``(word, n_dropped, n_missed)``."""
    folded_stopwords = stopwords.distinct().selectExpr("word", "lower(word) AS folded")
    variants = (
        explode_words(texts)
        .selectExpr("word", "lower(word) AS folded")
        .join(folded_stopwords, "folded", "left_semi")
        .selectExpr("word", "folded", "1L AS cnt", "false AS listed")
        .union(folded_stopwords.selectExpr("word", "folded", "0L", "true"))
        .groupBy("word", "folded")
        .agg(expr("sum(cnt) AS cnt"), expr("bool_or(listed) AS listed"))
    )
    return (
        variants.selectExpr(
            "*", "sum(if(listed, 0, cnt)) OVER (PARTITION BY folded) AS n_missed"
        )
        .filter("listed")
        .selectExpr("word", "cnt AS n_dropped", "n_missed")
    )


def _shared_counts_per_pair(counts: DataFrame) -> DataFrame:
    return generate_group_pairs(counts, "word", "corpus", ["cnt"]).selectExpr(
        "a.corpus AS corpus_a",
        "b.corpus AS corpus_b",
        "word",
        "least(a.cnt, b.cnt) AS cnt",
    )
