"""Queries that compare word usage across corpora."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cotally.functions.text import folded_words
from cotally.jobs.merges import WORD_COUNTS, merge_word_counts
from cotally.jobs.words import compare_saved_counts
from cotally.operators import word_sketches, words
from cotally.operators.partitioning import ensure_min_parallelism
from cotally.sources.scratch import new_scratch_path
from cotally.sources.store import Store
from cotally.sources.tables import (
    read_stopword_list,
    read_table,
    split_latest_batch,
    stream_table,
)
from cotally.sources.text_files import write_word_counts
from cotally.streaming.words import COMMON_WORDS, track_common_words

# The two corpora that the pairwise queries compare.
CORPUS_A, CORPUS_B = "novels", "letters"

# English stopwords excluded from document comparisons.
DOCUMENT_STOPWORDS = (
    "a and are as at be by for from in is it of on or that the this to was with"
)


def top_common_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 words common to both corpora, ranked by the smaller of each word's two counts."""
    corpora, stopwords = _read_inputs(spark, data_dir)
    return words.top_common_words(corpora, CORPUS_A, CORPUS_B, stopwords)


def common_words_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 words common to both corpora, ignoring case and attached punctuation."""
    corpora = read_table(spark, data_dir, "corpus_lines")
    stopwords = words.parse_stopwords(
        read_stopword_list(spark, data_dir, "common"), folded_words
    )
    return words.top_common_words(
        corpora, CORPUS_A, CORPUS_B, stopwords, split=folded_words
    )


def common_words_all_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 words common to all corpora."""
    return words.top_words_in_all_corpora(*_read_inputs(spark, data_dir))


def common_words_every_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 common words for each pair of corpora, computing word counts only once."""
    return words.top_words_per_pair(_count_corpus_words(spark, data_dir))


def common_words_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 words per document language, ranked by the number of sources that use them."""
    documents = ensure_min_parallelism(read_table(spark, data_dir, "documents"))
    stopwords = words.parse_stopwords(
        spark.sql("SELECT :words AS line", {"words": DOCUMENT_STOPWORDS})
    )
    return words.top_words_by_source_count(
        documents, stopwords, group="lang", source="source"
    )


def top_words_per_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words in each corpus, with their relative frequencies."""
    return words.top_words(_count_corpus_words(spark, data_dir))


def words_in_one_corpus_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words exclusive to each corpus."""
    return words.top_exclusive_words(_count_corpus_words(spark, data_dir))


def corpus_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word overlap between each pair of corpora."""
    return words.compute_corpus_overlap(*_read_inputs(spark, data_dir))


def stopword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stopword list, reporting the occurrences each entry removes and the case variants it misses."""
    return words.audit_stopwords(*_read_inputs(spark, data_dir))


def approx_common_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 20 words common to both corpora without storing a count for every word."""
    corpora, stopwords = _read_inputs(spark, data_dir)
    return word_sketches.estimate_common_words(corpora, CORPUS_A, CORPUS_B, stopwords)


def approx_vocabulary_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary sizes and intersection size for each pair of corpora."""
    return word_sketches.estimate_vocabulary_overlap(*_read_inputs(spark, data_dir))


def shared_words_from_saved_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save word counts for both corpora as text, then rank all common words using only the saved files."""
    output = output or new_scratch_path(spark, "counts")
    corpora, stopwords = _read_inputs(spark, data_dir)
    for corpus in (CORPUS_A, CORPUS_B):
        counts = words.word_counts(corpora.filter(col("corpus") == corpus), stopwords)
        write_word_counts(counts, f"{output}/{corpus}")
    return compare_saved_counts(spark, f"{output}/{CORPUS_A}", f"{output}/{CORPUS_B}")


def word_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store word counts from earlier batches, merge in the latest batch and return the old and new counts."""
    store = Store(spark, new_scratch_path(spark, "word_counts"))
    corpora, stopwords = _read_inputs(spark, data_dir)
    earlier_batches, latest_batch = split_latest_batch(corpora)
    merge_word_counts(store, "earlier", earlier_batches, stopwords)
    before = store.read(WORD_COUNTS).withColumnRenamed("cnt", "old_cnt")
    merge_word_counts(store, "newest", latest_batch, stopwords)
    after = store.read(WORD_COUNTS).join(before, ["corpus", "word"], "left")
    return after.selectExpr("corpus", "word", "coalesce(old_cnt, 0) AS old_cnt", "cnt")


def stream_common_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the corpus files and return the most recently published top 20 common words."""
    output = output or new_scratch_path(spark, "common_words")
    _, stopwords = _read_inputs(spark, data_dir)
    corpus_stream = stream_table(spark, data_dir, "corpus_lines")
    track_common_words(
        corpus_stream, CORPUS_A, CORPUS_B, stopwords, output
    ).awaitTermination()
    return Store(spark, output).read(COMMON_WORDS)


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    stopwords = words.parse_stopwords(read_stopword_list(spark, data_dir, "common"))
    return read_table(spark, data_dir, "corpus_lines"), stopwords


def _count_corpus_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.word_counts(*_read_inputs(spark, data_dir), by=["corpus"])
