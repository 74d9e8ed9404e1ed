"""Word count jobs over UTF-8 text files. Stopword files contain whitespace-separated words."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cotally.operators import words
from cotally.sources.output import publish
from cotally.sources.text_files import (
    read_corpora,
    read_lines,
    read_word_counts,
    write_word_counts,
)


def write_common_words(
    spark: SparkSession,
    corpus_a: str,
    corpus_b: str,
    stopword_file: str,
    output: str,
    k: int = 20,
) -> None:
    """Write the top ``k`` words common to two corpora, as ``count<TAB>word`` lines in rank order."""

    def write(folder: str) -> None:
        lines_a = read_lines(spark, corpus_a, "text").withColumn("corpus", lit("a"))
        lines_b = read_lines(spark, corpus_b, "text").withColumn("corpus", lit("b"))
        stopwords = words.parse_stopwords(read_lines(spark, stopword_file))
        ranked = words.top_common_words(lines_a.union(lines_b), "a", "b", stopwords, k)
        write_word_counts(ranked.orderBy("rank"), folder)

    inputs = [corpus_a, corpus_b, stopword_file]
    publish(spark, output, write, job="common_words", inputs=inputs, settings={"k": k})


def write_corpus_counts(
    spark: SparkSession, corpora: str, stopword_file: str, output: str
) -> None:
    """Write word counts for each ``corpora/corpus=<name>`` partition to ``output/corpus=<name>``, ordered by word."""

    def write(folder: str) -> None:
        stopwords = words.parse_stopwords(read_lines(spark, stopword_file))
        counts = words.word_counts(read_corpora(spark, corpora), stopwords, ["corpus"])
        write_word_counts(counts.orderBy("corpus", "word"), folder)

    publish(spark, output, write, job="corpus_counts", inputs=[corpora, stopword_file])


def compare_saved_counts(spark: SparkSession, path_a: str, path_b: str) -> DataFrame:
    """Rank all words common to two directories of saved counts, without rereading the source text."""
    return words.rank_shared_counts(
        read_word_counts(spark, path_a), read_word_counts(spark, path_b)
    )
