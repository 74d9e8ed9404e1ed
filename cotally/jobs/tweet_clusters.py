"""Jobs that cluster tweets from CSV files and persist the model for labelling new tweets."""

from pyspark.sql import SparkSession

from cotally.jobs.ingest import quarantine_invalid_lines, read_raw_lines
from cotally.operators.records import parse_tweet_lines
from cotally.operators.silhouette import mean_silhouette
from cotally.operators.tweet_model import TweetModel, predict, train
from cotally.operators.tweets import parse_stopwords
from cotally.sources.output import publish, require_inputs
from cotally.sources.tables import save_table
from cotally.sources.text_files import read_lines

_ASSIGNMENT_COLUMNS = ("text", "n_tokens", "vector", "cluster_id")

_MODEL_TABLES = {
    "stopwords": "word string",
    "word_vectors": "word string, vector array<double>",
    "centres": "cluster_id bigint, centre array<double>",
}


def cluster_tweets(
    spark: SparkSession,
    tweets: str,
    stopword_file: str,
    output: str,
    k: int = 10,
    dims: int = 100,
    min_count: int = 5,
    seed: int = 42,
    max_iterations: int = 50,
    text_field: int = 6,
) -> None:
    """Train word vectors on headerless tweet CSV files and group the tweets into ``k`` clusters.

    ``text_field`` is 1-based, and the stopword file has one word per line. ``output`` contains the tables
    ``assignments``, ``silhouette`` and ``rejected``, plus the model tables read by :func:`load_model`.
    """

    def write(folder: str) -> None:
        texts = quarantine_invalid_lines(
            parse_tweet_lines(read_raw_lines(spark, tweets), text_field - 1), folder
        ).select("text")
        stopwords = parse_stopwords(read_lines(spark, stopword_file))
        model, labelled = train(
            texts, stopwords, k, dims, min_count, max_iterations, seed
        )
        save_model(model, folder)
        assignments = save_table(
            labelled.select(*_ASSIGNMENT_COLUMNS), f"{folder}/assignments"
        )
        mean_silhouette(assignments).write.parquet(f"{folder}/silhouette")

    settings = {"k": k, "dims": dims, "min_count": min_count, "seed": seed}
    settings |= {"max_iterations": max_iterations, "text_field": text_field}
    publish(
        spark,
        output,
        write,
        job="cluster_tweets",
        inputs=[tweets, stopword_file],
        settings=settings,
    )


def label_tweet_files(
    spark: SparkSession, model: str, tweets: str, output: str
) -> None:
    """Assign tweets from CSV files to the clusters of a saved model, without retraining."""

    def write(folder: str) -> None:
        texts = quarantine_invalid_lines(
            parse_tweet_lines(read_raw_lines(spark, tweets)), folder
        )
        predict(texts, load_model(spark, model)).select(
            *_ASSIGNMENT_COLUMNS
        ).write.parquet(f"{folder}/assignments")

    publish(spark, output, write, job="label_tweets", inputs=[model, tweets])


def save_model(model: TweetModel, folder: str) -> None:
    """Write the model as the Parquet tables ``stopwords``, ``word_vectors`` and ``centres``."""
    for name in _MODEL_TABLES:
        getattr(model, name).write.parquet(f"{folder}/{name}")


def load_model(spark: SparkSession, folder: str) -> TweetModel:
    require_inputs(spark, *(f"{folder}/{name}" for name in _MODEL_TABLES))
    tables = {
        name: spark.read.schema(schema).parquet(f"{folder}/{name}")
        for name, schema in _MODEL_TABLES.items()
    }
    return TweetModel(**tables, dims=len(tables["centres"].first().centre))
