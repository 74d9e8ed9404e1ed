"""Queries for tweet tokenization, embeddings, clustering and word co-occurrence."""

from pyspark.sql import DataFrame, SparkSession

from cotally.jobs.ingest import ingest_tweets
from cotally.jobs.tweet_clusters import load_model, save_model
from cotally.operators import clusters, embeddings, tweets
from cotally.operators.joins import lookup
from cotally.operators.tweet_model import TweetModel, predict, train
from cotally.sources.scratch import new_scratch_path
from cotally.sources.store import Store
from cotally.sources.tables import (
    LEXICON_DIMS,
    read_stopword_list,
    read_table,
    save_table,
    stream_table,
    table_path,
)
from cotally.streaming.clusters import TWEET_CLUSTERS, label_tweets
from cotally.streaming.words import DAILY_TOP_WORDS, track_daily_top_words

_WEEK_MICROS = 168 * 3600 * 10**6


def tweets_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest raw tweet lines and return each line's text or rejection reason."""
    output = output or new_scratch_path(spark, "tweets")
    ingest_tweets(
        spark, table_path(data_dir, "tweet_lines"), output, source_format="parquet"
    )
    schema = "line_id bigint, text string, problem string"
    return spark.read.schema(schema).parquet(f"{output}/accepted", f"{output}/rejected")


def tweet_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each tweet into lowercase tokens and remove stopwords."""
    return tweets.tokenize(
        _read_tweets(spark, data_dir), _read_stopwords(spark, data_dir)
    ).drop("text")


def tweet_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each tweet as the mean of its tokens' pretrained vectors."""
    lexicon = read_table(spark, data_dir, "lexicon")
    embedded = embeddings.embed_texts(
        tweet_tokens(spark, data_dir), lexicon, LEXICON_DIMS
    )
    return embedded.select("tweet_id", "n_tokens", "n_known", "vector")


def cluster_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words in each tweet cluster."""
    return clusters.get_top_words(
        predict(_read_tweets(spark, data_dir), _load_pretrained_model(spark, data_dir))
    )


def cluster_typical_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five tweets nearest to each cluster centre, to help name the clusters manually."""
    labelled = predict(
        _read_tweets(spark, data_dir), _load_pretrained_model(spark, data_dir)
    ).filter("n_known > 0")
    return clusters.get_most_central_rows(
        labelled.select("cluster_id", "tweet_id", "sq_distance", "text"), "tweet_id"
    )


def cluster_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's weekly tweet count, distinct author count, share of tweets and mean polarity."""
    model = _load_pretrained_model(spark, data_dir)
    dated_tweets = read_table(spark, data_dir, "tweets").dropna(subset="posted_at")
    labelled = predict(
        tweets.deduplicate_tweets(dated_tweets, "posted_at", "author", "polarity"),
        model,
    )
    return clusters.compute_weekly_trends(labelled, model.centres)


def word_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each word in the pretrained lexicon by cosine similarity."""
    return embeddings.find_nearest_words(read_table(spark, data_dir, "lexicon"))


def tweet_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word pairs that co-occur in at least five tweets, with their lift."""
    return tweets.count_word_pairs(
        read_table(spark, data_dir, "tweets"), _read_stopwords(spark, data_dir)
    )


def hashtag_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five hashtags each author has not used, based on co-occurrence with those they have."""
    return tweets.recommend_hashtags(read_table(spark, data_dir, "tweets"))


def word_vectors_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit word vectors on all tweets, including duplicates, and save them as a table."""
    texts = read_table(spark, data_dir, "tweets").filter("text IS NOT NULL")
    word_vectors = embeddings.fit_word_vectors(
        tweets.tokenize(texts, _read_stopwords(spark, data_dir)).select("tokens")
    )
    return save_table(word_vectors, output or new_scratch_path(spark, "word_vectors"))


def tweet_model_reuse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a model with the last week of tweets held out, then reload it to label that week."""
    output = output or new_scratch_path(spark, "tweet_model")
    dated_tweets = read_table(spark, data_dir, "tweets").filter(
        "text != '' AND posted_at IS NOT NULL"
    )
    latest_micros = dated_tweets.selectExpr(
        "coalesce(max(unix_micros(posted_at)), 0)"
    ).first()[0]
    is_holdout = f"unix_micros(posted_at) >= {latest_micros - _WEEK_MICROS}"
    trained_model, _ = train(
        tweets.deduplicate_tweets(dated_tweets.filter(f"NOT {is_holdout}")),
        _read_stopwords(spark, data_dir),
    )
    save_model(trained_model, output)

    model = load_model(spark, output)
    labelled = lookup(
        predict(tweets.deduplicate_tweets(dated_tweets.filter(is_holdout)), model),
        model.centres,
        ["cluster_id"],
        "left",
    )
    return labelled.select("tweet_id", "n_known", "vector", "cluster_id", "centre")


def stream_daily_top_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the tweet files and return the 10 most frequent words per day."""
    output = output or new_scratch_path(spark, "daily_top_words")
    tweet_stream = stream_table(spark, data_dir, "tweets")
    track_daily_top_words(
        tweet_stream, _read_stopwords(spark, data_dir), output
    ).awaitTermination()
    return Store(spark, output).read(DAILY_TOP_WORDS)


def stream_tweet_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the tweet files and return each tweet's cluster assignment from the pretrained model."""
    output = output or new_scratch_path(spark, "tweet_clusters")
    tweet_stream = stream_table(spark, data_dir, "tweets")
    label_tweets(
        tweet_stream, _load_pretrained_model(spark, data_dir), output
    ).awaitTermination()
    return Store(spark, output).read(TWEET_CLUSTERS)


def _read_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return tweets.deduplicate_tweets(read_table(spark, data_dir, "tweets"))


def _read_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return tweets.parse_stopwords(read_stopword_list(spark, data_dir, "tweets"))


def _load_pretrained_model(spark: SparkSession, data_dir: str) -> TweetModel:
    lexicon = read_table(spark, data_dir, "lexicon")
    centres = read_table(spark, data_dir, "given_centres")
    return TweetModel(_read_stopwords(spark, data_dir), lexicon, centres, LEXICON_DIMS)
