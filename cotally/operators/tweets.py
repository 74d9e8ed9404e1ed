"""Tokenization of short texts, and co-occurrence of their words and hashtags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    expr,
    monotonically_increasing_id,
    size,
)

from cotally import limits
from cotally.functions.text import hashtags, tokens
from cotally.operators.cooccurrence import factored_cooccurrence
from cotally.operators.item_neighbours import frequent_pairs
from cotally.operators.joins import collect_if_small, lookup
from cotally.operators.scoring import score_top_items
from cotally.operators.words import drop_stopwords, explode_words
from cotally.sources.scratch import materialize, get_size


def deduplicate_tweets(tweets: DataFrame, *columns: str) -> DataFrame:
    """Return distinct ``(tweet_id, text, *columns)`` rows with non-null text.

    Assumes that redelivered rows are exact duplicates.
    """
    return (
        tweets.filter("text IS NOT NULL")
        .select("tweet_id", "text", *columns)
        .distinct()
    )


def parse_stopwords(lines: DataFrame) -> DataFrame:
    """Return each line of a stopword file as a lowercase ``word``, without trimming or splitting it."""
    return lines.filter("line IS NOT NULL").selectExpr("lower(line) AS word")


def tokenize(texts: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Add the text's ``tokens`` without stopwords, and ``n_dropped``, the number of stopwords removed."""
    tokenized = texts.withColumn("tokens", tokens("text")).withColumn(
        "n_dropped", size("tokens")
    )
    return drop_tokens(tokenized, stopwords).withColumn(
        "n_dropped", expr("n_dropped - size(tokens)")
    )


def drop_tokens(texts: DataFrame, excluded: DataFrame) -> DataFrame:
    """Remove the ``excluded`` words ``(word)`` from ``tokens``, preserving token order.

    A short list is inlined in the query plan. A long list is joined to find the matching words in each text.
    """
    collected = collect_if_small(excluded, limits.INLINE_WORDS.of(texts.sparkSession))
    if collected is not None:
        excluded_words = collected["word"].to_pylist()
        return texts.withColumn(
            "tokens", F.filter("tokens", lambda token: ~token.isin(excluded_words))
        )

    indexed = materialize(texts.withColumn("text_no", monotonically_increasing_id()))
    words = indexed.selectExpr("text_no", "explode(array_distinct(tokens)) AS word")
    matches = (
        lookup(words, excluded.distinct(), ["word"])
        .groupBy("text_no")
        .agg(expr("collect_list(word) AS hits"))
    )
    filtered_tokens = expr(
        "filter(tokens, token -> hits IS NULL OR NOT array_contains(hits, token))"
    )
    return (
        indexed.join(matches, "text_no", "left")
        .withColumn("tokens", filtered_tokens)
        .drop("text_no", "hits")
    )


def content_words(
    texts: DataFrame, stopwords: DataFrame, keep: list[str], once: bool = False
) -> DataFrame:
    """Return ``(*keep, word)`` for each non-empty, non-stopword token, deduplicated per text if ``once`` is set."""
    tokenizer = (lambda text: array_distinct(tokens(text))) if once else tokens
    return drop_stopwords(
        explode_words(texts, keep, tokenizer).filter("word != ''"), stopwords
    )


def count_word_pairs(
    tweets: DataFrame, stopwords: DataFrame, min_tweets: int = 5
) -> DataFrame:
    """Return ``(word_a, word_b, n_tweets, lift)`` for word pairs that co-occur in at least ``min_tweets`` tweets."""
    tweets = materialize(deduplicate_tweets(tweets))
    tweet_words = content_words(tweets, stopwords, ["tweet_id"], once=True)
    pairs = frequent_pairs(
        tweet_words.selectExpr("tweet_id AS user_id", "word AS item_id"), min_tweets
    )
    return pairs.filter("item_id < other_item_id").selectExpr(
        "item_id AS word_a",
        "other_item_id AS word_b",
        "cnt AS n_tweets",
        f"cnt * {get_size(tweets).rows}D / (double(n_raters) * other_n_raters) AS lift",
    )


def recommend_hashtags(tweets: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` hashtag recommendations per author as ``(author, rank, hashtag, score)``.

    Treats authors as users and hashtags as items. The rating is the number of the author's tweets that
    contain the hashtag.
    """
    tagged_tweets = tweets.filter("author IS NOT NULL AND contains(text, '#')")
    vectors = materialize(
        tagged_tweets.select(
            "tweet_id", "author", explode(hashtags("text")).alias("item_id")
        )
        .groupBy(col("author").alias("user_id"), "item_id")
        .agg(expr("count(DISTINCT tweet_id) AS rating"))
    )
    return score_top_items(vectors, factored_cooccurrence(vectors, "1L"), k).selectExpr(
        "user_id AS author", "rank", "item_id AS hashtag", "bigint(score) AS score"
    )
