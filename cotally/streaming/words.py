"""Streaming top-k word counts.

Counts are kept in streaming state, and update mode emits only the words that changed in a micro-batch.
Counts never decrease, so the new top k is a subset of those words and the previous top k. This avoids
rescanning the full vocabulary on each micro-batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from cotally.operators.ranking import top_k, top_k_per_group
from cotally.operators.tweets import content_words
from cotally.operators.words import frequency_order, count_shared_words
from cotally.sources.store import Store, Table
from cotally.streaming.runner import start_store_sink

COMMON_WORDS = Table("common_words", "rank int, word string, cnt bigint")
DAILY_TOP_WORDS = Table(
    "daily_top_words", "day date, rank int, word string, cnt bigint"
)


def track_common_words(
    corpora: DataFrame,
    corpus_a: str,
    corpus_b: str,
    stopwords: DataFrame,
    store_dir: str,
    k: int = 20,
    interval: str | None = None,
) -> StreamingQuery:
    """Update ``COMMON_WORDS`` for two named corpora after each micro-batch of ``(corpus, text)`` rows."""

    def write_batch(store: Store, batch_id: str, updated_counts: DataFrame) -> None:
        candidates = _merge_latest_counts(
            store.read(COMMON_WORDS), updated_counts, ["word"]
        )
        store.commit(
            batch_id, replace={COMMON_WORDS: top_k(candidates, frequency_order(), k)}
        )

    return start_store_sink(
        count_shared_words(corpora, corpus_a, corpus_b, stopwords),
        store_dir,
        write_batch,
        interval,
        "update",
    )


def track_daily_top_words(
    tweets: DataFrame,
    stopwords: DataFrame,
    store_dir: str,
    k: int = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``DAILY_TOP_WORDS`` per UTC day. Late tweets update the day they were posted; duplicates are dropped."""

    def write_batch(store: Store, batch_id: str, updated_counts: DataFrame) -> None:
        candidates = _merge_latest_counts(
            store.read(DAILY_TOP_WORDS), updated_counts, ["day", "word"]
        )
        store.commit(
            batch_id,
            replace={
                DAILY_TOP_WORDS: top_k_per_group(
                    candidates, ["day"], frequency_order(), k
                )
            },
        )

    utc_day = "date_from_unix_date(int(floor(unix_seconds(posted_at) / 86400))) AS day"
    counts = (
        tweets.dropna(subset=["text", "posted_at"])
        .selectExpr("tweet_id", "text", utc_day)
        .dropDuplicates(["tweet_id"])
        .transform(content_words, stopwords, ["day"])
        .groupBy("day", "word")
        .agg(expr("count(*) AS cnt"))
    )
    return start_store_sink(counts, store_dir, write_batch, interval, "update")


def _merge_latest_counts(
    previous_top_k: DataFrame, updated_counts: DataFrame, key_cols: list[str]
) -> DataFrame:
    combined = previous_top_k.select(*key_cols, "cnt").union(
        updated_counts.select(*key_cols, "cnt")
    )
    return combined.groupBy(*key_cols).agg(expr("max(cnt) AS cnt"))
