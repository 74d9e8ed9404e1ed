"""Test that streaming results match the batch reference regardless of input splits, ordering and restarts."""

import random
import shutil

import pyarrow.parquet as pq
import pytest

from cotally import limits
from cotally.errors import LateRowsWarning
from cotally.plans import items, links, ratings, recommendations, tweets, vectors, words
from cotally.sources.store import Store
from cotally.sources.tables import stream_table
from cotally.streaming.clusters import LATE_VECTORS
from cotally.streaming.words import COMMON_WORDS, track_common_words
from tests.definitions import REFERENCE_SQL
from tests.support import (
    assert_same_table,
    configured,
    collect_sorted_rows,
    run_sql,
    write_table,
)

SOURCE_TABLE_BY_QUERY = {
    words.stream_common_words: "corpus_lines",
    ratings.stream_ratings_ingest: "rating_lines",
    ratings.stream_latest_ratings: "ratings",
    items.stream_cooccurrence: "ratings",
    recommendations.stream_recommendations: "ratings",
    tweets.stream_daily_top_words: "tweets",
    tweets.stream_tweet_clusters: "tweets",
    vectors.stream_kmeans: "doc_vectors",
    links.stream_new_links: "crawled_pages",
}


@pytest.mark.parametrize(
    "query", SOURCE_TABLE_BY_QUERY, ids=lambda query: query.__name__
)
def test_stream_matches_reference_after_replaying_uncommitted_micro_batch(
    spark, awkward_dir, tmp_path, query
):
    table = SOURCE_TABLE_BY_QUERY[query]
    input_dir = tmp_path / "arrived"
    output_dir = tmp_path / "output"
    shutil.copytree(
        awkward_dir, input_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{awkward_dir}/{table}.parquet").to_pylist()
    ]
    random.Random(1).shuffle(rows)
    if table == "doc_vectors":
        # Each run finalizes all but its latest batch, so batches must arrive in order, though one may span two runs.
        rows.sort(key=lambda row: row[1])

    chunk_size = len(rows) // 3 + 1
    for i in range(3):
        write_table(
            input_dir, table, rows[i * chunk_size : (i + 1) * chunk_size], f"part-{i}"
        )
        result = query(spark, str(input_dir), str(output_dir)).toArrow()
        assert_same_table(result, run_sql(REFERENCE_SQL[query], str(input_dir)))
        if i == 1:
            for commit_file in ("1", ".1.crc", "1.crc", ".1.crc.crc"):
                (output_dir / "progress" / "commits" / commit_file).unlink(
                    missing_ok=True
                )


def test_stream_kmeans_is_independent_of_micro_batch_boundaries_and_reports_late_rows(
    spark, awkward_dir, tmp_path
):
    input_dir = tmp_path / "arrived"
    output_dir = str(tmp_path / "output")
    shutil.copytree(
        awkward_dir, input_dir, ignore=shutil.ignore_patterns("doc_vectors.parquet")
    )
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{awkward_dir}/doc_vectors.parquet").to_pylist()
    ]
    random.Random(1).shuffle(rows)
    for i in range(3):
        write_table(input_dir, "doc_vectors", rows[i::3], f"part-{i}")
    expected = run_sql(REFERENCE_SQL[vectors.stream_kmeans], str(input_dir))
    with configured(spark, {limits.MICRO_BATCH_BYTES.key: 1}):
        assert_same_table(
            vectors.stream_kmeans(spark, str(input_dir), output_dir).toArrow(), expected
        )
    assert Store(spark, output_dir).has("micro-batch-2")

    write_table(
        input_dir,
        "doc_vectors",
        [(-1, min(row[1] for row in rows), [9.0] * 16)],
        "late",
    )
    with pytest.warns(LateRowsWarning, match="1 vectors"):
        assert_same_table(
            vectors.stream_kmeans(spark, str(input_dir), output_dir).toArrow(), expected
        )
    assert [
        row.vector for row in Store(spark, output_dir).read(LATE_VECTORS).collect()
    ] == [[9.0] * 16]


def test_word_reenters_top_k_with_cumulative_count(spark, tmp_path):
    stopwords = spark.createDataFrame([("the",)], "word string")
    write_table(tmp_path, "corpus_lines", [(0, "a", 1, "x"), (1, "b", 1, "x")])
    corpora = stream_table(spark, str(tmp_path), "corpus_lines", files_per_batch=1)
    for i, text in enumerate(["y y", "x x"], 1):
        write_table(
            tmp_path,
            "corpus_lines",
            [(0, "a", 1, text), (1, "b", 1, text)],
            f"part-{i}",
        )

    query = track_common_words(
        corpora,
        "a",
        "b",
        stopwords,
        f"{tmp_path}/out",
        k=1,
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    store = Store(spark, f"{tmp_path}/out")
    assert store.has("micro-batch-2") and collect_sorted_rows(
        store.read(COMMON_WORDS)
    ) == [(1, "x", 3)]
