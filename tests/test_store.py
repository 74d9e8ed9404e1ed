"""Test that batch merges are atomic and idempotent."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from cotally import cli
from cotally.jobs import merges
from cotally.jobs.merges import USER_VECTORS, WORD_COUNTS
from cotally.operators.cooccurrence import cooccurrence
from cotally.operators.scoring import all_scores
from cotally.sources.store import Store
from tests.awkward import START
from tests.support import (
    configured,
    create_df,
    create_ratings_df,
    collect_sorted_rows,
    write_table,
)


def create_word_count_df(spark, count_expr="1L"):
    return spark.range(1, numPartitions=1).selectExpr(
        "'a' AS corpus", "'x' AS word", f"{count_expr} AS cnt"
    )


def create_large_vectors_df(spark, user_expr="string(id DIV 2)"):
    return spark.range(24_000).selectExpr(
        f"{user_expr} AS user_id", "id AS item_id", "4D AS rating", "1L AS n_rows"
    )


def count_scanned_rows(df) -> int:
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_merges_skip_already_committed_batches(spark, tmp_path):
    corpora = spark.createDataFrame([("a", "x x the")], "corpus string, text string")
    stopwords = spark.createDataFrame([("the",)], "word string")
    ratings = spark.createDataFrame(
        [("u", 1, 5.0, START), ("u", 2, 3.0, None)],
        "user_id string, item_id bigint, rating double, rated_at timestamp",
    )
    pages = spark.createDataFrame(
        [(START, 'href="http://h/a.csv.gz"')], "fetched_at timestamp, html string"
    )
    files_after_run = []
    for _ in range(2):
        store = Store(spark, str(tmp_path))
        merges.merge_word_counts(store, "words", corpora, stopwords)
        merges.merge_current_ratings(store, "ratings", ratings)
        merges.merge_cooccurrence(store, "matrix", ratings)
        merges.merge_download_list(store, "crawl", pages)
        files_after_run.append(set(tmp_path.rglob("*")))
    assert files_after_run[0] == files_after_run[1]
    assert collect_sorted_rows(store.read(WORD_COUNTS)) == [("a", "x", 2)]
    assert collect_sorted_rows(merges.read_stored_matrix(store)) == [
        (1, 2, 1),
        (2, 1, 1),
    ]


def test_cli_deduplicates_batches_by_normalized_path(spark, tmp_path):
    write_table(tmp_path, "corpus_lines", [(0, "a", 1, "x x")])
    for path in ("corpus_lines.parquet", "./corpus_lines.parquet/"):
        cli.main(["merge", "word-counts", f"{tmp_path}/{path}", f"{tmp_path}/store"])
    assert collect_sorted_rows(Store(spark, f"{tmp_path}/store").read(WORD_COUNTS)) == [
        ("a", "x", 2)
    ]


def test_sequential_batches_are_tracked_exactly_without_growing_version_file(
    spark, tmp_path
):
    def get_version_file_size():
        return max(tmp_path.glob("versions/*.json")).stat().st_size

    store = Store(spark, str(tmp_path))
    batch_ids = ["initial", "week-07", "week-09", "week-08"]
    sizes = set()
    for batch_id in batch_ids:
        store.commit(batch_id)
    for i in range(10, 25):
        for batch_id in (f"batch-{i}-matrix", f"batch-{i}", f"batch-{i}"):
            store.commit(batch_id)
            batch_ids.append(batch_id)
        sizes.add(get_version_file_size())
    reopened = Store(spark, str(tmp_path))
    assert (
        len(sizes) == 2
        and reopened.version() == len(set(batch_ids))
        and all(map(reopened.has, batch_ids))
    )
    assert not any(
        map(
            reopened.has,
            [
                "batch-9",
                "batch-25",
                "batch-010",
                "batch-",
                "batch-12x",
                "week-7",
                "initial0",
            ],
        )
    )


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit("first", merge={WORD_COUNTS: create_word_count_df(spark)})
    with pytest.raises(SparkRuntimeException, match="stopped"):
        store.commit(
            "second",
            merge={
                WORD_COUNTS: create_word_count_df(
                    spark, "if(id = 0, raise_error('stopped'), id)"
                )
            },
        )
    assert collect_sorted_rows(Store(spark, str(tmp_path)).read(WORD_COUNTS)) == [
        ("a", "x", 1)
    ]
    store.commit("second", merge={WORD_COUNTS: create_word_count_df(spark)})
    assert collect_sorted_rows(store.read(WORD_COUNTS)) == [("a", "x", 2)]


def test_compaction_preserves_totals_and_deletes_only_current_run_files(
    spark, tmp_path
):
    Store(spark, str(tmp_path)).commit(
        "earlier run", merge={WORD_COUNTS: create_word_count_df(spark)}
    )
    previous_run_files = set(tmp_path.rglob("*"))
    store = Store(spark, str(tmp_path), max_parts=2)
    for i in range(7):
        snapshot = store.read(WORD_COUNTS)
        store.commit(f"delivery {i}", merge={WORD_COUNTS: create_word_count_df(spark)})
    assert collect_sorted_rows(snapshot) == [("a", "x", 7)] and collect_sorted_rows(
        store.read(WORD_COUNTS)
    ) == [("a", "x", 8)]
    assert previous_run_files <= set(tmp_path.rglob("*"))
    assert len(list((tmp_path / "word_counts").iterdir())) == 3


def test_small_batches_do_not_rewrite_large_table(spark, tmp_path):
    store = Store(spark, str(tmp_path), max_parts=2)
    large_df = spark.range(20_000).selectExpr(
        "'a' AS corpus", "string(id) AS word", "1L AS cnt"
    )
    store.commit("large", merge={WORD_COUNTS: large_df})
    initial_files = set(store.read(WORD_COUNTS).inputFiles())
    for i in range(4):
        store.commit(f"small {i}", merge={WORD_COUNTS: create_word_count_df(spark)})
    counts = store.read(WORD_COUNTS)
    assert (
        initial_files < set(counts.inputFiles())
        and len(counts.inputFiles()) == len(initial_files) + 1
    )
    assert collect_sorted_rows(counts.filter("cnt > 1")) == [("a", "x", 4)]


def test_single_user_lookup_scans_one_file_and_heavy_user_spans_files(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    target_user = create_df(spark, [("77",), (None,)], "user_id string")
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        store.commit(
            "all",
            merge={
                USER_VECTORS: create_large_vectors_df(
                    spark, "if(id % 3 = 0, 'crawler', string(id DIV 2))"
                )
            },
        )
        rows_per_file = [
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("user_vectors/*/*.parquet")
        ]
        user_rows = merges.read_user_rows(store, USER_VECTORS, target_user)
        assert 0 < count_scanned_rows(user_rows) <= max(rows_per_file) < 6_000
    assert collect_sorted_rows(user_rows) == [("77", 154, 4.0, 1), ("77", 155, 4.0, 1)]


def test_multi_user_lookup_scans_only_matching_row_groups(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    users = spark.range(20).selectExpr("string(id) AS user_id")
    with configured(
        spark,
        {"spark.sql.adaptive.enabled": False, "parquet.block.row.count.limit": 200},
    ):
        store.commit(
            "all",
            merge={USER_VECTORS: create_large_vectors_df(spark, "string(id DIV 20)")},
        )
        assert (
            400
            <= count_scanned_rows(merges.read_user_rows(store, USER_VECTORS, users))
            <= 20 * 2 * 200
        )


@pytest.mark.parametrize("n_users", [0, 50, 5_000])
def test_user_lookup_returns_all_rows_from_bucketed_and_unbucketed_parts(
    spark, tmp_path, n_users
):
    store = Store(spark, str(tmp_path))
    store.commit(
        "without",
        merge={replace(USER_VECTORS, bucket_by=None): create_large_vectors_df(spark)},
    )
    store.commit("with", merge={USER_VECTORS: create_large_vectors_df(spark)})
    actual = merges.read_user_rows(
        store, USER_VECTORS, spark.range(n_users).selectExpr("string(id) AS user_id")
    )
    assert sorted(collect_sorted_rows(actual)) == sorted(
        (str(item // 2), item, 4.0, 2) for item in range(2 * n_users)
    )


def test_delete_users_purges_rows_and_cooccurrence_counts(spark, tmp_path):
    def delete_users(store, *users):
        return merges.delete_users(
            store, create_df(spark, [(user,) for user in users], "user_id string")
        )

    store = Store(spark, str(tmp_path))
    merges.merge_cooccurrence(
        store,
        "first",
        create_ratings_df(spark, {"a": [1, 2], "b": [1, 2, 2], "c": [1, 2]}),
    )
    merges.merge_cooccurrence(store, "second", create_ratings_df(spark, {"b": [3]}))
    assert delete_users(store, "b", "b", None, "stranger") == []
    files = set(tmp_path.rglob("*"))
    user_ids_per_file = [
        pq.read_table(path)["user_id"].to_pylist()
        for path in tmp_path.glob("user_vectors/*/*.parquet")
    ]
    assert sorted(sum(user_ids_per_file, [])) == ["a", "a", "c", "c"]
    assert collect_sorted_rows(merges.read_stored_matrix(store)) == [
        (1, 2, 2),
        (2, 1, 2),
    ]
    assert delete_users(store, "b") == [] and set(tmp_path.rglob("*")) == files

    previous_run_paths = delete_users(Store(spark, str(tmp_path)), "c")
    assert len(previous_run_paths) == 2 and files < set(tmp_path.rglob("*"))
    assert collect_sorted_rows(merges.read_stored_matrix(store)) == [
        (1, 2, 1),
        (2, 1, 1),
    ]


def test_user_exceeding_basket_limit_becomes_hub_and_affects_scores_until_deleted(
    spark, tmp_path
):
    def collect_scores_and_cells():
        vectors = store.read(merges.USER_VECTORS)
        matrix = merges.read_stored_factored_matrix(
            store, vectors.select("item_id").distinct()
        )
        return collect_sorted_rows(all_scores(vectors, matrix)), collect_sorted_rows(
            matrix.cells
        )

    store = Store(spark, str(tmp_path))
    batches = [
        {"crawler": [1, 2, 3], "a": [1]},
        {"crawler": [1, 4], "a": [2]},
        {"crawler": [5], "b": [2]},
    ]
    for i, baskets in enumerate(batches):
        merges.merge_cooccurrence(
            store, f"delivery {i}", create_ratings_df(spark, baskets), max_basket=3
        )
    all_vectors = store.read(merges.USER_VECTORS)
    assert collect_scores_and_cells() == (
        collect_sorted_rows(all_scores(all_vectors, cooccurrence(all_vectors))),
        [(1, 2, 1), (2, 1, 1)],
    )
    with pytest.raises(ValueError, match="hubs"):
        merges.read_stored_matrix(store)
    merges.delete_users(store, create_df(spark, [("crawler",)], "user_id string"))
    assert collect_scores_and_cells() == ([("b", 1, 4.0)], [(1, 2, 1), (2, 1, 1)])
