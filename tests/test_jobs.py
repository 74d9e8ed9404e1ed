"""End-to-end tests for the batch jobs, from input files to output files."""

import pytest
from pyspark.errors import SparkRuntimeException

from cotally import cli
from cotally.errors import EmptyVocabularyError, RejectedLinesError
from cotally.jobs import ingest, recommender, words
from cotally.jobs.tweet_clusters import cluster_tweets
from cotally.sources import text_files
from cotally.sources.output import publish
from tests.support import data_dir, read_text_lines, collect_sorted_rows

RATINGS_CSV = (
    "1,10,5\n1,20,3\n2,10,4\n2,20,1\n2,30,2.5\n2,30,4.5\n3,30,4\n3,40,2\n10,50,5\n"
)


@pytest.fixture
def file(tmp_path):
    def write_input_file(name, content):
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content, encoding="utf-8")
        return str(path)

    return write_input_file


@pytest.fixture
def out(tmp_path):
    """Return an output path with a dedicated parent directory, so tests can detect leftover files."""
    (tmp_path / "results").mkdir()
    return tmp_path / "results" / "out"


def test_common_words_are_written_in_rank_order(spark, file, out):
    path_a = file("a", "the cat The cat dog\nbird it. it cat\n")
    path_b = file("b", "cat dog dog The\nit. cat fish the\n")
    cli.main(
        ["common-words", path_a, path_b, file("stop", "the it\n"), str(out), "-k", "3"]
    )
    assert read_text_lines(out) == ["2\tcat", "1\tThe", "1\tdog"]
    assert list(out.parent.iterdir()) == [out]


def test_missing_input_reports_path_and_writes_no_output(spark, file, out, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(
            [
                "common-words",
                file("a", "x"),
                f"{out}-absent",
                file("stop", ""),
                str(out),
            ]
        )
    assert f"input not found: {out}-absent" in capsys.readouterr().err
    assert not list(out.parent.iterdir())


def test_saved_counts_are_sorted_and_round_trip(spark, file, out, tmp_path):
    file("corpora/corpus=a/1.txt", 'null 007 "q" a\\b null the')
    file("corpora/corpus=007/1.txt", 'a\\b "q" "q" null null null')
    words.write_corpus_counts(
        spark, str(tmp_path / "in/corpora"), file("stop", "the"), str(out)
    )
    assert read_text_lines(out / "corpus=a") == [
        '1\t"q"',
        "1\t007",
        "1\ta\\b",
        "2\tnull",
    ]
    shared_words_df = words.compare_saved_counts(
        spark, f"{out}/corpus=a", f"{out}/corpus=007"
    )
    assert collect_sorted_rows(shared_words_df) == [
        ('"q"', 1, 2, 1, 2),
        ("a\\b", 1, 1, 1, 3),
        ("null", 2, 3, 2, 1),
    ]


@pytest.mark.parametrize(
    "read, content",
    [
        (text_files.read_word_counts, "3\tok\nthree\tword\n"),
        (text_files.read_word_counts, "3\tok\n\n"),
        (text_files.read_matrix, "1\t2,3/\n"),
        (text_files.read_matrix, "1\n"),
        (text_files.read_scores, "user 1,2.0\n"),
    ],
)
def test_readers_raise_on_malformed_lines(spark, file, read, content):
    with pytest.raises(SparkRuntimeException, match="malformed"):
        read(spark, file("saved", content)).collect()


def test_comparison_raises_on_malformed_count_for_unmatched_word(spark, file):
    with pytest.raises(SparkRuntimeException, match="malformed count line"):
        words.compare_saved_counts(
            spark, file("a", "1\tx\nmany\ty\n"), file("b", "1\tx\n")
        ).collect()


def test_scores_are_dense_and_sorted_lexicographically_by_user(spark, file, out):
    recommender.write_all_scores(
        spark, file("ratings", "user,item,rating\n" + RATINGS_CSV), str(out)
    )
    zero_score_lines = [f"10\t{item},0.0" for item in (10, 20, 30, 40)]
    assert read_text_lines(out / "scores") == [
        "1\t30,16.0",
        "1\t40,0.0",
        *zero_score_lines,
        "2\t40,4.5",
        "3\t10,8.0",
        "3\t20,8.0",
    ]
    ((source_path, line, reason),) = collect_sorted_rows(
        spark.read.parquet(f"{out}/rejected")
    )
    assert source_path.endswith("/in/ratings") and (line, reason) == (
        "user,item,rating",
        "bad_item",
    )


def test_strict_mode_raises_on_malformed_line_and_leaves_no_output(spark, file, out):
    ratings_path = file("ratings", RATINGS_CSV + "1,10\n")
    for job in (recommender.write_all_scores, ingest.ingest_ratings):
        with pytest.raises(RejectedLinesError, match="short in line '1,10'"):
            job(spark, ratings_path, str(out), strict=True)
    assert not list(out.parent.iterdir())


def test_exported_matrix_has_one_sorted_line_per_item(spark, file, out):
    recommender.export_matrix(
        spark, file("ratings", RATINGS_CSV), str(out), strict=True
    )
    assert read_text_lines(out / "matrix") == [
        "10\t20,2/30,2",
        "20\t10,2/30,2",
        "30\t10,2/20,2/40,1",
        "40\t30,1",
    ]


def test_tweet_clusters_are_reproducible_from_saved_model(spark, file, out):
    # Synthetic tweets.
    texts = ["sun sea THE sand", "rain wind cold", "sun sea sand", "once"] * 5
    tweets_path = file(
        "tweets.csv", "".join(f'1,0,t,,u,"{text}"\n' for text in texts) + "too,short\n"
    )
    cluster_tweets(
        spark, tweets_path, file("stop", "the\n"), str(out), k=5, dims=8, min_count=5
    )

    assignments_df = spark.read.parquet(f"{out}/assignments")
    cluster_by_text = dict(assignments_df.select("text", "cluster_id").collect())
    assert (
        assignments_df.count() == 20
        and spark.read.parquet(f"{out}/rejected").count() == 1
    )
    assert (
        cluster_by_text[texts[0]] == cluster_by_text[texts[2]]
        and len(set(cluster_by_text.values())) == 3
    )
    assert collect_sorted_rows(spark.read.parquet(f"{out}/silhouette")) == [
        (20, 3, 1.0)
    ]
    cli.main(["label-tweets", str(out), tweets_path, f"{out}-later"])
    reassigned_df = spark.read.parquet(f"{out}-later/assignments")
    assert dict(reassigned_df.select("text", "cluster_id").collect()) == cluster_by_text


def test_empty_vocabulary_raises_and_leaves_no_output(spark, file, out):
    with pytest.raises(EmptyVocabularyError):
        cluster_tweets(
            spark, file("tweets.csv", "1,0,t,,u,hello\n"), file("stop", ""), str(out)
        )
    assert not list(out.parent.iterdir())


def test_cli_saves_named_query_output(spark, out):
    cli.main(["query", "top_common_words", data_dir("sf0.001"), "--output", str(out)])
    assert spark.read.parquet(str(out)).count() == 20


def test_publish_is_atomic_and_idempotent_and_never_overwrites(spark, file, out):
    source_path = file("source", "first")

    def run_job(write_fn):
        publish(spark, str(out), write_fn, job="copy", inputs=[source_path])

    def copy_source(folder):
        spark.read.text(source_path).write.text(folder)

    def copy_then_fail(folder):
        copy_source(folder)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        run_job(copy_then_fail)
    assert not list(out.parent.iterdir())
    run_job(copy_source)
    run_job(copy_source)
    assert read_text_lines(out) == ["first"] and list(out.parent.iterdir()) == [out]

    file("source", "changed")
    with pytest.raises(FileExistsError):
        run_job(copy_source)
    assert read_text_lines(out) == ["first"]
