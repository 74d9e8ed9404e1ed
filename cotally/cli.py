"""Command-line interface. Run with ``python -m cotally JOB ...`` or through spark-submit."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cotally.errors import EmptyVocabularyError, RejectedLinesError
from cotally.jobs import ingest, merges, recommender, tweet_clusters
from cotally.jobs.links import write_manifest
from cotally.jobs.words import write_common_words, write_corpus_counts
from cotally.operators.words import parse_stopwords
from cotally.plans import items, links, ratings, recommendations, tweets, vectors, words
from cotally.session import build_session
from cotally.sources.filesystem import FileSystem
from cotally.sources.output import publish, require_inputs
from cotally.sources.store import Store
from cotally.sources.text_files import read_lines

MERGES = {
    "word-counts": merges.merge_word_counts,
    "current-ratings": merges.merge_current_ratings,
    "cooccurrence": merges.merge_cooccurrence,
    "download-list": merges.merge_download_list,
}


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of :mod:`cotally.plans`, keyed by name."""
    return {
        name: function
        for module in (words, ratings, items, recommendations, tweets, vectors, links)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a named query on a directory of tables. Show the first rows, or write the full result as Parquet."""
    query = get_named_queries()[name]
    if output is None:
        query(spark, data_dir).show(truncate=60)
    else:
        publish(
            spark,
            output,
            lambda folder: query(spark, data_dir).write.parquet(folder),
            job=name,
            inputs=[data_dir],
        )


def run_stream(spark: SparkSession, name: str, data_dir: str, folder: str) -> None:
    """Run a named stream, ingesting files added since the last run into its directory."""
    get_named_queries()[name](spark, data_dir, folder)


def run_tweet_clustering(spark: SparkSession, output: str, **options) -> None:
    """Train word vectors on tweet CSV files, cluster the tweets, and print the centroids and silhouette score."""
    tweet_clusters.cluster_tweets(spark, output=output, **options)
    for row in (
        tweet_clusters.load_model(spark, output).centres.orderBy("cluster_id").collect()
    ):
        print(f"centre {row.cluster_id}: {row.centre}")
    print(
        f"silhouette: {spark.read.parquet(f'{output}/silhouette').first().silhouette}"
    )


def run_erasure(spark: SparkSession, user_file: str, store: str) -> None:
    """Delete the users listed in a file (one id per line) from a store and print the stale directories to remove."""
    for folder in merges.delete_users(
        Store(spark, store), read_lines(spark, user_file, "user_id")
    ):
        print(folder)


def run_merge(
    spark: SparkSession,
    kind: str,
    delivery: str,
    store: str,
    stopword_file: str | None = None,
) -> None:
    """Merge a Parquet batch into a store. The path is the idempotency key, so each path is merged only once."""
    require_inputs(spark, delivery)
    inputs = [spark.read.parquet(delivery)]
    if kind == "word-counts":
        lines = (
            read_lines(spark, stopword_file)
            if stopword_file
            else spark.sql("SELECT '' AS line")
        )
        inputs.append(parse_stopwords(lines))
    MERGES[kind](
        Store(spark, store),
        f"{kind} {FileSystem(spark, delivery).qualified(delivery)}",
        *inputs,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cotally", description="Word, rating, tweet and link jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str, job: Callable[..., None], *path_args: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=_get_doc_summary(job).replace("%", "%%"),
            description=inspect.getdoc(job).replace("``", ""),
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        command.set_defaults(job=job)
        for path_arg in path_args:
            command.add_argument(path_arg)
        return command

    def add_strict_flag(command: argparse.ArgumentParser) -> None:
        command.add_argument(
            "--strict", action="store_true", help="fail on the first bad line"
        )

    command = add_command(
        "common-words",
        write_common_words,
        "corpus_a",
        "corpus_b",
        "stopword_file",
        "output",
    )
    command.add_argument("-k", type=int, help="number of words (default 20)")

    add_command(
        "count-words", write_corpus_counts, "corpora", "stopword_file", "output"
    )

    command = add_command(
        "recommend", recommender.write_all_scores, "ratings", "output"
    )
    command.add_argument(
        "--skip-zeros", action="store_true", help="leave out the scores that are zero"
    )
    add_strict_flag(command)

    add_strict_flag(
        add_command("export-matrix", recommender.export_matrix, "ratings", "output")
    )

    command = add_command(
        "refresh-users",
        recommender.refresh_active_users,
        "matrix",
        "ratings_table",
        "output",
    )
    command.add_argument("-k", type=int, help="items per user (default 10)")

    command = add_command(
        "list-changes", recommender.write_list_changes, "ratings_table", "output"
    )
    command.add_argument("-k", type=int, help="items per user (default 10)")

    command = add_command(
        "cluster-tweets", run_tweet_clustering, "tweets", "stopword_file", "output"
    )
    command.add_argument("-k", type=int, help="number of clusters (default 10)")
    command.add_argument(
        "--dims", type=int, help="length of the word vectors (default 100)"
    )
    command.add_argument(
        "--min-count", type=int, help="occurrences that a word needs (default 5)"
    )
    command.add_argument("--seed", type=int, help="random seed (default 42)")
    command.add_argument(
        "--max-iterations", type=int, help="most k-means iterations (default 50)"
    )
    command.add_argument(
        "--text-field",
        type=int,
        help="CSV field that holds the text, from 1 (default 6)",
    )

    add_command(
        "label-tweets", tweet_clusters.label_tweet_files, "model", "tweets", "output"
    )

    command = add_command("link-manifest", write_manifest, "pages", "output")
    command.add_argument(
        "--suffix", help="ending of the wanted links (default .csv.gz)"
    )

    for name, job in (
        ("ingest-ratings", ingest.ingest_ratings),
        ("ingest-tweets", ingest.ingest_tweets),
    ):
        command = add_command(name, job, "source", "output")
        command.add_argument(
            "--source-format", choices=ingest.SOURCE_FORMATS, help="default text"
        )
        add_strict_flag(command)

    command = add_command("merge", run_merge)
    command.add_argument("kind", choices=MERGES)
    command.add_argument("delivery")
    command.add_argument("store")
    command.add_argument("--stopword-file", help="for word-counts")

    add_command("erase-users", run_erasure, "user_file", "store")

    command = add_command("stream", run_stream)
    command.add_argument(
        "name",
        choices=[name for name in get_named_queries() if name.startswith("stream_")],
    )
    command.add_argument("data_dir")
    command.add_argument("folder")

    command = add_command("query", run_query)
    command.add_argument("name", choices=get_named_queries(), metavar="name")
    command.add_argument("data_dir")
    command.add_argument("--output", help="folder to write the result to")
    command.epilog = "queries:\n" + "\n".join(
        f"  {name}: {_get_doc_summary(query)}"
        for name, query in get_named_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    try:
        arguments.pop("job")(build_session(), **arguments)
    except (
        FileNotFoundError,
        FileExistsError,
        RejectedLinesError,
        EmptyVocabularyError,
    ) as error:
        parser.exit(1, f"cotally: {error}\n")


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
