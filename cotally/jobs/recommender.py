"""Recommender jobs. Those that read ``user,item,rating`` files keep the bad lines in ``output/rejected``."""

from pyspark.sql import DataFrame, SparkSession

from cotally.jobs.ingest import quarantine_invalid_lines, read_raw_lines
from cotally.operators import recommend
from cotally.operators.cooccurrence import cooccurrence, matrix_rows
from cotally.operators.ratings import filter_complete_ratings, build_user_vectors
from cotally.operators.records import parse_rating_lines
from cotally.operators.scoring import score_top_items
from cotally.sources import text_files
from cotally.sources.output import publish
from cotally.sources.scratch import materialize
from cotally.sources.tables import SCHEMAS, save_table, split_latest_batch


def write_all_scores(
    spark: SparkSession,
    ratings: str,
    output: str,
    strict: bool = False,
    skip_zeros: bool = False,
) -> None:
    """Score all unrated items for every user and write them to ``output/scores``, ordered by user.

    The output has roughly users x items lines; ``skip_zeros`` makes it feasible for a large catalogue.
    """

    def write(folder: str) -> None:
        score_fn = recommend.nonzero_scores if skip_zeros else recommend.dense_scores
        scores = score_fn(_read_vectors(spark, ratings, folder, strict), ordered=True)
        text_files.write_scores(scores, f"{folder}/scores")

    settings = {"strict": strict, "skip_zeros": skip_zeros}
    publish(spark, output, write, job="all_scores", inputs=[ratings], settings=settings)


def export_matrix(
    spark: SparkSession, ratings: str, output: str, strict: bool = False
) -> None:
    """Write the co-occurrence matrix to ``output/matrix``, one line per item."""

    def write(folder: str) -> None:
        matrix = cooccurrence(_read_vectors(spark, ratings, folder, strict))
        text_files.write_matrix_rows(matrix_rows(matrix), f"{folder}/matrix")

    publish(
        spark,
        output,
        write,
        job="export_matrix",
        inputs=[ratings],
        settings={"strict": strict},
    )


def refresh_active_users(
    spark: SparkSession, matrix: str, ratings_table: str, output: str, k: int = 10
) -> None:
    """Write the top ``k`` recommendations for each user in the latest ratings batch, using a saved matrix."""

    def write(folder: str) -> None:
        ratings = spark.read.schema(SCHEMAS["ratings"]).parquet(ratings_table)
        _, latest_batch = split_latest_batch(ratings)
        vectors = build_user_vectors(
            recommend.filter_by_users(ratings, filter_complete_ratings(latest_batch))
        )
        recs = materialize(
            score_top_items(vectors, text_files.read_matrix(spark, matrix), k)
        )
        text_files.write_scores_with_fallback(recs, folder, ["user_id", "rank"])

    publish(
        spark,
        output,
        write,
        job="refresh_active_users",
        inputs=[matrix, ratings_table],
        settings={"k": k},
    )


def write_list_changes(
    spark: SparkSession, ratings_table: str, output: str, k: int = 10
) -> None:
    """Write a diff of each user's top ``k`` recommendations before and after the latest ratings batch.

    ``output`` contains the tables ``old`` (before the batch), ``new`` (after it) and ``changes``, which is computed
    from those two tables alone.
    """

    def write(folder: str) -> None:
        ratings = spark.read.schema(SCHEMAS["ratings"]).parquet(ratings_table)
        previous_ratings, _ = split_latest_batch(ratings)
        old_recs = save_table(
            recommend.top_items(build_user_vectors(previous_ratings), k=k),
            f"{folder}/old",
        )
        new_recs = save_table(
            recommend.top_items(build_user_vectors(ratings), k=k), f"{folder}/new"
        )
        recommend.diff_recommendations(old_recs, new_recs, k).write.parquet(
            f"{folder}/changes"
        )

    publish(
        spark,
        output,
        write,
        job="list_changes",
        inputs=[ratings_table],
        settings={"k": k},
    )


def _read_vectors(
    spark: SparkSession, ratings: str, folder: str, strict: bool
) -> DataFrame:
    return build_user_vectors(
        quarantine_invalid_lines(
            parse_rating_lines(read_raw_lines(spark, ratings)), folder, strict
        )
    )
