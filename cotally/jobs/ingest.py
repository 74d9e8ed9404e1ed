"""Jobs that ingest raw lines into typed tables and quarantine invalid lines.

The output directory contains the Parquet tables ``accepted`` and ``rejected``. The latter stores each invalid line's
raw text, with the rejection reason in ``problem``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cotally.errors import RejectedLinesError
from cotally.operators.records import parse_rating_lines, parse_tweet_lines
from cotally.sources.output import publish
from cotally.sources.text_files import read_lines

SOURCE_FORMATS = ("text", "parquet")


def ingest_ratings(
    spark: SparkSession,
    source: str,
    output: str,
    source_format: str = "text",
    strict: bool = False,
) -> None:
    """Load ``user,item,rating`` lines from text files, or from a Parquet table with a ``line`` column."""
    _ingest(spark, source, output, source_format, strict, parse_rating_lines)


def ingest_tweets(
    spark: SparkSession,
    source: str,
    output: str,
    source_format: str = "text",
    strict: bool = False,
) -> None:
    """Load tweet text from CSV lines in text files, or in a Parquet table with a ``line`` column."""
    _ingest(spark, source, output, source_format, strict, parse_tweet_lines)


def quarantine_invalid_lines(
    parsed: DataFrame, folder: str, strict: bool = False
) -> DataFrame:
    """Write lines with a non-null ``problem`` to ``folder/rejected`` and return the parsed fields of valid lines.

    In strict mode, any invalid line raises :class:`RejectedLinesError` instead.
    """
    lineage_cols = [name for name in ("line_id", "file") if name in parsed.columns]
    rejected = parsed.filter("problem IS NOT NULL").select(
        *lineage_cols, "line", "problem"
    )
    if strict and (invalid_row := rejected.first()):
        raise RejectedLinesError(
            f"{invalid_row.problem} in line {invalid_row.line!r:.200}"
        )
    rejected.write.parquet(f"{folder}/rejected")
    return parsed.filter("problem IS NULL").drop("file", "line", "problem")


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text as ``(file, line)`` rows, so rejected lines can be traced to their source file."""
    return read_lines(spark, path).selectExpr("_metadata.file_path AS file", "line")


def _ingest(
    spark: SparkSession,
    source: str,
    output: str,
    source_format: str,
    strict: bool,
    parse: Callable[[DataFrame], DataFrame],
) -> None:
    if source_format not in SOURCE_FORMATS:
        raise ValueError(
            f"source_format must be one of {SOURCE_FORMATS}, not {source_format!r}"
        )

    def write(folder: str) -> None:
        lines = (
            read_raw_lines(spark, source)
            if source_format == "text"
            else spark.read.parquet(source)
        )
        quarantine_invalid_lines(parse(lines), folder, strict).write.parquet(
            f"{folder}/accepted"
        )

    publish(
        spark,
        output,
        write,
        job=parse.__name__,
        inputs=[source],
        settings={"strict": strict},
    )
