"""Readers and writers for the line-based text formats that jobs use.

======  ================================
counts  ``count<TAB>word``
matrix  ``item<TAB>other,n/other,n/...``
scores  ``user<TAB>item,score``
======  ================================

Nothing is quoted or escaped, so words and user IDs round-trip unchanged. Readers accept a file, directory
or glob, and fail on the first malformed line, including it in the error message.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    raise_error,
    split,
    substring_index,
    when,
)

from cotally.sources.filesystem import FileSystem
from cotally.sources.output import require_inputs

_COUNT_LINE_PATTERN = r"\A[0-9]{1,18}\t[^ \t\n\r\f]+\z"
_MATRIX_CELL_PATTERN = r"-?[0-9]{1,19},[0-9]{1,19}"
_MATRIX_LINE_PATTERN = (
    rf"\A-?[0-9]{{1,19}}\t{_MATRIX_CELL_PATTERN}(?:/{_MATRIX_CELL_PATTERN})*+\z"
)
_SCORE_LINE_PATTERN = r"\t-?[0-9]{1,19},[^,\t]+\z"

# Scores for user IDs with a line break or leading BOM go to a side table, in a directory that text readers skip.
_LINE_UNSAFE_PATTERN = r"[\n\r]|\A\uFEFF"
_SIDE_TABLE = "_other_ids/scores"


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Read the UTF-8 text files at ``path`` as one row per line."""
    require_inputs(spark, path)
    return spark.read.text(path).selectExpr(f"value AS {column}")


def read_corpora(spark: SparkSession, path: str, column: str = "text") -> DataFrame:
    """Read ``(corpus, text)`` rows from the partition directories ``path/corpus=<name>/``."""
    require_inputs(spark, path)
    unexpected = [
        name
        for name in FileSystem(spark, path).names(path)
        if not name.startswith(("corpus=", "_", "."))
    ]
    if unexpected:
        raise FileNotFoundError(
            f"{path} must hold one corpus=<name> folder per corpus, but has {unexpected[0]}"
        )
    lines = spark.read.schema("value string, corpus string").text(path)
    # Spark reads an empty partition value back as null.
    return lines.selectExpr("coalesce(corpus, '') AS corpus", f"value AS {column}")


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Write ``(word, cnt)`` rows in input order, partitioned by ``corpus`` if that column is present."""
    partition_cols = ["corpus"] if "corpus" in counts.columns else []
    counts.select(*partition_cols, concat_ws("\t", "cnt", "word")).write.partitionBy(
        *partition_cols
    ).text(path)


def parse_word_counts(lines: DataFrame) -> DataFrame:
    """Parse saved counts, replacing the ``line`` column with ``word`` and ``cnt``."""
    return (
        lines.withColumn(
            "fields", split(_validate_line(_COUNT_LINE_PATTERN, "count"), "\t")
        )
        .withColumns({"word": expr("fields[1]"), "cnt": expr("bigint(fields[0])")})
        .drop("line", "fields")
    )


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read one corpus's saved counts as ``(word, cnt)``."""
    return parse_word_counts(read_lines(spark, path))


def write_matrix_rows(matrix_rows: DataFrame, path: str) -> None:
    """Write the nested rows ``(item_id, cells)`` of a matrix, ordered by item."""
    cells = expr(
        "array_join(transform(cells, cell -> concat(cell.other_item_id, ',', cell.cnt)), '/')"
    )
    matrix_rows.orderBy("item_id").select(concat_ws("\t", "item_id", cells)).write.text(
        path
    )


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved matrix as ``(item_id, other_item_id, cnt)``."""
    return (
        read_lines(spark, path)
        .select(
            split(_validate_line(_MATRIX_LINE_PATTERN, "matrix"), "\t").alias("fields")
        )
        .selectExpr("bigint(fields[0]) AS item_id", "split(fields[1], '/') AS cells")
        .selectExpr("item_id", "explode_outer(cells) AS cell")
        .selectExpr(
            "item_id",
            "bigint(substring_index(cell, ',', 1)) AS other_item_id",
            "bigint(substring_index(cell, ',', -1)) AS cnt",
        )
    )


def write_scores(scores: DataFrame, path: str) -> None:
    """Write ``(user_id, item_id, score)`` rows in input order."""
    scores.select(
        concat("user_id", lit("\t"), "item_id", lit(","), "score")
    ).write.text(path)


def write_scores_with_fallback(
    scores: DataFrame, path: str, sort_by: list[str]
) -> None:
    """Like :func:`write_scores`, but rows whose user ID is unsafe in a line go to a Parquet table under ``path``."""
    is_unsafe_id = col("user_id").rlike(_LINE_UNSAFE_PATTERN)
    write_scores(scores.filter(~is_unsafe_id).orderBy(*sort_by), path)
    if not (fallback_df := scores.filter(is_unsafe_id)).isEmpty():
        fallback_df.select("user_id", "item_id", "score").write.parquet(
            f"{path}/{_SIDE_TABLE}"
        )


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read saved scores as ``(user_id, item_id, score)``. Lines are split on the last tab, as IDs may contain tabs."""
    scores = (
        read_lines(spark, path)
        .withColumn(
            "tail",
            substring_index(_validate_line(_SCORE_LINE_PATTERN, "score"), "\t", -1),
        )
        .selectExpr(
            "left(line, length(line) - length(tail) - 1) AS user_id",
            "bigint(substring_index(tail, ',', 1)) AS item_id",
            "double(substring_index(tail, ',', -1)) AS score",
        )
    )
    side_table = f"{path}/{_SIDE_TABLE}"
    return (
        scores.union(spark.read.parquet(side_table))
        if FileSystem(spark, path).exists(side_table)
        else scores
    )


def _validate_line(pattern: str, format_name: str) -> Column:
    """Return the ``line`` column, raising an error for any value that does not match ``pattern``."""
    line = col("line")
    error_message = format_string(f"malformed {format_name} line: '%.200s'", line)
    return when(line.rlike(pattern), line).otherwise(raise_error(error_message))
