"""Parse raw rating and tweet lines. Malformed lines are flagged with a reason instead of raising an error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    inline,
    regexp_extract,
    split,
    struct,
    when,
)

# Numbers in a rating line: ASCII digits, an optional sign and optional spaces around them.
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)

# One CSV field (RFC 4180). Possessive quantifiers keep matching linear on very long lines.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add ``user_id``, ``item_id``, ``rating`` and ``problem`` to rows with a ``user,item,rating`` line.

    There is no quoting, the user is taken verbatim and further fields are ignored. ``problem`` is null
    for a good line. Otherwise it is ``short``, ``bad_item`` or ``bad_rating`` and the values are null.
    """

    def parse_number(index: int, pattern: str, data_type: str) -> Column:
        field = get("fields", index)
        return when(field.rlike(pattern), field.try_cast(data_type))

    problem = """CASE WHEN get(fields, 2) IS NULL THEN 'short'
                      WHEN item_id IS NULL THEN 'bad_item'
                      WHEN rating IS NULL OR abs(rating) = double('infinity') THEN 'bad_rating' END"""
    parsed_cols = {
        "user_id": get("fields", 0),
        "item_id": parse_number(1, _INTEGER_PATTERN, "bigint"),
        "rating": parse_number(2, _DECIMAL_PATTERN, "double"),
    }
    return (
        lines.withColumn("fields", split("line", ",", 4))
        .select("*", _evaluate_once(parsed_cols))
        .withColumn("problem", expr(problem))
        .withColumns(
            {name: expr(f"if(problem IS NULL, {name}, NULL)") for name in parsed_cols}
        )
        .drop("fields")
    )


def parse_tweet_lines(lines: DataFrame, text_index: int = 5) -> DataFrame:
    """Parse the CSV ``line`` column, adding ``text`` (the field at ``text_index``) and ``problem`` columns.

    Spark's CSV reader silently accepts malformed quoting, so the syntax is validated here instead.
    ``problem`` is null for a valid line, and otherwise ``bad_quotes``, ``short`` or ``no_text``.
    """
    line = col("line")
    prefix_pattern = rf"\A(?:{_CSV_FIELD_PATTERN},){{{text_index}}}"
    unquote_expr = """if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    parsed_cols = {
        "well_quoted": line.rlike(
            rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
        ),
        "long_enough": line.rlike(prefix_pattern),
        "field": regexp_extract(line, f"{prefix_pattern}({_CSV_FIELD_PATTERN})", 1),
    }
    problem = """CASE WHEN NOT well_quoted THEN 'bad_quotes'
                      WHEN line IS NULL OR NOT long_enough THEN 'short'
                      WHEN field IN ('', '""') THEN 'no_text' END"""
    return (
        lines.select(*lines.columns, _evaluate_once(parsed_cols))
        .withColumn("problem", expr(problem))
        .select(
            *lines.columns,
            expr(f"if(problem IS NULL, {unquote_expr}, NULL) AS text"),
            "problem",
        )
    )


def _evaluate_once(columns: dict[str, Column]) -> Column:
    """Wrap the columns in a single-row generator so Spark does not inline them into every filter that uses them."""
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
