"""Shared test helpers for the training-data operators. All text is synthetic."""

import random

from pyspark.sql.functions import expr, lit

from cotally import limits
from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Disable broadcasts, saturate the Bloom filters and lower the hot-key threshold to a few rows.
LARGE_SCALE_SETTINGS = {
    limits.BROADCAST_BYTES.key: 0,
    limits.KEY_ROWS.key: 8,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.codegen.wholeStage": False,
}

# The operators' intermediate and output column names, plus two names that need quoting.
_CONFLICTING_COLUMNS = "row digest hashed bits word_no salt n_blocks draw rank label key size offset checksum a.b c`d".split()

_SYLLABLES = "ba de ki lo mu na pe ri so tu va we".split()


def documents(spark, texts):
    return create_df(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)


def with_conflicting_columns(df, *extra_names: str):
    """Add conflicting columns, each set to its own name, and a map column, which Spark cannot hash or compare."""
    names = [
        name for name in (*_CONFLICTING_COLUMNS, *extra_names) if name not in df.columns
    ]
    return df.select(
        "*", *(lit(name).alias(name) for name in names), expr("map('k', 1) AS tags")
    )


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: random.Random, n_sentences: int) -> str:
    return " ".join(
        " ".join(generate_words(rng, rng.randint(5, 15))).capitalize() + "."
        for _ in range(n_sentences)
    )


def generate_corrupted_text(rng: random.Random) -> str:
    """Generate low-quality text: all uppercase, a single repeated word, or words separated by symbols."""
    words = generate_words(rng, rng.randint(40, 120))
    return rng.choice(
        [
            "!! ".join(words).upper(),
            " ".join(words[:1] * len(words)),
            " ### ".join(words),
        ]
    )


def measure_max_shuffle_rows(df, column: str) -> int:
    """Run the query and return the row count of its largest shuffle containing ``column``. AQE must be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    counts = [0]
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return max(counts)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
