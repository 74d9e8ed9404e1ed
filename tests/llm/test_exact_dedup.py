import hashlib

import pytest
from pyspark.sql.functions import xxhash64

from cotally import limits
from cotally.llm import plans, plans_sql
from cotally.llm.bloom import BloomFilter
from cotally.llm.exact_dedup import (
    find_duplicate_groups,
    drop_exact_duplicates,
    mark_duplicates,
)
from tests.llm.support import (
    LARGE_SCALE_SETTINGS,
    DOCUMENT_SCHEMA,
    documents,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_table,
    configured,
    data_dir,
    create_df,
    collect_sorted_rows,
    run_sql,
)

LONG_TEXT = "long " * 200_000
ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " "),
        (4, "a"),
        (5, "A"),
        (6, "é"),
        (7, "e\u0301"),
        (8, "twice"),
        (8, "twice"),
    ],
    *[
        (9, LONG_TEXT),
        (10, LONG_TEXT),
        (11, LONG_TEXT + "!"),
        (None, "a"),
        (None, "no id"),
        *((n, "hot") for n in range(20, 60)),
    ],
]


def test_exact_copies_matches_reference_sql(spark):
    sf_dir = data_dir("sf0.001")
    assert_same_table(
        plans.exact_copies(spark, sf_dir).toArrow(),
        run_sql(plans_sql.EXACT_DUPLICATES, sf_dir),
    )


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_SETTINGS], ids=["small", "huge"])
def test_groups_and_deduplicates_edge_case_rows(spark, settings):
    docs = with_conflicting_columns(
        create_df(spark, ROWS, DOCUMENT_SCHEMA), "kept", "keep_id"
    )
    with configured(spark, settings):
        groups = find_duplicate_groups(docs).collect()
        deduplicated = drop_exact_duplicates(docs).collect()

    expected = []
    for doc_id, text in ROWS:
        group = [
            other_id
            for other_id, other_text in ROWS
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (member_id for member_id in group if member_id is not None), default=None
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append((doc_id, keep_id, len(group), doc_id == keep_id, digest))
    assert sorted(map(tuple, groups), key=str) == sorted(expected, key=str)
    assert sorted(row.doc_id or 0 for row in deduplicated) == [
        0,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        10,
        11,
        59,
    ]
    input_rows = docs.collect()
    assert all(
        row in input_rows and row.__fields__ == docs.columns for row in deduplicated
    )


def test_mark_duplicates_overwrites_output_columns_and_preserves_others(spark):
    docs = with_conflicting_columns(documents(spark, ["a", "a", "b"]), "kept")
    marked = mark_duplicates(docs)
    assert marked.columns == [
        *docs.drop("kept").columns,
        "keep_id",
        "group_size",
        "kept",
    ]
    assert collect_sorted_rows(marked.select("doc_id", "kept", "`a.b`")) == [
        (0, False, "a.b"),
        (1, True, "a.b"),
        (2, True, "a.b"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_duplicate_groups(documents(spark, [])).count()
        == drop_exact_duplicates(documents(spark, [])).count()
        == 0
    )


def test_bloom_filter_respects_size_limit_and_avoids_shuffling_unique_rows(spark):
    df = spark.range(20_000).selectExpr("id", "if(id < 1000, id DIV 2, id) AS value")
    with configured(spark, {limits.BROADCAST_BYTES.key: 24 * 200}):
        bloom_filter = BloomFilter.of_repeated(df, xxhash64("value"))
    candidates, unique = bloom_filter.split(df, xxhash64("value"))
    assert bloom_filter.words.count() <= 200
    assert (
        candidates.filter("id < 1000").count() == 1_000
        and 18_900 < unique.count() == 20_000 - candidates.count()
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(
        unique
    ) and "Python" not in get_executed_plan(unique)
