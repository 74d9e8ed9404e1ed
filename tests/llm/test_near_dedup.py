import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cotally import limits
from cotally.llm import near_dedup, plans, plans_sql
from cotally.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from cotally.llm.shingles import (
    compute_minhashes,
    generate_odd_multipliers,
    iter_shingle_sets,
)
from tests.llm.support import (
    LARGE_SCALE_SETTINGS,
    DOCUMENT_SCHEMA,
    documents,
    measure_max_shuffle_rows,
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


def words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def brute_force_near_dedup(texts: list[str | None]) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        tokens = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(tokens[start : start + 5])
                for start in range(max(len(tokens) - 4, 1))
            }
            if tokens
            else set()
        )
    labels = list(range(len(shingle_sets)))
    for doc_id, shingles in enumerate(shingle_sets):
        for other_id in range(doc_id):
            n_shared = len(shingles & shingle_sets[other_id])
            if shingles and 100 * n_shared >= 75 * (
                len(shingles) + len(shingle_sets[other_id]) - n_shared
            ):
                min_label, max_label = sorted((labels[doc_id], labels[other_id]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def test_near_copies_matches_reference_sql(spark):
    sf_dir = data_dir("sf0.001")
    assert_same_table(
        plans.near_copies(spark, sf_dir).toArrow(),
        run_sql(plans_sql.NEAR_DUPLICATES, sf_dir),
    )


@pytest.mark.parametrize(
    "search, settings",
    [
        (NearDedupConfig(), LARGE_SCALE_SETTINGS),
        (NearDedupConfig(node_size=8, max_depth=3), {limits.SHARE_EDGES.key: 60}),
    ],
    ids=["huge", "branching"],
)
def test_edge_cases_match_brute_force(spark, search, settings):
    rng = random.Random(3)
    texts = [
        None,
        None,
        "",
        " \t",
        "One Two",
        "one\x0b two",
        "one two three",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts += ["w " * 5, "w " * 99]
    for pair in range(20):
        # Jaccard similarity is 30/40 for the first pair (at the threshold) and 29/39 for the second (just below).
        texts += [words(f"on{pair}-", 0, 39), words(f"on{pair}-", 5, 44)]
        texts += [words(f"off{pair}-", 0, 38), words(f"off{pair}-", 5, 43)]
    texts += [words("chain", start, start + 80) for start in range(0, 300, 10)]
    texts += [
        f"{words('passage', 0, 60)} {words(f'own{i}-', 0, rng.randint(3, 30))}"
        for i in range(120)
    ]
    texts += [words("copy", 0, 20)] * 30 + [
        words("long", 0, 60_000),
        words("long", 5_000, 65_000),
    ]
    texts += [f"{words('long', 0, 40_000)} {words('other end', 0, 10_000)}"]
    rng.shuffle(texts)
    with configured(spark, settings):
        assert collect_sorted_rows(
            find_near_duplicate_groups(documents(spark, texts), search)
        ) == brute_force_near_dedup(texts)


def test_large_cluster_is_connected_with_few_candidates_per_document(
    spark, monkeypatch
):
    candidate_counts = []
    original_confirm = near_dedup._confirm

    def confirm_spy(groups, *args):
        candidate_counts.append(groups.selectExpr("explode(suspects)").count())
        return original_confirm(groups, *args)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    docs = documents(
        spark, [f"{words('w', 0, 70)} {words(f'own{i}-', 0, 3)}" for i in range(3_000)]
    )
    assert collect_sorted_rows(
        find_near_duplicate_groups(docs).groupBy("component_id").count()
    ) == [(0, 3_000)]
    assert sum(candidate_counts) < 3 * 3_000


def test_drop_near_duplicates_leaves_retained_rows_unchanged(spark):
    rows = [
        (5, words("a", 0, 50)),
        (5, words("a", 0, 50)),
        (7, words("a", 1, 51)),
        (7, words("a", 1, 51)),
    ]
    docs = with_conflicting_columns(
        create_df(
            spark, [*rows, (None, rows[0][1]), (8, None), (9, "")], DOCUMENT_SCHEMA
        ),
        "kept",
    )
    assert sorted(map(str, drop_near_duplicates(docs).collect())) == sorted(
        str(r) for r in docs.collect() if r.doc_id != 7
    )


def test_avoids_shuffling_retained_rows_when_duplicates_exceed_broadcast_limit(spark):
    rows = [(doc_id, f"text {max(doc_id, 200)}") for doc_id in range(2_000)] + [
        (None, "no id")
    ] * 1_000
    docs = with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))
    with configured(
        spark, {limits.BROADCAST_BYTES.key: 2_400, "spark.sql.adaptive.enabled": False}
    ):
        deduplicated = drop_near_duplicates(docs)
        assert 200 <= measure_max_shuffle_rows(deduplicated, "row") < 220
        assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
            [0, *range(201, 2_000)] + [None] * 1_000
        )
    assert deduplicated.dtypes == docs.dtypes


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_minhash_match_counts_have_binomial_mean_and_variance():
    texts = [
        words(f"w{pair}-", start, start + 39)
        for pair in range(1_000)
        for start in (0, 5)
    ]
    signatures = np.array(
        [
            compute_minhashes(shingles, generate_odd_multipliers(128, 42))
            for shingles in iter_shingle_sets(pa.array(texts), 5)
        ]
    )
    n_equal = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert n_equal.mean() == pytest.approx(
        96, abs=0.6
    ) and n_equal.var() == pytest.approx(24, rel=0.15)
    assert n_equal.min() >= NearDedupConfig().min_equal_tokens


def test_tree_count_increases_with_target_recall():
    assert (
        NearDedupConfig(max_depth=1, recall=0.99).n_trees == 4
        and NearDedupConfig(threshold=1).n_trees == 1
    )
    assert (
        NearDedupConfig(recall=0.9).n_trees
        < NearDedupConfig().n_trees
        < NearDedupConfig(threshold=0.5).n_trees
    )
