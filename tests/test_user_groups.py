"""Test that recommendations for all users minimize shuffling of ratings and match the reference SQL."""

import random

import pytest

from cotally import limits
from cotally.operators import recommend, scoring
from cotally.operators.cooccurrence import cooccurrence, factored_cooccurrence
from cotally.operators.ratings import build_user_vectors
from cotally.plans import ratings, recommendations
from cotally.sources.scratch import get_partition_spec
from tests.definitions import REFERENCE_SQL
from tests.support import (
    assert_same_table,
    configured,
    create_df,
    create_ratings_df,
    collect_sorted_rows,
    run_sql,
    shuffle_files,
    write_table,
)

# Simulate a large table by shrinking user groups so that a few hundred ratings fill ten or more.
SMALL_GROUP_SETTINGS = {
    limits.TILE_RATINGS.key: 50,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
SETTINGS_BY_PLAN = {
    "small matrix": SMALL_GROUP_SETTINGS,
    "large matrix": SMALL_GROUP_SETTINGS
    | {limits.BROADCAST_BYTES.key: 0, limits.TASK_ROWS.key: 100},
    "stripes": SMALL_GROUP_SETTINGS | {limits.TILE_CELLS.key: 300},
    "hubs": SMALL_GROUP_SETTINGS | {limits.PAIR_BLOCK.key: 18},
    "hubs, large matrix": SMALL_GROUP_SETTINGS
    | {limits.PAIR_BLOCK.key: 18, limits.BROADCAST_BYTES.key: 0},
}
QUERIES = [
    recommendations.recommend_nonzero_scores,
    recommendations.recommend_top_n,
    recommendations.recommendation_changes_job,
    recommendations.recommendation_reasons,
]


@pytest.fixture(scope="module")
def odd_ratings(spark, tmp_path_factory):
    """Write synthetic ratings with a popular item, near-identical IDs, duplicates, nulls, zeros and negative values."""
    rng = random.Random(3)
    users = ["1", "01", "1 ", "a", "A", "", "🚀", *(f"u{i}" for i in range(150))]
    catalogue = [*[1] * 8, -5, 2**40, *range(2, 32)]
    pairs = [(rng.choice(users), rng.choice(catalogue)) for _ in range(700)]
    pairs += [
        *(("keen", item) for item in range(20)),
        ("loner", 999),
        (None, 1),
        ("a", None),
    ]
    rows = [
        (
            *pair,
            rng.choice([None, -1.0, 0.0, 1.0, 2.5, *[5.0] * 20]),
            None,
            rng.randint(1, 3),
        )
        for pair in pairs
    ]
    input_dir = tmp_path_factory.mktemp("odd_ratings")
    write_table(input_dir, "ratings", rows + rows[:40])
    return str(input_dir)


def get_shuffle_exchanges(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if " Exchange " in line]


@pytest.mark.parametrize("plan", SETTINGS_BY_PLAN)
@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_results_match_reference_on_edge_case_ratings(spark, odd_ratings, query, plan):
    with configured(spark, SETTINGS_BY_PLAN[plan]):
        actual = query(spark, odd_ratings).toArrow()
    assert_same_table(actual, run_sql(REFERENCE_SQL[query], odd_ratings))


@pytest.mark.parametrize(
    "rows",
    [[], [("loner", 1, 4.0, None, 1), (None, 2, 4.0, None, 1)]],
    ids=["empty", "no pairs"],
)
@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_recommendations_are_empty_without_item_pairs(spark, tmp_path, query, rows):
    write_table(tmp_path, "ratings", rows)
    assert query(spark, str(tmp_path)).collect() == []


def test_scoring_all_users_shuffles_only_the_matrix(spark, odd_ratings):
    with configured(spark, SMALL_GROUP_SETTINGS):
        (shuffle,) = get_shuffle_exchanges(
            recommendations.recommend_nonzero_scores(spark, odd_ratings)
        )
    assert "hashpartitioning(item_id" in shuffle
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_ratings_with_hub_are_repartitioned_before_matrix_join(spark, odd_ratings):
    vectors = ratings.user_vectors(spark, odd_ratings)
    with configured(spark, SETTINGS_BY_PLAN["hubs"]):
        assert factored_cooccurrence(vectors).hubs is not None
        plan = (
            recommend.nonzero_scores(vectors)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert plan.index("BroadcastHashJoin") < plan.index(" Exchange ")


def test_large_matrix_is_shuffled_to_user_group_partitions(spark, odd_ratings):
    with configured(spark, SETTINGS_BY_PLAN["large matrix"]):
        group_shuffle, *upstream = get_shuffle_exchanges(
            recommend.nonzero_scores(ratings.user_vectors(spark, odd_ratings))
        )
    assert "user_group" in group_shuffle and all(
        "hashpartitioning(item_id" in shuffle for shuffle in upstream
    )


@pytest.mark.parametrize("plan", ["small matrix", "large matrix"])
def test_reasons_are_computed_and_ranked_without_shuffling_ratings(
    spark, odd_ratings, plan
):
    with configured(spark, SETTINGS_BY_PLAN[plan]):
        shuffles = get_shuffle_exchanges(
            recommendations.recommendation_reasons(spark, odd_ratings)
        )
    assert shuffles and not any("user_id" in shuffle for shuffle in shuffles)


def test_pairs_are_generated_within_partitions_and_aggregated_in_chunks(
    spark, odd_ratings
):
    vectors = ratings.user_vectors(spark, odd_ratings)
    chunk_settings = {
        limits.TASK_ROWS.key: 20,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with configured(
        spark,
        SMALL_GROUP_SETTINGS
        | chunk_settings
        | {"spark.sql.execution.arrow.maxBytesPerBatch": 200},
    ):
        cells = factored_cooccurrence(scoring.partition_by_user_group(vectors)).cells
        (shuffle,) = get_shuffle_exchanges(cells)
        actual = collect_sorted_rows(cells)
    assert "other_item_id" in shuffle and "REPARTITION_BY_NUM" in shuffle
    assert actual == collect_sorted_rows(cooccurrence(vectors))


def test_user_group_partitioning_scales_with_input_and_is_skipped_with_heavy_user(
    spark,
):
    baskets = {f"u{i}": [0, 1 + i % 9] for i in range(2_000)}
    with configured(spark, SMALL_GROUP_SETTINGS):
        assert (
            get_partition_spec(
                scoring.partition_by_user_group(
                    build_user_vectors(create_ratings_df(spark, baskets))
                )
            ).n_parts
            >= 80
        )
        assert (
            get_partition_spec(
                scoring.partition_by_user_group(
                    build_user_vectors(
                        create_ratings_df(spark, baskets | {"crawler": range(900)})
                    )
                )
            )
            is None
        )


@pytest.mark.parametrize("k", [None, 3, 10, 500])
def test_diff_includes_users_and_items_present_in_only_one_run(spark, k):
    def create_recs_df(**items_by_user):
        rows = [
            (user, rank, item)
            for user, items in items_by_user.items()
            for rank, item in enumerate(items, 1)
        ]
        return create_df(
            spark, rows, "user_id string, rank int, item_id bigint"
        ).repartition(3)

    old = create_recs_df(same=[1, 2, 3], gone=[0], mixed=[5, -6, 7])
    new = create_recs_df(same=[1, 2, 3], came=[4], mixed=[5, 7])
    assert collect_sorted_rows(recommend.diff_recommendations(old, new, k)) == [
        ("came", 4, None, 1, "added"),
        ("gone", 0, 1, None, "removed"),
        ("mixed", -6, 2, None, "removed"),
        ("mixed", 7, 3, 2, "moved"),
    ]


def test_diff_with_small_k_reduces_shuffle_size(spark):
    def create_recs_df(seed):
        item_expr = f"pmod(xxhash64(id DIV 10) + id % 10 * {seed}, 1009) AS item_id"
        return spark.range(100_000).selectExpr(
            "md5(string(id DIV 10)) AS user_id", "int(id % 10) + 1 AS rank", item_expr
        )

    item_diff = recommend.diff_recommendations(create_recs_df(1), create_recs_df(2))
    list_diff = recommend.diff_recommendations(create_recs_df(1), create_recs_df(2), 10)
    with shuffle_files(spark) as item_shuffle_sizes:
        expected = item_diff.toArrow()
    with shuffle_files(spark) as list_shuffle_sizes:
        assert_same_table(list_diff.toArrow(), expected)
    assert 0 < sum(list_shuffle_sizes.values()) < sum(item_shuffle_sizes.values()) / 2
