"""Test that the operators scale to large, skewed data."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from cotally import limits
from cotally.operators import recommend, scoring
from cotally.operators.cooccurrence import (
    cooccurrence,
    factored_cooccurrence,
    matrix_items,
)
from cotally.operators.graph import connected_components
from cotally.operators.item_neighbours import frequent_pairs, top_cooccurring_items
from cotally.operators.joins import lookup, skew_join
from cotally.operators.pairs import generate_group_pairs
from cotally.operators.ranking import top_k_per_group, with_rank
from cotally.operators.ratings import build_user_vectors
from cotally.plans import links, vectors, words
from cotally.sources.scratch import get_checkpoint_dir, materialize, get_size
from tests.support import (
    configured,
    data_dir,
    create_df,
    create_ratings_df,
    collect_sorted_rows,
)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_task_row_fraction(df) -> float:
    rows_per_task = Counter(
        df.select(spark_partition_id()).toArrow().column(0).to_pylist()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


def test_skewed_group_pairs_are_complete_and_balanced_across_tasks(spark):
    members = spark.range(430).selectExpr("if(id < 400, -1, id DIV 2) AS basket", "id")
    with configured(spark, {limits.PAIR_BLOCK.key: 25}):
        pairs = generate_group_pairs(members, "basket", "id")
    assert pairs.count() == pairs.distinct().count() == 400 * 399 // 2 + 15
    assert max_task_row_fraction(pairs) < 0.25


def test_hot_key_join_is_complete_and_balanced_across_tasks(spark):
    left = spark.range(600).selectExpr("if(id < 500, 0, id) AS key", "id AS a")
    right = spark.range(550).selectExpr("if(id < 200, 0, id) AS key", "id AS b")
    joined = skew_join(left, right, ["key"], block=25)
    assert joined.count() == joined.distinct().count() == 500 * 200 + 50
    assert max_task_row_fraction(joined) < 0.25


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_broadcasts_only_within_size_limit(spark, how):
    df = spark.range(300).selectExpr(
        "CASE WHEN id < 200 THEN 0 WHEN id < 250 THEN id END AS key", "id"
    )
    lookup_df = spark.range(0, 300, 2).selectExpr(
        "id AS key", "repeat('x', 100) AS value"
    )
    with configured(
        spark, {limits.BROADCAST_BYTES.key: 10_000, limits.KEY_ROWS.key: 20}
    ):
        salted = lookup(df, lookup_df, ["key"], how)
    assert "Broadcast" in get_executed_plan(
        lookup(df, lookup_df, ["key"], how)
    ) and "SortMergeJoin" in get_executed_plan(salted)
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_heavy_user_does_not_overflow_tiles_or_replicate_unrelated_users(spark):
    baskets = {f"u{n}": [n % 7, 7 + n % 5] for n in range(300)} | {
        "crawler": range(100, 2_100),
        "fan": [0, 100],
    }
    vectors = materialize(build_user_vectors(create_ratings_df(spark, baskets)))
    matrix = factored_cooccurrence(vectors)
    with configured(spark, {limits.TILE_RATINGS.key: 100, limits.TILE_CELLS.key: 300}):
        rows = scoring._TiledProduct(vectors, matrix).tile_rows().toArrow().to_pandas()
        scores = collect_sorted_rows(scoring.all_scores(vectors, matrix))
    assert (
        scores == collect_sorted_rows(scoring.all_scores(vectors, matrix))
        and ("crawler", 0, 4.0) in scores
    )
    assert (
        rows.groupby("tile").user_id.count().max() < 150
        and rows.cnt.map(len).groupby(rows.tile).sum().max() < 400
    )
    # Only "fan" shares an item with the heavy user, so only its group needs those cells and spans multiple tiles.
    tiles_per_user = rows.groupby("user_id").tile.nunique()
    assert tiles_per_user["fan"] == 8 and (tiles_per_user == 1).mean() > 0.9


def test_scoring_target_users_builds_only_matrix_rows_for_their_items(spark):
    vectors = build_user_vectors(
        create_ratings_df(
            spark, {"target": [1, 2], "near": [2, 3, 3, 4], "far": [4, 5, 6]}
        )
    )
    _, matrix = recommend.prepare_scoring_inputs(
        vectors, create_df(spark, [("target",)], "user_id string")
    )
    assert collect_sorted_rows(matrix.cells) == collect_sorted_rows(
        cooccurrence(vectors).where("item_id <= 2")
    )


@pytest.mark.parametrize("broadcast_bytes", [limits.BROADCAST_BYTES.default, 0])
def test_neighbour_search_partition_count_scales_with_shared_items(
    spark, broadcast_bytes
):
    baskets = {f"u{n}": {0, 1 + n % 7, 8 + n % 11} for n in range(300)}
    vectors = materialize(build_user_vectors(create_ratings_df(spark, baskets)))
    with configured(
        spark, {limits.TASK_ROWS.key: 111, limits.BROADCAST_BYTES.key: broadcast_bytes}
    ):
        nearest = recommend.find_nearest_users(
            vectors, vectors.where("user_id IN ('u0', 'u1')"), 3
        )
    plan = get_executed_plan(nearest)
    count_subplan = plan[plan.index("partial_count") :]
    assert ", 21), REPARTITION_BY_NUM" in next(
        line for line in count_subplan.splitlines() if "Exchange" in line
    )

    expected = []
    for user, rated in list(baskets.items())[:2]:
        ranked = sorted(
            (-len(rated & items) / len(rated | items), neighbour)
            for neighbour, items in baskets.items()
            if items - rated
        )
        expected += [
            (user, rank, neighbour, -neg_jaccard)
            for rank, (neg_jaccard, neighbour) in enumerate(ranked[:3], 1)
        ]
    assert collect_sorted_rows(nearest) == expected


def create_heavy_user_ratings(spark, n_items: int, n_shared: int):
    """Create ratings for two users with ``n_items`` items each and ``n_shared`` items in common."""
    item_expr = f"if(id < {n_items}, id, id - {n_shared}) AS item_id"
    return spark.range(2 * n_items).selectExpr(
        f"concat('crawler ', id DIV {n_items}) AS user_id", item_expr, "4D AS rating"
    )


def test_cooccurring_items_in_large_baskets_are_counted_without_generating_pairs(spark):
    ratings = create_heavy_user_ratings(spark, 100_000, 10).union(
        create_ratings_df(spark, {"fan": [0, 0, 1, 150_000, -1]})
    )
    items = matrix_items(factored_cooccurrence(build_user_vectors(ratings)))
    assert collect_sorted_rows(items.groupBy("n_cells", "weight").count()) == [
        (3, 4, 1),
        (99_999, 99_999, 199_977),
        (100_001, 100_003, 1),
        (100_001, 100_005, 1),
        (100_002, 100_003, 1),
        (199_989, 199_998, 10),
    ]


def test_large_baskets_generate_pairs_only_for_overlapping_items(spark):
    single_item_users = spark.range(200_000).selectExpr("string(id)", "id", "4D")
    ratings = (
        create_heavy_user_ratings(spark, 100_000, 3)
        .union(single_item_users)
        .union(create_ratings_df(spark, {"fan": [0, 99_997, 99_998]}))
    )
    pairs = frequent_pairs(build_user_vectors(ratings), 2).where(
        "item_id < other_item_id"
    )
    assert collect_sorted_rows(pairs.select("item_id", "other_item_id", "cnt")) == [
        (0, 99_997, 2),
        (0, 99_998, 2),
        (99_997, 99_998, 3),
        (99_997, 99_999, 2),
        (99_998, 99_999, 2),
    ]


def test_cell_aggregation_and_ranking_parallelism_scales_with_pair_count(spark):
    item_expr = "if(id % 5 = 0, -1, pmod(xxhash64(id), 600)) AS item_id"
    vectors = materialize(
        build_user_vectors(
            spark.range(10_000).selectExpr(
                "id DIV 5 AS user_id", item_expr, "1 AS rating"
            )
        )
    )

    def build_results():
        filtered_cells = factored_cooccurrence(
            vectors, rows_of=vectors.where("item_id < 300")
        ).cells
        return top_cooccurring_items(vectors, 5), cooccurrence(vectors), filtered_cells

    with configured(spark, {limits.TASK_ROWS.key: 1_000}):
        repartitioned = build_results()
    for actual, expected in zip(repartitioned, build_results()):
        assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
        assert max_task_row_fraction(actual) < 0.1


def test_long_chain_is_one_component_regardless_of_edge_partitioning(spark):
    edges = spark.range(5, 2_000).selectExpr("id", "id + 1")
    with configured(
        spark,
        {
            limits.SHARE_EDGES.key: 100,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        assert collect_sorted_rows(connected_components(edges)) == [
            (node, 5) for node in range(5, 2_001)
        ]


def test_measured_sizes_include_strings_and_arrays(spark):
    df = spark.range(10).selectExpr(
        "struct(array(repeat('é', 500))) AS nested", "array_repeat(1D, 125) AS vector"
    )
    size = get_size(materialize(df))
    assert size.rows == 10 and 20_000 < size.bytes < 22_000


def test_ranks_are_consecutive_across_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        ranked = with_rank(spark.range(1_000), [desc("id")])
        assert max_task_row_fraction(ranked) < 0.25
        assert collect_sorted_rows(ranked) == [(i, 1_000 - i) for i in range(1_000)]


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(3_000).selectExpr("id % 2 AS side", "id")
    assert "row_number(), 3, Partial" in get_executed_plan(
        top_k_per_group(df, ["side"], ["id"], 3)
    )
    above_threshold = top_k_per_group(df, ["side"], ["id"], 1_200)
    assert collect_sorted_rows(above_threshold) == sorted(
        (i % 2, i // 2 + 1, i) for i in range(2_400)
    )


def test_common_words_use_one_pruned_scan_and_one_shuffle(spark):
    plan = get_executed_plan(words.top_common_words(spark, data_dir("sf0.001")))
    assert (
        plan.count("Exchange hashpartitioning") == 1 and "TakeOrderedAndProject" in plan
    )
    assert (
        "PushedFilters: [In(corpus" in plan
        and "struct<corpus:string,text:string>" in plan
    )


@pytest.mark.parametrize("query", [links.page_links, vectors.cluster_assignments])
def test_row_wise_queries_do_not_shuffle(spark, query):
    assert "Exchange" not in get_executed_plan(query(spark, data_dir("sf0.001")))


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
