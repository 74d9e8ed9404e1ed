"""The item co-occurrence matrix.

``vectors`` is the output of :func:`cotally.operators.ratings.build_user_vectors`. A matrix is a sparse, symmetric
table of ``(item_id, other_item_id, cnt)`` cells with no diagonal. ``cnt`` is the product of the two items' weights,
summed over users who have both. The weight is a SQL expression: ``n_rows`` counts every row, and ``1L`` counts
each user once. Only the upper triangle is computed and shuffled.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_last, expr

from cotally import limits
from cotally.operators.joins import (
    fan_out_join,
    lookup,
    lookup_in_partitions,
    skew_join,
)
from cotally.operators.pairs import (
    find_large_groups,
    estimate_pair_tasks,
    generate_blocked_pairs,
    generate_group_pairs,
    sum_by_pair,
)
from cotally.operators.ranking import top_k, top_k_per_group
from cotally.operators.ratings import filter_complete_ratings
from cotally.sources.scratch import (
    PartitionSpec,
    materialize,
    get_partition_spec,
    get_size,
)


class FactoredMatrix(NamedTuple):
    """A factored matrix for read-only operators that do not need every cell materialized.

    A user with a very large basket (a *hub*) would add a quadratic number of cells. ``hubs`` stores these baskets
    unexpanded as ``(hub, item_id, weight)``, numbered from 1, and ``cells`` holds the pairs from all other users.
    A cell's full value is its stored value plus the product of the two weights for each hub with both items.
    """

    cells: DataFrame
    hubs: DataFrame | None = None


def cooccurrence(vectors: DataFrame, weight: str = "n_rows") -> DataFrame:
    """Compute the full symmetric co-occurrence matrix."""
    return symmetrize(half_matrix(vectors, weight))


def half_matrix(vectors: DataFrame, weight: str = "n_rows") -> DataFrame:
    """The cells with ``item_id < other_item_id``."""
    vectors = materialize(vectors)
    return _sum_pair_weights(
        vectors, find_large_groups(vectors, "user_id", "item_id"), weight
    )


def factored_cooccurrence(
    vectors: DataFrame,
    weight: str = "n_rows",
    max_hubs: int = 1_000,
    rows_of: DataFrame | None = None,
) -> FactoredMatrix:
    """Compute the matrix with the largest baskets stored as hubs and all others expanded into pairs.

    Using a hub costs at most one pass over the ratings, so a basket becomes a hub if its pairs outnumber the ratings.
    ``rows_of`` restricts the matrix rows to its ``item_id`` values; baskets with none of those items are skipped.
    Vectors from :func:`cotally.operators.scoring.partition_by_user_group` are paired within their groups.
    """
    vectors = materialize(
        vectors
        if rows_of is None
        else _filter_baskets_by_items(materialize(vectors), rows_of)
    )
    large_groups = find_large_groups(vectors, "user_id", "item_id")
    partition_spec = get_partition_spec(vectors)
    hub_items = None
    if large_groups is not None:
        min_blocks = math.sqrt(get_size(vectors).rows) / limits.PAIR_BLOCK.of(
            vectors.sparkSession
        )
        top_groups = top_k(
            large_groups.filter(f"n_blocks > {min_blocks}"),
            [desc("n_blocks"), "user_id"],
            max_hubs,
        )
        hubs = materialize(top_groups.selectExpr("user_id", "rank AS hub"))
        if get_size(hubs).rows:
            hub_items = materialize(
                lookup(vectors, hubs, ["user_id"]).selectExpr(
                    "hub", "item_id", f"{weight} AS weight"
                )
            )
            vectors = lookup(vectors, hubs, ["user_id"], "left_anti")
    if rows_of is not None:
        return FactoredMatrix(
            _compute_requested_rows(vectors, large_groups, weight), hub_items
        )
    return FactoredMatrix(
        symmetrize(_sum_pair_weights(vectors, large_groups, weight, partition_spec)),
        hub_items,
    )


def row_sums(matrix: FactoredMatrix) -> DataFrame:
    """Return ``(item_id, row_sum)`` for each item with a row in the matrix."""
    terms = matrix.cells.select("item_id", "cnt")
    if matrix.hubs is not None:
        hub_totals = matrix.hubs.groupBy("hub").agg(expr("sum(weight) AS total"))
        terms = terms.union(
            lookup(matrix.hubs, hub_totals, ["hub"]).selectExpr(
                "item_id", "weight * (total - weight)"
            )
        )
    return terms.groupBy("item_id").agg(expr("sum(cnt) AS row_sum"))


def with_cell_terms(
    df: DataFrame, matrix: FactoredMatrix, partition_spec: PartitionSpec | None = None
) -> DataFrame:
    """Join each row to the ``cnt`` terms that sum to its ``(item_id, other_item_id)`` cell, one row per term.

    If there are no hubs, input partitioned by ``partition_spec`` keeps its partitioning.
    """
    if matrix.hubs is None:
        return lookup_in_partitions(
            df, matrix.cells, ["item_id", "other_item_id"], partition_spec
        )
    df = materialize(df)
    return lookup(df, matrix.cells, ["item_id", "other_item_id"]).unionByName(
        with_hub_terms(df, matrix.hubs)
    )


def with_hub_terms(df: DataFrame, hubs: DataFrame) -> DataFrame:
    """Return only the hub contributions to :func:`with_cell_terms`."""
    item_matches = fan_out_join(df, hubs, ["item_id"]).withColumnRenamed(
        "hub", "other_hub"
    )
    pair_matches = lookup(
        item_matches, hubs, ["other_hub", "other_item_id"], prefix="other_"
    )
    return pair_matches.selectExpr(*df.columns, "weight * other_weight AS cnt")


def cooccurrence_delta(
    existing_vectors: DataFrame, new_vectors: DataFrame
) -> DataFrame:
    """Compute the upper-triangle increment that ``new_vectors`` add to the matrix of ``existing_vectors``.

    New rows are paired with each other and with the same user's existing rows. Existing pairs are not
    recomputed, and users without new rows are filtered out during the scan.
    """
    new_vectors = materialize(new_vectors)
    user_history = lookup(
        existing_vectors,
        new_vectors.select("user_id").distinct(),
        ["user_id"],
        "left_semi",
    )
    partner_exprs = ("user_id", "item_id AS partner", "n_rows AS partner_rows")
    partners = user_history.selectExpr(*partner_exprs, "false AS is_new").union(
        new_vectors.selectExpr(*partner_exprs, "true")
    )
    return (
        skew_join(
            new_vectors.select("user_id", "item_id", "n_rows"),
            materialize(partners),
            ["user_id"],
        )
        .filter("item_id < partner OR (item_id > partner AND NOT is_new)")
        .selectExpr(
            "least(item_id, partner) AS item_id",
            "greatest(item_id, partner) AS other_item_id",
            "n_rows * partner_rows AS cnt",
        )
        .transform(sum_cells)
    )


def recent_cooccurrence(ratings: DataFrame, n_recent: int = 20) -> DataFrame:
    """Compute the matrix from each user's latest items, counting each user once so no account can dominate."""
    latest_ratings = (
        filter_complete_ratings(ratings)
        .groupBy("user_id", "item_id")
        .agg(expr("max(rated_at) AS rated_at"))
    )
    recent_items = top_k_per_group(
        latest_ratings, ["user_id"], [desc_nulls_last("rated_at"), "item_id"], n_recent
    )
    recent_items = materialize(recent_items.select("user_id", "item_id"))
    if n_recent <= limits.PAIR_BLOCK.of(ratings.sparkSession):
        return symmetrize(_sum_pair_weights(recent_items, None, "1L"))
    return cooccurrence(recent_items, "1L")


def matrix_items(matrix: FactoredMatrix) -> DataFrame:
    """Return the cell count and sum of each matrix row as ``(item_id, n_cells, weight)``.

    Items that co-occur through hubs are counted without enumerating the pairs.
    """
    cells, hubs = matrix
    if hubs is None:
        return cells.groupBy("item_id").agg(
            expr("count(*) AS n_cells"), expr("sum(cnt) AS weight")
        )
    hub_totals = hubs.groupBy("hub").agg(expr("sum(weight) AS total"))
    item_hub_stats = materialize(
        lookup(hubs, hub_totals, ["hub"])
        .groupBy("item_id")
        .agg(
            expr("sort_array(collect_list(hub)) AS hubs"),
            expr("sum(weight * (total - weight)) AS cnt"),
        )
    )
    item_hubs = materialize(item_hub_stats.drop("cnt"))
    cells_with_hubs = lookup(materialize(cells), item_hubs, ["item_id"], "left")
    cells_with_hubs = lookup(
        cells_with_hubs, item_hubs, ["other_item_id"], "left", "other_"
    )
    cell_terms = cells_with_hubs.selectExpr(
        "item_id", "if(arrays_overlap(hubs, other_hubs), 0L, 1L) AS n_cells", "cnt"
    )
    hub_terms = lookup(
        item_hub_stats, _count_items_per_hub_set(item_hubs), ["hubs"]
    ).selectExpr("item_id", "n_reached - 1", "cnt")
    terms_by_item = cell_terms.union(hub_terms).groupBy("item_id")
    return terms_by_item.agg(
        expr("sum(n_cells) AS n_cells"), expr("sum(cnt) AS weight")
    )


def matrix_rows(matrix: DataFrame) -> DataFrame:
    """Nest each matrix row as ``(item_id, cells)``, sorted by ``other_item_id``. Intended for export only."""
    return matrix.groupBy("item_id").agg(
        expr("sort_array(collect_list(struct(other_item_id, cnt))) AS cells")
    )


def sum_cells(cells: DataFrame) -> DataFrame:
    """Sum ``cnt`` by ``(item_id, other_item_id)``."""
    return cells.groupBy("item_id", "other_item_id").agg(expr("sum(cnt) AS cnt"))


def symmetrize(upper_triangle: DataFrame) -> DataFrame:
    """Emit each row along with a copy that has its item IDs swapped, in a single pass."""
    stack_expr = "stack(2, item_id, other_item_id, other_item_id, item_id) AS (item_id, other_item_id)"
    return upper_triangle.selectExpr(stack_expr, "* EXCEPT (item_id, other_item_id)")


def with_item_values(cells: DataFrame, items: DataFrame) -> DataFrame:
    """Join a per-item table on both item IDs of each cell, prefixing the second item's columns with ``other_``."""
    items = materialize(items)
    return lookup(
        lookup(cells, items, ["item_id"]),
        items,
        ["other_item_id"],
        prefix="other_",
        skewed_like=cells,
    )


def _sum_pair_weights(
    vectors: DataFrame,
    large_groups: DataFrame | None,
    weight: str,
    partition_spec: PartitionSpec | None = None,
) -> DataFrame:
    weighted_items = vectors.selectExpr(
        "user_id",
        "item_id",
        f"{weight} AS weight",
        *([partition_spec.column] if partition_spec else []),
    )
    n_tasks = estimate_pair_tasks(weighted_items, "user_id", "item_id")
    return (
        generate_blocked_pairs(
            weighted_items,
            large_groups,
            "user_id",
            "item_id",
            ["weight"],
            n_tasks,
            partition_spec,
        )
        .selectExpr(
            "a.item_id AS item_id",
            "b.item_id AS other_item_id",
            "a.weight * b.weight AS cnt",
        )
        .transform(sum_by_pair, n_tasks)
    )


def _count_items_per_hub_set(item_hubs: DataFrame) -> DataFrame:
    """Return ``(hubs, n_reached)``, the number of items that appear in any hub of each hub set.

    Items with the same hub set are grouped before pairing.
    """
    hub_sets = materialize(
        item_hubs.groupBy("hubs").agg(
            expr("min(item_id) AS kind"), expr("count(*) AS n_items")
        )
    )
    overlapping_sets = (
        generate_group_pairs(
            hub_sets.selectExpr("explode(hubs) AS hub", "kind", "n_items"),
            "hub",
            "kind",
            ["n_items"],
        )
        .select("a", "b")
        .distinct()
        .selectExpr("stack(2, a.kind, b.n_items, b.kind, a.n_items) AS (kind, n_items)")
    )
    grouped = hub_sets.unionByName(overlapping_sets, allowMissingColumns=True).groupBy(
        "kind"
    )
    return grouped.agg(
        expr("first(hubs, true) AS hubs"), expr("sum(n_items) AS n_reached")
    ).drop("kind")


def _filter_baskets_by_items(vectors: DataFrame, items: DataFrame) -> DataFrame:
    """Return the vectors of users who have any of ``items``, flagging those items in the ``wanted`` column."""
    requested_items = items.selectExpr("item_id", "true AS wanted").distinct()
    flagged_vectors = lookup(vectors, requested_items, ["item_id"], "left")
    return lookup(
        flagged_vectors,
        flagged_vectors.filter("wanted").select("user_id").distinct(),
        ["user_id"],
        "left_semi",
    )


def _compute_requested_rows(
    vectors: DataFrame, large_groups: DataFrame | None, weight: str
) -> DataFrame:
    weighted_items = vectors.selectExpr(
        "user_id", "item_id", f"{weight} AS weight", "wanted"
    )
    n_tasks = estimate_pair_tasks(weighted_items, "user_id", "item_id")
    return (
        generate_blocked_pairs(
            weighted_items,
            large_groups,
            "user_id",
            "item_id",
            ["weight", "wanted"],
            n_tasks,
        )
        .filter("a.wanted OR b.wanted")
        .selectExpr(
            "a.item_id", "b.item_id", "a.wanted", "b.wanted", "a.weight * b.weight"
        )
        .toDF("a", "b", "a_wanted", "b_wanted", "cnt")
        .transform(sum_by_pair, n_tasks)
        .selectExpr(
            "stack(2, a, b, a_wanted, b, a, b_wanted) AS (item_id, other_item_id, wanted)",
            "cnt",
        )
        .filter("wanted")
        .drop("wanted")
    )
