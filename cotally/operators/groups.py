"""Groups of items in the co-occurrence graph: connected components and communities."""

import warnings

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from cotally.errors import NotConvergedWarning
from cotally.operators.cooccurrence import (
    FactoredMatrix,
    factored_cooccurrence,
    row_sums,
    with_item_values,
)
from cotally.operators.graph import connected_components
from cotally.operators.joins import fan_out_join, lookup
from cotally.operators.ranking import top_k_per_group
from cotally.operators.ratings import count_items_per_user
from cotally.sources.scratch import materialize


def find_item_components(vectors: DataFrame) -> DataFrame:
    """Return ``(item_id, component_id, n_items)``, where a component's id is its smallest item id.

    Linking every item in a basket to the basket's smallest item gives the same components as linking all pairs,
    with only one edge per rating.
    """
    vectors = materialize(vectors)
    min_items = vectors.groupBy("user_id").agg(expr("min(item_id) AS other_item_id"))
    components = connected_components(
        lookup(vectors, min_items, ["user_id"]).select("item_id", "other_item_id")
    )
    items = (
        vectors.select("item_id")
        .distinct()
        .join(components.toDF("item_id", "label"), "item_id", "left")
    )
    return _assign_group_ids(
        items.selectExpr("item_id", "coalesce(label, item_id) AS label"), "component_id"
    )


def detect_communities(
    vectors: DataFrame,
    full_weight_items: int = 32,
    max_iterations: int = 30,
    tolerance: float = 0.005,
) -> DataFrame:
    """Return ``(item_id, community_id, n_items)``, grouping items that share more raters than expected by chance.

    Uses label propagation that maximises modularity (Barber and Clark, 2009). Each item joins the community whose
    edge weight to it most exceeds the weight expected from popularity alone. In the warm-up iterations that gain is
    measured in standard deviations; otherwise a very popular item would attract every other item at once.
    Updates are synchronous; in every other iteration items may only join a community of greater total weight, which
    prevents neighbours from oscillating. It converges when the items that prefer another community hold less than
    ``tolerance`` of the total weight, or stops after ``max_iterations`` with a :class:`NotConvergedWarning`.

    Pairs from a user with more than ``full_weight_items`` items are down-weighted proportionally,
    so that a shared account does not merge unrelated communities.
    """
    vectors = materialize(vectors)
    with_counts = lookup(
        vectors,
        count_items_per_user(vectors).filter(f"n_items > {full_weight_items}"),
        ["user_id"],
        "left",
    )
    user_weight = f"coalesce(sqrt({full_weight_items} / n_items), 1D) AS say"
    cells, hubs = factored_cooccurrence(
        with_counts.selectExpr("user_id", "item_id", user_weight), "say"
    )
    graph = FactoredMatrix(materialize(cells), hubs)
    labels = materialize(
        row_sums(graph).selectExpr("item_id", "row_sum AS weight", "item_id AS label")
    )
    total_weight = labels.selectExpr("sum(weight)").first()[0]

    hub_sets = None if hubs is None else _group_items_by_hub_set(hubs)
    converged = not total_weight
    for iteration in range(0 if converged else max_iterations):
        is_warmup = iteration < 2
        can_move = "wanted_is_heavier" if is_warmup or iteration % 2 else "true"
        labels = materialize(
            _find_best_communities(
                _sum_community_edge_weights(graph, hub_sets, labels),
                total_weight,
                is_warmup,
            ).selectExpr(
                "item_id",
                "weight",
                f"if({can_move}, wanted, label) AS label",
                "wanted != label AS restless",
            ),
            as_table=iteration % 2 == 1,
        )
        converged = (
            not is_warmup
            and labels.selectExpr("sum(if(restless, weight, 0))").first()[0]
            < tolerance * total_weight
        )
        if converged:
            break
    if not converged:
        warnings.warn(
            f"the communities still change after {max_iterations} iterations",
            NotConvergedWarning,
        )

    items = vectors.select("item_id").distinct().join(labels, "item_id", "left")
    return _assign_group_ids(
        items.selectExpr("item_id", "coalesce(label, item_id) AS label"), "community_id"
    )


def _find_best_communities(
    edge_weights: DataFrame, total_weight: float, standardised: bool
) -> DataFrame:
    """Find each item's neighbouring community with the highest modularity gain, returned as ``wanted``.

    Ties go to the item's current community, then to the community with the lowest total weight.
    """
    expected = (
        f"weight * (other_mass - if(other_label = label, weight, 0)) / {total_weight}D"
    )
    gain = (
        f"(links - {expected}) / sqrt(1 + {expected})"
        if standardised
        else f"links - {expected}"
    )
    # Compare at single precision so that Spark's summation order does not decide ties.
    argmax = f"""max(struct(float({gain}), other_label = label, -float(other_mass), other_label AS wanted,
                            (float(other_mass), other_label) > (float(mass), label) AS wanted_is_heavier))"""
    best = edge_weights.groupBy("item_id", "weight", "label").agg(
        expr(f"{argmax} AS choice")
    )
    return best.select(
        "item_id", "weight", "label", "choice.wanted", "choice.wanted_is_heavier"
    )


def _group_items_by_hub_set(hubs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group items by their set of hubs, whose hash is the ``circle`` column.

    Returns ``(item_id, circle, self_link)`` and ``(circle, hub, weight)``.
    """
    hub_set_id = expr("unhex(md5(to_json(sort_array(collect_list(hub))))) AS circle")
    members = materialize(
        hubs.groupBy("item_id").agg(
            hub_set_id, expr("sum(weight * weight) AS self_link")
        )
    )
    return members, materialize(
        lookup(hubs, members, ["item_id"]).select("circle", "hub", "weight").distinct()
    )


def _sum_community_edge_weights(
    graph: FactoredMatrix,
    hub_sets: tuple[DataFrame, DataFrame] | None,
    labels: DataFrame,
) -> DataFrame:
    """Sum the edge weight (``links``) between each item and each of its candidate communities (``other_label``).

    Hubs give all items with the same hub set the same edge weight to a community. Among communities with equal edge
    weight, an item prefers the one with the lowest total weight other than its own. Keeping the two lowest as
    candidates therefore gives the same result as enumerating all of the hubs' pairs.
    """

    def sum_links(terms: DataFrame) -> DataFrame:
        return terms.groupBy(*keys).agg(expr("sum(links) AS links"))

    keys = ["item_id", "weight", "label", "mass", "other_label", "other_mass"]
    community_weights = labels.groupBy("label").agg(expr("sum(weight) AS mass"))
    items = materialize(
        lookup(
            labels.select("item_id", "weight", "label"), community_weights, ["label"]
        )
    )
    terms = with_item_values(graph.cells, items).selectExpr(*keys, "cnt AS links")
    if hub_sets is None:
        return sum_links(terms)

    members, hubs_by_set = hub_sets
    hub_items = lookup(
        graph.hubs.withColumnRenamed("weight", "say"), items, ["item_id"]
    )
    hub_weights = (
        hub_items.groupBy("hub", "label", "mass")
        .sum("say")
        .toDF("hub", "other_label", "other_mass", "say")
    )
    grouped = fan_out_join(hub_weights, hubs_by_set, ["hub"]).groupBy(
        "circle", "other_label", "other_mass"
    )
    hub_links = materialize(grouped.agg(expr("sum(weight * say) AS hub_links")))
    weight_order = [expr("float(other_mass)"), desc("other_label")]
    with_strength = hub_links.withColumn("strength", expr("float(hub_links)"))
    candidates = top_k_per_group(with_strength, ["circle", "strength"], weight_order, 2)

    member_items = lookup(items, members, ["item_id"])
    item_candidates = fan_out_join(member_items, candidates, ["circle"]).selectExpr(
        *keys, "0D"
    )
    links = sum_links(
        terms.union(item_candidates).union(
            member_items.selectExpr(*keys[:4], "label AS own", "mass AS own_mass", "0D")
        )
    )
    links = lookup(
        lookup(links, members, ["item_id"], "left"),
        hub_links,
        ["circle", *keys[4:]],
        "left",
    )
    return links.selectExpr(
        *keys,
        "links + coalesce(hub_links - if(other_label = label, self_link, 0), 0) AS links",
    )


def _assign_group_ids(labels: DataFrame, id_column: str) -> DataFrame:
    labels = materialize(labels)
    groups = labels.groupBy("label").agg(
        expr(f"min(item_id) AS {id_column}"), expr("count(*) AS n_items")
    )
    return lookup(labels, groups, ["label"]).select("item_id", id_column, "n_items")
