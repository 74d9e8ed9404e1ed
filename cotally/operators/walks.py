"""Random walks on the co-occurrence graph: PageRank, and personalized PageRank seeded with a user's items.

The transition probability from item ``j`` to item ``i`` is ``cnt(j, i) / weight(j)``, where the weight is the
sum of ``j``'s matrix row. The walk state is a DataFrame of ``node`` and ``p``, a probability array with one
element (*lane*) per walk, so a single row propagates a whole batch of walks (a ``team``) along an edge.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from cotally import limits
from cotally.operators.cooccurrence import (
    FactoredMatrix,
    factored_cooccurrence,
    row_sums,
)
from cotally.operators.joins import (
    replicate_hot_keys,
    salt_hot_keys,
    detect_hot_keys,
    lookup,
)
from cotally.operators.partitioning import get_task_count
from cotally.operators.ranking import top_k_per_group, with_rank
from cotally.operators.ratings import count_items_per_user
from cotally.operators.recommend import filter_by_users
from cotally.sources.scratch import materialize, get_size

_STEPS_PER_CHECKPOINT = 5
_MAX_LANES = 48


def pagerank(vectors: DataFrame, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """Return PageRank scores ``(item_id, centrality)`` for items with any co-occurrence. The scores sum to 1."""
    graph = _Graph(vectors, damping)
    initial_state = graph.items.selectExpr(
        "item_id AS node", f"array(1D / {max(get_size(graph.items).rows, 1)}) AS p"
    )
    return graph.walk(initial_state, n_lanes=1, steps=steps).selectExpr(
        "node AS item_id", "p[0] AS centrality"
    )


def top_items_by_walk(
    vectors: DataFrame,
    users: DataFrame,
    k: int = 10,
    steps: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Return each user's top ``k`` unrated items by personalized PageRank as ``(user_id, rank, item_id, score)``.

    Unlike co-occurrence scoring, this can recommend items that are only indirectly connected to the user's items.
    """
    vectors = materialize(vectors)
    graph = _Graph(vectors, damping)
    rated = materialize(
        lookup(filter_by_users(vectors, users), graph.items, ["item_id"], "left_semi")
    )
    lane_exprs = (
        f"(rank - 1) DIV {_MAX_LANES} AS team",
        f"int((rank - 1) % {_MAX_LANES}) AS lane",
    )
    lanes = materialize(
        with_rank(count_items_per_user(rated), ["user_id"]).selectExpr(
            "user_id", "n_items", *lane_exprs
        )
    )
    n_lanes = min(max(get_size(lanes).rows, 1), _MAX_LANES)

    one_hot = f"transform(sequence(0, {n_lanes - 1}), i -> double(i = lane)) AS p"
    seeds = lookup(rated, lanes, ["user_id"]).selectExpr(
        "team", "item_id AS node", one_hot, "1D / n_items AS share"
    )
    initial_state = materialize(_sum_messages(seeds, n_lanes))
    lane_scores = (
        graph.walk(initial_state, n_lanes, steps)
        .selectExpr("team", "node AS item_id", "posexplode(p) AS (lane, score)")
        .filter("score > 0")
    )
    scores = lookup(lane_scores, lanes, ["team", "lane"]).select(
        "user_id", "item_id", "score"
    )
    unrated = scores.join(rated, ["user_id", "item_id"], "left_anti")
    return top_k_per_group(
        unrated, ["user_id"], [F.round("score", 12).desc(), "item_id"], k
    )


class _Edges:
    """Weighted edges ``(node, target, share)`` prepared for repeated joins with the walk state.

    High-degree nodes are salted to avoid join skew. The edges are repartitioned by join key up front, so all
    steps between two checkpoints reuse the same shuffle.
    """

    def __init__(self, edges: DataFrame):
        spark = edges.sparkSession
        edges = materialize(edges.toDF("node", "target", "share"))
        block_size = limits.KEY_ROWS.of(spark)
        self._hot_nodes = (
            detect_hot_keys(edges, ["node"], block_size)
            if get_size(edges).rows > block_size
            else None
        )
        self._key = ["node"]
        if self._hot_nodes is not None:
            self._key.append("block")
            edges = salt_hot_keys(edges, self._hot_nodes, ["node"], "block")
        self._links = edges.repartition(get_task_count(spark), *self._key)

    def carry(self, state: DataFrame) -> DataFrame:
        """Return one message per outgoing edge: the ``state`` row with ``node`` set to the target, plus ``share``."""
        message_cols = [
            "target AS node" if name == "node" else name for name in state.columns
        ]
        if self._hot_nodes is not None:
            state = replicate_hot_keys(state, self._hot_nodes, ["node"], "block")
        return self._links.join(state.hint("shuffle_hash"), self._key).selectExpr(
            *message_cols, "share"
        )


class _Graph:
    """The co-occurrence graph, factored to reduce the cost of each step.

    Probability propagates from a hub's items to the hub and back, and a negative self-loop cancels each item's
    contribution to itself. This is equivalent to a step over all the hub's item pairs, but is linear in basket size.
    """

    def __init__(self, vectors: DataFrame, damping: float):
        cells, hubs = factored_cooccurrence(vectors, "double(n_rows)")
        self._damping = damping
        self._has_hubs = hubs is not None
        cells = materialize(cells)
        self.items = materialize(row_sums(FactoredMatrix(cells, hubs)))
        if self._has_hubs:
            cells = cells.union(
                hubs.selectExpr(
                    "item_id", "item_id AS same_item_id", "-weight * weight"
                )
            )
            self._into_hubs = self._leaving_items(hubs, "hub", "weight")
            self._out_of_hubs = _Edges(hubs)
        self._edges = self._leaving_items(cells, "other_item_id", "cnt")

    def walk(self, initial_state: DataFrame, n_lanes: int, steps: int) -> DataFrame:
        """Return the state after ``steps`` steps, each restarting at ``initial_state`` with probability 1 - damping."""
        restart = initial_state.withColumn("share", lit(1 - self._damping))
        state = initial_state
        for step in range(steps):
            if step and (self._has_hubs or step % _STEPS_PER_CHECKPOINT == 0):
                state = materialize(
                    state, as_table=self._has_hubs and step % _STEPS_PER_CHECKPOINT == 0
                )
            messages = self._edges.carry(state).union(restart)
            if self._has_hubs:
                messages = messages.union(
                    self._out_of_hubs.carry(
                        _sum_messages(self._into_hubs.carry(state), n_lanes)
                    )
                )
            state = _sum_messages(messages, n_lanes)
        return state

    def _leaving_items(self, df: DataFrame, target_col: str, weight_col: str) -> _Edges:
        share_expr = f"{self._damping}D * {weight_col} / row_sum"
        return _Edges(
            lookup(df, self.items, ["item_id"]).selectExpr(
                "item_id", target_col, share_expr
            )
        )


def _sum_messages(messages: DataFrame, n_lanes: int) -> DataFrame:
    lane_sums = ", ".join(f"sum(p[{lane}] * share)" for lane in range(n_lanes))
    group_cols = [name for name in messages.columns if name not in ("p", "share")]
    return messages.groupBy(*group_cols).agg(expr(f"array({lane_sums}) AS p"))
