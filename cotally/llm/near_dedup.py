"""Near-duplicate detection using a Chosen Path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Documents with identical shingle sets are deduplicated before the search. Several independent trees then partition
them by MinHash token, so two documents collide at each step with probability equal to their Jaccard similarity.
Small nodes are compared exhaustively, first on sketches and then on full sets. Large nodes are split on further
tokens, chosen by the node's path.

Splitting cannot separate a dense cluster of near-duplicates, and comparing all its pairs would be wasteful. Each
document therefore first tries one edge, to the most similar of a few *anchors* in its root nodes, which connects
such clusters in linear time. After that, a node's size only counts members outside its largest known component.
Members are never dropped: a node that is still large at the maximum depth is also compared exhaustively, in tiles.

Text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width yields a single
shingle; a null or blank text yields none and matches nothing. Texts are never truncated. An integer ``doc_id``
identifies one text: duplicate rows get the same result, and rows with a null id match nothing. Other columns are
ignored, and empty input produces empty output.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, first, struct, xxhash64

from cotally.functions.vectors import from_matrix
from cotally.llm.batches import Batches, map_batches, sanitize_utf8
from cotally.llm.bloom import BloomFilter, filtered_lookup
from cotally.llm.shingles import (
    SKETCH_TOKENS,
    compute_minhashes,
    generate_odd_multipliers,
    iter_shingle_sets,
    find_spanning_edges,
)
from cotally.llm.sketch_tiles import find_best_matches, find_candidate_groups
from cotally.operators.graph import connected_components
from cotally.operators.joins import (
    broadcast_if_small,
    get_hot_keys_from_counts,
    detect_lookup_hot_keys,
    is_small,
    lookup,
    salted_lookup,
)
from cotally.operators.partitioning import get_task_count
from cotally.sources.scratch import materialize, get_size

_N_ANCHORS = 32
# Long documents are weighted as multiple node members so that a tile's shingle sets fit in memory.
_SHINGLES_PER_WEIGHT = 2_048
_LINKS_PER_BATCH = 10_000


@dataclass(frozen=True)
class NearDedupConfig:
    """Documents match if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``.

    ``recall`` is the worst-case probability of finding a match: a pair exactly at the threshold whose nodes all
    split down to ``max_depth``. Other pairs are missed far less often. Nodes of up to ``node_size`` members are not
    split.
    """

    threshold: float = 0.75
    width: int = 5
    recall: float = 0.999
    node_size: int = 512
    max_depth: int = 6
    seed: int = 42

    def __post_init__(self):
        if (
            not (0 < self.threshold <= 1 and 0 < self.recall < 1)
            or min(self.width, self.node_size, self.max_depth) < 1
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and the sizes must be positive"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def n_trees(self) -> int:
        """Number of trees needed to reach ``recall``, using 99% of the false-negative budget.

        A root has one branch; other nodes have ``1 / threshold`` on average.
        """
        min_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        branch_miss_prob = 1 - self.threshold
        for _ in range(self.max_depth - 1):
            subtree_miss_prob = branch_miss_prob**min_branches * (
                1 - extra_branch_prob * (1 - branch_miss_prob)
            )
            branch_miss_prob = 1 - self.threshold * (1 - subtree_miss_prob)
        return (
            math.ceil(math.log(0.99 * (1 - self.recall), branch_miss_prob))
            if branch_miss_prob
            else 1
        )

    @property
    def min_equal_tokens(self) -> int:
        """Matching sketch tokens required for an exact comparison, using the other 1% of the false-negative budget."""
        n, p = SKETCH_TOKENS, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(prob <= 0.01 * (1 - self.recall) for prob in binomial_cdf)


def find_near_duplicate_groups(
    docs: DataFrame, search: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row.

    The smallest ``doc_id`` in each connected component is its ``component_id`` and is marked as ``kept``.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
    )
    sketches = materialize(_compute_sketches(texts, search))
    first_value_aggs = (
        first(name).alias(name) for name in ("n_shingles", "sketch", "roots")
    )
    distinct_sets = materialize(
        sketches.filter("set_key IS NOT NULL")
        .groupBy("set_key")
        .agg(
            expr("min(doc_id) AS doc_id"), expr("count(*) AS n_docs"), *first_value_aggs
        )
        .withColumn("weight", expr(f"1 + n_shingles DIV {_SHINGLES_PER_WEIGHT}"))
    )
    members = _build_root_nodes(distinct_sets)

    anchor_edges = _confirm(
        _find_anchor_pairs(members, distinct_sets, search), texts, search
    )
    labelled = _with_component_labels(distinct_sets, anchor_edges)
    leaves = _expand_to_leaves(
        members.select("node", "doc_id").join(labelled.drop("set_key"), "doc_id"),
        search,
    )
    candidates = find_candidate_groups(
        leaves, search.node_size, search.exact_threshold, search.min_equal_tokens
    )
    leaf_edges = _confirm(candidates, texts, search)
    if get_size(leaf_edges).rows:
        labelled = _with_component_labels(distinct_sets, anchor_edges.union(leaf_edges))

    doc_keys = sketches.select("doc_id", "n_shingles", "set_key")
    hot_keys = get_hot_keys_from_counts(distinct_sets, ["set_key"], "n_docs")
    labelled_docs = salted_lookup(
        doc_keys, labelled.select("set_key", "label"), ["set_key"], hot_keys
    )
    return (
        labelled_docs.selectExpr("doc_id", "n_shingles", "label AS component_id")
        .union(
            doc_keys.filter("set_key IS NULL").selectExpr(
                "doc_id", "n_shingles", "doc_id AS component_id"
            )
        )
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, search: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Drop near-duplicates, keeping the unmodified rows of the smallest ``doc_id`` in each component.

    If there are too many duplicate ids to broadcast, a Bloom filter lets the other documents skip the shuffle.
    """
    duplicate_ids = materialize(
        find_near_duplicate_groups(docs, search)
        .filter("NOT kept")
        .select("doc_id")
        .distinct()
    )
    keyed_docs = docs.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    join_fn = lookup if is_small(duplicate_ids) else filtered_lookup
    return join_fn(keyed_docs, duplicate_ids, ["doc_id"], "left_anti").select("row.*")


def _compute_sketches(texts: DataFrame, search: NearDedupConfig) -> DataFrame:
    """Compute each document's shingle set digest, sketch (one byte per MinHash token) and full root token per tree.

    The digest is null for documents with a null id or no shingles.
    """
    width, n_trees = search.width, search.n_trees
    permutations = generate_odd_multipliers(max(SKETCH_TOKENS, n_trees), search.seed)

    def sketch_batches(batches: Batches) -> Batches:
        for batch in batches:
            shingle_sets = list(iter_shingle_sets(batch["text"], width))
            minhashes = np.array(
                [compute_minhashes(shingles, permutations) for shingles in shingle_sets]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "set_key": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "sketch": [
                        row.tobytes()
                        for row in (
                            minhashes[:, :SKETCH_TOKENS] >> np.uint64(24)
                        ).astype(np.uint8)
                    ],
                    "roots": from_matrix(minhashes[:, :n_trees].astype(np.int64)),
                }
            )

    schema = "doc_id bigint, n_shingles bigint, set_key binary, sketch binary, roots array<bigint>"
    set_key_or_null = expr("if(doc_id IS NOT NULL AND n_shingles > 0, set_key, NULL)")
    return map_batches(texts, sketch_batches, schema).withColumn(
        "set_key", set_key_or_null
    )


def _build_root_nodes(distinct_sets: DataFrame) -> DataFrame:
    """Return ``(node, doc_id, node_weight)`` for the first level of every tree, excluding singleton nodes."""
    members = distinct_sets.selectExpr("explode(roots) AS node", "doc_id", "weight")
    node_sizes = members.groupBy("node").agg(
        expr("sum(weight) AS node_weight"), expr("count(*) AS n_members")
    )
    nodes = materialize(node_sizes.filter("n_members > 1").drop("n_members"))
    hot_keys = get_hot_keys_from_counts(nodes, ["node"], "node_weight")
    return materialize(salted_lookup(members.drop("weight"), nodes, ["node"], hot_keys))


def _find_anchor_pairs(
    members: DataFrame, distinct_sets: DataFrame, search: NearDedupConfig
) -> DataFrame:
    """Return at most one candidate pair (``suspects``) per document. Anchors are the members with the lowest hashes."""
    flagged_members = members.join(
        distinct_sets.select("doc_id", "n_shingles", "sketch").hint("merge"), "doc_id"
    ).selectExpr(
        "*",
        "doc_id AS label",
        f"(xxhash64(doc_id) / pow(2, 64) + 0.5) * node_weight <= {_N_ANCHORS} AS is_probe",
        "1 AS probe_weight",
    )
    pair_structs = ", ".join(
        f"named_struct('doc_id', {id_col}, 'label', {id_col})"
        for id_col in ("doc_id", "partner")
    )
    return find_best_matches(
        flagged_members, search.node_size, search.exact_threshold
    ).selectExpr(f"array({pair_structs}) AS suspects")


def _with_component_labels(distinct_sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each set's connected component as ``label``, given the edges found so far."""
    components = broadcast_if_small(
        connected_components(edges).toDF("doc_id", "component")
    )
    return distinct_sets.join(components, "doc_id", "left").selectExpr(
        "doc_id",
        "set_key",
        "n_shingles",
        "weight",
        "sketch",
        "coalesce(component, doc_id) AS label",
    )


def _expand_to_leaves(members: DataFrame, search: NearDedupConfig) -> DataFrame:
    """Expand the trees level by level and return the members of leaves that span multiple components."""
    # The node's path determines both its number of branches and the tokens it splits on.
    n_branches_expr = (
        f"int({1 / search.threshold}D + pmod(xxhash64(node), 1000000) / 1e6)"
    )
    token_expr = (
        f"substring(sketch, int(1 + pmod(xxhash64(node, branch), {SKETCH_TOKENS})), 1)"
    )
    leaves = []
    for depth in range(1, search.max_depth + 1):
        nodes = materialize(_find_multi_component_nodes(members))
        level = lookup(members, nodes, ["node"])
        level = (
            materialize(level, as_table=depth % 4 == 0)
            if get_size(nodes).rows
            else level.limit(0)
        )
        should_split = (col("probe_weight") > search.node_size) & (
            depth < search.max_depth
        )
        leaves.append(level.filter(~should_split))
        if not nodes.filter(should_split).count():
            break
        members = (
            level.filter(should_split)
            .withColumn("branch", expr(f"explode(sequence(1, {n_branches_expr}))"))
            .withColumn("node", expr(f"xxhash64(node, branch, {token_expr})"))
            .select(*members.columns)
        )
    return reduce(DataFrame.unionByName, leaves).withColumn(
        "is_probe", expr("label != main_label")
    )


def _find_multi_component_nodes(members: DataFrame) -> DataFrame:
    """Return each multi-component node's total weight, its heaviest component and the weight of the others."""
    component_weights = members.groupBy("node", "label").agg(
        expr("sum(weight) AS weight")
    )
    nodes = component_weights.groupBy("node").agg(
        expr("sum(weight) AS node_weight"),
        expr("max_by(label, weight) AS main_label"),
        expr("sum(weight) - max(weight) AS probe_weight"),
    )
    return nodes.filter("probe_weight > 0")


def _confirm(groups: DataFrame, texts: DataFrame, search: NearDedupConfig) -> DataFrame:
    """Verify candidate groups against their full shingle sets and return the confirmed edges between labels.

    Only the texts of the candidates in ``suspects`` are shuffled.
    """
    width = search.width
    threshold = search.exact_threshold
    candidates = materialize(
        groups.selectExpr("xxhash64(suspects) AS group_no", "inline(suspects)")
    )
    if not get_size(candidates).rows:
        return materialize(
            candidates.selectExpr("label", "label AS other_label").limit(0)
        )

    def verify_groups(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for row in zip(
                batch["group_no"].tolist(),
                batch["label"].tolist(),
                iter_shingle_sets(batch["text"], width),
            )
        )
        group_columns = (zip(*group) for _, group in groupby(rows, itemgetter(0)))
        edges = (
            edge
            for _, labels, shingle_sets in group_columns
            for edge in find_spanning_edges(labels, shingle_sets, threshold)
        )
        while edge_batch := list(islice(edges, _LINKS_PER_BATCH)):
            yield pa.record_batch(
                dict(zip(("label", "other_label"), np.array(edge_batch, np.int64).T))
            )

    prefiltered_texts, _ = BloomFilter.of_all(candidates, xxhash64("doc_id")).split(
        texts, xxhash64("doc_id")
    )
    candidate_texts = salted_lookup(
        candidates,
        prefiltered_texts,
        ["doc_id"],
        detect_lookup_hot_keys(candidates, ["doc_id"]),
    )
    partitioned = candidate_texts.repartition(
        get_task_count(texts.sparkSession), "group_no"
    ).sortWithinPartitions("group_no")
    return materialize(
        map_batches(partitioned, verify_groups, "label bigint, other_label bigint"),
        as_table=True,
    )
