"""Connected components of an edge list."""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cotally import limits
from cotally.operators.joins import lookup
from cotally.sources.scratch import materialize, get_size

# Number of Arrow batches (10,000 edges each by default) that a task contracts at a time.
_BATCHES_PER_CONTRACTION = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node linked to another node in the two-column ``edges``.

    A component's id is its smallest node. The graph is contracted until no edges remain: each edge partition
    computes its local components, and each node merges into the root with the lowest hash among its local components.
    The hash is reseeded every iteration. This is at least as fast as randomised contraction (Boegeholz, Brand and
    Todor, 2020), so chains of any length take a logarithmic number of progressively smaller iterations.
    """
    edges = materialize(
        _distinct_edges(edges.toDF("node", "other_node"), "node", "other_node")
    )
    label_maps = []
    while get_size(edges).rows:
        coalesced = edges.coalesce(
            math.ceil(get_size(edges).rows / limits.SHARE_EDGES.of(edges.sparkSession))
        )
        hashed = coalesced.selectExpr(
            "*",
            *(
                f"xxhash64({len(label_maps)}, {prefix}node) AS {prefix}draw"
                for prefix in ("", "other_")
            ),
        )
        local_roots = hashed.mapInArrow(
            _find_local_roots, hashed.selectExpr("node", "node AS label", "draw").schema
        )
        label_maps.append(
            materialize(
                local_roots.groupBy("node").agg(expr("min_by(label, draw) AS label"))
            )
        )
        relabelled = lookup(edges, label_maps[-1], ["node"])
        relabelled = lookup(
            relabelled,
            label_maps[-1],
            ["other_node"],
            prefix="other_",
            skewed_like=edges,
        )
        edges = materialize(
            _distinct_edges(relabelled, "label", "other_label"),
            as_table=len(label_maps) % 2 == 0,
        )
    if not label_maps:
        return edges.toDF("node", "component")

    labels = label_maps.pop()
    for label_map in reversed(label_maps):
        joined = lookup(
            label_map.toDF("node", "next_node"), labels, ["next_node"], "left", "next_"
        )
        labels = materialize(
            joined.selectExpr("node", "coalesce(next_label, next_node) AS label")
        )
    return lookup(
        labels, labels.groupBy("label").agg(expr("min(node) AS component")), ["label"]
    ).drop("label")


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the components in ``roots`` along the ``src``-``dst`` edges; return each node's smallest connected node."""
    roots = roots.copy()
    while ((src := roots[src]) != (dst := roots[dst])).any():
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-hash (``draw``) node connected to it within a bounded chunk of edges."""
    batches = iter(batches)
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("node", "other_node") for batch in chunk]
        )
        hashes = np.concatenate(
            [batch[column] for column in ("draw", "other_draw") for batch in chunk]
        )
        nodes = endpoints.take(np.argsort(hashes)).unique()
        node_idx = pc.index_in(endpoints, nodes).to_numpy()
        node_hashes = np.empty(len(nodes), np.int64)
        node_hashes[node_idx] = hashes
        roots = union_components(np.arange(len(nodes)), *np.split(node_idx, 2))
        yield pa.record_batch(
            {"node": nodes, "label": nodes.take(roots), "draw": node_hashes[roots]}
        )


def _distinct_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = (
        f"least({src_col}, {dst_col}) AS node",
        f"greatest({src_col}, {dst_col}) AS other_node",
    )
    return df.filter(f"{src_col} != {dst_col}").selectExpr(*endpoints).distinct()
