"""Compare the sketches of a tree node's members in tiles of bounded size; see :mod:`.near_dedup`.

Some members of a node are *probes*, each of which is compared with every other member. Pairs are never materialized
as rows: a task emits either one best match per member or groups of similar members.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cotally.llm.batches import Batches, map_batches
from cotally.llm.shingles import SKETCH_TOKENS, meets_threshold
from cotally.operators.graph import union_components
from cotally.operators.partitioning import get_task_count

_PAIRS_PER_STEP = 2**16


def find_best_matches(
    members: DataFrame, block_size: int, threshold: Fraction
) -> DataFrame:
    """Return each member's most similar probe as ``(doc_id, partner)``, if their sketch similarity meets the threshold.

    A probe is only matched to probes with a lower ``draw``, so the edges form a forest.
    """

    def select_best_probes(batches: Batches) -> Batches:
        for batch in batches:
            doc_id = batch["members"].flatten().field("doc_id").to_numpy()
            best = np.zeros(len(doc_id), np.int64)
            for probe, member, n_equal in _iter_candidate_pairs(
                batch["members"], threshold, float(threshold * SKETCH_TOKENS)
            ):
                np.maximum.at(
                    best, member, n_equal.astype(np.int64) * len(doc_id) + probe
                )
            n_equal, probe = np.divmod(best[best > 0], len(doc_id))
            yield pa.record_batch(
                {
                    "doc_id": doc_id[best > 0],
                    "partner": doc_id[probe],
                    "n_equal": n_equal,
                }
            )

    matches = map_batches(
        _build_tiles(members, block_size),
        select_best_probes,
        "doc_id bigint, partner bigint, n_equal bigint",
    )
    return matches.groupBy("doc_id").agg(expr("max_by(partner, n_equal) AS partner"))


def find_candidate_groups(
    members: DataFrame, block_size: int, threshold: Fraction, min_equal: int
) -> DataFrame:
    """Return candidate duplicate groups as distinct ``suspects`` arrays of ``(doc_id, label)``.

    A group is a connected component within a tile, linked by pairs with at least ``min_equal`` equal sketch tokens.
    """

    def find_components(batches: Batches) -> Batches:
        for batch in batches:
            flat = batch["members"].flatten()
            roots = np.arange(len(flat))
            for probe, member, _ in _iter_candidate_pairs(
                batch["members"], threshold, min_equal
            ):
                roots = union_components(roots, probe, member)
            sizes = np.bincount(roots)
            order = np.lexsort((flat.field("doc_id").to_numpy(), roots))
            matched = flat.take(order[sizes[roots[order]] > 1])
            candidates = pa.StructArray.from_arrays(
                [matched.field("doc_id"), matched.field("label")], ["doc_id", "label"]
            )
            offsets = np.append(0, np.cumsum(sizes[sizes > 1])).astype(np.int32)
            yield pa.record_batch(
                {"suspects": pa.ListArray.from_arrays(offsets, candidates)}
            )

    return map_batches(
        _build_tiles(members, block_size),
        find_components,
        "suspects array<struct<doc_id:bigint,label:bigint>>",
    ).distinct()


def _build_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build one ``members`` array per tile, hashing a node's probes into rows and all its members into columns."""
    column_tiles_sql = "sequence(tile_column, n_rows * n_columns - 1, n_columns)"
    row_tiles_sql = "sequence(tile_row * n_columns, (tile_row + 1) * n_columns - 1)"
    member_sql = """struct(doc_id, label, n_shingles, sketch, is_probe, xxhash64(doc_id) AS draw,
                       is_probe AND tile DIV n_columns = tile_row AS in_row,
                       tile % n_columns = tile_column AS in_column)"""
    return (
        members.withColumn("n_rows", expr(f"ceil(probe_weight / {block_size})"))
        .withColumn("n_columns", expr(f"ceil(node_weight / {block_size})"))
        .withColumn("tile_row", expr("pmod(xxhash64('row', doc_id), n_rows)"))
        .withColumn("tile_column", expr("pmod(xxhash64('column', doc_id), n_columns)"))
        .withColumn(
            "tile",
            expr(
                f"explode(if(is_probe, array_union({column_tiles_sql}, {row_tiles_sql}), {column_tiles_sql}))"
            ),
        )
        .selectExpr("node", "tile", f"{member_sql} AS member")
        # An explicit partition count stops Spark from coalescing small partitions that expand during comparison.
        .repartition(get_task_count(members.sparkSession), "node", "tile")
        .groupBy("node", "tile")
        .agg(expr("collect_list(member) AS members"))
        .select("members")
    )


def _iter_candidate_pairs(
    tiles: pa.ListArray, threshold: Fraction, min_equal: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield probe indices, member indices and equal-token counts for each chunk of candidate pairs.

    A candidate pair has different labels, compatible set sizes and at least ``min_equal`` equal sketch tokens.
    """
    flat = tiles.flatten()
    label, size, is_probe, doc_hash, in_row, in_column = (
        flat.field(name).to_numpy(zero_copy_only=False)
        for name in ("label", "n_shingles", "is_probe", "draw", "in_row", "in_column")
    )
    sketches = np.frombuffer(
        b"".join(flat.field("sketch").to_pylist()), np.uint8
    ).reshape(-1, SKETCH_TOKENS)
    tile_ids = np.repeat(np.arange(len(tiles)), tiles.value_lengths().to_numpy())
    rows = np.flatnonzero(in_row)
    columns = np.flatnonzero(in_column)
    widths = np.bincount(tile_ids[columns], minlength=len(tiles))
    n_pairs = widths[tile_ids[rows]]
    column_ends = np.cumsum(widths)[tile_ids[rows]]

    split_points = np.flatnonzero(np.diff(np.cumsum(n_pairs) // _PAIRS_PER_STEP)) + 1
    for chunk_rows, counts, ends in zip(
        *(np.split(values, split_points) for values in (rows, n_pairs, column_ends))
    ):
        probe = np.repeat(chunk_rows, counts)
        member = columns[
            np.repeat(ends - np.cumsum(counts), counts) + np.arange(len(probe))
        ]
        is_eligible = (label[probe] != label[member]) & (
            ~is_probe[member] | (doc_hash[probe] < doc_hash[member])
        )
        probe = probe[is_eligible]
        member = member[is_eligible]
        size_mask = meets_threshold(
            np.minimum(size[probe], size[member]),
            np.maximum(size[probe], size[member]),
            threshold,
        )
        probe = probe[size_mask]
        member = member[size_mask]
        is_equal = sketches.take(probe, axis=0) == sketches.take(member, axis=0)
        n_equal = is_equal.view(np.uint8).sum(axis=1, dtype=np.uint8)
        is_candidate = n_equal >= min_equal
        yield probe[is_candidate], member[is_candidate], n_equal[is_candidate]
