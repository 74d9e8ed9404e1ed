"""Approximate maximum inner product search using multi-probe p-stable LSH.

An extra coordinate maps all corpus vectors onto a sphere, where maximizing the inner product is equivalent to
minimizing the distance (Bachrach et al., 2014). Each corpus vector is indexed in one bucket per hash table, and each
query probes its own and perturbed buckets, most promising first (:mod:`.stable_hashing`). Both sides are shuffled
by bucket and the candidates are scored exactly. The initial probes set a per-query score threshold that prunes the
candidates from the remaining probes. Skewed buckets are split into tiles and never truncated.

Both inputs need an integer ``vec_id`` and an array ``embedding``; other columns are ignored. A query never matches
the row with its own id. Rows are excluded if their id is null or their vector is null, zero, non-finite or not of
the most common dimension. Duplicate rows count once, ties go to the smaller id, and empty input produces empty
output.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, desc, expr, lit, xxhash64

from cotally import limits
from cotally.functions.vectors import from_matrix, is_finite_vector, sq_norms, to_matrix
from cotally.llm.batches import Batches, map_batches, iter_key_groups
from cotally.llm.stable_hashing import TuningResult, tune_lsh_params
from cotally.operators.joins import replicate_hot_keys, salt_hot_keys, detect_hot_keys
from cotally.operators.partitioning import get_task_count
from cotally.operators.ranking import top_k_per_group
from cotally.operators.score_tiles import coalesce_batches
from cotally.operators.vector_blocks import compare_blocks
from cotally.sources.scratch import materialize, get_size

_INITIAL_PROBES = 4
_RANDOM_SAMPLE_ROWS = 2_000
_POINTS_PER_STEP = 1_024
_ROWS_PER_MERGE = 2**19

_CANDIDATE_FIELDS = {"query_id": "bigint", "vec_id": "bigint", "score": "double"}
_CANDIDATE_SCHEMA = ", ".join(map(" ".join, _CANDIDATE_FIELDS.items()))


class NeighbourSearchResult(NamedTuple):
    """``found`` holds ``(query_id, rank, vec_id, score)``; ``tuning`` is ``None`` if there were no neighbours."""

    found: DataFrame
    tuning: TuningResult | None


def find_nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    sample_queries: int = 256,
    seed: int = 42,
) -> NeighbourSearchResult:
    """Find each query's top ``k`` neighbours within its probed buckets, with exact inner products.

    The hash tables and probe count are tuned to reach ``recall`` on at most ``sample_queries`` queries, measured
    against brute force over the full corpus. Queries with fewer than ``k`` candidates fall back to brute force.
    """
    corpus, queries = _prepare_search_inputs(corpus, queries, k)
    max_norm = corpus.selectExpr(
        "sqrt(max(aggregate(vector, 0D, (total, x) -> total + double(x) * x)))"
    ).first()[0]
    tuning = _tune_lsh(corpus, queries, max_norm, k, recall, sample_queries, seed)
    if tuning is None:
        return NeighbourSearchResult(
            _select_top_k(_score_all_pairs(corpus, queries, k), k), None
        )
    hash_tables, n_probes, _ = tuning

    hashed_corpus = materialize(
        corpus.withColumn(
            "buckets",
            _hash_to_buckets(
                lambda points: hash_tables.buckets(
                    _augment_to_unit_sphere(points, max_norm)
                )
            ),
        )
    )
    hashed_queries = materialize(
        queries.withColumn(
            "buckets",
            _hash_to_buckets(
                lambda points: hash_tables.probes(_normalize_queries(points), n_probes)
            ),
        )
    )
    index = hashed_corpus.selectExpr("explode(buckets) AS bucket", "vec_id", "vector")

    def probe_buckets(
        queries_with_threshold: DataFrame, start: int, count: int
    ) -> DataFrame:
        bucket_expr = f"explode(slice(buckets, {start + 1}, {count})) AS bucket"
        return _score_candidates(
            index,
            queries_with_threshold.selectExpr(bucket_expr, "query_id", "vector", "bar"),
            k,
        )

    initial_top_k = materialize(
        _select_top_k(
            probe_buckets(
                hashed_queries.withColumn("bar", lit(-np.inf)), 0, _INITIAL_PROBES
            ),
            k,
        )
    )
    thresholds = initial_top_k.filter(f"rank = {k}").selectExpr(
        "query_id", "score AS bar"
    )
    extra_candidates = probe_buckets(
        hashed_queries.join(thresholds, "query_id", "left").fillna({"bar": -np.inf}),
        _INITIAL_PROBES,
        n_probes,
    )
    top_k = materialize(
        _select_top_k(initial_top_k.drop("rank").union(extra_candidates), k)
    )

    fallback_queries = materialize(
        queries.join(top_k.filter(f"rank = {k}"), "query_id", "left_anti")
    )
    if get_size(fallback_queries).rows:
        top_k = _select_top_k(
            top_k.drop("rank").union(_score_all_pairs(corpus, fallback_queries, k)), k
        )
    return NeighbourSearchResult(top_k, tuning)


def find_exact_neighbours(
    corpus: DataFrame, queries: DataFrame, k: int = 20
) -> DataFrame:
    """Return the exact top ``k`` as ``(query_id, rank, vec_id, score)``, using blockwise brute-force search."""
    return _select_top_k(
        _score_all_pairs(*_prepare_search_inputs(corpus, queries, k), k), k
    )


def _prepare_search_inputs(
    corpus: DataFrame, queries: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Filter and deduplicate the inputs, returning ``(vec_id, vector)`` and ``(query_id, vector)``.

    Among identical corpus vectors, only the ``k + 1`` smallest ids are kept, since no others can reach the top ``k``.
    """
    dim_counts = (
        corpus.selectExpr("array_size(embedding) AS dims")
        .filter("dims > 0")
        .groupBy("dims")
        .count()
    )
    most_common = dim_counts.orderBy(desc("count"), "dims").first()
    is_valid = is_finite_vector(
        "vector", most_common.dims if most_common else 1
    ) & expr("exists(vector, x -> x != 0)")
    corpus, queries = (
        df.selectExpr(f"bigint(vec_id) AS {id_col}", "embedding AS vector")
        .dropna()
        .filter(is_valid)
        for df, id_col in ((corpus, "vec_id"), (queries, "query_id"))
    )
    vector_window = "OVER (PARTITION BY vector ORDER BY vec_id)"
    deduplicated = (
        corpus.selectExpr("*", f"dense_rank() {vector_window} AS place")
        .filter(f"place <= {k + 1}")
        .selectExpr("*", f"lag(vec_id) {vector_window} AS before")
        .filter("before IS DISTINCT FROM vec_id")
    )
    return materialize(deduplicated.select("vec_id", "vector")), materialize(
        queries.distinct()
    )


def _tune_lsh(
    corpus: DataFrame,
    queries: DataFrame,
    max_norm: float,
    k: int,
    recall: float,
    sample_queries: int,
    seed: int,
) -> TuningResult | None:
    query_sample = materialize(
        queries.orderBy(expr(f"xxhash64({seed}, query_id, vector)")).limit(
            sample_queries
        )
    )
    exact_top_k = _select_top_k(_score_all_pairs(corpus, query_sample, k), k)
    ground_truth = (
        corpus.join(broadcast(exact_top_k), "vec_id")
        .select("query_id", "vector")
        .toArrow()
    )
    if not len(ground_truth):
        return None
    query_table = query_sample.toArrow()
    corpus_sample = (
        corpus.orderBy(expr(f"xxhash64({seed}, vec_id, vector)"))
        .limit(_RANDOM_SAMPLE_ROWS)
        .toArrow()
    )
    return tune_lsh_params(
        queries=_normalize_queries(to_matrix(query_table["vector"])),
        owner=pc.index_in(ground_truth["query_id"], query_table["query_id"]).to_numpy(),
        neighbours=_augment_to_unit_sphere(to_matrix(ground_truth["vector"]), max_norm),
        others=_augment_to_unit_sphere(to_matrix(corpus_sample["vector"]), max_norm),
        n_rows=get_size(corpus).rows,
        n_queries=get_size(queries).rows,
        recall=recall,
        seed=seed,
    )


def _augment_to_unit_sphere(points: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = points / max_norm
    return np.column_stack([scaled, np.sqrt(np.maximum(1 - sq_norms(scaled), 0))])


def _normalize_queries(points: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [points / np.sqrt(sq_norms(points))[:, None], np.zeros(len(points))]
    )


def _hash_to_buckets(hash_fn: Callable[[np.ndarray], np.ndarray]) -> Column:
    @arrow_udf("array<bigint>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        chunks = np.split(
            to_matrix(vectors), range(_POINTS_PER_STEP, len(vectors), _POINTS_PER_STEP)
        )
        return from_matrix(np.concatenate([hash_fn(points) for points in chunks]))

    return compute_buckets("vector")


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        candidates.distinct(), ["query_id"], [desc("score"), "vec_id"], k
    )


def _score_all_pairs(corpus: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    def score_blocks(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        return pa.table(
            list(_top_k_in_tile(corpus_block, query_block, k)), list(_CANDIDATE_FIELDS)
        )

    return compare_blocks(
        queries.withColumn("bar", lit(-np.inf)), corpus, score_blocks, _CANDIDATE_SCHEMA
    )


def _score_candidates(index: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """Return ``(query_id, vec_id, score)`` for each query's per-task top ``k`` candidates scoring at least ``bar``."""
    spark, join_keys = index.sparkSession, ["bucket"]
    block_size = limits.VECTOR_BLOCK.of(spark)
    index_hot_keys = detect_hot_keys(
        index.select("bucket", "vec_id"), join_keys, block_size
    )
    probe_hot_keys = detect_hot_keys(
        probes.select("bucket", "query_id"), join_keys, block_size
    )
    if index_hot_keys is not None:
        index = salt_hot_keys(index, index_hot_keys, join_keys, "part")
        probes = replicate_hot_keys(probes, index_hot_keys, join_keys, "part")
    if probe_hot_keys is not None:
        index = replicate_hot_keys(index, probe_hot_keys, join_keys, "turn")
        probes = salt_hot_keys(probes, probe_hot_keys, join_keys, "turn")
    combined = index.unionByName(probes, allowMissingColumns=True)
    tile_id = xxhash64(
        *(name for name in ("bucket", "part", "turn") if name in combined.columns)
    ).alias("tile")
    tiles = combined.select(tile_id, "vec_id", "query_id", "vector", "bar").repartition(
        get_task_count(spark), "tile"
    )

    def rerank(batches: Batches) -> Batches:
        block_pairs = (
            (tile[: (split_idx := tile["query_id"].null_count)], tile[split_idx:])
            for tile in iter_key_groups(batches, "tile")
        )
        for candidates in coalesce_batches(
            (_top_k_in_tile(*pair, k) for pair in block_pairs if all(map(len, pair))),
            _ROWS_PER_MERGE,
        ):
            yield pa.record_batch(
                list(_merge_top_k(*candidates, k)), list(_CANDIDATE_FIELDS)
            )

    return map_batches(
        tiles.sortWithinPartitions("tile", "query_id"), rerank, _CANDIDATE_SCHEMA
    )


def _top_k_in_tile(
    corpus_block: pa.Table, query_block: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top ``k`` candidates within one tile.

    Candidates are shortlisted with a matrix product, then rescored by summing in coordinate order so that a pair
    gets the same score in every tile.
    """
    if not (len(corpus_block) and len(query_block)):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    points = to_matrix(corpus_block["vector"])
    queries = to_matrix(query_block["vector"])
    vec_id = corpus_block["vec_id"].to_numpy()
    query_id = query_block["query_id"].to_numpy()
    threshold = query_block["bar"].to_numpy()
    approx_scores = queries @ points.T
    tolerance = 1e-12 * np.sqrt(sq_norms(queries) * sq_norms(points).max())
    is_candidate = approx_scores >= (threshold - tolerance)[:, None]
    # Keep k + 1 candidates, because one of them may be a self-match.
    if len(
        queries_to_prune := np.flatnonzero(
            np.count_nonzero(is_candidate, axis=1) > k + 1
        )
    ):
        cutoff = np.partition(approx_scores[queries_to_prune], -k - 1, axis=1)[
            :, -k - 1
        ]
        is_candidate[queries_to_prune] &= (
            approx_scores[queries_to_prune]
            >= (cutoff - tolerance[queries_to_prune])[:, None]
        )
    query_idx, vec_idx = np.divmod(np.flatnonzero(is_candidate), len(points))
    is_not_self = query_id[query_idx] != vec_id[vec_idx]
    query_idx = query_idx[is_not_self]
    vec_idx = vec_idx[is_not_self]

    score = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _POINTS_PER_STEP):
        chunk = slice(start, start + _POINTS_PER_STEP)
        score[chunk] = np.cumsum(
            queries[query_idx[chunk]] * points[vec_idx[chunk]], axis=1
        )[:, -1]
    return _merge_top_k(query_id[query_idx], vec_id[vec_idx], score, k)


def _merge_top_k(
    query_id: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Deduplicate the candidates and keep the top ``k`` per query."""
    order = np.lexsort((vec_id, -score, query_id))
    is_first_occurrence = np.ones(len(order), bool)
    is_first_occurrence[1:] = (np.diff(query_id[order]) != 0) | (
        np.diff(vec_id[order]) != 0
    )
    order = order[is_first_occurrence]
    top_k_idx = order[
        np.arange(len(order)) - np.searchsorted(query_id[order], query_id[order]) < k
    ]
    return query_id[top_k_idx], vec_id[top_k_idx], score[top_k_idx]
