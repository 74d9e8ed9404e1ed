"""DuckDB SQL equivalents of the vector queries."""


def sq_distance(a: str, b: str) -> str:
    return f"list_sum(list_transform(list_zip({a}, {b}), lambda pair: (pair[1] - pair[2]) * (pair[1] - pair[2])))"


def nearest_centres(relation: str, key_col: str, centres: str = "given_centres") -> str:
    """Build SQL that adds the nearest centre's ``cluster_id`` and ``sq_distance`` for each ``vector`` in ``relation``."""
    return f"""
        SELECT r.*, cluster_id, {sq_distance("r.vector", "c.centre")} AS sq_distance FROM {relation} r, {centres} c
        QUALIFY row_number() OVER (PARTITION BY {key_col} ORDER BY sq_distance, cluster_id) = 1"""


def _is_finite(vector_col: str, dims: int) -> str:
    return f"len({vector_col}) = {dims} AND len(list_filter({vector_col}, lambda x: isfinite(x))) = {dims}"


_VALID_VECTORS = (
    f"usable AS (SELECT * FROM doc_vectors WHERE {_is_finite('vector', 16)})"
)

_ASSIGNED = f"{_VALID_VECTORS}, assigned AS ({nearest_centres('usable', 'vec_id')})"

_MEAN = f"[{', '.join(f'avg(vector[{dim}])' for dim in range(1, 17))}]"

_COORDINATES = "cluster_id, generate_subscripts(centre, 1)::INT AS dim, unnest(centre) AS coordinate, n_vectors"

_SILHOUETTES = f"""
    mean_distances AS (
        SELECT a.vec_id, a.cluster_id = b.cluster_id AS is_own, avg({sq_distance("a.vector", "b.vector")}) AS mean
        FROM assigned a JOIN assigned b ON a.vec_id != b.vec_id GROUP BY a.vec_id, a.cluster_id, b.cluster_id),
    sides AS (
        SELECT vec_id, cluster_id, min(mean) FILTER (is_own) AS a, min(mean) FILTER (NOT is_own) AS b
        FROM assigned LEFT JOIN mean_distances USING (vec_id) GROUP BY ALL),
    silhouettes AS (
        SELECT vec_id, cluster_id,
               CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0 ELSE (b - a) / greatest(a, b) END
                   AS silhouette
        FROM sides)"""

CLUSTER_ASSIGNMENTS = f"""
    WITH {_ASSIGNED} SELECT vec_id, cluster_id, sq_distance FROM doc_vectors LEFT JOIN assigned USING (vec_id)"""

CLUSTER_SUMMARY = f"""
    WITH {_ASSIGNED}
    SELECT cluster_id, n_vectors, cost, radius, sqrt({sq_distance("mean", "centre")}) AS drift
    FROM (SELECT cluster_id, centre, count(vec_id) AS n_vectors, coalesce(sum(sq_distance), 0) AS cost,
                 sqrt(max(sq_distance)) AS radius, {_MEAN} AS mean
          FROM given_centres LEFT JOIN assigned USING (cluster_id) GROUP BY ALL)"""

SILHOUETTE_PER_VECTOR = f"WITH {_ASSIGNED}, {_SILHOUETTES} SELECT * FROM silhouettes"

SILHOUETTE_OF_LABELS = f"""
    WITH assigned AS (
        SELECT vec_id, label AS cluster_id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE label IS NOT NULL AND {_is_finite("embedding", 64)}),
    {_SILHOUETTES}
    SELECT count(*) AS n_vectors, count(DISTINCT cluster_id) AS n_clusters, avg(silhouette) AS silhouette
    FROM silhouettes"""

REFINED_CENTRES = f"""
    WITH RECURSIVE {_VALID_VECTORS},
    steps AS (
        SELECT 0 AS step, cluster_id, centre, 0::BIGINT AS n_vectors, 'infinity'::DOUBLE AS largest_move
        FROM given_centres
        UNION ALL
        SELECT step + 1, cluster_id, coalesce(mean, centre), coalesce(n, 0),
               max(sqrt({sq_distance("coalesce(mean, centre)", "centre")})) OVER ()
        FROM steps LEFT JOIN (
            SELECT cluster_id, count(*) AS n, {_MEAN} AS mean
            FROM ({nearest_centres("usable", "vec_id", "steps")}) GROUP BY cluster_id) USING (cluster_id)
        WHERE step < 50 AND largest_move > 0.0001)
    SELECT {_COORDINATES} FROM steps WHERE step = (SELECT max(step) FROM steps)"""

_NEXT_BATCH = "(SELECT * FROM numbered WHERE turn = (SELECT max(step) + 1 FROM steps))"

CENTRES_AFTER_ALL_BATCHES = f"""
    WITH RECURSIVE {_VALID_VECTORS},
    numbered AS (SELECT *, dense_rank() OVER (ORDER BY batch_no) AS turn FROM usable),
    steps AS (
        SELECT 0 AS step, cluster_id, centre, 0::BIGINT AS n_vectors FROM given_centres
        UNION ALL
        SELECT step + 1, cluster_id,
               if(n IS NULL, centre, list_transform(
                   list_zip(centre, mean), lambda pair: (pair[1] * n_vectors + pair[2] * n) / (n_vectors + n))),
               n_vectors + coalesce(n, 0)
        FROM steps LEFT JOIN (
            SELECT cluster_id, count(*) AS n, {_MEAN} AS mean
            FROM ({nearest_centres(_NEXT_BATCH, "vec_id", "steps")}) GROUP BY cluster_id) USING (cluster_id)
        WHERE step < (SELECT max(turn) FROM numbered))
    SELECT {_COORDINATES} FROM steps WHERE step = (SELECT max(step) FROM steps)"""
