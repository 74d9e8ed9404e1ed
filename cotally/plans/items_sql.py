"""DuckDB SQL reference implementations of the item queries."""

from cotally.plans.ratings_sql import COMPLETE_RATINGS, VECTORS

MATRIX = f"""{VECTORS},
    matrix AS MATERIALIZED (
        SELECT a.item_id, b.item_id AS other_item_id, count(*) AS cnt,
               count(*) FILTER (NOT a.is_newest AND NOT b.is_newest) AS old_cnt
        FROM kept a JOIN kept b ON a.user_id = b.user_id AND a.item_id != b.item_id GROUP BY ALL)"""

TRANSITIONS = f"""{MATRIX},
    transitions AS MATERIALIZED (
        SELECT item_id, other_item_id, cnt / sum(cnt) OVER (PARTITION BY item_id) AS share FROM matrix)"""

# CTEs walk_1 to walk_20, one per random walk step, starting from the initial state walk_0 (walker, item_id, p).
WALK = ",".join(f"""
    walk_{step + 1} AS (
        SELECT walker, item_id, sum(p) AS p FROM (
            SELECT walker, item_id, 0.15 * p AS p FROM walk_0
            UNION ALL
            SELECT walker, other_item_id, 0.85 * p * share FROM walk_{step} JOIN transitions USING (item_id))
        GROUP BY ALL)""" for step in range(20))

ITEM_COOCCURRENCE = f"WITH {MATRIX} SELECT item_id, other_item_id, cnt FROM matrix"

COOCCURRENCE_BEFORE_AND_AFTER = (
    f"WITH {MATRIX} SELECT item_id, other_item_id, old_cnt, cnt FROM matrix"
)

COOCCURRENCE_WITHOUT_TARGETS = f"""
    WITH {MATRIX},
    remaining AS (SELECT * FROM kept ANTI JOIN target_users USING (user_id)),
    recounted AS (
        SELECT a.item_id, b.item_id AS other_item_id, count(*) AS cnt
        FROM remaining a JOIN remaining b ON a.user_id = b.user_id AND a.item_id != b.item_id GROUP BY ALL)
    SELECT item_id, other_item_id, matrix.cnt AS old_cnt, recounted.cnt
    FROM recounted JOIN matrix USING (item_id, other_item_id)"""

COOCCURRING_ITEMS = f"""
    WITH {MATRIX} SELECT item_id, count(*) AS n_cells, sum(cnt)::BIGINT AS weight FROM matrix GROUP BY ALL"""

ALSO_RATED_ITEMS = f"""
    WITH {MATRIX}
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY cnt DESC, other_item_id)::INT AS rank,
           other_item_id, cnt
    FROM matrix QUALIFY rank <= 10"""

COOCCURRENCE_RECENT_ITEMS = f"""
    WITH {COMPLETE_RATINGS},
    recent AS (
        SELECT user_id, item_id FROM kept GROUP BY user_id, item_id
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY max(rated_at) DESC NULLS LAST, item_id) <= 20)
    SELECT a.item_id, b.item_id AS other_item_id, count(*) AS cnt
    FROM recent a JOIN recent b ON a.user_id = b.user_id AND a.item_id != b.item_id GROUP BY ALL"""

_PAIRS = f"""{VECTORS},
    pairs AS (
        SELECT a.item_id, b.item_id AS other_item_id, count(*) AS n_users, sum(a.rating * b.rating) AS dot
        FROM vectors a JOIN vectors b ON a.user_id = b.user_id AND a.item_id != b.item_id GROUP BY ALL)"""

ITEM_PAIR_LIFT = f"""
    WITH {_PAIRS}
    SELECT p.item_id, other_item_id, n_users, n_users / a.n_raters AS confidence,
           n_users / a.n_raters * (SELECT count(*) FROM sizes) / b.n_raters AS lift
    FROM pairs p JOIN raters a ON a.item_id = p.item_id JOIN raters b ON b.item_id = p.other_item_id
    WHERE n_users >= 2"""

ITEM_COSINE_NEIGHBOURS = f"""
    WITH {_PAIRS},
    lengths AS (SELECT item_id, sqrt(sum(rating * rating)) AS length FROM vectors GROUP BY ALL),
    cosines AS (
        SELECT p.item_id, other_item_id, dot / (a.length * b.length) AS cosine
        FROM pairs p JOIN lengths a ON a.item_id = p.item_id JOIN lengths b ON b.item_id = p.other_item_id
        WHERE dot > 0)
    SELECT item_id,
           row_number() OVER (PARTITION BY item_id ORDER BY round(cosine, 9) DESC, other_item_id)::INT AS rank,
           other_item_id, cosine
    FROM cosines QUALIFY rank <= 10"""

_IS_FREQUENT = "count(*) OVER (PARTITION BY items) >= (SELECT greatest(5, count(*) / 200) FROM sizes)"

_LARGER_SETS = ",".join(f"""
    sets_{size} AS MATERIALIZED (
        SELECT * FROM (
            SELECT user_id, list_append(s.items, v.items[1]) AS items
            FROM sets_{size - 1} s JOIN sets_1 v USING (user_id) WHERE v.items[1] > s.items[-1])
        QUALIFY {_IS_FREQUENT})""" for size in (2, 3, 4))

FREQUENT_ITEM_SETS = f"""
    WITH {VECTORS},
    sets_1 AS MATERIALIZED (SELECT * FROM (SELECT user_id, [item_id] AS items FROM vectors) QUALIFY {_IS_FREQUENT}),
    {_LARGER_SETS}
    SELECT array_to_string(items, ',') AS item_set, len(items)::INT AS n_items, count(*) AS n_users
    FROM (FROM sets_2 UNION ALL FROM sets_3 UNION ALL FROM sets_4) GROUP BY items"""

PARTS_ORDERED_TOGETHER = """
    WITH pairs AS (
        SELECT a.l_partkey AS part_id, b.l_partkey AS other_part_id, count(*) AS cnt
        FROM lineitem a JOIN lineitem b ON a.l_orderkey = b.l_orderkey AND a.l_partkey != b.l_partkey GROUP BY ALL)
    SELECT part_id, row_number() OVER (PARTITION BY part_id ORDER BY cnt DESC, other_part_id)::INT AS rank,
           other_part_id, cnt
    FROM pairs QUALIFY rank <= 5"""

ITEM_GRAPH_COMPONENTS = f"""
    WITH RECURSIVE {MATRIX},
    reached AS (
        SELECT item_id, item_id AS origin FROM raters
        WHERE item_id NOT IN (SELECT item_id FROM matrix WHERE other_item_id < item_id)
        UNION
        SELECT other_item_id, origin FROM reached JOIN matrix USING (item_id))
    SELECT *, count(*) OVER (PARTITION BY component_id) AS n_items
    FROM (SELECT item_id, min(origin) AS component_id FROM reached GROUP BY ALL)"""

ITEM_PAGERANK = f"""
    WITH {TRANSITIONS},
    walk_0 AS MATERIALIZED (SELECT 0 AS walker, item_id, 1 / count(*) OVER () AS p FROM matrix GROUP BY item_id),
    {WALK}
    SELECT item_id, p AS centrality FROM walk_20"""
