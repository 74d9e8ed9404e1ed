"""DuckDB SQL equivalents of the recommendation queries."""

from cotally.plans.items_sql import MATRIX, TRANSITIONS, WALK
from cotally.plans.ratings_sql import VECTORS

_TARGETS = (
    "targets AS (SELECT DISTINCT user_id FROM target_users WHERE user_id IS NOT NULL)"
)

_RANK_BY_SCORE = (
    "row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank"
)

_CANDIDATES = f"""{MATRIX}, {_TARGETS},
    sums AS (
        SELECT user_id, other_item_id AS item_id, sum(rating * cnt) AS score
        FROM vectors JOIN matrix USING (item_id) GROUP BY user_id, other_item_id),
    candidates AS (SELECT * FROM sums ANTI JOIN vectors USING (user_id, item_id)),
    lists AS (SELECT user_id, {_RANK_BY_SCORE}, item_id, score FROM candidates QUALIFY rank <= 10)"""

_HISTORY = f"""{MATRIX},
    history AS (SELECT user_id, item_id, max(rating) AS rating FROM kept WHERE NOT is_newest GROUP BY ALL),
    firsts AS (SELECT user_id, item_id, rating AS actual FROM vectors ANTI JOIN history USING (user_id, item_id))"""

CANDIDATE_SCORES = f"WITH {_CANDIDATES} SELECT * FROM candidates"

NONZERO_SCORES = f"{CANDIDATE_SCORES} WHERE score != 0"

TOP_TEN = f"WITH {_CANDIDATES} SELECT * FROM lists"

TOP_TEN_OF_TARGETS = f"{TOP_TEN} SEMI JOIN targets USING (user_id)"

TOP_TEN_CHANGES = f"""
    WITH {_CANDIDATES},
    history AS (SELECT user_id, item_id, max(rating) AS rating FROM kept WHERE NOT is_newest GROUP BY ALL),
    old_sums AS (
        SELECT user_id, other_item_id AS item_id, sum(rating * old_cnt) AS score
        FROM history JOIN matrix USING (item_id) WHERE old_cnt > 0 GROUP BY user_id, other_item_id),
    old_lists AS (
        SELECT user_id, {_RANK_BY_SCORE}, item_id FROM old_sums ANTI JOIN history USING (user_id, item_id)
        QUALIFY rank <= 10)
    SELECT user_id, item_id, old_lists.rank AS old_rank, lists.rank AS new_rank,
           CASE WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NULL THEN 'removed' ELSE 'moved' END AS change
    FROM old_lists FULL JOIN lists USING (user_id, item_id) WHERE old_rank IS DISTINCT FROM new_rank"""

ALL_SCORES_OF_TARGETS = f"""
    WITH {_CANDIDATES},
    offers AS (
        SELECT user_id, unnest((SELECT list(DISTINCT item_id) FROM matrix)) AS item_id
        FROM targets SEMI JOIN vectors USING (user_id))
    SELECT user_id, item_id, coalesce(score, 0) AS score
    FROM offers ANTI JOIN vectors USING (user_id, item_id) LEFT JOIN candidates USING (user_id, item_id)"""

TOP_TEN_WITH_FALLBACK = f"""
    WITH {_CANDIDATES},
    offers AS (SELECT user_id, unnest((SELECT list(item_id) FROM raters)) AS item_id FROM targets),
    scored AS (
        SELECT user_id, item_id, if(score > 0, score, NULL) AS score, if(score > 0, 0, n_raters) AS popularity
        FROM offers JOIN raters USING (item_id) ANTI JOIN vectors USING (user_id, item_id)
        LEFT JOIN candidates USING (user_id, item_id))
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC NULLS LAST, popularity DESC, item_id)::INT
               AS rank,
           item_id, if(score IS NULL, 'popular', 'score') AS source, score
    FROM scored QUALIFY rank <= 10"""

RECOMMENDATION_REASONS = f"""
    WITH {_CANDIDATES},
    terms AS (
        SELECT l.user_id, l.item_id, score, v.item_id AS because_item_id, rating * cnt AS contribution
        FROM lists l JOIN vectors v ON v.user_id = l.user_id
        JOIN matrix m ON m.item_id = l.item_id AND m.other_item_id = v.item_id WHERE l.rank = 1)
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY contribution DESC, because_item_id)::INT AS rank,
           item_id, score, because_item_id, contribution
    FROM terms QUALIFY rank <= 3"""

ITEM_AUDIENCES = f"""
    WITH {_CANDIDATES}
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id)::INT AS rank,
           user_id, score
    FROM candidates QUALIFY rank <= 10"""

RECOMMENDATION_EXPOSURE = f"""
    WITH {_CANDIDATES}
    SELECT item_id, n_raters, count(rank) AS n_lists, count(*) FILTER (rank = 1) AS n_first
    FROM raters LEFT JOIN lists USING (item_id) GROUP BY ALL"""

TOP_TEN_FROM_EARLIER_MATRIX = f"""
    WITH {MATRIX},
    sums AS (
        SELECT user_id, other_item_id AS item_id, sum(rating * old_cnt) AS score
        FROM vectors JOIN matrix USING (item_id)
        WHERE old_cnt > 0 AND user_id IN (SELECT user_id FROM kept WHERE is_newest)
        GROUP BY user_id, other_item_id)
    SELECT user_id, {_RANK_BY_SCORE}, item_id, score
    FROM sums ANTI JOIN vectors USING (user_id, item_id) QUALIFY rank <= 10"""

BACKTEST = f"""
    WITH {_HISTORY},
    wanted AS (SELECT * FROM firsts SEMI JOIN history USING (user_id)),
    sums AS (
        SELECT user_id, other_item_id AS item_id, sum(rating * old_cnt) AS score
        FROM history SEMI JOIN wanted USING (user_id) JOIN matrix USING (item_id)
        WHERE old_cnt > 0 GROUP BY user_id, other_item_id),
    ranked AS (SELECT user_id, item_id, {_RANK_BY_SCORE} FROM sums ANTI JOIN history USING (user_id, item_id)),
    outcomes AS (SELECT user_id, rank FROM wanted LEFT JOIN ranked USING (user_id, item_id))
    SELECT k, count(DISTINCT user_id) AS n_users, count(*) FILTER (rank <= k) AS n_hits,
           count(DISTINCT user_id) FILTER (rank <= k) / nullif(n_users, 0) AS hit_rate,
           n_hits / nullif(count(user_id), 0) AS recall
    FROM (VALUES (1), (5), (10)) cutoffs(k) LEFT JOIN outcomes ON true GROUP BY k"""

PREDICTED_RATINGS = f"""
    WITH {_HISTORY}
    SELECT f.user_id, f.item_id, actual, coalesce(sum(old_cnt), 0)::BIGINT AS weight,
           sum(old_cnt * rating) / nullif(sum(old_cnt), 0) AS predicted
    FROM firsts f LEFT JOIN history h ON h.user_id = f.user_id
    LEFT JOIN matrix m ON m.item_id = f.item_id AND m.other_item_id = h.item_id GROUP BY ALL"""

TOP_TEN_FROM_SIMILAR_USERS = f"""
    WITH {VECTORS}, {_TARGETS},
    in_common AS (
        SELECT a.user_id, b.user_id AS other_user_id, count(*) AS shared
        FROM vectors a SEMI JOIN targets USING (user_id) JOIN vectors b USING (item_id) GROUP BY ALL),
    neighbours AS (
        SELECT c.user_id, other_user_id, shared / (a.n_items + b.n_items - shared) AS similarity
        FROM in_common c JOIN sizes a ON a.user_id = c.user_id JOIN sizes b ON b.user_id = c.other_user_id
        WHERE b.n_items > shared
        QUALIFY row_number() OVER (PARTITION BY c.user_id ORDER BY similarity DESC, other_user_id) <= 20),
    sums AS (
        SELECT n.user_id, item_id, sum(similarity * rating) AS score
        FROM neighbours n JOIN vectors v ON v.user_id = n.other_user_id GROUP BY ALL)
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id)::INT AS rank,
           item_id, score
    FROM sums ANTI JOIN vectors USING (user_id, item_id) QUALIFY rank <= 10"""

TOP_TEN_BY_RANDOM_WALK = f"""
    WITH {TRANSITIONS}, {_TARGETS},
    walk_0 AS MATERIALIZED (
        SELECT user_id AS walker, item_id, 1 / count(*) OVER (PARTITION BY user_id) AS p
        FROM vectors SEMI JOIN targets USING (user_id) SEMI JOIN matrix USING (item_id)),
    {WALK}
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, item_id)::INT AS rank,
           item_id, score
    FROM (SELECT walker AS user_id, item_id, p AS score FROM walk_10 WHERE p > 0)
    ANTI JOIN vectors USING (user_id, item_id) QUALIFY rank <= 10"""
