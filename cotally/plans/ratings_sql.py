"""DuckDB SQL equivalents of the rating queries."""

COMPLETE_RATINGS = """
    kept AS (
        SELECT *, batch_no = (SELECT max(batch_no) FROM ratings) AS is_newest FROM ratings
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL)"""

VECTORS = f"""{COMPLETE_RATINGS},
    vectors AS (SELECT user_id, item_id, max(rating) AS rating, count(*) AS n_rows FROM kept GROUP BY ALL),
    raters AS (SELECT item_id, count(*) AS n_raters FROM vectors GROUP BY ALL),
    sizes AS (SELECT user_id, count(*) AS n_items FROM vectors GROUP BY ALL)"""

USER_VECTORS = f"WITH {VECTORS} SELECT * FROM vectors"

USER_BASKETS = f"""
    WITH {COMPLETE_RATINGS}
    SELECT user_id, list(item_id ORDER BY item_id) AS item_ids, count(*) AS n_rows,
           count(DISTINCT item_id) AS n_items
    FROM kept GROUP BY user_id"""

RATINGS_PROFILE = f"""
    WITH {VECTORS},
    matrix_items AS (SELECT DISTINCT item_id FROM vectors JOIN sizes USING (user_id) WHERE n_items >= 2)
    SELECT (SELECT count(*) FROM ratings) AS n_rows,
           (SELECT count(*) FROM ratings) - (SELECT count(*) FROM kept) AS n_skipped,
           (SELECT count(*) FROM sizes) AS n_users,
           (SELECT count(*) FROM raters) AS n_items,
           (SELECT count(*) FROM vectors v WHERE v.n_rows > 1) AS n_repeated,
           (SELECT coalesce(max(s.n_items), 0) FROM sizes s) AS largest_basket,
           (SELECT coalesce(sum(s.n_items * (s.n_items - 1)), 0)::BIGINT FROM sizes s) AS n_item_pairs,
           (SELECT count(*) FROM sizes) * (SELECT count(*) FROM matrix_items)
               - (SELECT count(*) FROM vectors SEMI JOIN matrix_items USING (item_id)) AS n_dense_scores"""

PARSED_RATING_LINES = r"""
    WITH fields AS (SELECT line_id, string_split(line, ',') AS f FROM rating_lines),
    numbers AS (
        SELECT *,
               CASE WHEN regexp_full_match(f[2], ' *[+-]?[0-9]+ *') THEN try_cast(f[2] AS BIGINT) END AS item,
               CASE WHEN regexp_full_match(f[3], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                    THEN try_cast(f[3] AS DOUBLE) END AS number
        FROM fields),
    checked AS (
        SELECT *, CASE WHEN f IS NULL OR len(f) < 3 THEN 'short'
                       WHEN item IS NULL THEN 'bad_item'
                       WHEN number IS NULL OR NOT isfinite(number) THEN 'bad_rating' END AS problem
        FROM numbers)
    SELECT line_id, if(problem IS NULL, f[1], NULL) AS user_id, if(problem IS NULL, item, NULL) AS item_id,
           if(problem IS NULL, number, NULL) AS rating, problem
    FROM checked"""

ACCEPTED_RATING_LINES = (
    f"SELECT * EXCLUDE (problem) FROM ({PARSED_RATING_LINES}) WHERE problem IS NULL"
)

_IS_CURRENT = "row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1"

CURRENT_RATINGS = f"WITH {COMPLETE_RATINGS} SELECT user_id, item_id, rating, rated_at FROM kept QUALIFY {_IS_CURRENT}"

UPSERTED_RATINGS = f"""
    WITH {COMPLETE_RATINGS},
    stored AS (SELECT * FROM kept WHERE NOT is_newest QUALIFY {_IS_CURRENT}),
    upserted AS (SELECT * FROM kept QUALIFY {_IS_CURRENT})
    SELECT user_id, item_id, u.rating, u.rated_at,
           CASE WHEN s.rating IS NULL THEN 'inserted'
                WHEN s.rating != u.rating OR s.rated_at IS DISTINCT FROM u.rated_at THEN 'updated'
                ELSE 'unchanged' END AS outcome
    FROM upserted u LEFT JOIN stored s USING (user_id, item_id)"""
