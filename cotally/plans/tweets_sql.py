"""DuckDB SQL equivalents of the tweet queries."""

from cotally.plans.vectors_sql import nearest_centres

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^,"]*)'

PARSED_TWEET_LINES = f"""
    WITH fields AS (
        SELECT line_id, line, regexp_extract(line, '^(?:{_CSV_FIELD_PATTERN},){{5}}({_CSV_FIELD_PATTERN})(?:,|$)', 1) AS sixth
        FROM tweet_lines),
    checked AS (
        SELECT line_id, if(sixth LIKE '"%', replace(sixth[2:-2], '""', '"'), sixth) AS content,
               CASE WHEN NOT regexp_full_match(line, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') THEN 'bad_quotes'
                    WHEN line IS NULL OR NOT regexp_full_match(line, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{5,}}') THEN 'short'
                    WHEN content = '' THEN 'no_text' END AS problem
        FROM fields)
    SELECT line_id, if(problem IS NULL, content, NULL) AS text, problem FROM checked"""

_TOKENS = r"""
    texts AS (
        SELECT DISTINCT *, regexp_replace(lower(text), '[ \x09-\x0D]+$', '') AS trimmed
        FROM tweets WHERE text IS NOT NULL),
    split AS (
        SELECT *, if(text != '' AND trimmed = '', [], regexp_split_to_array(trimmed, '[ \x09-\x0D]')) AS pieces,
               (SELECT coalesce(list(lower(line)), []) FROM stopword_lines
                WHERE list_name = 'tweets' AND line IS NOT NULL) AS stopwords
        FROM texts),
    tokenized AS (
        SELECT *, list_filter(pieces, lambda token: NOT list_contains(stopwords, token)) AS tokens FROM split),
    uses AS (SELECT tweet_id, posted_at, unnest(tokens) AS word FROM tokenized)"""

_MEAN = ", ".join(
    f"coalesce(sum(l.vector[{dim}]) / count(word), 0)" for dim in range(1, 17)
)

_CLUSTERS = f"""{_TOKENS},
    embedded AS (
        SELECT tweet_id, count(word)::INT AS n_tokens, count(l.vector)::INT AS n_known, [{_MEAN}] AS vector
        FROM texts LEFT JOIN uses USING (tweet_id) LEFT JOIN lexicon l USING (word) GROUP BY tweet_id),
    assigned AS ({nearest_centres("embedded", "tweet_id")})"""

TWEET_TOKENS = f"""
    WITH {_TOKENS} SELECT tweet_id, tokens, (len(pieces) - len(tokens))::INT AS n_dropped FROM tokenized"""

TWEET_EMBEDDINGS = f"WITH {_CLUSTERS} SELECT * FROM embedded"

TWEET_CLUSTERS = (
    f"WITH {_CLUSTERS} SELECT tweet_id, cluster_id, sq_distance FROM assigned"
)

CLUSTER_TOP_WORDS = f"""
    WITH {_CLUSTERS},
    counts AS (
        SELECT cluster_id, word, count(*) AS cnt FROM assigned JOIN uses USING (tweet_id)
        WHERE word != '' GROUP BY ALL)
    SELECT cluster_id, row_number() OVER (PARTITION BY cluster_id ORDER BY cnt DESC, word)::INT AS rank, word, cnt
    FROM counts QUALIFY rank <= 20"""

CLUSTER_TYPICAL_TWEETS = f"""
    WITH {_CLUSTERS}
    SELECT cluster_id,
           row_number() OVER (PARTITION BY cluster_id ORDER BY round(sq_distance, 9), tweet_id)::INT AS rank,
           tweet_id, sq_distance, text
    FROM assigned JOIN texts USING (tweet_id) WHERE n_known > 0 QUALIFY rank <= 5"""

CLUSTER_TRENDS = f"""
    WITH {_CLUSTERS},
    dated AS (
        SELECT date_trunc('week', posted_at)::DATE AS week, cluster_id, tweet_id, author, polarity
        FROM assigned JOIN texts USING (tweet_id) WHERE posted_at IS NOT NULL),
    weeks AS (SELECT week, count(*) AS total FROM dated GROUP BY week),
    grid AS (SELECT week, total, unnest((SELECT list(cluster_id) FROM given_centres)) AS cluster_id FROM weeks)
    SELECT week, cluster_id, count(tweet_id) AS n_tweets, count(DISTINCT author) AS n_authors,
           count(tweet_id) / total AS share, avg(polarity) AS mean_polarity
    FROM grid LEFT JOIN dated USING (week, cluster_id) GROUP BY week, cluster_id, total"""

WORD_NEIGHBOURS = """
    WITH usable AS (SELECT * FROM lexicon WHERE list_dot_product(vector, vector) > 0),
    cosines AS (
        SELECT a.word, b.word AS other_word, list_cosine_similarity(a.vector, b.vector) AS cosine
        FROM usable a JOIN usable b ON a.word != b.word)
    SELECT word, row_number() OVER (PARTITION BY word ORDER BY round(cosine, 9) DESC, other_word)::INT AS rank,
           other_word, cosine
    FROM cosines QUALIFY rank <= 5"""

TWEET_WORD_PAIRS = f"""
    WITH {_TOKENS},
    once AS (
        SELECT *, count(*) OVER (PARTITION BY word) AS n
        FROM (SELECT DISTINCT tweet_id, word FROM uses WHERE word != ''))
    SELECT a.word AS word_a, b.word AS word_b, count(*) AS n_tweets,
           count(*) * (SELECT count(*) FROM texts) / (a.n * b.n) AS lift
    FROM once a JOIN once b ON a.tweet_id = b.tweet_id AND a.word < b.word
    GROUP BY a.word, b.word, a.n, b.n HAVING count(*) >= 5"""

HASHTAG_RECOMMENDATIONS = r"""
    WITH tagged AS (
        SELECT tweet_id, author, unnest(regexp_extract_all(lower(text), '#[\p{L}\p{Nd}_]+')) AS hashtag
        FROM tweets WHERE author IS NOT NULL),
    used AS (SELECT author, hashtag, count(DISTINCT tweet_id) AS n_tweets FROM tagged GROUP BY ALL),
    matrix AS (
        SELECT a.hashtag, b.hashtag AS other, count(*) AS cnt
        FROM used a JOIN used b ON a.author = b.author AND a.hashtag != b.hashtag GROUP BY ALL),
    sums AS (
        SELECT author, other AS hashtag, sum(n_tweets * cnt)::BIGINT AS score
        FROM used JOIN matrix USING (hashtag) GROUP BY author, other)
    SELECT author, row_number() OVER (PARTITION BY author ORDER BY score DESC, hashtag)::INT AS rank, hashtag, score
    FROM sums ANTI JOIN used USING (author, hashtag) QUALIFY rank <= 5"""

DAILY_TOP_WORDS = f"""
    WITH {_TOKENS},
    counts AS (
        SELECT make_timestamp(epoch_us(posted_at))::DATE AS day, word, count(*) AS cnt
        FROM uses WHERE word != '' AND posted_at IS NOT NULL GROUP BY ALL)
    SELECT day, row_number() OVER (PARTITION BY day ORDER BY cnt DESC, word)::INT AS rank, word, cnt
    FROM counts QUALIFY rank <= 10"""
