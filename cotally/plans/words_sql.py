"""DuckDB SQL definitions of the word queries."""

_WORD_PATTERN = r"'[^ \t\n\r\f]+'"

STOPWORDS = f"""
    stopwords AS (
        SELECT DISTINCT unnest(regexp_extract_all(line, {_WORD_PATTERN})) AS word
        FROM stopword_lines WHERE list_name = 'common'),
    occurrences AS (
        SELECT corpus, batch_no, unnest(regexp_extract_all(text, {_WORD_PATTERN})) AS word FROM corpus_lines)"""

COUNTS = f"""{STOPWORDS},
    kept AS (SELECT * FROM occurrences ANTI JOIN stopwords USING (word)),
    counts AS (SELECT corpus, word, count(*) AS cnt FROM kept GROUP BY ALL)"""

_RANKED_SHARED = """
    SELECT word, a.cnt AS cnt_a, b.cnt AS cnt_b, least(a.cnt, b.cnt) AS cnt,
           row_number() OVER (ORDER BY least(a.cnt, b.cnt) DESC, word) AS rank
    FROM counts a JOIN counts b USING (word) WHERE a.corpus = 'novels' AND b.corpus = 'letters'"""

SHARED_WORDS = f"WITH {COUNTS} {_RANKED_SHARED}"

TOP_COMMON_WORDS = (
    f"SELECT rank::INT AS rank, word, cnt FROM ({SHARED_WORDS}) WHERE rank <= 20"
)

_NORMALIZED_WORD = "regexp_replace(lower(word), '^[[:punct:]]+|[[:punct:]]+$', '', 'g')"

COMMON_WORDS_FOLDED = f"""
    WITH {STOPWORDS},
    counts AS (
        SELECT corpus, word, count(*) AS cnt FROM (SELECT corpus, {_NORMALIZED_WORD} AS word FROM occurrences)
        WHERE word != '' AND word NOT IN (SELECT {_NORMALIZED_WORD} FROM stopwords) GROUP BY ALL)
    SELECT rank::INT AS rank, word, cnt FROM ({_RANKED_SHARED}) WHERE rank <= 20"""

COMMON_WORDS_ALL_CORPORA = f"""
    WITH {COUNTS},
    everywhere AS (
        SELECT word, min(cnt) AS cnt FROM counts GROUP BY word
        HAVING count(*) = (SELECT count(DISTINCT corpus) FROM corpus_lines))
    SELECT row_number() OVER (ORDER BY cnt DESC, word)::INT AS rank, word, cnt
    FROM everywhere QUALIFY rank <= 20"""

COMMON_WORDS_EVERY_PAIR = f"""
    WITH {COUNTS},
    shared AS (
        SELECT a.corpus AS corpus_a, b.corpus AS corpus_b, word, least(a.cnt, b.cnt) AS cnt
        FROM counts a JOIN counts b USING (word) WHERE a.corpus < b.corpus)
    SELECT corpus_a, corpus_b,
           row_number() OVER (PARTITION BY corpus_a, corpus_b ORDER BY cnt DESC, word)::INT AS rank, word, cnt
    FROM shared QUALIFY rank <= 20"""

COMMON_WORDS_BY_LANGUAGE = f"""
    WITH counts AS (
        SELECT lang, source, word, count(*) AS cnt
        FROM (SELECT lang, source, unnest(regexp_extract_all(text, {_WORD_PATTERN})) AS word FROM documents)
        WHERE lang IS NOT NULL AND source IS NOT NULL AND NOT list_contains(
            string_split('a and are as at be by for from in is it of on or that the this to was with', ' '), word)
        GROUP BY ALL),
    shared AS (
        SELECT lang, word, count(*) AS n_sources, min(cnt) AS cnt FROM counts GROUP BY ALL HAVING count(*) >= 2)
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY n_sources DESC, cnt DESC, word)::INT AS rank,
           word, n_sources, cnt
    FROM shared QUALIFY rank <= 20"""

TOP_WORDS_PER_CORPUS = f"""
    WITH {COUNTS}
    SELECT corpus, row_number() OVER (PARTITION BY corpus ORDER BY cnt DESC, word)::INT AS rank, word, cnt,
           cnt / sum(cnt) OVER (PARTITION BY corpus) AS share
    FROM counts QUALIFY rank <= 20"""

WORDS_IN_ONE_CORPUS_ONLY = f"""
    WITH {COUNTS}
    SELECT corpus, row_number() OVER (PARTITION BY corpus ORDER BY cnt DESC, word)::INT AS rank, word, cnt
    FROM counts WHERE word IN (SELECT word FROM counts GROUP BY word HAVING count(*) = 1)
    QUALIFY rank <= 20"""

CORPUS_OVERLAP = f"""
    WITH {COUNTS},
    names AS (SELECT DISTINCT corpus FROM corpus_lines),
    sides AS (
        SELECT a.corpus AS corpus_a, b.corpus AS corpus_b, word,
               coalesce(max(cnt) FILTER (c.corpus = a.corpus), 0) AS cnt_a,
               coalesce(max(cnt) FILTER (c.corpus = b.corpus), 0) AS cnt_b
        FROM names a JOIN names b ON a.corpus < b.corpus LEFT JOIN counts c ON c.corpus IN (a.corpus, b.corpus)
        GROUP BY ALL)
    SELECT corpus_a, corpus_b, count(*) FILTER (cnt_a > 0 AND cnt_b > 0) AS shared_words,
           sum(least(cnt_a, cnt_b))::BIGINT AS shared_occurrences,
           sum(least(cnt_a, cnt_b)) / nullif(sum(greatest(cnt_a, cnt_b)), 0) AS similarity
    FROM sides GROUP BY ALL"""

STOPWORD_HITS = f"""
    WITH {COUNTS}
    SELECT word, (SELECT count(*) FROM occurrences o WHERE o.word = s.word) AS n_dropped,
           (SELECT count(*) FROM kept k WHERE lower(k.word) = lower(s.word)) AS n_missed
    FROM stopwords s"""

WORD_COUNTS_BEFORE_AND_AFTER = f"""
    WITH {COUNTS}
    SELECT corpus, word, count(*) FILTER (batch_no < (SELECT max(batch_no) FROM corpus_lines)) AS old_cnt,
           count(*) AS cnt
    FROM kept GROUP BY corpus, word"""
