"""DuckDB SQL reference implementations of the link queries."""

_LINKS = r"""
    fetches AS (SELECT *, regexp_extract_all(html, 'href="([^"\n]*\.csv\.gz)"', 1) AS hrefs FROM crawled_pages),
    links AS (
        SELECT *, replace(substr(href, 7), '/', '_') AS file_name
        FROM (SELECT page_id, fetched_at, batch_no, generate_subscripts(hrefs, 1)::INT AS link_no,
                     unnest(hrefs) AS href
              FROM fetches)),
    web_links AS (SELECT * FROM links WHERE regexp_matches(href, '^https?://'))"""

PAGE_LINKS = r"""
    SELECT page_id, generate_subscripts(hrefs, 1)::INT AS link_no, unnest(hrefs) AS href
    FROM (SELECT page_id, regexp_extract_all(html, 'href="([^"\n]*)"', 1) AS hrefs FROM pages)"""

LINK_MANIFEST = f"WITH {_LINKS} SELECT page_id, link_no, href, file_name FROM links"

DOWNLOAD_QUEUE = f"WITH {_LINKS} SELECT DISTINCT href, file_name FROM web_links"

DOWNLOAD_LIST = f"""
    WITH {_LINKS}
    SELECT href, file_name, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
           min(batch_no) = (SELECT max(batch_no) FROM crawled_pages) AS is_new
    FROM web_links GROUP BY href, file_name"""

FILE_NAME_COLLISIONS = f"""
    SELECT *, count(*) OVER (PARTITION BY file_name) AS n_hrefs FROM ({DOWNLOAD_QUEUE}) QUALIFY n_hrefs > 1"""

LINK_CHANGES = f"""
    WITH {_LINKS},
    last_two AS (
        SELECT url, page_id, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS age
        FROM fetches WHERE html IS NOT NULL QUALIFY age <= 2 AND count(*) OVER (PARTITION BY url) >= 2)
    SELECT url, href, if(min(age) = 1, 'added', 'removed') AS change
    FROM last_two JOIN links USING (page_id) GROUP BY url, href HAVING min(age) = max(age)"""
