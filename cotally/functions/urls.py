"""Column expressions for extracting links from HTML, deriving file names and resolving relative URLs."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    when,
)

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*:"

# The five URL components (RFC 3986). Each includes its delimiter, so an empty string means it is absent.
_URL_COMPONENTS = ("scheme", "authority", "path", "query", "fragment")
_URL_PATTERN = rf"(?s)\A({_SCHEME})?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"


def extract_hrefs(html: Column | str, suffix: str = "") -> Column:
    """Extract the double-quoted ``href`` values ending in ``suffix``, verbatim and in document order."""
    return regexp_extract_all(html, lit(f'href="([^"\\n]*{re.escape(suffix)})"'), 1)


def flat_file_name(href: Column | str) -> Column:
    """Derive a link's download file name by dropping its first six characters and replacing ``/`` with ``_``."""
    return replace(substr(href, lit(7)), lit("/"), lit("_"))


def is_http_url(href: Column) -> Column:
    return href.startswith("http://") | href.startswith("https://")


def resolve_url(base_url: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base_url`` (RFC 3986, section 5.2). An href with a scheme is returned unchanged."""
    base = _split_url(base_url)
    link = _split_url(href)
    base_dir = regexp_replace(base["path"], r"/[^/]*\z", "")
    inherits_base_path = (link["authority"] == "") & (link["path"] == "")
    is_absolute_path = (link["authority"] != "") | link["path"].startswith("/")
    merged_path = when(is_absolute_path, link["path"]).otherwise(
        concat(base_dir, lit("/"), link["path"])
    )
    resolved = concat(
        base["scheme"],
        when(link["authority"] != "", link["authority"]).otherwise(base["authority"]),
        when(inherits_base_path, base["path"]).otherwise(
            _remove_dot_segments(merged_path)
        ),
        when(inherits_base_path & (link["query"] == ""), base["query"]).otherwise(
            link["query"]
        ),
        link["fragment"],
    )
    return when(link["scheme"] != "", href).otherwise(resolved)


def _split_url(url: Column) -> dict[str, Column]:
    return {
        component: regexp_extract(url, _URL_PATTERN, group)
        for group, component in enumerate(_URL_COMPONENTS, 1)
    }


def _remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..`` segments. The path must be empty or start with a slash."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "/..", regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment == "/.", acc)
            .otherwise(concat(acc, segment))
        )

    # A final dot segment refers to a directory, so the result needs a trailing slash.
    terminated_path = regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return aggregate(
        regexp_extract_all(terminated_path, lit("/[^/]*"), 0), lit(""), apply_segment
    )
