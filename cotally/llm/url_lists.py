"""Filter captures against URL block and allow lists as of fetch time, using only SQL functions.

A *pattern* is a host with an optional path. It also matches subdomains and subpaths, on label and segment
boundaries: ``example.org/a`` matches ``www.example.org/a/b`` but not ``example.org/ab``. Matching ignores the scheme,
user, port, query and fragment, and only paths are case-sensitive.

Lists can be any size: only a Bloom filter of them is broadcast, and captures for hot hosts are salted.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_trunc,
    expr,
    lag,
    lead,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    split,
    struct,
    substring_index,
    unix_micros,
)

from cotally.llm.bloom import filtered_lookup
from cotally.sources.scratch import materialize

# Extracts the host and path from a URL with an optional scheme.
_URL_PATTERN = r"\A\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"

# Sentinel end time for open intervals, in microseconds: later than any timestamp in use.
_UNBOUNDED_TIME = 2**61

_VERDICT_COLUMNS = ("list_name", "pattern", "valid_from", "valid_to")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build ``(list_name, pattern, valid_from, valid_to)`` from ``(list_name, pattern, dated_at, listed)`` entries.

    An entry adds its pattern to a list, or removes it if ``listed`` is false. ``valid_from`` is inclusive, and
    ``valid_to`` is exclusive and null while the pattern is still listed. No-op entries, such as duplicates, are
    dropped, and a removal takes precedence on equal timestamps. Entries with a null field or no host are ignored, as
    are extra columns.
    """
    key_columns = ["list_name", "pattern"]
    events = (
        entries.select(
            "list_name",
            _canonicalize_url("pattern"),
            col("dated_at").cast("timestamp"),
            "listed",
        )
        .toDF(*key_columns, "dated_at", "listed")
        .dropna()
        .groupBy(*key_columns, "dated_at")
        .agg(expr("bool_and(listed) AS listed"))
    )
    # Drop no-op events per month first, to shrink a frequently republished pattern's history before one task gets it.
    for partition_keys in (
        [*key_columns, date_trunc("month", "dated_at")],
        key_columns,
    ):
        prev_listed = lag("listed").over(
            Window.partitionBy(*partition_keys).orderBy("dated_at")
        )
        events = events.withColumn("before", prev_listed).filter(
            "before IS DISTINCT FROM listed"
        )
    valid_to = lead("dated_at").over(
        Window.partitionBy(*key_columns).orderBy("dated_at")
    )
    intervals = events.select(
        *key_columns,
        col("dated_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        "listed",
    )
    return intervals.filter("listed").drop("listed")


def with_verdicts(
    captures: DataFrame, intervals: DataFrame, allow_lists: Collection[str] = ()
) -> DataFrame:
    """Match each ``(url, fetched_at)`` capture against the :func:`build_validity_intervals` rows active at fetch time.

    The most specific pattern takes precedence: most host labels, then most path segments. Ties prefer
    ``allow_lists``, then the first list by name. Adds ``blocked`` (true if the best match is not on an allow list),
    ``n_active`` (the number of matching intervals), and the best match's ``list_name``, ``pattern``, ``valid_from``
    and ``valid_to``. Existing columns with these names are replaced, and all others are preserved.

    Returns one row per input row, including duplicates. A capture with no host or fetch time matches nothing and is
    not blocked, and nothing is blocked if ``intervals`` is empty. Lookup depth is capped by the deepest pattern,
    regardless of URL length.
    """
    fetched_micros = unix_micros(col("fetched_at").cast("timestamp"))
    keyed_rows = captures.select(
        struct("*"), _canonicalize_url("url"), fetched_micros
    ).toDF("row", "address", "fetched")
    fetches = materialize(keyed_rows.select("address", "fetched").distinct()).dropna()
    matches = _join_active_intervals(fetches, materialize(intervals))

    is_blocked = ~col("list_name").isin(list(allow_lists))
    specificity_order = [
        -size(extract("pattern"))
        for extract in (_extract_host_labels, _extract_path_segments)
    ]
    best_match = F.min(
        struct(*specificity_order, is_blocked.alias("blocked"), *_VERDICT_COLUMNS)
    )
    verdicts = matches.groupBy("address", "fetched").agg(
        best_match.alias("best"), expr("count(*) AS n_active")
    )
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in captures.drop("blocked", "n_active", *_VERDICT_COLUMNS).columns
    ]
    return filtered_lookup(keyed_rows, verdicts, ["address", "fetched"], "left").select(
        *passthrough_columns,
        expr("coalesce(best.blocked, false) AS blocked"),
        expr("coalesce(n_active, 0) AS n_active"),
        *(f"best.{name}" for name in _VERDICT_COLUMNS),
    )


def _join_active_intervals(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each ``(address, fetched)`` to all matching active intervals, using only equi-joins.

    Each interval is bucketed into periods of ``2 ** scale``, with ``scale`` derived from its length so that it
    overlaps at most two periods. A period holds at most three intervals per list and pattern, because they are
    disjoint and at least half its length. Each fetch therefore joins to only a few intervals per scale, regardless of
    history length.
    """
    scaled_intervals = intervals.selectExpr(
        "*",
        "unix_micros(valid_from) AS since",
        f"coalesce(unix_micros(valid_to), {_UNBOUNDED_TIME}) AS until",
    ).withColumn("scale", expr("length(bin(until - since))"))
    scales = scaled_intervals.groupBy("pattern").agg(
        expr("collect_set(scale) AS scales")
    )
    periods = (
        scaled_intervals.withColumn(
            "period",
            expr(
                "explode(sequence(shiftright(since, scale), shiftright(until, scale)))"
            ),
        )
        .groupBy("pattern", "scale", "period")
        .agg(expr("collect_list(struct(list_name, valid_from, valid_to)) AS filed"))
    )
    max_depths = intervals.select(
        F.max(size(_extract_host_labels("pattern"))),
        F.max(size(_extract_path_segments("pattern"))),
    ).first()
    probes = materialize(
        filtered_lookup(
            _explode_candidate_patterns(
                fetches, max_depths[0] or 1, max_depths[1] or 0
            ),
            scales,
            ["pattern"],
        )
        .selectExpr("address", "fetched", "pattern", "explode(scales) AS scale")
        .withColumn("period", expr("shiftright(fetched, scale)"))
    )
    return (
        filtered_lookup(probes, periods, ["pattern", "scale", "period"])
        .selectExpr("address", "fetched", "pattern", "inline(filed)")
        .filter(
            "unix_micros(valid_from) <= fetched AND (valid_to IS NULL OR fetched < unix_micros(valid_to))"
        )
    )


def _explode_candidate_patterns(
    fetches: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    host_sql = "array_join(slice(labels, -n_labels, n_labels), '.')"
    return (
        fetches.withColumns(
            {
                "labels": _extract_host_labels("address"),
                "segments": _extract_path_segments("address"),
            }
        )
        .withColumn(
            "n_labels", expr(f"explode(sequence(1, least(size(labels), {max_labels})))")
        )
        .withColumn(
            "n_segments",
            expr(f"explode(sequence(0, least(size(segments), {max_segments})))"),
        )
        .selectExpr(
            "address",
            "fetched",
            f"concat_ws('/', {host_sql}, slice(segments, 1, n_segments)) AS pattern",
        )
    )


def _canonicalize_url(url_column: str) -> Column:
    """Normalize a URL to ``host/segment/segment``, or null if it has no host.

    Empty labels, empty segments and a leading ``*.`` are removed.
    """
    host = regexp_replace(
        lower(regexp_extract(url_column, _URL_PATTERN, 1)), r"\A[*.]+|\.(?=\.|\z)", ""
    )
    path = regexp_replace(
        rtrim(regexp_extract(url_column, _URL_PATTERN, 2), lit(" \t\r\n")),
        r"/(?=/|\z)",
        "",
    )
    return concat(nullif(host, lit("")), path)


def _extract_host_labels(canonical: str) -> Column:
    return split(substring_index(canonical, "/", 1), r"\.")


def _extract_path_segments(canonical: str) -> Column:
    return regexp_extract_all(canonical, lit("/([^/]+)"), 1)
