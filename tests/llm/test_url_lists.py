"""Tests for URL blocklists and allowlists. All URLs and list entries are synthetic."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from cotally.llm.url_lists import build_validity_intervals, with_verdicts
from tests.llm.support import (
    LARGE_SCALE_SETTINGS,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import configured, create_df, collect_sorted_rows

ENTRIES_SCHEMA = "list_name string, pattern string, dated_at timestamp, listed boolean"
CAPTURES_SCHEMA = "number int, url string, fetched_at timestamp"


def day_to_timestamp(day: float | None) -> datetime | None:
    return (
        None
        if day is None
        else datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(days=day)
    )


def intervals_of(spark, entries):
    rows = [
        (name, pattern, day_to_timestamp(day), listed)
        for name, pattern, day, listed in entries
    ]
    return build_validity_intervals(
        with_conflicting_columns(
            create_df(spark, rows, ENTRIES_SCHEMA), "before", "valid_to"
        )
    )


def create_captures_df(spark, fetches):
    return create_df(
        spark,
        [(i, url, day_to_timestamp(day)) for i, (url, day, *_) in enumerate(fetches)],
        CAPTURES_SCHEMA,
    )


def test_builds_validity_intervals_from_entries(spark):
    history = [
        (1, False),
        (2, True),
        (2, True),
        (40, True),
        (50, False),
        (60, True),
        (60, False),
        (90, True),
    ]
    incomplete_entries = [
        (None, "a.test", 3, False),
        ("bad", None, 3, True),
        ("bad", "/a", 3, True),
    ]
    entries = [
        ("bad", "HTTP://*.A.test./", *event)
        for event in [*history, (None, False), (3, None)]
    ] + incomplete_entries
    day_exprs = ("bigint(valid_from) DIV 86400", "bigint(valid_to) DIV 86400")
    intervals_df = intervals_of(spark, entries).selectExpr("pattern", *day_exprs)
    assert collect_sorted_rows(intervals_df) == [
        ("a.test", 2, 50),
        ("a.test", 90, None),
    ]


def test_most_specific_active_entry_takes_precedence(spark):
    entries = [
        *[
            ("bad", "a.test", 10, True),
            ("bad", "a.test", 20, False),
            ("good", "a.test/docs", 12, True),
        ],
        *[
            ("bad", "a.test/docs/old", 0, True),
            ("bad", "b.test", 0, True),
            ("good", "b.test", 0, True),
        ],
    ]
    cases = [
        *[
            ("http://a.test", 9.99, False, 0),
            ("http://a.test", 10, True, 1),
            ("http://a.test", 20, False, 0),
        ],
        *[
            (" https://me@WWW.A.test:8080/x?to=/docs#y", 15, True, 1),
            ("http://aa.test/", 15, False, 0),
        ],
        *[
            ("a.test/docs/new", 11, True, 1),
            ("a.test//docs/new", 15, False, 2),
            ("a.test/docsx", 15, True, 1),
        ],
        *[
            ("a.test/Docs", 15, True, 1),
            ("a.test/docs/old" + "/x" * 100_000, 15, True, 3),
            ("b.test", 1, False, 2),
        ],
        *[
            ("http://c.test/a.test", 15, False, 0),
            (None, 15, False, 0),
            ("", 15, False, 0),
            ("a.test", None, False, 0),
        ],
        *[("http://a.test", 10, True, 1)] * 2,
    ]
    captures_df = with_conflicting_columns(
        create_captures_df(spark, cases), "blocked", "pattern", "address", "fetched"
    )
    verdicts_df = with_verdicts(
        captures_df, intervals_of(spark, entries), allow_lists=["good"]
    )
    expected = [(i, *case[2:], "address") for i, case in enumerate(cases)]
    assert (
        collect_sorted_rows(
            verdicts_df.select("number", "blocked", "n_active", "address")
        )
        == expected
    )
    assert "Python" not in get_executed_plan(
        verdicts_df
    ) and "NestedLoop" not in get_executed_plan(verdicts_df)


def test_skewed_host_with_long_history_matches_event_replay(spark):
    rng = random.Random(5)
    days = rng.sample(range(-3_000, 3_000), 400)
    entries = [
        (rng.choice("xy"), "hot.test", day, rng.random() < 0.5) for day in sorted(days)
    ]
    fetches = [
        (f"hot.test/{i}", rng.choice(days) + rng.choice([-1, 0, 0.5]))
        for i in range(500)
    ]
    with configured(spark, LARGE_SCALE_SETTINGS):
        verdicts_df = with_verdicts(
            create_captures_df(spark, fetches), intervals_of(spark, entries)
        )
        actual = collect_sorted_rows(verdicts_df.select("number", "n_active"))
    expected_states = (
        {
            name: listed
            for name, _, entry_day, listed in entries
            if entry_day <= fetch_day
        }
        for _, fetch_day in fetches
    )
    assert actual == [
        (i, sum(state.values())) for i, state in enumerate(expected_states)
    ]


@pytest.mark.parametrize(
    "fetches, entries", [([], [("bad", "a.test", 0, True)]), ([("a.test", 1)], [])]
)
def test_empty_tables_block_nothing(spark, fetches, entries):
    verdicts_df = with_verdicts(
        create_captures_df(spark, fetches), intervals_of(spark, entries)
    )
    assert [row.blocked for row in verdicts_df.collect()] == [False] * len(fetches)
