"""Tests for the point-in-time URL filter against a reference that replays the filter list for each capture."""

import random
import time
from urllib.parse import urlsplit

import pytest

from leaksift.llm.url_filter import ACTIONS, judge_captures, validity_intervals
from tests.llm.corpus import (
    add_conflicting_columns,
    filter_and_drop_conflicting_columns,
)
from tests.support.frames import assert_rows_equal, timestamp_at, create_df

pytestmark = pytest.mark.usefixtures("many_partitions")

ENTRY_SCHEMA = (
    "pattern string, action string, listed_at timestamp, expires_at timestamp"
)
CAPTURE_SCHEMA = "url string, fetched_at timestamp"


def expected_filter_decision(url: str, fetched_at, entries: list[tuple]) -> tuple:
    parsed_url = urlsplit(url)
    host_labels = parsed_url.hostname.split(".")
    path_segments = parsed_url.path.split("/")[1:]
    for host in (".".join(host_labels[start:]) for start in range(len(host_labels))):
        for pattern in (
            "/".join([host, *path_segments[:depth]])
            for depth in range(len(path_segments), -1, -1)
        ):
            history = [
                entry
                for entry in entries
                if entry[0] == pattern and entry[2] <= fetched_at
            ]
            latest = max(
                history,
                key=lambda e: (
                    e[2],
                    ACTIONS.index(e[1]),
                    e[3] or timestamp_at(days=999),
                ),
                default=None,
            )
            if (
                latest
                and latest[1] != "remove"
                and (latest[3] is None or fetched_at < latest[3])
            ):
                return latest[1] == "block", pattern, latest[2]
    return False, None, None


def test_filter_decisions_match_python_reference(spark):
    rng = random.Random(1)
    hosts = ["hot.test"] * 4 + ["a.hot.test", "shot.test", "b.a.hot.test"]
    paths = ["", "", "/x", "/x/y", "/xy"]

    def random_url() -> str:
        return rng.choice(hosts) + rng.choice(paths)

    def random_timestamp():
        return timestamp_at(hours=rng.randrange(60))

    entries = [
        (
            random_url(),
            rng.choice(ACTIONS),
            random_timestamp(),
            rng.choice([None, random_timestamp()]),
        )
        for _ in range(150)
    ]
    captures = [(f"https://{random_url()}", random_timestamp()) for _ in range(900)] + [
        ("http://unlisted.test", timestamp_at())
    ]
    intervals_df = validity_intervals(
        add_conflicting_columns(create_df(spark, entries * 2, ENTRY_SCHEMA))
    )
    decisions_df = filter_and_drop_conflicting_columns(
        judge_captures(
            add_conflicting_columns(
                create_df(spark, captures, CAPTURE_SCHEMA), "pattern"
            ),
            intervals_df,
        )
    )
    expected = [
        (*capture, *expected_filter_decision(*capture, entries)) for capture in captures
    ]
    assert_rows_equal(
        decisions_df.select("url", "fetched_at", "blocked", "pattern", "valid_from"),
        expected,
    )


def test_url_normalisation_and_edge_case_rows(spark):
    entries = [
        (" HTTP://Bad.Test./a+b/ ", "Block", timestamp_at()),
        ("[::1]", "block", timestamp_at()),
        ("ok.test", "?", timestamp_at()),
    ]
    entries += [
        (None, "block", timestamp_at()),
        ("/", "block", timestamp_at()),
        ("ok.test", "block", None),
        ("ok.test", None, timestamp_at()),
    ]
    blocked = [
        "bad.test/a+b",
        "https://me@WWW.bad.test:80//a%2Bb/c?d#e",
        "http://[::1]:8/",
        "bad.test/a+b/100%",
    ]
    blocked.append("http://" + "x." * 5_000 + "bad.test/a+b" + "/x" * 50_000)
    allowed = [
        None,
        "",
        "/a+b",
        "bad.test/A+b",
        "bad.test/a%20b",
        "ok.test/?bad.test/a+b",
        "http://bad.test@ok.test/a+b",
    ]
    captures_df = create_df(
        spark,
        [*((url, timestamp_at()) for url in blocked + allowed), (blocked[0], None)],
        CAPTURE_SCHEMA,
    )
    intervals_df = validity_intervals(
        create_df(spark, entries, "pattern string, action string, listed_at timestamp")
    )
    expected = [
        *((url, url in blocked) for url in blocked + allowed),
        (blocked[0], False),
    ]
    assert_rows_equal(
        judge_captures(captures_df, intervals_df).select("url", "blocked"), expected
    )


@pytest.mark.parametrize(
    ("entries", "captures"),
    [([], [("a.test", timestamp_at())]), ([("a.test", "block", timestamp_at())], [])],
)
def test_empty_inputs(spark, entries, captures):
    decisions_df = judge_captures(
        create_df(spark, captures, CAPTURE_SCHEMA),
        validity_intervals(create_df(spark, entries, ENTRY_SCHEMA)),
    )
    assert_rows_equal(decisions_df.select("blocked"), [(False,)] * len(captures))


def test_matches_urls_with_fifty_thousand_path_segments(spark):
    long_url = "x." * 5_000 + "trap.test" + "/x" * 50_000
    start_time = time.monotonic()
    entries = [
        (long_url, "block", timestamp_at()),
        (long_url[:-20_000], "allow", timestamp_at()),
        ("trap.test/x", "block", timestamp_at()),
    ]
    expected = [
        (long_url, long_url),
        (f"a.{long_url}/deeper", long_url),
        (f"{long_url}y", entries[1][0]),
        (long_url[2:], "trap.test/x"),
    ]
    captures_df = create_df(
        spark, [(url, timestamp_at()) for url, _ in expected], CAPTURE_SCHEMA
    )
    decisions_df = judge_captures(
        captures_df, validity_intervals(create_df(spark, entries, ENTRY_SCHEMA))
    )
    assert_rows_equal(decisions_df.select("url", "pattern"), expected)
    assert time.monotonic() - start_time < 60
