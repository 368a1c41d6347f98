"""Tests for redacting text, threads and archives. All credentials are made up for the tests."""

from datetime import date

import pytest

import leaksift
from leaksift import Rule, RulePack
from leaksift.operators.archive import ArchiveScrub
from leaksift.operators.purge import TextTable, purge_known_secrets
from leaksift.operators.redact import scrub_threads
from tests.support.frames import assert_rows_equal, create_df, create_text_df

ARCHIVE_SCHEMA = "id bigint, message string, day date"
FIRST, SECOND = date(2025, 3, 1), date(2025, 3, 2)


def create_archive_scrub(spark, tmp_path, pack=leaksift.BUILTIN):
    return ArchiveScrub(
        spark,
        str(tmp_path / "archive"),
        ARCHIVE_SCHEMA,
        "message",
        "day",
        str(tmp_path / "journal"),
        pack,
    )


def test_archive_scrub_recovers_from_crash_and_is_idempotent(spark, tmp_path):
    # This rule also matches the digits left visible after masking, so redacting twice would change the output.
    pack = RulePack("digits", [Rule("digits", r"\d{4,}")])
    archive_path = str(tmp_path / "archive")
    create_df(
        spark, [(1, "1234567890", FIRST), (2, "0987654321", SECOND)], ARCHIVE_SCHEMA
    ).write.parquet(archive_path, None, "day")
    create_archive_scrub(spark, tmp_path, pack).stage()
    # Simulate the worst-case crash: a partition's old files are deleted but not yet replaced.
    for path in (tmp_path / "archive" / f"day={FIRST}").iterdir():
        path.unlink()
    create_archive_scrub(spark, tmp_path, pack).run()
    create_archive_scrub(spark, tmp_path, pack).run()
    assert_rows_equal(
        spark.read.parquet(archive_path),
        [(1, "1234********7890", FIRST), (2, "0987********4321", SECOND)],
    )
