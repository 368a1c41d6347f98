"""Tests for the SQL interface and the detector registry. All credentials are made up for the tests."""

import pytest

import leaksift
from leaksift import Rule, RulePack
from tests.support.frames import assert_rows_equal, create_df, rows


@pytest.fixture(scope="module", autouse=True)
def registered_twice(spark):
    leaksift.register(spark)
    leaksift.register(spark)


def test_enrich_findings_does_not_add_or_drop_rows(spark):
    pack = RulePack(
        "twice", [Rule("a", "x", provider="first"), Rule("a", "y", provider="second")]
    )
    findings_df = create_df(spark, [("a",), ("A",), (None,)], "rule_id string")
    assert_rows_equal(
        leaksift.enrich_findings(findings_df, pack),
        [("a", "first", None), ("A", None, None), (None, None, None)],
    )
