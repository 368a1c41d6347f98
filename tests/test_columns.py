"""Test masking, entropy and confidence scoring of individual values. All credentials are synthetic."""

import pytest

import leaksift
from tests.support.frames import assert_rows_equal, create_df, rows, create_text_df


def test_entropy_threshold_is_inclusive(spark):
    # Byte counts of 9, 3, 3 and nine 1s give exactly 3 bits of entropy, despite inexact intermediate logarithms.
    values = ["abcdefgh", "aaaaaaaaabbbcccdefghijkl", "abcdefga", None]
    scored_df = leaksift.entropy_score(
        create_text_df(spark, values), "text", min_entropy=3
    )
    assert_rows_equal(
        scored_df.select("id", "is_high"), enumerate([True, True, False, None])
    )


def test_confidence_tiers(spark):
    cases = [
        ("generic-api-key", 2.0, 0.3),
        ("generic-api-key", 3.0, 0.3),
        ("generic-api-key", 4.0, 0.525),
        ("generic-api-key", 4.5, 0.6375),
        ("generic-api-key", 6.0, 0.75),
        ("generic-api-key", float("inf"), 0.75),
        ("generic-api-key", float("nan"), None),
        ("High-ENTROPY ", None, None),
        ("aws-generic", 4.0, 0.525),
        ("GitHub-PAT", None, 0.95),
        ("outlaws", 1.0, 0.95),
        ("acme-token", None, 0.85),
        ("", 4.0, 0.85),
        (None, 4.0, None),
    ]
    scored_df = leaksift.confidence_score(
        create_df(spark, cases, "rule_id string, entropy double, expected double")
    )
    assert_rows_equal(
        scored_df.select("expected", "confidence"),
        [(expected, expected) for *_, expected in cases],
    )
