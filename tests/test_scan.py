"""Tests for secret detection with the built-in rules. All credentials are made up for the tests."""

import time

import pytest

import leaksift
from leaksift import BUILTIN
from leaksift.operators.scan import profile_text_columns, quarantine
from leaksift.sources.rule_packs import read_pack
from tests.support import model
from tests.support.frames import assert_rows_equal, rows, create_text_df


def test_scan_matches_reference_model_for_distinct_and_duplicate_assignments(spark):
    dump = "".join(
        f"token={model.fingerprint(str(i % 2000))[: 20 + i % 3]}\n" for i in range(3000)
    )
    expected = model.findings(dump)
    findings_df = leaksift.scan(
        create_text_df(spark, [dump]), "text", [], fields=list(expected[0])
    )
    assert_rows_equal(findings_df, [tuple(finding.values()) for finding in expected])


def test_stored_v1_pack_includes_builtin_rules(spark, data_dir):
    assert {rule.behaviour for rule in BUILTIN} <= {
        rule.behaviour for rule in read_pack(spark, data_dir, "v1")
    }
