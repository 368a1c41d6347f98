"""Tests for rule packs supplied as data. All credentials are made up for the tests."""

import random
import re

import pytest
import regex
from pyspark.sql.functions import col, regexp_extract_all

import leaksift
from leaksift import BUILTIN, PROVIDERS, InvalidRuleError, Rule, RulePack
from leaksift.operators.encoded import scan_html
from leaksift.operators.redact import scrub_threads
from leaksift.operators.rule_tuning import (
    mask_collisions,
    rule_hit_counts,
    rule_overlap,
    validate_rules,
)
from leaksift.operators.unknown_tokens import high_entropy_tokens
from leaksift.rules.spelling import fits_jvm_stack, to_jvm
from tests.support import model
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    rows,
    create_table_df,
    create_text_df,
)

EDGE_CASE_RULES = [
    Rule(
        "acme",
        r"\bacme_[A-Za-z0-9]{8,}\b",
        keywords=("ACME_",),
        description='it\'s ${env:HOME} \\ "é"',
    ),
    Rule("acme", r"(?i)(acme)corp=(\w{6,})", secret_group=2, keywords=("acmecorp",)),
    Rule("prefix-of-another-keyword", r"acme\w", keywords=("acme",)),
    Rule("overlapping-keyword", r"rp=\w+", keywords=("mecorp",)),
    Rule(
        "keyword-elsewhere",
        r"Bearer (\S{8,})",
        secret_group=1,
        min_entropy=3.5,
        keywords=("header:", "[é]"),
    ),
    Rule("optional-group", r"pin(?:=(\d*))?;", secret_group=1),
    Rule("empty-keyword", r"é+\B", keywords=("",)),
    Rule("Loose-Entropy", r"'([^']{9,})'", secret_group=1, keywords=("'",)),
    Rule("aws-near-header", BUILTIN.rules[0].pattern, keywords=("header:",)),
]
EDGE_CASE_PACK = RulePack("odd", [*EDGE_CASE_RULES, *BUILTIN])
# Each pattern repeats a variable-length group, which the JVM regex engine can only match recursively.
DEEP_RULES = [
    Rule(
        "deep",
        r"(?i)acme_((?:[a-z]|\d+)+)",
        secret_group=1,
        min_entropy=2.0,
        keywords=("acme_",),
    ),
    Rule("deep-always", r"pin(?:=12|;|é)+"),
]
DEEP_PACK = RulePack("deep", [*BUILTIN, *DEEP_RULES, EDGE_CASE_RULES[1]])


def extract_jvm_matches(spark, cases):
    df = create_df(
        spark,
        [(pattern, to_jvm(pattern), text) for pattern, text in cases],
        "pattern string, jvm string, text string",
    )
    return df.select("pattern", "text", regexp_extract_all("text", col("jvm"), 0))


def test_jvm_translated_patterns_preserve_perl_semantics(spark):
    patterns = [
        r"\bab",
        r"\bab?c",
        r"\ba+",
        r"(?i)\bAB|c",
        r"b\b",
        r"\Bb",
        r"\b-",
        "a.b",
        "c$",
        "(?m)^a",
        "a{b",
        "[]a]+",
    ]
    patterns += [
        r"[a&\&b]+",
        "[a[]+",
        r"(?P<my_name>a)b",
        r"a(?:.|\n)+?c",
        r"\141\0",
        "(?i)k",
        r"[^\]\s]{3}",
    ]
    texts = ["ab éab _ab abé ac", "a\rb a\u2028b\na{b-\nabc\n", "a&]][[ a\0 \u212a K"]
    cases = [(pattern, text) for pattern in patterns for text in texts]
    expected = [
        (p, text, [match.group() for match in re.finditer(p, text, re.ASCII)])
        for p, text in cases
    ]
    assert_rows_equal(extract_jvm_matches(spark, cases), expected)


def test_repeated_groups_match_megabyte_sized_tokens(spark):
    tokens = {
        r"tok_(?:[a-z]|\d)+": "tok_" + "x1" * 500_000,
        "(?:ab|cd)+": "abcd" * 250_000,
        r"<(?:[^>]|\s)+>": "<" + "x🔑" * 200_000 + ">",
        "(?:e|fg)+": "efg" * 350_000,
        r"#(h|i)+\b": "#" + "hi" * 500_000,
        "~.{1,900000}": "~" + "x🔑" * 200_000,
    }
    assert [fits_jvm_stack(pattern) for pattern in tokens] == [True] * 3 + [False] * 3
    pack = RulePack(
        "repeats",
        [
            Rule(pattern, pattern, keywords=(token[:3],))
            for pattern, token in tokens.items()
        ],
    )
    findings_df = leaksift.scan(
        create_text_df(spark, tokens.values()),
        "text",
        [],
        pack,
        fields=["rule_id", "fingerprint"],
    )
    assert_rows_equal(
        findings_df,
        [(pattern, model.fingerprint(token)) for pattern, token in tokens.items()],
    )


def test_scan_supports_large_pack_including_rules_without_keywords(spark):
    rules = [
        Rule(f"r{i}", rf"\bv{i}_\d{{8}}", keywords=(f"v{i}_",) if i >= 300 else ())
        for i in range(3000)
    ]
    pack = RulePack("large", rules)
    findings_df = leaksift.scan(
        create_text_df(spark, ["v7_12345678 v2999_12345678", "v12_1"]),
        "text",
        ["id"],
        pack,
    )
    assert_rows_equal(findings_df.select("id", "rule_id"), [(0, "r7"), (0, "r2999")])


def test_load_pack_raises_on_invalid_or_missing_pack_while_validation_reports_status(
    spark,
):
    rules_df = create_table_df(
        spark,
        "rule_packs",
        [
            {
                "pack": "good",
                "rule_id": "a",
                "pattern": "a+",
                "secret_group": 0,
                "keywords": [None, "a"],
            },
            {"pack": "bad", "rule_id": "a", "pattern": "a+", "secret_group": 0},
            {"pack": "bad", "rule_id": "a", "pattern": "(a", "secret_group": 0},
        ],
    )
    assert leaksift.load_pack(rules_df, "good").rules == (
        Rule("a", "a+", keywords=("a",)),
    )
    with pytest.raises(InvalidRuleError, match=r"a \(bad_pattern\)"):
        leaksift.load_pack(rules_df, "bad")
    with pytest.raises(InvalidRuleError, match="no rules"):
        leaksift.load_pack(rules_df, "absent")
    expected = [
        ("good", "ok", False),
        ("bad", "ok", True),
        ("bad", "bad_pattern", True),
    ]
    assert_rows_equal(
        validate_rules(rules_df).select("pack", "status", "repeated_id"), expected
    )


def test_duplicate_rule_ids_are_separate_in_hit_counts_and_merged_in_overlap(spark):
    pack = RulePack(
        "p",
        [
            Rule("b", "xy", rule_key=1),
            Rule("b", "x[yz]", rule_key=2),
            Rule("A-generic", "x."),
            Rule("silent", "q"),
        ],
    )
    df = create_df(
        spark,
        [(1, "xy xy xz"), (1, "xy xy xz"), (2, "xy x!"), (3, None)],
        "id bigint, text string",
    )
    assert_rows_equal(
        rule_hit_counts(df, "text", "id", pack),
        [
            (1, "b", 3, 2, 1, 1.0),
            (2, "b", 4, 2, 2, 1.0),
            (None, "A-generic", 1, 1, 1, 1.0),
            (None, "silent", 0, 0, 0, None),
        ],
    )
    assert_rows_equal(
        rule_overlap(df, "text", "id", pack), [("A-generic", "b", 3, 4, 3)]
    )
