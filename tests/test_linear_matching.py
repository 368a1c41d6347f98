"""Test rules prone to catastrophic backtracking (ReDoS) and team-defined rules. All tokens are synthetic."""

import random
import re
import sys
import time
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex

import leaksift
from leaksift import BUILTIN, PROVIDERS, Rule, RulePack
from leaksift.functions.linear_rules import linear_rules
from leaksift.operators.team_rules import scan_team_rules
from leaksift.rules.ambiguity import is_safe_on_jvm
from leaksift.rules.spelling import to_python
from tests.support import model
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    read_folder_text,
    create_text_df,
)

AMBIGUOUS_RULE = Rule("ambiguous", r"tok_(?:[a-z]|[a-z0-9]{2})+!", keywords=("tok_",))
REDOS_PATTERNS = [
    AMBIGUOUS_RULE.pattern,
    "tok_(?:a|aa){1,60}!",
    "tok_(a+)+!",
    "tok_[a-z]+[a-z]+[a-z]+!",
    "[a-z]+!",
    "a.*?!",
    "tok_" + "a?" * 40 + "!",
    "a{0,200}a{0,200}a{0,200}!",
]
NEAR_MISS = "tok_" + "a" * 1_000_000
RULE_SCHEMA = "team string, rule_key bigint, pattern string, secret_group int, min_entropy double, keywords array<string>"


def expected_backtracking_matches(matcher, text, group):
    matches = matcher.finditer(text)
    return [
        (len(text[: match.start()].encode()), match[0], group and match[group] or "")
        for match in matches
    ]


def random_subpattern(
    rng, depth, quantifiers=("", "", "", "+", "+?", "{2}", "{1,3}", "{1,2}?")
):
    """Generate a random subpattern that matches at least one character."""
    if depth and rng.random() < 0.5:
        branches = (
            random_subpattern(rng, depth - 1, quantifiers)
            + rng.choice(["", "", "$", r"\b", random_subpattern(rng, 0, quantifiers)])
            for _ in range(rng.randint(1, 3))
        )
        atom = (
            rng.choice(["(?:", "(", "(", "(?i:", "(?s:", "(?m:"])
            + "|".join(branches)
            + ")"
        )
    else:
        atom = rng.choice(
            [
                "a",
                "b",
                "k",
                ".",
                r"\s",
                r"\S",
                "[^a]",
                "[^k]",
                "é",
                "🔑",
                r"\n",
                r"\r",
                r"\R",
            ]
        )
    return atom + rng.choice(quantifiers)


def test_only_patterns_with_limited_backtracking_are_jvm_safe():
    safe_patterns = [
        r"\bacme_[a-z]{8,}\b",
        r"Bearer (\S{8,})",
        r"'([^']{9,})'",
        r"id-\d+-\d+-\w{4};",
        r"pin(?:=(\d*))?;",
    ]
    assert all(map(is_safe_on_jvm, safe_patterns)) and linear_rules(PROVIDERS) == []
    assert not any(
        map(
            is_safe_on_jvm,
            [*REDOS_PATTERNS, "x(?:.*z)?", "(" * 3000 + "a" + ")" * 3000],
        )
    )


def test_alternation_of_negated_character_classes_matches_their_union():
    assert regex.findall(to_python("[^k]|[^a]"), "kab") == ["k", "a", "b"]


def test_empty_character_class_matches_nothing_without_failing_scan(spark, tmp_path):
    patterns = [
        r"\p{Cs}",
        r"\P{Any}+!",
        r"[\p{Cs}b]+!",
        r"[^\P{Any}a]+!",
        r"a+[^\s\S]",
        r"(?i)[^\d\D]",
    ]
    rules_df = create_df(
        spark,
        [("red", i, pattern, 0) for i, pattern in enumerate(patterns)],
        RULE_SCHEMA,
    )
    files_df = create_df(
        spark, [("red", 0, "aébb!")], "team string, id bigint, body string"
    )
    findings_df = scan_team_rules(files_df, "body", ["id"], rules_df, str(tmp_path))
    assert_rows_equal(findings_df.select("rule_key", "exact_offset"), [(2, 3), (3, 1)])
    pack = RulePack(
        "empty sets", [Rule(str(i), pattern) for i, pattern in enumerate(patterns)]
    )
    assert_rows_equal(
        leaksift.scan(files_df, "body", [], pack, fields=["rule_id", "exact_offset"]),
        [("2", 3), ("3", 1)],
    )


def test_redos_rules_scan_large_near_miss_within_time_limit(spark):
    pack = RulePack("stalling", [Rule(pattern, pattern) for pattern in REDOS_PATTERNS])
    df = create_text_df(spark, [NEAR_MISS, f"{NEAR_MISS}\ntok_aaa!"])
    start_time = time.monotonic()
    expected = [
        (
            1,
            match.rule.rule_id,
            len(NEAR_MISS) + 1 + match.start,
            model.fingerprint(match.secret),
        )
        for match in model.matches("tok_aaa!", pack)
    ]
    assert_rows_equal(
        leaksift.scan(
            df, "text", ["id"], pack, fields=["rule_id", "exact_offset", "fingerprint"]
        ),
        expected,
    )
    assert len(expected) == len(REDOS_PATTERNS) and time.monotonic() - start_time < 60


def test_scan_finds_match_after_large_near_miss(spark):
    rules = [
        Rule("last line", r"(?m)^tok_((?:\w+)+)!\Z", 1),
        Rule("last pass", r"tok_(?:a|aa|(\d\d)){1,1400}!", 1),
    ]
    digits = "12" * 1399 + "34"
    df = create_text_df(spark, [f"{NEAR_MISS}\ntok_{digits}!\n"])
    fields = ["rule_id", "exact_offset", "fingerprint"]
    secrets = {"last line": digits, "last pass": "34"}
    expected = [
        (0, rule_id, len(NEAR_MISS) + 1, model.fingerprint(secret))
        for rule_id, secret in secrets.items()
    ]
    assert_rows_equal(
        leaksift.scan(df, "text", ["id"], RulePack("beyond", rules), fields=fields),
        expected,
    )


def test_ruleset_diff_with_added_redos_rule_matches_diff_of_full_scans(spark):
    df = create_text_df(spark, [NEAR_MISS, f"{NEAR_MISS} tok_ab12cd! tok_x!"])
    new_pack = RulePack("next", [*BUILTIN, AMBIGUOUS_RULE])
    fields = ["rule_id", "match_redacted", "start_offset"]
    scans = (
        leaksift.scan(df, "text", ["id"], pack, fields=fields)
        for pack in (BUILTIN, new_pack)
    )
    before, after = (Counter(findings_df.collect()) for findings_df in scans)
    assert (after - before).total() == 2 and not before - after
    added = [(*row, "added") for row in (after - before).elements()]
    assert_rows_equal(
        leaksift.ruleset_diff(df, "text", ["id"], BUILTIN, new_pack), added
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"max_broadcast_bytes": 0, "block_bytes": 500}],
    ids=["broadcast", "in blocks"],
)
def test_each_team_is_scanned_with_its_own_valid_rules(spark, tmp_path, sizes):
    valid_rules = [
        ("red", 1, r'\b(red_(?:[a-z0-9]+[_-]?)+)"', 1, None, None),
        ("red", 2, r"(?i)(\w+)=(\w+)", 2, 2.0, [None, "PASS"]),
        ("blue", 3, r"(?:red|blue)_\w+$", None, None, []),
        ("", 4, "é+", 0, None, None),
        ("idle", 5, "a", 0, None, None),
        (None, 6, "a", 0, None, None),
    ]
    invalid_rules = [
        ("red", 7, "(a", 0),
        ("red", 8, "a", 1),
        ("blue", 9, "a*", 0),
        ("blue", 10, None, 0),
    ]
    bodies = [
        'é "red_made-up_123" "red_x" Pass=aaaa k=q7Zp2L blue_madeup99\n',
        "k=q7Zp2L",
        "",
        None,
    ]
    files = [
        (team, file_id, body)
        for team in ("red", "blue", "", "Red", None)
        for file_id, body in enumerate(bodies)
    ]
    redos_file = ("red", 9, "red_" + "a" * 2_000)
    findings_df = scan_team_rules(
        create_df(spark, [*files, redos_file], "team string, id bigint, body string"),
        "body",
        ["id"],
        create_df(spark, valid_rules + invalid_rules, RULE_SCHEMA),
        str(tmp_path),
        **sizes,
    )
    packs = [
        (
            team,
            key,
            RulePack(
                "own",
                [
                    Rule(
                        "own",
                        pattern,
                        group or 0,
                        min_entropy,
                        tuple(filter(None, keywords or ())),
                    )
                ],
            ),
        )
        for team, key, pattern, group, min_entropy, keywords in valid_rules
    ]
    expected = [
        (
            team,
            file_id,
            key,
            finding["exact_offset"],
            finding["masked"],
            finding["fingerprint"],
        )
        for team, file_id, body in files
        for rule_team, key, pack in packs
        if team is not None and team == rule_team
        for finding in model.findings(body, pack)
    ]
    assert_rows_equal(findings_df, expected)
    assert {row[2] for row in expected} == {1, 2, 3, 4}
    statuses = ["bad_pattern", "bad_group", "matches_empty", "bad_pattern"]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/rejected"),
        [(*r[:2], s) for r, s in zip(invalid_rules, statuses)],
    )
    assert (
        tmp_path / "findings" / "of_team=red"
    ).is_dir() and "made-up" not in read_folder_text(tmp_path)
