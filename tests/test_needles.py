"""Test search and redaction on texts with thousands of distinct secrets. All credentials are synthetic."""

import json
import random
import time

import pytest

import leaksift
from leaksift.functions import needles
from leaksift.functions.sqltext import let
from leaksift.operators.json_documents import leaf_findings, scrub_json
from leaksift.operators.redact import scrub_threads
from tests.support import model
from tests.support.frames import assert_rows_equal, create_df, rows, create_text_df

TOKENS = [f"ghp_{model.fingerprint(str(i))[:36]}" for i in range(20_000)]


@pytest.fixture
def in_seconds(spark):
    """Assert that the test takes under 90 seconds. Work quadratic in the secret count would take several minutes."""
    start_time = time.monotonic()
    yield
    assert time.monotonic() - start_time < 90


@pytest.fixture
def always_in_one_pass(monkeypatch):
    monkeypatch.setattr(needles, "FEW", 0)


def test_single_pass_search_handles_nested_overlapping_long_and_absent_needles(spark):
    rng = random.Random(1)
    cases = [("", ["a"]), ("a", [])]
    expected = []
    for weights in [(1, 1, 1, 1), (90, 1, 1, 0)] * 10:
        text = "".join(rng.choices("abé\0", weights, k=rng.choice([40, 300, 5000])))
        cases.append(
            (
                text,
                [
                    "c",
                    *(
                        text[rng.randrange(len(text)) :][: rng.randint(1, 150)]
                        for _ in range(12)
                    ),
                ],
            )
        )
    for text, strings in cases:
        utf8, literals = text.encode(), sorted({string.encode() for string in strings})
        positions = (
            (i, pos)
            for pos in range(len(utf8))
            for i, literal in enumerate(literals)
            if utf8.startswith(literal, pos)
        )
        occurrences = [
            {"needle_no": i, "start": pos, "stop": pos + len(literals[i])}
            for i, pos in sorted(positions)
        ]
        expected.append(
            (
                occurrences,
                [
                    utf8.index(literal) if literal in utf8 else None
                    for literal in literals
                ],
            )
        )
    search_expr = let(
        sought=needles.in_order("strings"),
        found=needles.find_occurrences("text", "sought"),
        result=f"named_struct('found', sort_array(found), 'firsts', {needles.first_occurrence_offsets('found', 'sought')})",
    )
    result_df = create_df(
        spark, cases, "text string, strings array<string>"
    ).selectExpr(f"inline(array({search_expr}))")
    assert rows(result_df) == expected


def test_extracts_contexts_from_line_with_many_secrets(spark, in_seconds):
    line = "".join(f"é {token}, " for token in TOKENS)
    masked = ("é " + "*" * 40 + ", ") * len(TOKENS)
    findings_df = leaksift.finding_context(
        create_text_df(spark, [f"first\n{line}"]), "text", [], with_lead_out=True
    ).drop("rule_id")
    offsets = range(2, len(line), 44)
    assert_rows_equal(
        findings_df,
        [
            (2, pos + 1, 2, masked[max(pos - 40, 0) : pos], masked[pos + 40 : pos + 80])
            for pos in offsets
        ],
    )


def test_scans_and_redacts_json_document_with_many_secrets(spark, in_seconds):
    def build_document(tokens):
        return {"keys": [{f"x{token}": token} for token in tokens]}

    df = create_text_df(spark, [json.dumps(build_document(TOKENS))])
    masked = list(map(model.mask, TOKENS))
    findings_df = (
        leaf_findings(df, "text", [])
        .selectExpr("inline(findings)")
        .select("json_path", "match_redacted")
    )
    assert_rows_equal(
        findings_df, [(f"/keys/{i}/x{token}", token) for i, token in enumerate(masked)]
    )
    assert json.loads(scrub_json(df, "text").first().text) == build_document(masked)


def test_redacts_thread_with_many_secrets(spark, in_seconds):
    def build_thread(tokens):
        return tokens[-1], [
            (f"{token} replaces x{tokens[i - 1]}",) for i, token in enumerate(tokens)
        ]

    df = create_df(
        spark,
        [build_thread(TOKENS)],
        "subject string, replies array<struct<body string>>",
    )
    assert_rows_equal(
        scrub_threads(df, ["subject"], "replies", "body"),
        [build_thread(list(map(model.mask, TOKENS)))],
    )
