"""Test detection of secrets that are encoded, nested in JSON or split across rows.

All credentials, malformed escapes and malformed JSON are synthetic test data.
"""

import base64
import json
import random
import re

import pytest

from leaksift.functions import decoding
from leaksift.functions.sqltext import apply
from leaksift.operators import json_documents
from leaksift.operators.split_keys import scan_split_private_keys
from leaksift.operators.unknown_tokens import (
    discover_token_prefixes,
    high_entropy_tokens,
)
from leaksift.rules.builtin import PRIVATE_KEY
from tests.support import model
from tests.support.frames import (
    assert_rows_equal,
    timestamp_at,
    rows,
    create_table_df,
    create_text_df,
)


def test_html_is_unescaped_in_one_pass(spark):
    cases = {
        "&quot;&apos;&lt;&gt;&amp;quot;": "\"'<>&quot;",
        "&#65;&#0066;&#x43;&#X04a;&#127;é": "ABCJ\x7fé",
        "&#0;&#128;&#x80;&QUOT;&lt &#65 &&#99999999999;&": "&#0;&#128;&#x80;&QUOT;&lt &#65 &&#99999999999;&",
        "": "",
    }
    assert_rows_equal(
        create_text_df(spark, cases).select(
            "text", apply(decoding.html_unescape, "text")
        ),
        cases.items(),
    )


def test_percent_escapes_are_decoded_in_one_pass(spark):
    cases = {
        "%41%6a%6A%00": "Ajj\0",
        "%2541": "%41",
        "a+b %C3%A9 %4 %%41 %": "a+b %C3%A9 %4 %A %",
    }
    assert_rows_equal(
        create_text_df(spark, cases).select(
            "text", apply(decoding.percent_decode, "text")
        ),
        cases.items(),
    )


def expected_verdict(payload):
    try:
        record = json.loads(payload or "", parse_constant=int)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return "malformed", None, None
    record_id = record.get("id")
    text = record.get("text")
    if (
        type(record_id) is not int
        or not -(2**63) <= record_id < 2**63
        or not isinstance(text, str | None)
    ):
        return "invalid", None, None
    n_findings = len(
        model.find_reported_matches(text and text.encode(errors="replace").decode())
    )
    return "flagged" if n_findings else "clean", record_id, n_findings


def test_jwts_are_classified_by_expiry(spark):
    now = int(timestamp_at().timestamp())
    cases = {
        b'{"exp": %d}' % now: ("expired", now),
        b'{"exp": 1, "sub": "??>>~~", "exp": %d}' % (now + 1): ("unexpired", now + 1),
        b'{"exp": 1.0e9}': ("no_expiry", None),
        b'{"sub": {"exp": 1}}': ("no_expiry", None),
        b'{"exp": 7, "deep": %b}' % (b"[" * 2000 + b"]" * 2000): ("expired", 7),
        b'{"exp": 1234': ("unreadable", None),
        b'{"exp": 1, "a": "\xff"}': ("unreadable", None),
    }
    segments = {
        base64.urlsafe_b64encode(claims).decode().rstrip("="): verdict
        for claims, verdict in cases.items()
    }
    segments["eyJleHAiOjF9A"] = ("unreadable", None)
    tokens = {
        f"eyJhbGciOiJub25lIn0.{segment}.bWFkZS11cA": verdict
        for segment, verdict in segments.items()
    }
    df = create_text_df(
        spark, [*(f"{token} {token}" for token in tokens), *tokens, None]
    )
    expected = [
        (model.fingerprint(token), *verdict, 2) for token, verdict in tokens.items()
    ]
    assert_rows_equal(
        json_documents.jwt_expiry(df.union(df), "text", "id", timestamp_at()), expected
    )


def expected_split_keys(lines):
    for stream_id in {line["stream_id"] for line in lines}:
        stream = [
            line
            for line in lines
            if line["stream_id"] == stream_id and line["message"] is not None
        ]
        stream.sort(key=lambda line: (line["line_no"], line["log_id"]))
        row_by_offset = [
            row_index
            for row_index, line in enumerate(stream)
            for _ in line["message"] + "\n"
        ]
        for match in re.finditer(
            PRIVATE_KEY.pattern, "\n".join(line["message"] for line in stream)
        ):
            first_row = row_by_offset[match.start()]
            last_row = row_by_offset[match.end() - 1]
            if first_row != last_row:
                log_ids = stream[first_row]["log_id"], stream[last_row]["log_id"]
                yield stream_id, *log_ids, last_row - first_row + 1, model.fingerprint(
                    match.group()
                )
