"""Unoptimised pure-Python reference implementation of the scanner, used to verify the Spark expressions."""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from leaksift import BUILTIN, Rule, RulePack


@dataclass(frozen=True)
class Match:
    rule: Rule
    start: int
    matched: str
    secret: str


def entropy(value: str) -> float:
    encoded = value.encode()
    return -sum(
        count / len(encoded) * math.log2(count / len(encoded))
        for count in Counter(encoded).values()
    )


def mask(value: str) -> str:
    return "*" * len(value) if len(value) <= 8 else f"{value[:4]}********{value[-4:]}"


def fingerprint(secret: str) -> str:
    return hashlib.sha256(secret.encode()).hexdigest()


def matches(text: str | None, pack: RulePack = BUILTIN) -> list[Match]:
    lowered = (text or "").encode().lower()
    rules = [
        rule
        for rule in pack
        if not rule.keywords
        or any(k.encode().lower() in lowered for k in rule.keywords)
    ]
    candidates = [
        Match(
            rule,
            match.start(),
            match.group(),
            match.group(rule.secret_group) or match.group(),
        )
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
    ]
    return [
        match
        for match in candidates
        if entropy(match.secret) >= (match.rule.min_entropy or 0) - 1e-12
    ]


def find_reported_matches(text: str | None, pack: RulePack = BUILTIN) -> list[Match]:
    candidates = matches(text, pack)
    specific_secrets = {
        match.secret for match in candidates if not match.rule.is_generic
    }
    return [
        match
        for match in candidates
        if not (
            match.rule.is_generic
            and any(secret in match.secret for secret in specific_secrets)
        )
    ]


def find_secrets(text: str | None, pack: RulePack = BUILTIN) -> set[str]:
    return {match.secret for match in matches(text, pack)}


def spans(text: str, needles: Iterable[str]) -> list[list[int]]:
    matched_needles = [needle for needle in needles if needle in text]
    match_spans = [
        [match.start(), match.start() + len(needle)]
        for needle in matched_needles
        for match in re.finditer(f"(?={re.escape(needle)})", text)
    ]
    merged: list[list[int]] = []
    for start, stop in sorted(match_spans):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged


def redact(
    text: str | None, needles: Iterable[str], hide: Callable[[str], str] = mask
) -> str | None:
    for start, stop in reversed(spans(text or "", needles)):
        text = text[:start] + hide(text[start:stop]) + text[stop:]
    return text


def findings(text: str | None, pack: RulePack = BUILTIN) -> list[dict]:
    secrets = find_secrets(text, pack)
    return [
        {
            "rule_id": match.rule.rule_id,
            "description": match.rule.description,
            "match_redacted": redact(match.matched, secrets),
            "start_offset": text.encode().index(match.matched.encode()),
            "exact_offset": len(text[: match.start].encode()),
            "entropy": entropy(match.secret),
            "fingerprint": fingerprint(match.secret),
            "masked": mask(match.secret),
        }
        for match in find_reported_matches(text, pack)
    ]
