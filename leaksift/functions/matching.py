"""SQL expressions that evaluate a set of rules against a single text.

Rules with pattern hints or without keywords are inlined in the expression, so their patterns are
compiled once per task. The rest are indexed by keyword: a single pass selects the few candidate
rules for each text, so a pack of hundreds of rules costs little more than a pack of ten.
Everything runs in the JVM except the rules handled by :mod:`~leaksift.functions.linear_rules`.
"""

from collections.abc import Sequence

from leaksift.functions import keywords, linear_rules, scoring
from leaksift.functions.linear_rules import runs_on_jvm
from leaksift.functions.shortcuts import PREFILTER_PATTERN, SHORTCUTS, PatternHints
from leaksift.functions.sqltext import any_of, constant, let, running_total, string
from leaksift.rules import BUILTIN, Rule
from leaksift.rules.spelling import to_jvm

MATCH_TYPE = "struct<rule_no int, matched string, secret string, entropy double, exact_offset int>"
MATCHES_TYPE = f"array<{MATCH_TYPE}>"

# Every match of a built-in pattern contains one of that rule's keywords, so the keyword check can be skipped.
_IMPLIED_KEYWORDS = {rule.pattern: set(rule.keywords) for rule in BUILTIN}


def may_match(text: str, rules: Sequence[Rule]) -> str:
    """Build a cheap prefilter with no false negatives. It uses no lambdas, so it supports codegen."""
    if any(rule.is_always_tried for rule in linear_rules.linear_rules(rules)):
        return f"({text} IS NOT NULL)"
    pattern_hints = [
        SHORTCUTS[rule.pattern] for rule in rules if rule.pattern in SHORTCUTS
    ]
    if all(hints.literals for hints in pattern_hints):
        conditions = [_has_literal(text, hints) for hints in pattern_hints]
    else:
        conditions = [f"{text} RLIKE {string(PREFILTER_PATTERN)}"]
    conditions += [
        _rule_matches(text, rule)
        for rule in rules
        if _is_inline(rule) and rule.pattern not in SHORTCUTS
    ]
    if indexed_keywords := [
        keyword for rule in rules if not _is_inline(rule) for keyword in rule.keywords
    ]:
        conditions.append(keywords.has_keyword(text, indexed_keywords))
    return any_of(conditions)


def has_match(text: str, rules: Sequence[Rule]) -> str:
    """Check whether :func:`matches` finds anything, stopping at the first matching rule; null for null input."""
    simple_rules = [
        rule
        for rule in rules
        if _is_inline(rule) and rule.min_entropy is None and not _marker(rule)
    ]
    conditions = [_rule_matches(text, rule) for rule in simple_rules]
    if remaining_rules := [rule for rule in rules if rule not in simple_rules]:
        conditions.append(f"size({matches(text, remaining_rules)}) > 0")
    return (
        f"IF({text} IS NULL, NULL, {may_match(text, rules)} AND {any_of(conditions)})"
    )


def matches(text: str, rules: Sequence[Rule], with_offsets: bool = False) -> str:
    """Find each rule's leftmost, non-overlapping matches that meet its entropy threshold.

    The result is an array of structs (empty for a null text) with these fields:

    - ``rule_no``: the rule's index in ``rules``.
    - ``matched`` and ``secret``: raw text, which must not leave the task.
    - ``entropy``: the secret's entropy, computed only if the rule is generic or has an entropy threshold.
    - ``exact_offset``: the 0-based byte offset of the match, if ``with_offsets`` is set.
    """
    thresholds = constant([rule.min_entropy for rule in rules], "array<double>")
    needs_entropy = constant(
        [rule.is_generic or rule.min_entropy is not None for rule in rules],
        "array<boolean>",
    )
    markers = constant(list(map(_marker, rules)), "array<string>")
    offsets_from_gaps = match_offsets("attempt.gaps", "attempt.found")
    match_structs = let(
        offsets=(
            f"coalesce(attempt.offsets, {offsets_from_gaps})"
            if with_offsets
            else "cast(NULL AS array<int>)"
        ),
        result=f"""
            transform(
                transform(attempt.found, (matched, match_no) ->
                    IF(attempt.captured[match_no] != '', attempt.captured[match_no], matched)),
                (secret, match_no) -> named_struct(
                    'rule_no', attempt.rule_no,
                    'matched', attempt.found[match_no],
                    'secret', secret,
                    'entropy', IF({needs_entropy}[attempt.rule_no], {scoring.entropy("secret")}, NULL),
                    'exact_offset', offsets[match_no]))""",
    )
    return f"""
        filter(
            flatten(transform({_evaluate_rules(text, rules, with_offsets)}, attempt -> {match_structs})),
            candidate -> contains(candidate.matched, {markers}[candidate.rule_no])
                AND coalesce({scoring.meets_entropy_threshold("candidate.entropy", f"{thresholds}[candidate.rule_no]")}, true))"""


def match_offsets(gaps: str, matched_texts: str) -> str:
    """Compute the byte offset of each match from the matches and the text segments around them."""
    return let(
        advances=f"""
            transform({matched_texts}, (matched, match_no) ->
                octet_length({gaps}[match_no]) + coalesce(octet_length(get({matched_texts}, match_no - 1)), 0))""",
        result=running_total("advances"),
    )


def _evaluate_rules(text: str, rules: Sequence[Rule], with_offsets: bool) -> str:
    """Build an array with one :func:`_evaluate_rule` struct per candidate rule for the text."""
    inline_exprs = []
    keywords_by_rule = {}
    linear_indices = []
    result_arrays = []
    for rule_index, rule in enumerate(rules):
        if _is_inline(rule):
            search_text = _searchable_text(text, rule)
            regex = string(_jvm_regex(rule))
            rule_result = _evaluate_rule(
                search_text,
                str(rule_index),
                regex,
                str(rule.secret_group),
                with_offsets,
            )
            inline_exprs.append(f"IF({_rule_matches(text, rule)}, {rule_result}, NULL)")
        elif runs_on_jvm(rule):
            keywords_by_rule[rule_index] = rule.keywords
        else:
            linear_indices.append(rule_index)
    if inline_exprs:
        result_arrays.append(
            f"filter(array({', '.join(inline_exprs)}), attempt -> attempt IS NOT NULL)"
        )
    if keywords_by_rule:
        regex = (
            constant([_jvm_regex(rule) for rule in rules], "array<string>")
            + "[rule_no]"
        )
        group = (
            constant([rule.secret_group for rule in rules], "array<int>") + "[rule_no]"
        )
        candidates = keywords.triggered_rules(f"coalesce({text}, '')", keywords_by_rule)
        result_arrays.append(
            f"transform({candidates}, rule_no -> {_evaluate_rule(text, 'rule_no', regex, group, with_offsets)})"
        )
    if linear_indices:
        rule_result = f"""named_struct(
            'rule_no', {constant(linear_indices, "array<int>")}[search.place],
            'found', search.found,
            'captured', search.captured{", 'gaps', array(''), 'offsets', search.offsets" * with_offsets})"""
        result_arrays.append(
            f"transform({linear_rules.search(text, rules)}, search -> {rule_result})"
        )
    return f"concat({', '.join(result_arrays)})"


def _evaluate_rule(
    text: str, rule_index: str, regex: str, group: str, with_offsets: bool
) -> str:
    """Extract a rule's full matches, their secret groups and, if offsets are needed, the text between them."""
    offset_fields = (
        f", 'gaps', split({text}, {regex}), 'offsets', cast(NULL AS array<int>)"
        if with_offsets
        else ""
    )
    return f"""
        named_struct(
            'rule_no', {rule_index},
            'found', regexp_extract_all({text}, {regex}, 0),
            'captured', IF({group} = 0, NULL, regexp_extract_all({text}, {regex}, {group})){offset_fields})"""


def _is_inline(rule: Rule) -> bool:
    return rule.pattern in SHORTCUTS or rule.is_always_tried and runs_on_jvm(rule)


def _marker(rule: Rule) -> str:
    return SHORTCUTS.get(rule.pattern, PatternHints()).marker


def _rule_matches(text: str, rule: Rule) -> str:
    """Check whether the rule applies to the text and its pattern matches, cheapest condition first."""
    hints = SHORTCUTS.get(rule.pattern, PatternHints())
    conditions = [_has_literal(text, hints)] if hints.literals else []
    conditions.append(
        f"{_searchable_text(text, rule)} RLIKE {string(_jvm_regex(rule))}"
    )
    if not rule.is_always_tried and set(rule.keywords) != _IMPLIED_KEYWORDS.get(
        rule.pattern
    ):
        conditions.append(keywords.has_keyword(text, rule.keywords))
    return "(" + " AND ".join(conditions) + ")"


def _has_literal(text: str, hints: PatternHints) -> str:
    return any_of(f"contains({text}, {string(literal)})" for literal in hints.literals)


def _jvm_regex(rule: Rule) -> str:
    return SHORTCUTS.get(rule.pattern, PatternHints()).regex or to_jvm(rule.pattern)


def _searchable_text(text: str, rule: Rule) -> str:
    """Truncate the text to the part in which the rule can match.

    Otherwise, each private key header after the last footer triggers a failed scan to the end of
    the text, which takes quadratic time on a file with many headers.
    """
    closing_pattern = SHORTCUTS.get(rule.pattern, PatternHints()).closing
    prefix_regex = string(rf"(?s)\A.*{closing_pattern}")
    return f"regexp_extract({text}, {prefix_regex}, 0)" if closing_pattern else text
