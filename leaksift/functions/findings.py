"""SQL expressions that turn the raw matches in a text into findings that are safe to store."""

from collections.abc import Collection, Sequence

from leaksift.functions import linear_rules, masking, matching, needles, scoring
from leaksift.functions.sqltext import Typed, constant, count_up_to, let
from leaksift.rules import RulePack

# All available finding fields and their SQL types. None contains the raw secret.
FIELD_TYPES = {
    "rule_id": "string",
    "rule_no": "int",
    "description": "string",
    "match_redacted": "string",
    "start_offset": "int",
    "exact_offset": "int",
    "entropy": "double",
    "confidence": "double",
    "fingerprint": "string",
    "masked": "string",
}
FINDING_FIELDS = (
    "rule_id",
    "description",
    "match_redacted",
    "start_offset",
    "entropy",
    "confidence",
)
BRIEF_FIELDS = ("rule_id", "match_redacted", "start_offset", "confidence")

# These fields require searching the text or its other secrets. Omitting them allows a much smaller expression.
_FIELDS_REQUIRING_SEARCH = {"start_offset", "match_redacted"}
_BULK_LOOKUP_TYPE = (
    "array<struct<start_offset int, pool array<string>, named array<string>>>"
)


def findings(
    text: str,
    pack: RulePack,
    fields: Sequence[str] = FINDING_FIELDS,
    rule_ids: Collection[str] | None = None,
) -> str:
    """Return the text's findings as an array of structs. Only the requested ``fields`` are computed.

    ``rule_ids`` limits which rules are reported. The others still run, because they determine which
    generic matches are dropped and what must be masked. Duplicate matches share a single search.
    """
    hits = f"sort_array({matching.matches(text, pack.rules, with_offsets='exact_offset' in fields)})"
    hits = (
        hits
        if linear_rules.linear_rules(pack.rules)
        else Typed(hits, matching.MATCHES_TYPE)
    )
    if _FIELDS_REQUIRING_SEARCH.isdisjoint(fields):
        selected_hits = f"filter({filter_reportable_matches('hits', pack)}, hit -> {_is_selected_rule('hit', pack, rule_ids)})"
        return let(
            hits=hits,
            result=f"transform({selected_hits}, hit -> {build_finding('hit', 'NULL', text, pack, fields)})",
        )

    is_duplicate = " AND ".join(
        f"hit.{field} = hits[no - 1].{field}"
        for field in ("rule_no", "matched", "secret")
    )
    shared = f"""named_struct(
        'pool', {distinct_secrets("hits")},
        'named', {_named_secrets("hits", pack)},
        'crowd', {_bulk_lookup_matches("hits", text, pack)},
        'firsts', filter(transform(hits, (hit, no) -> IF(no > 0 AND {is_duplicate}, NULL, no)), no -> no >= 0))"""
    group_end = "coalesce(get(shared.firsts, run_no + 1), size(hits))"
    secrets, named_secrets = (
        f"coalesce(shared.crowd[first].{field}, shared.{field})"
        for field in ("pool", "named")
    )
    finding = build_finding(
        "hits[first]",
        secrets,
        text,
        pack,
        fields,
        known_offset="shared.crowd[first].start_offset",
    )
    group_findings = f"array_repeat({finding}, {group_end} - first)"
    if "exact_offset" in fields:
        field_exprs = {field: f"same.{field}" for field in fields} | {
            "exact_offset": "hits[first + no].exact_offset"
        }
        group_findings = (
            f"transform({group_findings}, (same, no) -> {_named_struct(field_exprs)})"
        )
    is_reported = f"{_is_selected_rule('hits[first]', pack, rule_ids)} AND {_is_reported('hits[first]', named_secrets, pack)}"
    return let(
        hits=hits,
        shared=Typed(
            shared,
            f"struct<pool array<string>, named array<string>, crowd {_BULK_LOOKUP_TYPE}, firsts array<int>>",
        ),
        result=f"flatten(transform(shared.firsts, (first, run_no) -> IF({is_reported}, {group_findings}, array())))",
    )


def sorted_findings(text: str, pack: RulePack) -> str:
    """Return :func:`findings` sorted by ``start_offset``, then ``rule_id``, then ``exact_offset``."""
    sort_fields = list(
        dict.fromkeys(["start_offset", "rule_id", "exact_offset", *FINDING_FIELDS])
    )
    finding = _named_struct({field: f"finding.{field}" for field in FINDING_FIELDS})
    return f"transform(sort_array({findings(text, pack, sort_fields)}), finding -> {finding})"


def filter_reportable_matches(hits: str, pack: RulePack) -> str:
    """Drop generic matches whose secret contains a secret matched by a named rule."""
    is_reportable = f"NOT ({_is_generic('own', pack)} AND size(held[own_no]) > 0)"
    single_pass_filter = let(
        held=Typed(
            needles.find_occurrences_per_text(f"{hits}.secret", "named"),
            f"array<{needles.OCCURRENCES_TYPE}>",
        ),
        result=f"filter({hits}, (own, own_no) -> {is_reportable})",
    )
    pairwise_filter = f"filter({hits}, own -> {_is_reported('own', 'named', pack)})"
    return let(
        named=Typed(_named_secrets(hits, pack), "array<string>"),
        result=f"IF(size(named) > {needles.FEW}, {single_pass_filter}, {pairwise_filter})",
    )


def prefiltered_matches(text: str, pack: RulePack) -> str:
    """Return all matches in the text, guarded by the cheap prefilter, for jobs that keep rows without matches."""
    return f"IF({matching.may_match(text, pack.rules)}, {matching.matches(text, pack.rules)}, array())"


def prefiltered_findings(
    text: str, pack: RulePack, fields: Sequence[str] = FINDING_FIELDS
) -> str:
    """Return :func:`findings` if the text passes the cheap prefilter, otherwise an empty array."""
    return f"IF({matching.may_match(text, pack.rules)}, {findings(text, pack, fields)}, array())"


def redact_detected_secrets(text: str, pack: RulePack) -> str:
    """Mask every occurrence of the secrets detected in the text."""
    return let(
        pool=distinct_secrets(prefiltered_matches(text, pack)),
        result=masking.redact(text, "pool"),
    )


def distinct_secrets(hits: str) -> str:
    """Return the distinct raw secrets to mask, including those from unreported generic matches."""
    return f"array_distinct({hits}.secret)"


def build_finding(
    hit: str,
    secrets: str,
    text: str,
    pack: RulePack,
    fields: Sequence[str],
    known_offset: str = "NULL",
) -> str:
    """Build a struct of the requested fields for ``hit``. ``secrets`` holds the text's :func:`distinct_secrets`.

    The text is searched for ``start_offset`` only when ``known_offset`` is null.
    """
    if unknown_fields := set(fields) - set(FIELD_TYPES):
        raise ValueError(
            f"unknown finding fields {sorted(unknown_fields)}; choose from {list(FIELD_TYPES)}"
        )

    matched = f"{hit}.matched"
    secret = f"{hit}.secret"
    field_exprs = {
        "rule_id": rule_attribute(hit, pack, "rule_id"),
        "rule_no": f"{hit}.rule_no",
        "description": rule_attribute(hit, pack, "description"),
        "match_redacted": f"IF({matched} = {secret}, {masking.mask(secret)}, {masking.redact_short(matched, secrets)})",
        "start_offset": f"coalesce({known_offset}, octet_length(substring_index({text}, {matched}, 1)))",
        "exact_offset": f"{hit}.exact_offset",
        "entropy": f"coalesce({hit}.entropy, {scoring.entropy(secret)})",
        "confidence": scoring.confidence(
            rule_attribute(hit, pack, "rule_id"), f"{hit}.entropy"
        ),
        "fingerprint": scoring.fingerprint(secret),
        "masked": masking.mask(secret),
    }
    return _named_struct({field: field_exprs[field] for field in fields})


def rule_attribute(hit: str, pack: RulePack, attribute: str) -> str:
    """Look up the ``rule_id`` or ``description`` of the rule that produced a match."""
    values = [getattr(rule, attribute) for rule in pack]
    return f"{constant(values, 'array<string>')}[{hit}.rule_no]"


def _bulk_lookup_matches(hits: str, text: str, pack: RulePack) -> str:
    """Look up all matches in one pass if the text has many distinct matches; otherwise return null.

    Each entry holds the match's ``start_offset``, the secrets it contains (``pool``), and the subset from named
    rules (``named``). This avoids rescanning the text for each match or comparing matches pairwise.
    """

    def filter_parts_in(sorted_secrets: str) -> str:
        candidate = f"get({sorted_secrets}, {count_up_to(sorted_secrets, 'part')} - 1)"
        return f"cast(filter(parts, part -> part = {candidate}) AS array<string>)"

    search_terms = f"""named_struct(
        'every', {needles.in_order(f"concat({hits}.matched, {hits}.secret)")},
        'pool', {needles.in_order(f"{hits}.secret")},
        'named', {needles.in_order(_named_secrets(hits, pack))})"""
    start = f"places.firsts[{count_up_to('sought.every', 'binary(hit.matched)')} - 1]"
    spans = f"transform({hits}, hit -> named_struct('start', {start}, 'n_bytes', octet_length(hit.matched)))"
    stop = "span.start + span.n_bytes"
    start_index, stop_index = (
        count_up_to("places.starts", f"{boundary} - 1")
        for boundary in ("span.start", stop)
    )
    span_occurrences = f"filter(slice(found, {start_index} + 1, {stop_index} - {start_index}), one -> one.stop <= {stop})"
    lookup_entry = let(
        parts=Typed(
            f"transform(array_distinct({span_occurrences}.needle_no), no -> sought.every[no])",
            "array<binary>",
        ),
        result=_named_struct(
            {
                "start_offset": "span.start",
                "pool": filter_parts_in("sought.pool"),
                "named": filter_parts_in("sought.named"),
            }
        ),
    )
    offsets = f"named_struct('starts', found.start, 'firsts', {needles.first_occurrence_offsets('found', 'sought.every')})"
    # A match containing a replacement character for invalid UTF-8 is not in the text's bytes, so its start is null.
    single_pass_lookup = let(
        sought=Typed(
            search_terms,
            "struct<every array<binary>, pool array<binary>, named array<binary>>",
        ),
        found=Typed(
            needles.find_occurrences(text, "sought.every"), needles.OCCURRENCES_TYPE
        ),
        places=Typed(offsets, "struct<starts array<int>, firsts array<int>>"),
        result=f"transform({spans}, span -> IF(span.start IS NULL, NULL, {lookup_entry}))",
    )
    has_many_matches = f"size({hits}) > {needles.FEW} AND size(array_distinct({hits}.matched)) > {needles.FEW}"
    return f"IF({has_many_matches}, {single_pass_lookup}, NULL)"


def _is_generic(hit: str, pack: RulePack) -> str:
    return f"{constant([rule.is_generic for rule in pack], 'array<boolean>')}[{hit}.rule_no]"


def _named_secrets(hits: str, pack: RulePack) -> str:
    return distinct_secrets(
        f"filter({hits}, other -> NOT {_is_generic('other', pack)})"
    )


def _is_reported(hit: str, named_secrets: str, pack: RulePack) -> str:
    return f"NOT ({_is_generic(hit, pack)} AND exists({named_secrets}, other -> contains({hit}.secret, other)))"


def _is_selected_rule(
    hit: str, pack: RulePack, rule_ids: Collection[str] | None
) -> str:
    if rule_ids is None:
        return "true"
    return f"{constant([rule.rule_id in rule_ids for rule in pack], 'array<boolean>')}[{hit}.rule_no]"


def _named_struct(field_exprs: dict[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{field}', {expr}" for field, expr in field_exprs.items())
        + ")"
    )
