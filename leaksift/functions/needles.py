"""SQL expressions for single-pass, multi-pattern string search.

Scanning a text once per string is fastest for a few strings, but takes quadratic time on a key dump.
Instead, the search strings (needles) are sorted, and each byte position that passes a prefix hash filter
is looked up by binary search. All needles that match at a position are prefixes of the last needle that
sorts at or before the text starting there.
"""

from leaksift.functions.sqltext import Typed, count_up_to, count_leading_true, let

# Up to this many needles, searching for each one separately is faster and gives the same result.
FEW = 1000

OCCURRENCES_TYPE = "array<struct<needle_no int, start int, stop int>>"

_PREFIX_BYTES = 64
_SLOTS_PER_NEEDLE = 32
_POSITIONS_PER_BLOCK = 4096
_SENTINEL_POSITION = 2**31 - 1


def in_order(strings: str) -> str:
    """Convert non-empty strings to needles: deduplicate, encode as UTF-8 and sort."""
    return f"sort_array(cast(array_distinct({strings}) AS array<binary>))"


def find_occurrences(text: str, needles: str) -> str:
    """Find all needle occurrences, including overlaps, as ``struct<needle_no, start, stop>`` ordered by ``start``.

    Offsets are 0-based UTF-8 byte offsets, and ``stop`` is exclusive. A needle is compared in full only
    where its prefix matches, so a very long needle does not slow down every position.
    """
    return _with_lookup(
        needles, f"binary({text})", "binary", _probe_lookup("lookup.subject", needles)
    )


def find_occurrences_per_text(texts: str, strings: str) -> str:
    """Search each text in an array for non-empty strings, as in :func:`find_occurrences`; null for a null text.

    The lookup is built once, so the cost scales with the sum of the texts and strings, not their product.
    """
    return _search_each_text(texts, strings, _probe_lookup("haystack", "wanted"))


def find_needles_per_text(texts: str, strings: str) -> str:
    """Like :func:`find_occurrences_per_text`, but return only the distinct strings found in each text."""
    needle_indices = f"array_distinct({_probe_lookup('haystack', 'wanted')}.needle_no)"
    return _search_each_text(
        texts, strings, f"transform({needle_indices}, no -> string(wanted[no]))"
    )


def first_occurrence_offsets(found: str, needles: str) -> str:
    """Return each needle's minimum ``start`` from :func:`find_occurrences`, or null if it was not found."""
    sentinels = f"transform({needles}, (whole, no) -> named_struct('needle_no', no, 'start', {_SENTINEL_POSITION}, 'stop', 0))"
    first_occurrences = "filter(by_needle, (one, no) -> NOT one.needle_no <=> get(by_needle, no - 1).needle_no)"
    return let(
        by_needle=f"sort_array(concat({found}, {sentinels}))",
        result=f"transform({first_occurrences}, one -> IF(one.start < {_SENTINEL_POSITION}, one.start, NULL))",
    )


def _search_each_text(texts: str, strings: str, search_expr: str) -> str:
    per_text_results = f"transform(lookup.subject, haystack -> {search_expr})"
    return let(
        wanted=Typed(in_order(strings), "array<binary>"),
        result=_with_lookup(
            "wanted",
            f"cast({texts} AS array<binary>)",
            "array<binary>",
            per_text_results,
        ),
    )


def _with_lookup(needles: str, subject: str, subject_type: str, result: str) -> str:
    """Bind ``lookup.subject`` and the SQL variables required by :func:`_probe_lookup`."""
    lookup = f"""named_struct(
        'subject', {subject},
        'heads', transform({needles}, whole -> substring(whole, 1, {_PREFIX_BYTES})),
        'is_taken', {_occupied_slots(needles)},
        'prefixes', concat(array(array()), {_prefixes(needles)}))"""
    tables_schema = (
        "heads array<binary>, is_taken array<boolean>, prefixes array<array<int>>"
    )
    return let(
        n_hashed=Typed(
            f"least(array_min(transform({needles}, whole -> length(whole))), {_PREFIX_BYTES})",
            "int",
        ),
        lookup=Typed(lookup, f"struct<subject {subject_type}, {tables_schema}>"),
        result=result,
    )


def _probe_lookup(utf8: str, needles: str) -> str:
    def slice_at_probe(index: str) -> str:
        return f"substring({utf8}, probe.start + 1, length({needles}[{index}]))"

    def sorts_at_or_before_probe(index: str) -> str:
        prefix = f"get(lookup.heads, {index})"
        return f"IF({prefix} = probe.head, {needles}[{index}] <= {slice_at_probe(index)}, {prefix} < probe.head)"

    probes = f"""transform(
        filter(
            sequence(block_start, least(block_start + {_POSITIONS_PER_BLOCK - 1}, length({utf8}))),
            start -> get(lookup.is_taken, {_hash_slot(utf8, "start", needles)})),
        start -> named_struct('start', start, 'head', substring({utf8}, start + 1, {_PREFIX_BYTES})))"""
    occurrences = f"""transform(
        filter(
            lookup.prefixes[{count_leading_true(f"size({needles})", sorts_at_or_before_probe)}],
            no -> startswith(probe.head, lookup.heads[no]) AND {needles}[no] = {slice_at_probe("no")}),
        no -> named_struct('needle_no', no, 'start', probe.start, 'stop', probe.start + length({needles}[no])))"""
    return f"""flatten(transform(
        sequence(0, length({utf8}), {_POSITIONS_PER_BLOCK}),
        block_start -> flatten(transform({probes}, probe -> {occurrences}))))"""


def _hash_slot(utf8: str, start: str, needles: str) -> str:
    """Hash the ``n_hashed`` bytes at ``start`` to a slot in the :func:`_occupied_slots` table."""
    return f"pmod(hash(substring({utf8}, {start} + 1, n_hashed)), {_SLOTS_PER_NEEDLE} * size({needles}) + 1)"


def _occupied_slots(needles: str) -> str:
    """Build a boolean array marking the slots that needle prefixes hash to, ending at the last occupied slot."""
    n_empty_before = "slot - coalesce(get(slots, no - 1) + 1, 0)"
    occupied = f"sort_array(array_distinct(transform({needles}, whole -> {_hash_slot('whole', '0', needles)})))"
    return let(
        slots=Typed(occupied, "array<int>"),
        result=f"flatten(transform(slots, (slot, no) -> concat(array_repeat(false, {n_empty_before}), array(true))))",
    )


def _prefixes(needles: str) -> str:
    """For each needle, return the indices of all needles that are prefixes of it, including itself.

    In sorted order, a needle that is a prefix of any other is a prefix of the next, so only those lengths are checked.
    """
    prefix_needles = (
        f"filter({needles}, (stem, no) -> startswith(get({needles}, no + 1), stem))"
    )
    floor_index = f"{count_up_to(needles, 'substring(whole, 1, n_bytes)')} - 1"
    candidates = f"transform(filter(stem_lengths, n_bytes -> n_bytes < length(whole)), n_bytes -> {floor_index})"
    return let(
        stem_lengths=Typed(
            f"array_distinct(transform({prefix_needles}, stem -> length(stem)))",
            "array<int>",
        ),
        result=f"""transform({needles}, (whole, no) ->
            array_union(array(no), filter({candidates}, other -> startswith(whole, get({needles}, other)))))""",
    )
