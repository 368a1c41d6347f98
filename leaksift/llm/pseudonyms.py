"""Replace PII with keyed, format-preserving pseudonyms, using only built-in Spark functions.

Candidates are generated from every token start, at every length that ends on a token boundary, and validated. Only
then are non-overlapping spans selected, so an adjacent number cannot hide a value or change its boundaries.

Each selected value is encoded as mixed-radix digits. A keyed Feistel network permutes the digits, and the result
is decoded into the value's original layout, with any check digits recomputed. The mapping is deterministic and
one-to-one across all documents and runs, and needs no lookup table or shuffle.
"""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size, struct

from leaksift.functions.sqltext import (
    Typed,
    apply,
    encode_utf32,
    slice_utf32,
    count_up_to,
    let,
    running_total,
    string,
)
from leaksift.llm.personal_formats import (
    SYMBOL,
    PiiFormat,
    build_pii_formats,
    extract_alphanumerics,
)
from leaksift.llm.rows import column, unique_column_name, with_struct_fields
from leaksift.operators.rows import compute_once

_FEISTEL_ROUNDS = 10
_TOKEN_START = r"(?<!\w)(?<!\d\.)"
_TOKEN_END = r"(?:(?=T\d\d:)|(?!\w|\.\d))"
# Large enough for any value except an email address, plus the lookahead needed to detect its end.
_WINDOW_CHARS = 64
_SPANS_TYPE = "array<struct<kind string, start int, length int>>"
_CANDIDATE_TYPE = "struct<is_usual boolean, stop int, start int, kind string>"


def pseudonymise(
    docs: DataFrame, key: str, text: str = "text", day_first: bool = False
) -> DataFrame:
    """Replace the PII in each text with pseudonyms, and add ``n_replaced`` and ``spans`` columns.

    Covers card numbers that pass the Luhn check, IBANs with valid check digits, issuable US social
    security numbers, phone numbers, IPv4 addresses, calendar dates from 1900 to 2099, and the local
    part of email addresses. Values that fail validation are unchanged. Length, separators, a card's
    first digit and country codes are preserved, so a span's ``start`` and ``length`` in code points
    apply to both input and output. A value gets the same pseudonym regardless of its layout. ``day_first``
    controls how 03/04/2021 is parsed. As with any permutation, a value occasionally maps to itself.

    Valid candidates with the same start are ranked by whether their length is plausible for their country, then by
    whether they avoid ending inside the next value, then longest first. When two values overlap the first is selected,
    unless only the second is plausible. As a result, in countries with variable-length phone numbers, a short number
    following a phone number may be matched as part of it.

    Null and empty texts are unchanged and have no spans. Long texts are not truncated. All rows are preserved,
    duplicate rows get identical results, and empty input gives empty output. Existing columns with the output names
    are overwritten. Anyone with ``key`` can reverse the pseudonyms, as can anyone who can read the query plan, which
    contains a digest of the key: keep event logs as private as the key.
    """
    return _rewrite_pii(
        docs, key, text, find_pii_spans(column(text), day_first), day_first, direction=1
    )


def restore_originals(
    docs: DataFrame,
    key: str,
    text: str = "text",
    day_first: bool = False,
    spans: str | None = None,
) -> DataFrame:
    """Reverse :func:`pseudonymise` using the same key. Output columns and edge cases are the same.

    Restoration is always exact when the ``spans`` column is given. Otherwise detection is rerun on the pseudonymised
    text, which gives a wrong result if a pseudonym happens to form a valid value with an adjacent number.
    """
    spans_expr = column(spans) if spans else find_pii_spans(column(text), day_first)
    return _rewrite_pii(docs, key, text, spans_expr, day_first, direction=-1)


def find_pii_spans(text: Column, day_first: bool = False) -> Column:
    """Return the ``kind``, ``start`` and ``length`` in code points of each value that :func:`pseudonymise` replaces."""
    return apply(
        lambda text_sql: _detect_spans(text_sql, build_pii_formats(day_first)), text
    )


def _rewrite_pii(
    docs: DataFrame, key: str, text: str, spans: Column, day_first: bool, direction: int
) -> DataFrame:
    if not key:
        raise ValueError("the key must not be empty")
    replacement = _permute_value(
        build_pii_formats(day_first),
        string(hashlib.sha256(key.encode()).hexdigest()),
        direction,
    )
    spans_col = unique_column_name(docs, "found")
    replaced_text = apply(
        lambda text_sql, spans_sql: _replace_spans(text_sql, spans_sql, replacement),
        column(text),
        col(spans_col),
    )
    fields = (
        replaced_text.alias(text),
        size(spans_col).cast("long").alias("n_replaced"),
        col(spans_col).alias("spans"),
    )
    return with_struct_fields(
        docs.select("*", compute_once(spans).alias(spans_col)), struct(*fields)
    ).drop(spans_col)


def _detect_spans(text: str, formats: list[PiiFormat]) -> str:
    """Build SQL that detects PII spans. One scan finds each offset where a format matches and captures a window there."""
    email_pattern, iban_pattern, *numeric_patterns = (fmt.pattern for fmt in formats)
    non_email_lookahead = (
        f"(?={iban_pattern}|(?=[0-9(+])(?:{'|'.join(numeric_patterns)}))"
    )
    start_pattern = string(
        rf"(?s){_TOKEN_START}(?=\S)(?=((?:{email_pattern}|{non_email_lookahead}).{{0,{_WINDOW_CHARS}}}))."
    )
    candidates_by_start = f"transform(windows, (window, window_no) -> {_candidates(formats, 'passed[window_no] - 1')})"
    candidate_groups = let(
        strides=f"transform(split({text}, {start_pattern}, -1), gap -> length(gap) + 1)",
        passed=Typed(running_total("strides"), "array<int>"),
        result=f"filter({candidates_by_start}, readings -> size(readings) > 0)",
    )
    selected_spans = let(
        listed=Typed(candidate_groups, f"array<array<{_CANDIDATE_TYPE}>>"),
        best=Typed(_best_candidate_per_start("listed"), f"array<{_CANDIDATE_TYPE}>"),
        result=f"""transform({_select_non_overlapping("best")}, no -> named_struct(
            'kind', best[no].kind, 'start', best[no].start, 'length', best[no].stop - best[no].start))""",
    )
    return let(
        windows=f"regexp_extract_all({text}, {start_pattern}, 1)",
        result=f"if(array_size(windows) > 0, {selected_spans}, cast(array() AS {_SPANS_TYPE}))",
    )


def _candidates(formats: list[PiiFormat], start: str) -> str:
    """Build SQL for every valid value that is a prefix of ``window`` and ends on a token boundary."""
    token_end_pattern = string(rf"(?s)^[\p{{L}}\p{{M}}\d]{_TOKEN_END}")
    suffix_checks = [
        f"NOT substr(window, n_chars + 1) RLIKE {string(f'^{fmt.not_before}')}"
        for fmt in formats
    ]
    candidate_exprs = (
        f"if({suffix_check}, struct({fmt.is_usual}, {start} + n_chars, {start}, '{fmt.kind}'), NULL)"
        for fmt, suffix_check in zip(formats, suffix_checks)
    )
    candidate = let(
        value="left(window, n_chars)",
        symbols=extract_alphanumerics("value"),
        result=_by_valid_format(
            formats, [f"cast({expr} AS {_CANDIDATE_TYPE})" for expr in candidate_exprs]
        ),
    )
    lengths = f"filter(sequence(1, length(window)), n_chars -> substr(window, n_chars, 5) RLIKE {token_end_pattern})"
    return (
        f"filter(transform({lengths}, n_chars -> {candidate}), one -> one IS NOT NULL)"
    )


def _best_candidate_per_start(candidate_groups: str) -> str:
    """Build SQL for the best candidate per start, penalising any that end inside ``rival``, the next start's best."""

    def ends_inside_next(candidate: str) -> str:
        return f"coalesce(rival.start < {candidate}.stop AND {candidate}.stop < rival.stop, false)"

    best_candidate = let(
        rival=f"array_max(get({candidate_groups}, start_no + 1))",
        top=f"array_max(transform(readings, one -> struct(one.is_usual, NOT {ends_inside_next('one')} AS fits, one AS one))).one",
        result=f"if({ends_inside_next('top')} AND rival.is_usual AND NOT top.is_usual, NULL, top)",
    )
    return f"filter(transform({candidate_groups}, (readings, start_no) -> {best_candidate}), one -> one IS NOT NULL)"


def _select_non_overlapping(candidates: str) -> str:
    """Build SQL for the indices of a greedy selection: the first candidate, the next starting after it ends, and so on.

    Uses pointer jumping: each pass doubles both the chain length and the jump distance, so only log n passes are needed.
    """
    next_indices = f"transform({candidates}, one -> nullif({count_up_to('starts', 'one.stop - 1')}, size(starts)))"
    return f"""aggregate(
        sequence(1, length(bin(size({candidates})))),
        cast(struct(slice(array(0), 1, size({candidates})), {let(starts=f"{candidates}.start", result=next_indices)})
            AS struct<chain array<int>, jumps array<int>>),
        (so_far, level) -> named_struct(
            'chain', concat(so_far.chain, filter(transform(so_far.chain, no -> so_far.jumps[no]), no -> no >= 0)),
            'jumps', transform(so_far.jumps, no -> so_far.jumps[no])),
        so_far -> so_far.chain)"""


def _replace_spans(text: str, spans: str, replacement: str) -> str:
    """Build SQL for the text with each span's ``value`` replaced by the ``replacement`` expression."""

    def slice_gap(span_idx: str, stop: str) -> str:
        prev_span = f"get({spans}, {span_idx} - 1)"
        return slice_utf32(
            "wide", f"coalesce({prev_span}.start + {prev_span}.length, 0)", stop
        )

    new_value = let(
        value=slice_utf32("wide", "span.start", "span.start + span.length"),
        result=replacement,
    )
    segments = f"transform({spans}, (span, span_no) -> concat({slice_gap('span_no', 'span.start')}, {new_value}))"
    suffix = slice_gap(f"size({spans})", "int(length(wide) DIV 4)")
    rewritten = let(
        wide=Typed(encode_utf32(text), "binary"),
        result=f"concat_ws('', {segments}, {suffix})",
    )
    return f"if(array_size({spans}) > 0, {rewritten}, {text})"


def _permute_value(formats: list[PiiFormat], key_digest: str, direction: int) -> str:
    """Build SQL for the pseudonym of ``value``. Invalid values are returned unchanged."""

    def case_by_format(branches: list[str]) -> str:
        return f"CASE format_no {' '.join(f'WHEN {i} THEN {branch}' for i, branch in enumerate(branches))} END"

    mixed_radix_type = "array<struct<digit bigint, radix bigint>>"
    new_symbols = f"split({case_by_format([fmt.spelling for fmt in formats])}, '')"
    with_separators = f"zip_with(split(value, {SYMBOL}, -1), {new_symbols}, (mark, new) -> concat_ws('', mark, new))"
    permuted_value = let(
        kind=case_by_format([string(fmt.kind) for fmt in formats]),
        places=Typed(
            case_by_format(
                [f"cast({fmt.places} AS {mixed_radix_type})" for fmt in formats]
            ),
            mixed_radix_type,
        ),
        permuted=Typed(
            _feistel("places", f"concat({key_digest}, kind)", direction),
            "array<bigint>",
        ),
        result=f"array_join({with_separators}, '')",
    )
    return let(
        symbols=extract_alphanumerics("value"),
        format_no=Typed(
            _by_valid_format(formats, list(map(str, range(len(formats))))), "int"
        ),
        result=f"if(format_no IS NULL, value, {permuted_value})",
    )


def _by_valid_format(formats: list[PiiFormat], branches: list[str]) -> str:
    """Build a CASE expression that returns the branch of the first format in which ``value`` is valid, or null."""
    cases = (
        f"WHEN if(value RLIKE {string(f'^(?:{fmt.pattern})$')}, {fmt.is_valid}, false) THEN {branch}"
        for fmt, branch in zip(formats, branches)
    )
    return f"CASE {' '.join(cases)} END"


def _feistel(digits: str, key: str, direction: int) -> str:
    """Build SQL that applies a Feistel permutation to mixed-radix ``digits``, or its inverse if ``direction`` is -1.

    The two halves are the even and odd positions. Each round adds a keyed hash of one half to the other,
    modulo each position's radix, so the format is preserved and every round is invertible.
    """
    rounds = ", ".join(map(str, range(_FEISTEL_ROUNDS)[::direction]))
    shift = "bigint(conv(left(sha2(concat(seed, ':', no), 256), 15), 16, 10))"
    round_expr = let(
        seed=f"concat_ws(':', {key}, step, size(state), string(filter(state, (digit, no) -> no % 2 != step % 2)))",
        result=f"""transform(state, (digit, no) ->
            if(no % 2 = step % 2, pmod(digit + {direction} * {shift}, {digits}[no].radix), digit))""",
    )
    return f"aggregate(array({rounds}), {digits}.digit, (state, step) -> {round_expr})"
