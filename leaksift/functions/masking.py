"""SQL expressions for masking individual values and redacting secrets from text.

A span is a ``struct<start, stop>`` of 0-based UTF-8 byte offsets, with ``stop`` exclusive. Spans
use byte offsets because slicing a binary value costs only the slice length, whereas slicing a
string scans from its first character.
"""

from collections.abc import Callable

from leaksift.functions import needles
from leaksift.functions.sqltext import Typed, let, running_total

# Mask format: values of up to 8 characters get one asterisk per character. Longer values keep 4
# characters at each end around exactly 8 asterisks, which hides their length.
MASK_SHORT_LENGTH = 8
MASK_VISIBLE_CHARACTERS = 4
MASK_FILLER = "********"

_SPANS_TYPE = "array<struct<start int, stop int>>"


def mask(value: str) -> str:
    """Mask a secret. Null and empty values are returned unchanged."""
    visible_chars = MASK_VISIBLE_CHARACTERS
    return f"""
        IF(length({value}) <= {MASK_SHORT_LENGTH},
           repeat('*', length({value})),
           concat(substring({value}, 1, {visible_chars}), '{MASK_FILLER}', substring({value}, -{visible_chars})))"""


def star_out_lines(value: str) -> str:
    """Replace every character except line feeds with an asterisk, preserving line and column positions."""
    return rf"regexp_replace({value}, '[^\n]', '*')"


def redact(text: str, secrets: str, hide: Callable[[str], str] = mask) -> str:
    """Redact the text by applying ``hide`` to each span from :func:`secret_spans`."""
    redacted = mask_spans(text, secret_spans(text, secrets), hide)
    return f"IF({text} IS NOT NULL AND size({secrets}) > 0, {redacted}, {text})"


def redact_each(texts: str, secrets: str) -> str:
    """:func:`redact` every text in an array using a shared set of secrets, in time linear in their combined size."""
    spans = merged_spans(
        "transform(found, one -> named_struct('start', one.start, 'stop', one.stop))"
    )
    redact_lambda = f"(original, found) -> IF(size(found) > 0, {mask_spans('original', spans)}, original)"
    redacted = f"zip_with({texts}, {needles.find_occurrences_per_text(texts, secrets)}, {redact_lambda})"
    return f"IF(size({secrets}) > 0, {redacted}, {texts})"


def redact_short(text: str, secrets: str) -> str:
    """:func:`redact` a non-null match or name using an expression that is faster to plan."""
    return mask_spans(text, merged_spans(_find_spans_per_secret(text, secrets)))


def mask_spans(text: str, spans: str, hide: Callable[[str], str] = mask) -> str:
    """Apply ``hide`` to each span of a non-null text. Spans must be sorted and non-overlapping."""
    previous_stop = "IF(span_no = 0, 0, spans[span_no - 1].stop)"
    masked_span = let(
        covered=byte_slice("utf8", "span.start", "span.stop"), result=hide("covered")
    )
    return let(
        spans=Typed(spans, _SPANS_TYPE),
        utf8=f"binary({text})",
        result=f"""
            concat_ws(
                '',
                transform(spans, (span, span_no) ->
                    concat({byte_slice("utf8", previous_stop, "span.start")}, {masked_span})),
                {byte_slice("utf8", "coalesce(try_element_at(spans, -1).stop, 0)", "length(utf8)")})""",
    )


def secret_spans(text: str, secrets: str) -> str:
    """Find literal occurrences of the secrets in the text and return them as :func:`merged_spans`."""
    span = "named_struct('start', found.start, 'stop', found.stop)"
    single_pass_spans = let(
        sought=needles.in_order(secrets),
        result=f"transform({needles.find_occurrences(text, 'sought')}, found -> {span})",
    )
    use_single_pass = (
        f"size({secrets}) > {needles.FEW} AND size({secrets}) <= octet_length({text})"
    )
    return merged_spans(
        f"IF({use_single_pass}, {single_pass_spans}, {_find_spans_per_secret(text, secrets)})"
    )


def merged_spans(occurrences: str) -> str:
    """Sort spans and merge those that overlap.

    This ensures that masking one occurrence cannot leave the end of another exposed. With starts and stops
    sorted separately, a merged span ends exactly where the next start is at or after the current stop.
    """
    return let(
        occurrences=Typed(occurrences, _SPANS_TYPE),
        edges="named_struct('starts', sort_array(occurrences.start), 'stops', sort_array(occurrences.stop))",
        result="""
            zip_with(
                filter(edges.starts, (edge, edge_no) -> coalesce(edge >= get(edges.stops, edge_no - 1), true)),
                filter(edges.stops, (edge, edge_no) -> coalesce(edge <= get(edges.starts, edge_no + 1), true)),
                (start, stop) -> named_struct('start', start, 'stop', stop))""",
    )


def byte_slice(utf8_bytes: str, start: str, stop: str) -> str:
    """Extract the text between two byte offsets of a binary value."""
    return (
        f"cast(substring({utf8_bytes}, ({start}) + 1, ({stop}) - ({start})) AS string)"
    )


def _find_spans_per_secret(text: str, secrets: str) -> str:
    present_secrets = f"filter({secrets}, needle -> contains({text}, needle))"
    return f"flatten(transform({present_secrets}, needle -> {_find_occurrence_spans(text, 'needle')}))"


def _find_occurrence_spans(text: str, needle: str) -> str:
    """Return a span for each occurrence of ``needle``, including overlapping occurrences.

    The text is split on a prefix of the needle (``head``), with a lookahead for the suffix. The prefix
    ends where another occurrence could first begin, so it is usually most of the needle, which lets
    the JVM skip through the text using Boyer-Moore search.
    """
    next_start = f"coalesce(nullif(locate(substring({needle}, 1, 2), {needle}, 2), 0), length({needle}))"
    suffix = f"substring({needle}, length(head) + 1)"
    return let(
        head=f"substring({needle}, 1, greatest({next_start} - 1, 1))",
        strides=f"""
            transform(
                split({text}, concat({_quote_regex("head")}, '(?=', {_quote_regex(suffix)}, ')')),
                gap -> octet_length(gap) + octet_length(head))""",
        result=f"""
            transform(
                slice({running_total("strides")}, 1, size(strides) - 1),
                reached -> named_struct(
                    'start', reached - octet_length(head), 'stop', reached + octet_length({suffix})))""",
    )


def _quote_regex(value: str) -> str:
    """Escape a value so that a JVM regex matches it literally."""
    return rf"concat(r'\Q', replace({value}, r'\E', r'\E\\E\Q'), r'\E')"
