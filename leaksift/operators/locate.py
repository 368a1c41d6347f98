"""Locate each finding within its text. Everything is computed per row, without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, posexplode

from leaksift.functions import findings, masking, matching, needles
from leaksift.functions.sqltext import (
    Typed,
    encode_utf32,
    slice_utf32,
    count_up_to,
    let,
    running_total,
)
from leaksift.operators.rows import TEXT, prefilter_rows
from leaksift.operators.scan import scan
from leaksift.rules import BUILTIN, RulePack

CONTEXT_CHARACTERS = 40

_LINE_FEED = r"'\n'"
# Computed once per text: the character offsets of finding starts and line ends, the text with its secrets
# replaced by asterisks, and the secrets contained in each match.
_TEXT_INDEX_TYPE = "struct<starts array<int>, line_ends array<int>, starred binary, inside array<array<string>>>"


def locate_findings(
    df: DataFrame, text: Column | str, keys: Sequence[str], pack: RulePack = BUILTIN
) -> DataFrame:
    """Return the byte offsets of each finding: of the match itself and of the first occurrence of its text."""
    return scan(
        df, text, keys, pack, fields=["rule_id", "exact_offset", "start_offset"]
    )


def ordered_findings(
    df: DataFrame, text: Column | str, keys: Sequence[str], pack: RulePack = BUILTIN
) -> DataFrame:
    """Return findings with a 0-based ``finding_index``, ordered by ``start_offset``, rule id, then exact offset."""
    sorted_findings = expr(findings.sorted_findings(TEXT, pack))
    return (
        prefilter_rows(df, text, keys, pack.rules)
        .select(*keys, posexplode(sorted_findings).alias("finding_index", "_finding"))
        .select(*keys, "finding_index", "_finding.*")
    )


def finding_context(
    df: DataFrame,
    text: Column | str,
    keys: Sequence[str],
    pack: RulePack = BUILTIN,
    *,
    fields: Sequence[str] = ("rule_id",),
    width: int = CONTEXT_CHARACTERS,
    with_lead_out: bool = False,
) -> DataFrame:
    """Return the line and column of each finding, and a redacted ``lead_in`` of up to ``width`` characters before it.

    Lines and columns are 1-based, with columns counted in characters. ``lead_out`` is the context after the match.
    Both are limited to their line and sliced from a copy of the text with every secret masked, so no part of
    a neighbouring secret is exposed. The cost per finding depends on the context size, not the line length.
    """
    located_finding_sql = f"""
        named_struct(
            'finding', {findings.build_finding("one.hit", "page.inside[hit_no]", TEXT, pack, fields)},
            'context', {_context_sql("one.hit.matched", "page.starts[hit_no]", width, with_lead_out)})"""
    sorted_matches_sql = f"sort_array(transform({findings.filter_reportable_matches('hits', pack)}, hit -> struct(hit.exact_offset AS at, hit)))"
    gap_sql = masking.byte_slice(
        "original", "coalesce(get(in_order, no - 1).at, 0)", "next.at"
    )
    starts_sql = let(
        original=Typed(f"binary(make_valid_utf8({TEXT}))", "binary"),
        advances=Typed(
            f"transform(in_order, (next, no) -> length({gap_sql}))", "array<int>"
        ),
        result=running_total("advances"),
    )
    line_ends_sql = let(
        line_sizes=f"transform(split({TEXT}, {_LINE_FEED}), line -> length(line) + 1)",
        result=running_total("line_sizes"),
    )
    masked_text_sql = encode_utf32(
        masking.redact(TEXT, "pool", hide=masking.star_out_lines)
    )
    contained_secrets_sql = (
        needles.find_needles_per_text("in_order.hit.matched", "pool")
        if "match_redacted" in fields
        else "NULL"
    )
    text_index_sql = f"named_struct('starts', {starts_sql}, 'line_ends', {line_ends_sql}, 'starred', {masked_text_sql}, 'inside', {contained_secrets_sql})"
    contexts_sql = let(
        hits=matching.matches(TEXT, pack.rules, with_offsets=True),
        pool=Typed(findings.distinct_secrets("hits"), "array<string>"),
        in_order=Typed(
            sorted_matches_sql, f"array<struct<at int, hit {matching.MATCH_TYPE}>>"
        ),
        page=Typed(text_index_sql, _TEXT_INDEX_TYPE),
        result=f"transform(in_order, (one, hit_no) -> {located_finding_sql})",
    )
    located_df = prefilter_rows(df, text, keys, pack.rules).select(
        *keys, explode(expr(contexts_sql)).alias("_located")
    )
    return located_df.select(*keys, "_located.finding.*", "_located.context.*")


def _context_sql(matched: str, start: str, width: int, with_lead_out: bool) -> str:
    """Build SQL for the context of the match at character offset ``start``, using the text index ``page``."""
    line_start = "coalesce(get(page.line_ends, lines_above - 1), 0)"
    stop = f"{start} + length({matched})"
    lead_out = f"substring_index({slice_utf32('page.starred', stop, f'{stop} + {width}')}, {_LINE_FEED}, 1)"
    n_lines = f"size(split({matched}, {_LINE_FEED})) - IF(endswith({matched}, {_LINE_FEED}), 1, 0)"
    return let(
        lines_above=count_up_to("page.line_ends", start),
        result=f"""
            named_struct(
                'line_no', lines_above + 1,
                'column_no', {start} - {line_start} + 1,
                'end_line_no', lines_above + {n_lines},
                'lead_in', {slice_utf32("page.starred", f"greatest({start} - {width}, {line_start})", start)}
                {f", 'lead_out', {lead_out}" if with_lead_out else ""})""",
    )
