"""Check each capture against the URL list as of its fetch time, using only built-in Spark functions.

The list is a log of timestamped entries, which are converted to validity intervals. The as-of join sorts interval
starts and captures into one timeline, range-partitioned by pattern and time, and forward-fills the latest start.
This handles skew: a host with a third of all captures or entries is spread over many tasks, and each capture is
compared with only one interval per pattern, however long that pattern's history is.

URLs are matched to patterns by a chained SHA-256 of their host labels and path segments, computed only at the
depths present in the list. Prefixes are never materialised, so the cost is linear in URL length even for a crawler
trap with thousands of segments.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    element_at,
    explode,
    expr,
    flatten,
    isnull,
    least,
    lit,
    lower,
    max_by,
    regexp_extract,
    replace,
    reverse,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_url_decode,
    unhex,
    unix_micros,
    when,
)

from leaksift.functions.sqltext import constant
from leaksift.llm.rows import WHITE_SPACE, column, unique_column_name
from leaksift.operators.ordering import Ordered
from leaksift.operators.rows import compute_once
from leaksift.sources.folders import scratch_folder
from leaksift.sources.storage import materialize, store, store_observed

# In ascending order of precedence for entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

_HOST_AND_PATH = r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)[^/?#]*([^?#]*)"
_OUTCOME_COLUMNS = ("pattern", "action", "category", "valid_from", "valid_to")
_DIGEST_BYTES = 16


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries to rows of ``pattern``, ``action``, ``category``, ``valid_from`` and ``valid_to``.

    Each entry has ``pattern``, ``action`` (one of :data:`ACTIONS`, case-insensitive) and ``listed_at``, and
    optionally ``expires_at`` and ``category``. A pattern is a host, which also matches its subdomains, with an
    optional path, which also matches its subpaths. An entry is valid from ``listed_at`` (inclusive) until it
    expires or the pattern's next entry is listed (exclusive); ``valid_to`` is null if neither happens. ``remove``
    only closes the previous interval. Timestamp ties are broken by the stricter action, then the later expiry.
    Entries without a host, a timestamp or a known action are ignored, and duplicates count once. Empty input
    gives empty output.
    """
    optional_types = {"expires_at": "timestamp", "category": "string"}
    optional_cols = {
        name: (col(name) if name in entries.columns else lit(None)).cast(dtype)
        for name, dtype in optional_types.items()
    }
    parsed_df = entries.select(
        compute_once(_parse_host_and_path(col("pattern"))).alias("address"),
        col("listed_at").cast("timestamp").alias("valid_from"),
        struct(
            array_position(lit(list(ACTIONS)), lower("action"))
            .cast("int")
            .alias("precedence"),
            optional_cols["expires_at"].isNull().alias("is_lasting"),
            *(value.alias(name) for name, value in optional_cols.items()),
        ).alias("terms"),
    )
    events_df = (
        parsed_df.filter(
            "size(address.labels) > 0 AND valid_from IS NOT NULL AND terms.precedence > 0"
        )
        .groupBy(
            _format_host_and_path(col("address.labels"), col("address.steps")).alias(
                "pattern"
            ),
            "valid_from",
        )
        .agg(F.max("terms").alias("terms"))
    )
    numbered_df = (
        Ordered.by(events_df, "pattern", "valid_from").with_position("place").rows
    )
    next_events_df = numbered_df.selectExpr(
        "pattern", "place - 1 AS place", "valid_from AS replaced_at"
    )
    intervals_df = numbered_df.join(
        next_events_df, ["pattern", "place"], "left"
    ).select(
        "pattern",
        element_at(lit(list(ACTIONS)), col("terms.precedence")).alias("action"),
        "terms.category",
        "valid_from",
        least("terms.expires_at", "replaced_at").alias("valid_to"),
    )
    return intervals_df.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_from < valid_to)"
    )


def judge_captures(
    captures: DataFrame,
    intervals: DataFrame,
    url: str = "url",
    fetched_at: str = "fetched_at",
) -> DataFrame:
    """Add a ``blocked`` flag and the columns of the best-matching :func:`validity_intervals` row to each capture.

    Among the patterns that match the URL and are valid at ``fetched_at``, the longest host takes precedence,
    then the longest path. Hosts are case-insensitive and paths are percent-decoded. Scheme, user, port, query,
    fragment and empty path segments are ignored. If no pattern matches, as with a null or hostless URL or a
    null timestamp, ``blocked`` is false and the interval columns are null. Duplicate rows get the same result.
    URLs and patterns may be of any length. An empty list blocks nothing, and empty ``captures`` gives empty
    output. Existing columns with the same names as the output columns are replaced.
    """
    visit = struct(
        column(url).alias("url"),
        unix_micros(column(fetched_at).cast("timestamp")).alias("micros"),
    )
    n_labels = size(split(substring_index("pattern", "/", 1), "[.]"))
    n_segments = size(split("pattern", "/")) - 1
    with scratch_folder(captures.sparkSession, "url-filter") as scratch_dir:
        metrics = {"labels": collect_set(n_labels), "steps": collect_set(n_segments)}
        intervals, metrics = store_observed(intervals, f"{scratch_dir}/list", **metrics)
        depths = {part: sorted({0, *values}) for part, values in metrics.items()}
        host = substring_index("pattern", "/", 1)
        segments = F.slice(split("pattern", "/"), 2, n_segments)
        intervals = intervals.withColumns(
            {"labels": split(host, "[.]"), "steps": segments}
        )
        pattern_key = _key(
            element_at("digests.labels", -1), element_at("digests.steps", -1)
        )
        intervals = _with_digests(intervals, depths).select(
            *_OUTCOME_COLUMNS, pattern_key.alias("key")
        )

        visits_df = (
            captures.select(visit.alias("visit")).select("visit.*").dropna().distinct()
        )
        visits_df = visits_df.select(
            "*", compute_once(_parse_host_and_path(col("url"))).alias("address")
        ).select("*", "address.*")
        visits_df = _with_digests(visits_df, depths).withColumn(
            "url", compute_once(_truncated_sha256(col("url")))
        )
        host_digests = F.slice("digests.labels", 2, size("digests.labels"))
        join_keys = flatten(
            transform(
                host_digests, lambda h: transform("digests.steps", lambda p: _key(h, p))
            )
        )
        lookups_df = visits_df.select(explode(join_keys).alias("key"), "micros", "url")
        lookups_df = lookups_df.join(
            intervals.select("key").distinct().hint("rebalance"), "key", "left_semi"
        )
        matches_df = _join_as_of(store(lookups_df, f"{scratch_dir}/lookups"), intervals)
        most_specific = max_by(
            struct(*_OUTCOME_COLUMNS), struct(n_labels, n_segments)
        ).alias("interval")
        best_matches_df = materialize(
            matches_df.groupBy(struct("url", "micros").alias("visit")).agg(
                most_specific
            )
        )

    visit = visit.withField("url", _truncated_sha256(column(url)))
    match_col = unique_column_name(captures, "ruling")
    joined_df = captures.join(
        best_matches_df.select(struct("*").alias(match_col)),
        visit == col(match_col).visit,
        "left",
    )
    interval = col(match_col).interval
    outcome = {"blocked": interval.action.eqNullSafe("block")} | {
        name: interval[name] for name in _OUTCOME_COLUMNS
    }
    return joined_df.withColumns(outcome).drop(match_col)


def _join_as_of(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each lookup to the interval with the same ``key`` that is valid at ``micros``, dropping unmatched rows."""
    intervals = intervals.withColumn("since", unix_micros("valid_from"))
    # Interval starts have a null URL, so they sort before lookups with the same timestamp.
    timeline_df = lookups.unionByName(
        intervals.selectExpr("key", "since AS micros"), allowMissingColumns=True
    )
    interval_start = when(isnull("url"), col("micros"))
    filled_df = (
        Ordered.by(timeline_df, "key", "micros", "url")
        .with_last_before("since", interval_start)
        .rows
    )
    # A start forward-filled from the previous pattern is dropped by either the time filter or the join.
    latest_df = filled_df.filter("url IS NOT NULL AND since <= micros").join(
        intervals, ["key", "since"]
    )
    return latest_df.filter("valid_to IS NULL OR micros < unix_micros(valid_to)")


def _parse_host_and_path(url: Column) -> Column:
    """Parse a URL into a struct of host ``labels`` and path segments (``steps``)."""
    trimmed = btrim(url, lit(WHITE_SPACE))
    host, path = (regexp_extract(trimmed, _HOST_AND_PATH, group) for group in (1, 2))
    decoded = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    return struct(
        array_remove(split(lower(host), "[.]"), "").alias("labels"),
        array_remove(split(decoded, "/"), "").alias("steps"),
    )


def _format_host_and_path(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _with_digests(df: DataFrame, depths: dict[str, list[int]]) -> DataFrame:
    """Add ``digests`` of each host suffix (``labels``) and path prefix (``steps``) at the given ``depths``."""

    def chain_digests(parts: Column, part_depths: list[int]) -> Column:
        def append_digest(acc: Column, span: Column) -> Column:
            span_bytes = array_join(
                F.slice(parts, span[0] + 1, span[1] - span[0]), "/"
            ).cast("binary")
            return array_append(
                acc, _truncated_sha256(concat(element_at(acc, -1), span_bytes))
            )

        spans = expr(constant(list(pairwise(part_depths)), "array<array<int>>"))
        valid_spans = F.filter(spans, lambda span: span[1] <= size(parts))
        return aggregate(
            valid_spans,
            array(lit(bytes(_DIGEST_BYTES))).cast("array<binary>"),
            append_digest,
        )

    parts_df = df.withColumn(
        "parts", compute_once(struct(reverse("labels").alias("labels"), "steps"))
    )
    digests = (
        chain_digests(col("parts")[name], part_depths).alias(name)
        for name, part_depths in depths.items()
    )
    return parts_df.withColumn("digests", compute_once(struct(*digests)))


def _key(host_digest: Column, path_digest: Column) -> Column:
    return _truncated_sha256(concat(host_digest, path_digest))


def _truncated_sha256(value: Column) -> Column:
    """Return a truncated SHA-256, long enough that crafting a URL to collide with a listed one is infeasible."""
    return substring(unhex(sha2(value, 256)), 1, _DIGEST_BYTES)
