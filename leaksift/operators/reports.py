"""Reports on where and how often secrets leak.

Texts are reduced to flags and fingerprints in the task that reads them, and every aggregation is combined
map-side first, so neither a very frequent secret nor a dominant service causes skew. The log
reports expect the ``log_lines`` schema and deduplicate rows by ``log_id``.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    posexplode_outer,
    regexp_replace,
    unix_date,
    when,
)

from leaksift.functions import findings, masking, matching, scoring
from leaksift.functions.columns import redact, secret_contains, secret_findings
from leaksift.functions.findings import BRIEF_FIELDS
from leaksift.functions.scoring import HIGH_CONFIDENCE
from leaksift.functions.sqltext import let
from leaksift.functions.times import utc_date, within_days
from leaksift.operators.levels import group_by_levels
from leaksift.operators.literal_search import find_literals
from leaksift.operators.registry import enrich_findings
from leaksift.operators.rows import TEXT, prefilter_rows
from leaksift.operators.scan import scan, scan_distinct
from leaksift.operators.triage import filter_findings
from leaksift.rules import BUILTIN, RulePack
from leaksift.sources.storage import replace_partitions

# A maximal ASCII alphanumeric run that contains a digit, such as an id, a count or a time.
_VARIABLE_WORD = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"


def audit_logs(
    logs_df: DataFrame,
    path: str,
    days: Collection[date] = (),
    pack: RulePack = BUILTIN,
    min_confidence: float = HIGH_CONFIDENCE,
) -> DataFrame:
    """Write high-confidence findings with their provider, partitioned by UTC day, and return the full report.

    If ``days`` is given, exactly those days are scanned and overwritten, even if one no longer has findings.
    """
    if days:
        logs_df = logs_df.filter(within_days("received_at", days))
    keys = ["log_id", "log_day", "service"]
    dated_df = logs_df.withColumn("log_day", utc_date("received_at"))
    findings_df = scan(
        dated_df, "message", keys, pack, fields=BRIEF_FIELDS, drop_copies=True
    )
    report_df = enrich_findings(
        filter_findings(findings_df, min_confidence), pack
    ).select(
        *keys,
        "rule_id",
        "provider",
        "category",
        "match_redacted",
        "start_offset",
        "confidence",
    )
    return replace_partitions(
        report_df.hint("rebalance", "log_day"), path, "log_day", covered=days
    )


def baseline_diff(
    logs_df: DataFrame, recent_from: datetime, pack: RulePack = BUILTIN
) -> DataFrame:
    """Count lines per service and secret before and since ``recent_from``.

    Each pair gets a ``status`` of ``new``, ``gone`` or ``persisting``.
    """
    periods_df = logs_df.withColumn("is_recent", col("received_at") >= lit(recent_from))
    status = (
        when(col("n_baseline") == 0, "new")
        .when(col("n_recent") == 0, "gone")
        .otherwise("persisting")
    )
    return (
        scan_distinct(periods_df, "message", ["log_id", "service", "is_recent"], pack)
        .distinct()
        .groupBy("service", "fingerprint")
        .agg(
            count_if(~col("is_recent")).alias("n_baseline"),
            count_if("is_recent").alias("n_recent"),
        )
        .select(
            "service", "fingerprint", status.alias("status"), "n_baseline", "n_recent"
        )
    )


def daily_leak_trend(
    logs_df: DataFrame,
    pack: RulePack = BUILTIN,
    prior_days: int = 7,
    spike_factor: int = 3,
    min_spike_lines: int = 5,
) -> DataFrame:
    """Compute each service's fraction of leaking lines per UTC day, and flag spikes relative to the preceding days.

    The window operates on one row per day. Rates are compared as exact fractions, using decimals because
    the product of two line counts can overflow 64 bits.
    """
    has_secret = secret_contains("message", pack).alias("leaks")
    daily_counts_df = (
        logs_df.select(
            "log_id", "service", utc_date("received_at").alias("log_day"), has_secret
        )
        .distinct()
        .groupBy("service", "log_day")
        .agg(count("*").alias("n_lines"), count_if("leaks").alias("n_flagged"))
    )
    prior_window = (
        Window.partitionBy("service")
        .orderBy(unix_date("log_day"))
        .rangeBetween(-prior_days, -1)
    )
    prior_lines = F.sum("n_lines").over(prior_window)
    prior_flagged = F.sum("n_flagged").over(prior_window)
    n_lines = col("n_lines")
    n_flagged = col("n_flagged")
    exceeds_threshold = (
        n_flagged.cast("decimal(38)") * prior_lines
        > n_lines.cast("decimal(38)") * prior_flagged * spike_factor
    )
    return daily_counts_df.withColumns(
        {
            "leak_rate": n_flagged / n_lines,
            "prior_rate": prior_flagged / prior_lines,
            "is_spike": ((n_flagged >= min_spike_lines) & exceeds_threshold).eqNullSafe(
                True
            ),
        }
    )


def leaking_log_statements(logs_df: DataFrame, pack: RulePack = BUILTIN) -> DataFrame:
    """Group leaking lines by ``template``: the message with ``<secret>`` for secrets and ``#`` for numbers."""
    redacted_sql = masking.redact(
        TEXT, findings.distinct_secrets("hits"), hide=lambda _: "'<secret>'"
    )
    secrets_sql = findings.distinct_secrets(
        findings.filter_reportable_matches("hits", pack)
    )
    statement_sql = let(
        hits=matching.matches(TEXT, pack.rules),
        result=f"""
            array(named_struct(
                'blanked', {redacted_sql},
                'fingerprints', transform({secrets_sql}, secret -> {scoring.fingerprint("secret")})))""",
    )
    return (
        prefilter_rows(
            logs_df, "message", ["log_id", "service", "received_at"], pack.rules
        )
        .select("log_id", "service", "received_at", inline(expr(statement_sql)))
        .withColumn("template", regexp_replace("blanked", _VARIABLE_WORD, "#"))
        .withColumn("fingerprint", explode("fingerprints"))
        .groupBy("template")
        .agg(
            count_distinct("log_id").alias("n_lines"),
            count_distinct("service").alias("n_services"),
            count_distinct("fingerprint").alias("n_secrets"),
            F.max("received_at").alias("last_received"),
        )
    )


def residual_leaks(logs_df: DataFrame, pack: RulePack = BUILTIN) -> DataFrame:
    """Find secrets that were detected in one line but remain readable in another after redaction."""
    secrets_sql = let(
        hits=matching.matches(TEXT, pack.rules),
        result=findings.distinct_secrets(
            findings.filter_reportable_matches("hits", pack)
        ),
    )
    known_secrets_df = prefilter_rows(logs_df, "message", [], pack.rules).select(
        explode(expr(secrets_sql)).alias("secret")
    )
    leaks_df = find_literals(
        logs_df,
        redact("message", pack),
        ["log_id", "service"],
        known_secrets_df,
        "secret",
    )
    return leaks_df.select("log_id", "fingerprint", "service")


def leak_rollup(
    files_df: DataFrame,
    text: Column | str,
    repos_df: DataFrame,
    pack: RulePack = BUILTIN,
) -> DataFrame:
    """Aggregate leak counts per repo, per team and overall. A group ``passes`` if it has no high-confidence finding."""
    file_findings = secret_findings(text, pack, ["fingerprint", "confidence"])
    per_secret_df = (
        files_df.select(
            "repo_id", posexplode_outer(file_findings).alias("finding_no", "finding")
        )
        .groupBy("repo_id", "finding.fingerprint")
        .agg(
            count_if(coalesce("finding_no", lit(0)) == 0).alias("n_files"),
            count_if(col("finding_no") == 0).alias("n_flagged"),
            count("finding_no").alias("n_findings"),
            F.max("finding.confidence").alias("confidence"),
        )
    )
    with_team_df = per_secret_df.join(
        repos_df.select("repo_id", "team"), "repo_id", "left"
    )
    return group_by_levels(
        with_team_df, {"repo": ["team", "repo_id"], "team": ["team"], "all": []}
    ).agg(
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("n_files", "n_flagged", "n_findings")
        ),
        count_distinct("fingerprint").alias("n_secrets"),
        (count_if(col("confidence") >= HIGH_CONFIDENCE) == 0).alias("passes"),
    )
