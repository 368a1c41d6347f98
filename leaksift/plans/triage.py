"""Jobs that score, filter and prioritise findings for triage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leaksift.functions.scoring import HIGH_CONFIDENCE
from leaksift.operators import allowlist, json_documents, registry, triage
from leaksift.operators.scan import scan, scan_distinct
from leaksift.plans.dates import REPORT_DATE
from leaksift.rules.builtin import GENERIC, SLACK
from leaksift.sources.tables import read_for_scan, read_table


def entropy_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy of each vault value, without returning the value itself."""
    scored = triage.entropy_score(
        read_table(spark, data_dir, "vault_entries"), "secret_value"
    )
    return scored.select("entry_id", "entropy", "is_high")


def confidence_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence scores for the stored findings without their source text."""
    return _scored_past_findings(spark, data_dir).select("finding_id", "confidence")


def filter_findings(
    spark: SparkSession,
    data_dir: str,
    rule_ids: tuple[str, ...] = (SLACK.rule_id, GENERIC.rule_id),
) -> DataFrame:
    """Filter stored findings by confidence, by rule, and by both."""
    filters = {
        "confident": triage.selection(min_confidence=HIGH_CONFIDENCE),
        "rule": triage.selection(rule_ids=rule_ids),
        "both": triage.selection(HIGH_CONFIDENCE, rule_ids),
    }
    filtered = triage.label_selections(_scored_past_findings(spark, data_dir), filters)
    return filtered.select("selection", "finding_id", "rule_id", "confidence")


def enrich_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the stored findings with their rule's provider and category, for built-in rules only."""
    findings = read_table(spark, data_dir, "past_findings").select(
        "finding_id", "rule_id", "match_redacted"
    )
    return registry.enrich_findings(findings)


def summarize_findings(
    spark: SparkSession, data_dir: str, rule_id: str = SLACK.rule_id
) -> DataFrame:
    """Summarise the stored findings per text, per origin and overall."""
    grouping_sets = {"text": ["text_id"], "origin": ["origin"], "all": []}
    return triage.summarize_findings(
        _scored_past_findings(spark, data_dir), grouping_sets, rule_id
    )


def apply_allowlist(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Flag the findings in source files that match an allowlist entry."""
    output_cols = ["rule_id", "match_redacted", "start_offset"]
    files = read_for_scan(spark, data_dir, "source_files")
    findings = scan(
        files,
        "body",
        ["file_id", "repo_id", "file_path"],
        fields=[*output_cols, "fingerprint"],
    )
    flagged = allowlist.apply_allowlist(
        findings, read_table(spark, data_dir, "allowlist"), as_of
    )
    return flagged.select("file_id", *output_cols, "allow_id")


def allowlist_usage(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Count the findings matched by each active allowlist entry, to identify stale or overly broad entries."""
    files = read_for_scan(spark, data_dir, "source_files")
    findings = scan(
        files, "body", ["repo_id", "file_path"], fields=["rule_id", "fingerprint"]
    )
    return allowlist.allowlist_usage(
        findings, read_table(spark, data_dir, "allowlist"), as_of
    )


def triage_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-priority secrets in each team's source files."""
    files = read_for_scan(spark, data_dir, "source_files")
    occurrences = scan_distinct(
        files, "body", ["file_id", "repo_id"], fields=["fingerprint", "confidence"]
    )
    return triage.triage_queue(occurrences, read_table(spark, data_dir, "repos"))


def jwt_expiry(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Classify the JWTs in the logs by their expiry claim."""
    return json_documents.jwt_expiry(
        read_for_scan(spark, data_dir, "log_lines"), "message", "log_id", as_of
    )


def _scored_past_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return triage.confidence_score(read_table(spark, data_dir, "past_findings"))
