"""Jobs that report on leaks over time, across teams and across sources."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leaksift.operators import configs, inventory, registry, reports
from leaksift.operators.scan import scan_distinct
from leaksift.plans.all_sources import scan_sources
from leaksift.plans.dates import LAST_WEEK_START
from leaksift.sources.tables import (
    TEXT_SOURCES,
    TIMED_SOURCES,
    read_for_scan,
    read_table,
    read_texts,
)


def secret_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the registered detectors with a summary of their findings across all sources and text fields."""
    findings = scan_sources(
        spark, data_dir, TEXT_SOURCES, ["rule_id", "fingerprint"], every_field=True
    )
    return registry.detector_activity(findings)


def config_leak_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each secret was added to and removed from each configuration."""
    return configs.config_leak_spans(read_for_scan(spark, data_dir, "config_blobs"))


def baseline_diff(
    spark: SparkSession, data_dir: str, recent_from: datetime = LAST_WEEK_START
) -> DataFrame:
    """Classify each service's leaks as new, persisting or stopped relative to the baseline period."""
    return reports.baseline_diff(
        read_for_scan(spark, data_dir, "log_lines"), recent_from
    )


def leaking_log_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group log lines containing secrets by the logging statement that emitted them."""
    return reports.leaking_log_statements(read_for_scan(spark, data_dir, "log_lines"))


def daily_leak_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's daily leak rate and flag spikes."""
    return reports.daily_leak_trend(read_for_scan(spark, data_dir, "log_lines"))


def leak_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the leaks in source files per repo, per team and overall, with a release gate status."""
    files = read_for_scan(spark, data_dir, "source_files")
    return reports.leak_rollup(files, "body", read_table(spark, data_dir, "repos"))


def first_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each secret in commit messages to the commit and author that introduced it."""
    commits = read_for_scan(spark, data_dir, "commit_messages")
    key_cols = ["commit_id", "repo_id", "author", "committed_at"]
    return inventory.first_commits(
        scan_distinct(commits, "message", key_cols, fields=["fingerprint", "masked"])
    )


def leak_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source where secrets first leak, the sources they propagate to, and the time lag."""
    texts = read_texts(spark, data_dir, *TIMED_SOURCES)
    return inventory.leak_spread(scan_distinct(texts, "text", ["source", "seen_at"]))


def leak_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster repos connected by shared secrets, so that rotation can be planned per cluster."""
    return inventory.leak_clusters(
        scan_distinct(
            read_for_scan(spark, data_dir, "source_files"), "body", ["repo_id"]
        )
    )
