"""Approximate jobs that trade a small, bounded error for a much lower compute cost."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from leaksift.functions.times import utc_date
from leaksift.operators import estimates
from leaksift.operators.scan import scan, scan_distinct
from leaksift.sources.folders import new_folder
from leaksift.sources.storage import store
from leaksift.sources.tables import TEXT_SOURCES, read_for_scan, read_table

SAMPLED_SOURCES = ("log_lines", "commit_messages", "source_files", "tickets")


def approx_distinct_secrets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sketch of each day's logged secrets, and estimate daily and weekly distinct counts from the sketches."""
    logs = read_for_scan(spark, data_dir, "log_lines").withColumn(
        "log_day", utc_date("received_at")
    )
    sketches = estimates.daily_secret_sketches(
        scan_distinct(logs, "message", ["log_day"]), "log_day"
    )
    return estimates.distinct_secrets(
        store(sketches, output or new_folder(spark, "daily-summaries")), "log_day"
    )


def approx_entropy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate entropy quantiles per rule over the stored findings, to set minimum entropy thresholds."""
    findings = read_table(spark, data_dir, "past_findings")
    return estimates.entropy_quantiles(findings, {"p05": 0.05, "p50": 0.5, "p95": 0.95})


def approx_frequent_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secrets that make up at least 1% of the findings in the logs."""
    logs = read_for_scan(spark, data_dir, "log_lines")
    return estimates.frequent_secrets(
        scan(logs, "message", [], fields=["fingerprint", "masked"])
    )


def sampled_leak_rate(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Estimate the fraction of rows containing secrets in each source from a 10% random sample."""

    def estimate_leak_rate(name: str) -> DataFrame:
        source = TEXT_SOURCES[name]
        # Duplicate rows share an id, so include the file name and row index to sample each independently.
        position_cols = (
            ["_metadata.file_name", "_metadata.row_index"] if source.has_copies else []
        )
        sample_key = struct(source.row_id, *position_cols)
        rate = estimates.sampled_leak_rate(
            read_table(spark, data_dir, name), source.text, sample_key, seed=seed
        )
        return rate.select(lit(name).alias("source"), "*")

    return reduce(DataFrame.unionByName, map(estimate_leak_rate, SAMPLED_SOURCES))
