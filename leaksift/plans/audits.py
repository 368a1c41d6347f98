"""Jobs that persist findings: reports, resumable scans, file exports and incremental tables."""

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit

from leaksift.functions.findings import BRIEF_FIELDS
from leaksift.operators import configs, reports
from leaksift.operators.backlog import BacklogScan
from leaksift.operators.folder_scan import scan_folder
from leaksift.operators.inventory import INVENTORY_FIELDS, merge_into_inventory
from leaksift.operators.json_documents import ingest_feed
from leaksift.plans.all_sources import scan_sources
from leaksift.sources.files import FORMATS, export
from leaksift.sources.folders import new_folder, scratch_folder
from leaksift.sources.keyed import KeyedTable
from leaksift.sources.slices import quantile_boundaries, slice_conditions
from leaksift.sources.storage import replace_partitions
from leaksift.sources.tables import (
    TEXT_SOURCES,
    TIMED_SOURCES,
    read_for_scan,
    read_table,
)


def audit_logs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: Collection[date] = (),
) -> DataFrame:
    """Write high-confidence log findings partitioned by day. ``days`` limits the scan and overwrite to those days."""
    logs = read_for_scan(spark, data_dir, "log_lines")
    return reports.audit_logs(logs, output or new_folder(spark, "log-audit"), days)


def scan_all_sources(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sources: Collection[str] = tuple(TEXT_SOURCES),
) -> DataFrame:
    """Scan several tables into one findings table. Rescanning a source overwrites only its partition."""
    findings = scan_sources(spark, data_dir, sources, [*BRIEF_FIELDS, "fingerprint"])
    return replace_partitions(
        findings, output or new_folder(spark, "all-findings"), "source", covered=sources
    )


def secret_inventory(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sources: Collection[str] = TIMED_SOURCES,
) -> DataFrame:
    """Merge findings from the sources into an inventory table with one record per distinct leaked secret."""
    occurrences = scan_sources(
        spark, data_dir, sources, INVENTORY_FIELDS, ["source", "row_id", "seen_at"]
    )
    return merge_into_inventory(
        occurrences, sources, output or new_folder(spark, "inventory")
    )


def resumable_scan(
    spark: SparkSession, data_dir: str, output: str | None = None, n_slices: int = 3
) -> DataFrame:
    """Scan all commit messages in two runs: the first stops after one slice, the second resumes."""
    commits = read_for_scan(spark, data_dir, "commit_messages")
    path = output or new_folder(spark, "backlog")

    def create_scan() -> BacklogScan:
        return BacklogScan(commits, "message", ["commit_id"], path, n_slices=n_slices)

    create_scan().run(max_slices=1)
    resumed_scan = create_scan()
    resumed_scan.run()
    return resumed_scan.findings()


def scan_file_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export ticket bodies as CSV, JSON lines and Parquet, and scan each folder with the batch command."""
    bodies = read_table(spark, data_dir, "tickets").select("ticket_id", "body")
    path = output or new_folder(spark, "export-findings")

    def export_and_scan(file_format: str) -> DataFrame:
        findings_path = f"{path}/{file_format}"
        with scratch_folder(spark, "export") as export_path:
            export(bodies, export_path, file_format)
            findings = scan_folder(
                spark,
                export_path,
                file_format,
                bodies.schema,
                ["ticket_id"],
                "body",
                findings_path,
            )
        return findings.select(
            lit(file_format).alias("file_format"), "ticket_id", *BRIEF_FIELDS
        )

    return reduce(DataFrame.unionByName, map(export_and_scan, FORMATS))


def scan_json_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the intake feed, quarantine invalid lines and write the findings from valid lines."""
    feed = read_for_scan(spark, data_dir, "intake_lines")
    lines = ingest_feed(
        feed, "payload", ["line_id"], output or new_folder(spark, "intake")
    )
    return lines.select(
        "line_id",
        "status",
        "record_id",
        array_size("findings").cast("bigint").alias("n_findings"),
    )


def upsert_config_findings(
    spark: SparkSession, data_dir: str, output: str | None = None, n_loads: int = 3
) -> DataFrame:
    """Apply the configuration change feed to the current findings table as incremental upserts."""
    changes = read_for_scan(spark, data_dir, "config_blobs")
    table = KeyedTable(
        spark, output or new_folder(spark, "config-findings"), "config_id"
    )
    boundaries = quantile_boundaries(
        read_table(spark, data_dir, "config_blobs"), "change_id", n_loads
    )
    for load_filter in slice_conditions(col("change_id"), boundaries):
        current_findings = configs.upsert_config_findings(
            table, changes.filter(load_filter)
        )
    return current_findings
