"""Jobs that redact secrets and validate the redaction."""

from pyspark.sql import DataFrame, SparkSession

from leaksift.functions.times import utc_date
from leaksift.operators import purge, redact, reports, rule_tuning
from leaksift.operators.archive import ArchiveScrub
from leaksift.operators.scan import unpivot_texts
from leaksift.operators.vault import values_to_redact
from leaksift.plans.scans import TICKET_TEXTS
from leaksift.sources.folders import Folder, new_folder
from leaksift.sources.storage import replace_partitions, store
from leaksift.sources.tables import TEXT_SOURCES, read_for_scan, read_table

PURGED_SOURCES = (
    "log_lines",
    "commit_messages",
    "source_files",
    "config_blobs",
    "tickets",
)


def redact_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the source files with every detected secret masked."""
    redacted = redact.redact_text(
        read_for_scan(spark, data_dir, "source_files"), "body"
    )
    return store(redacted, output or new_folder(spark, "scrubbed-files")).select(
        "file_id", "body", "n_findings"
    )


def scrub_tickets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a redacted copy of the nested tickets for sharing, and return it with one row per text field."""
    redacted = redact.scrub_threads(
        read_for_scan(spark, data_dir, "tickets"),
        ["subject", "body"],
        "replies",
        "body",
    )
    published = store(redacted, output or new_folder(spark, "scrubbed-tickets"))
    return unpivot_texts(published, TICKET_TEXTS, ["ticket_id"]).toDF(
        "ticket_id", "field", "scrubbed"
    )


def purge_known_secrets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write copies of five tables, masking every secret that is found in any of them or stored in the vault."""
    tables = {
        name: purge.TextTable(
            read_for_scan(spark, data_dir, name),
            source.row_id,
            source.all_texts,
            source.has_copies,
        )
        for name, source in TEXT_SOURCES.items()
        if name in PURGED_SOURCES
    }
    vault_values = values_to_redact(read_table(spark, data_dir, "vault_entries"))
    return purge.purge_known_secrets(
        tables, vault_values, output or new_folder(spark, "purged")
    )


def scrub_archive_in_place(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the logs partitioned by day, redact the archive in place, and report on each partition.

    Rerunning with the same ``output`` resumes an interrupted run.
    """
    folder = Folder(spark, output or new_folder(spark, "log-archive"))
    archive_path = f"{folder.path}/archive"
    journal_path = f"{folder.path}/journal"
    logs = read_table(spark, data_dir, "log_lines").withColumn(
        "log_day", utc_date("received_at")
    )
    folder.run_once(
        "archived", lambda: replace_partitions(logs, archive_path, "log_day")
    )
    scrubber = ArchiveScrub(
        spark, archive_path, logs.schema, "message", "log_day", journal_path
    )
    scrubber.run()
    return scrubber.report()


def mask_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the current and previous value of every vault entry."""
    value_cols = ["secret_value", "previous_value"]
    return redact.mask_columns(
        read_table(spark, data_dir, "vault_entries"), value_cols
    ).select("entry_id", *value_cols)


def residual_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets that are redacted in one log line but left in plaintext in another."""
    return reports.residual_leaks(read_for_scan(spark, data_dir, "log_lines"))


def mask_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per rule whether distinct secrets in source files share the same masked value."""
    return rule_tuning.mask_collisions(
        read_for_scan(spark, data_dir, "source_files"), "body"
    )
