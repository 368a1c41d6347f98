"""Jobs that match leaks against the company's vault credentials."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from leaksift.operators import vault
from leaksift.operators.scan import scan_distinct
from leaksift.rules import BUILTIN
from leaksift.sources.folders import new_folder
from leaksift.sources.rule_packs import read_pack
from leaksift.sources.tables import TEXT_SOURCES, read_for_scan, read_table, read_texts


def vault_value_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the logs for literal vault values, whether or not a rule matches their format."""
    logs = read_for_scan(spark, data_dir, "log_lines")
    return vault.vault_value_search(
        logs, "message", "log_id", _read_vault_entries(spark, data_dir)
    )


def detector_recall(spark: SparkSession, data_dir: str, pack: str = "v2") -> DataFrame:
    """Measure the recall of the built-in rules and a full pack for each kind of vault value in source files."""
    files = read_for_scan(spark, data_dir, "source_files")
    packs = {"n_builtin": BUILTIN, "n_pack": read_pack(spark, data_dir, pack)}
    return vault.detector_recall(
        files, "body", "file_id", _read_vault_entries(spark, data_dir), packs
    )


def vault_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each vault entry has leaked and whether it appears in a public repo."""
    sources = {
        "n_files": "source_files",
        "n_commits": "commit_messages",
        "n_log_lines": "log_lines",
    }
    occurrences = scan_distinct(
        read_texts(spark, data_dir, *sources.values()),
        "text",
        ["source", "row_id", "repo_id"],
    )
    return vault.vault_exposure(
        _read_vault_entries(spark, data_dir),
        occurrences,
        read_table(spark, data_dir, "repos"),
        sources,
    )


def revocation_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per team how many leaked credentials are still active, and the time to revocation for the rest."""
    occurrences = scan_distinct(
        read_texts(spark, data_dir, *TEXT_SOURCES, every_field=True),
        "text",
        ["seen_at"],
    )
    return vault.revocation_lag(_read_vault_entries(spark, data_dir), occurrences)


def blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the repos accessible, directly or transitively, through credentials leaked in public repos."""
    occurrences = scan_distinct(
        read_for_scan(spark, data_dir, "source_files"), "body", ["repo_id"]
    )
    return vault.blast_radius(
        occurrences,
        _read_vault_entries(spark, data_dir),
        read_table(spark, data_dir, "repos"),
    )


def approx_vault_screen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the vault, and use it to check which secrets in source files may be vault values."""
    bloom_path = output or new_folder(spark, "vault-digest")
    vault.write_bloom_filter(_read_vault_entries(spark, data_dir), bloom_path)
    occurrences = scan_distinct(
        read_for_scan(spark, data_dir, "source_files"), "body", []
    )
    return vault.screen_with_bloom_filter(
        occurrences.groupBy("fingerprint").agg(count("*").alias("n_files")), bloom_path
    )


def _read_vault_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vault_entries")
