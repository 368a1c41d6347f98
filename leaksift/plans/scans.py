"""Jobs that scan one table with the built-in rules."""

from pyspark.sql import DataFrame, SparkSession

from leaksift.operators import locate, scan
from leaksift.operators.registry import enrich_findings, register
from leaksift.sources.folders import new_folder
from leaksift.sources.storage import store
from leaksift.sources.tables import read_for_scan, repartition_if_small, table_path

TICKET_TEXTS = {"subject": "subject", "body": "body", "replies": "replies.body"}
PROFILED_TABLES = (
    "documents",
    "conversations",
    "tickets",
    "intake_lines",
    "vault_entries",
)

TICKET_FINDINGS_SQL = """
    SELECT t.ticket_id, f.rule_id, d.provider, f.match_redacted, f.start_offset, f.entropy, f.confidence
    FROM {tickets} AS t
    JOIN LATERAL secret_scan(t.body) AS f
    LEFT JOIN secret_detectors AS d ON d.rule_id = f.rule_id
    WHERE secret_contains(t.body)"""


def secret_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Scan every source file and write one redacted, scored row per finding."""
    findings = scan.scan(_read_source_files(spark, data_dir), "body", ["file_id"])
    return store(findings, output or new_folder(spark, "findings"))


def findings_with_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every source file and enrich each finding with its provider and category."""
    return enrich_findings(
        scan.scan(_read_source_files(spark, data_dir), "body", ["file_id"])
    )


def secret_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each ticket's body contains a secret."""
    return scan.flag_secrets(read_for_scan(spark, data_dir, "tickets"), "body").select(
        "ticket_id", "has_secret"
    )


def filter_secrets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write clean commits unchanged, and return the quarantine list of commits whose message contains a secret."""
    commits = read_for_scan(spark, data_dir, "commit_messages")
    quarantined, _ = scan.quarantine(
        commits, "message", output or new_folder(spark, "commits")
    )
    return quarantined


def scan_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the findings in ticket bodies with one SQL statement."""
    register(spark)
    return spark.sql(
        TICKET_FINDINGS_SQL, tickets=read_for_scan(spark, data_dir, "tickets")
    )


def scan_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each ticket's subject, body and replies, tagging each finding with its source field."""
    return scan.scan_columns(
        read_for_scan(spark, data_dir, "tickets"), TICKET_TEXTS, ["ticket_id"]
    )


def profile_text_columns(
    spark: SparkSession, data_dir: str, tables: tuple[str, ...] = PROFILED_TABLES
) -> DataFrame:
    """Discover which string columns contain secrets. Schemas are inferred from the Parquet files."""
    return scan.profile_text_columns(
        {
            name: repartition_if_small(spark.read.parquet(table_path(data_dir, name)))
            for name in tables
        }
    )


def scan_cloud_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find AWS, Google and Azure credentials in source files."""
    return _scan_files_by_category(spark, data_dir, "Cloud Keys")


def scan_private_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ASCII-armoured private keys in source files."""
    return _scan_files_by_category(spark, data_dir, "Private Keys")


def scan_vcs_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find GitHub and GitLab tokens in source files."""
    return _scan_files_by_category(spark, data_dir, "VCS Tokens")


def scan_chat_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Slack bot tokens in source files."""
    return _scan_files_by_category(spark, data_dir, "Chat Tokens")


def scan_payment_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live and test Stripe keys in source files."""
    return _scan_files_by_category(spark, data_dir, "Payment Keys")


def scan_jwts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find JSON Web Tokens in source files."""
    return _scan_files_by_category(spark, data_dir, "Tokens")


def scan_generic_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-entropy values assigned to key-like names in source files that no specific rule matches."""
    return _scan_files_by_category(spark, data_dir, "Entropy")


def locate_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the byte offset of every finding in the source files."""
    return locate.locate_findings(
        _read_source_files(spark, data_dir), "body", ["file_id"]
    )


def ordered_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the findings of each source file in a deterministic order."""
    return locate.ordered_findings(
        _read_source_files(spark, data_dir), "body", ["file_id"]
    )


def finding_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line, column and a redacted snippet for every finding in the source files."""
    return locate.finding_context(
        _read_source_files(spark, data_dir), "body", ["file_id"]
    )


def _read_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_scan(spark, data_dir, "source_files")


def _scan_files_by_category(
    spark: SparkSession, data_dir: str, category: str
) -> DataFrame:
    return scan.scan_category(
        _read_source_files(spark, data_dir), "body", ["file_id"], category
    )
