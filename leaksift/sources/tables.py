"""Schemas and readers for the company tables used by the built-in jobs."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, get, lit, posexplode

from leaksift.functions.text_fields import TextFields

SCHEMAS = {
    "allowlist": """
        allow_id bigint, repo_id bigint, rule_id string, path_prefix string, fingerprint string,
        expires_at timestamp, reason string""",
    "commit_messages": "commit_id bigint, repo_id bigint, author string, committed_at timestamp, message string",
    "config_blobs": """
        change_id bigint, config_id bigint, revision int, repo_id bigint, changed_at timestamp,
        is_deleted boolean, blob_format string, body string""",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "intake_lines": "line_id bigint, received_at timestamp, payload string",
    "log_lines": """
        log_id bigint, logged_at timestamp, received_at timestamp, service string, hostname string,
        stream_id bigint, line_no bigint, severity string, message string""",
    "pages": "page_id bigint, url string, html string",
    "past_findings": """
        finding_id bigint, text_id bigint, origin string, file_path string, found_at timestamp, rule_id string,
        match_redacted string, start_offset int, entropy double, is_leak boolean""",
    "repos": "repo_id bigint, repo_name string, team string, is_public boolean",
    "rule_packs": """
        rule_key bigint, pack string, rule_id string, provider string, category string, description string,
        pattern string, secret_group int, min_entropy double, keywords array<string>""",
    "source_files": "file_id bigint, repo_id bigint, file_path string, body string",
    "tickets": """
        ticket_id bigint, opened_at timestamp, service string, reporter string, subject string, body string,
        replies array<struct<author string, posted_at timestamp, body string>>""",
    "vault_entries": """
        entry_id bigint, team string, kind string, secret_value string, previous_value string,
        grants_repo_id bigint, issued_at timestamp, revoked_at timestamp""",
}

# Set to "true" to repartition tables too small to give each core an input split. This shuffles raw text.
REPARTITION_SETTING = "spark.leaksift.spreadSmallInputs"

# Spark assigns each task at least 4 MB of input, which takes seconds to scan when it is compressed text.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 128 << 10


@dataclass(frozen=True)
class TextSource:
    """Column mapping for a source table: row id, main text, and optional timestamp and repo id."""

    row_id: str
    text: str
    seen_at: str | None = None
    repo_id: str | None = None
    has_copies: bool = False
    thread: TextFields | None = None

    @property
    def all_texts(self) -> TextFields:
        return self.thread or TextFields((self.text,))


TEXT_SOURCES = {
    "log_lines": TextSource(
        "log_id", "message", seen_at="received_at", has_copies=True
    ),
    "commit_messages": TextSource(
        "commit_id", "message", seen_at="committed_at", repo_id="repo_id"
    ),
    "source_files": TextSource("file_id", "body", repo_id="repo_id"),
    "config_blobs": TextSource(
        "change_id", "body", seen_at="changed_at", repo_id="repo_id", has_copies=True
    ),
    "tickets": TextSource(
        "ticket_id",
        "body",
        seen_at="opened_at",
        thread=TextFields(("subject", "body"), "replies", "body"),
    ),
    "documents": TextSource("doc_id", "text"),
}
TIMED_SOURCES = tuple(name for name, source in TEXT_SOURCES.items() if source.seen_at)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_for_scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for scanning, applying :func:`repartition_if_small`."""
    return repartition_if_small(read_table(spark, data_dir, name))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table if :data:`REPARTITION_SETTING` is enabled; otherwise return it unchanged."""
    if df.sparkSession.conf.get(REPARTITION_SETTING, "false").lower() != "true":
        return df
    n_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    n_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, n_bytes // _MIN_BYTES_PER_TASK
    )
    n_splits = n_bytes // _MIN_SPLIT_BYTES + 1
    return df.repartition(n_tasks) if n_tasks >= 2 * n_splits else df


def read_texts(
    spark: SparkSession, data_dir: str, *names: str, every_field: bool = False
) -> DataFrame:
    """Union tables into a common schema: ``source``, ``row_id``, ``seen_at``, ``repo_id``, ``text`` and ``field``.

    Each input row yields its main text. With ``every_field``, a ticket also yields its subject and each reply.
    A reply's ``seen_at`` is the time it was posted, falling back to the time the ticket was opened.
    """

    def read_source(name: str) -> DataFrame:
        source = TEXT_SOURCES[name]
        seen_at = expr(source.seen_at or "cast(NULL AS timestamp)")
        df = read_for_scan(spark, data_dir, name)
        text = col(source.text)
        field = lit(source.text)
        if every_field and (thread := source.thread):
            df = df.select("*", posexplode(thread.gathered()).alias("text_no", "text"))
            text = col("text")
            field = thread.name_of(col("text_no"))
            seen_at = coalesce(
                get(thread.replies, col("text_no") - len(thread.columns))["posted_at"],
                seen_at,
            )
        return df.select(
            lit(name).alias("source"),
            col(source.row_id).alias("row_id"),
            seen_at.alias("seen_at"),
            expr(source.repo_id or "cast(NULL AS bigint)").alias("repo_id"),
            text.alias("text"),
            field.alias("field"),
        )

    return reduce(DataFrame.unionByName, map(read_source, names))
