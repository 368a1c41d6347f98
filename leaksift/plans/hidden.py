"""Jobs that detect or mask secrets that a plain scan misses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leaksift.operators import encoded, json_documents, split_keys, unknown_tokens
from leaksift.sources.folders import new_folder
from leaksift.sources.tables import read_for_scan, read_table


def scan_json_leaves(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Scan the string values in JSON configurations, and list the changes that cannot be parsed."""
    changes = _read_json_configs(spark, data_dir)
    return json_documents.scan_json_leaves(
        changes, "body", ["change_id"], output or new_folder(spark, "json-leaves")
    )


def scrub_json_configs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a redacted copy of the JSON configurations, and return its string values."""
    path = output or new_folder(spark, "scrubbed-configs")
    published = json_documents.publish_scrubbed_json(
        _read_json_configs(spark, data_dir), "body", ["change_id"], path
    )
    return json_documents.json_strings(
        published, "body", ["change_id"]
    ).withColumnRenamed("value", "scrubbed")


def scan_html_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each web page's findings before and after HTML unescaping."""
    return encoded.scan_html(
        read_for_scan(spark, data_dir, "pages"), "html", ["page_id"]
    )


def scan_percent_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find percent-encoded secrets in log lines."""
    return encoded.scan_percent_encoded(
        read_for_scan(spark, data_dir, "log_lines"), "message", ["log_id"]
    )


def scan_base64_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in configurations by decoding nested base64 to any depth."""
    return encoded.scan_base64_layers(
        _read_configs(spark, data_dir), "body", ["change_id"]
    )


def scan_split_private_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find private keys that span multiple log lines."""
    return split_keys.scan_split_private_keys(read_table(spark, data_dir, "log_lines"))


def high_entropy_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the high-entropy strings in source files that no rule reports."""
    return unknown_tokens.high_entropy_tokens(
        read_for_scan(spark, data_dir, "source_files"), "body", ["file_id"]
    )


def discover_token_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover token formats in source files that the built-in rules do not cover."""
    return unknown_tokens.discover_token_prefixes(
        read_for_scan(spark, data_dir, "source_files"), "body", "file_id"
    )


def _read_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_scan(spark, data_dir, "config_blobs").filter(~col("is_deleted"))


def _read_json_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_configs(spark, data_dir).filter(
        col("blob_format").rlike(r"(?i)\Ajson\z")
    )
