"""Jobs that run and tune rule packs supplied as data."""

from pyspark.sql import DataFrame, SparkSession

from leaksift.operators import rule_tuning
from leaksift.operators.rule_learning import learn_rules, evaluate_rules
from leaksift.operators.scan import scan
from leaksift.sources.rule_packs import read_pack
from leaksift.sources.tables import read_for_scan, read_table


def scan_rule_pack(spark: SparkSession, data_dir: str, pack: str = "v2") -> DataFrame:
    """Scan every source file with a full rule pack. An invalid rule fails the job before it starts."""
    return scan(
        read_for_scan(spark, data_dir, "source_files"),
        "body",
        ["file_id"],
        read_pack(spark, data_dir, pack),
    )


def validate_rule_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of every rule in every pack."""
    validated = rule_tuning.validate_rules(read_table(spark, data_dir, "rule_packs"))
    return validated.select("rule_key", "pack", "rule_id", "status", "repeated_id")


def ruleset_diff(
    spark: SparkSession, data_dir: str, old: str = "v1", new: str = "v2"
) -> DataFrame:
    """Show which findings in source files a rule upgrade would add and remove."""
    packs = read_pack(spark, data_dir, old), read_pack(spark, data_dir, new)
    return rule_tuning.ruleset_diff(
        read_for_scan(spark, data_dir, "source_files"), "body", ["file_id"], *packs
    )


def rule_hit_counts(spark: SparkSession, data_dir: str, pack: str = "v2") -> DataFrame:
    """Count log findings per rule, to identify rules that are noisy or never match."""
    logs = read_for_scan(spark, data_dir, "log_lines")
    return rule_tuning.rule_hit_counts(
        logs, "message", "log_id", read_pack(spark, data_dir, pack)
    )


def rule_overlap(spark: SparkSession, data_dir: str, pack: str = "v2") -> DataFrame:
    """Find the pairs of rules that report the same secrets in commit messages."""
    commits = read_for_scan(spark, data_dir, "commit_messages")
    return rule_tuning.rule_overlap(
        commits, "message", "commit_id", read_pack(spark, data_dir, pack)
    )


def learn_rule_patterns(
    spark: SparkSession, data_dir: str, pack: str = "v2"
) -> DataFrame:
    """Learn rules for the vault's token formats that a pack misses, and evaluate them on the source files."""
    vault = read_table(spark, data_dir, "vault_entries")
    learned_rules = learn_rules(vault, read_pack(spark, data_dir, pack))
    return evaluate_rules(
        learned_rules, read_for_scan(spark, data_dir, "source_files"), "body", vault
    )
