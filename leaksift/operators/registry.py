"""The detector registry and the SQL functions that expose the scanner to analysts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_set, count, count_distinct, size

from leaksift.functions import findings, masking, matching, scoring
from leaksift.functions.columns import confidence
from leaksift.functions.findings import FIELD_TYPES, FINDING_FIELDS
from leaksift.functions.linear_rules import linear_rules, register_search
from leaksift.operators.rows import local_table
from leaksift.rules import BUILTIN, RulePack

# Entropy used to compute the confidence that the registry reports for a catch-all rule.
TYPICAL_ENTROPY = 4.5


def secret_detectors(spark: SparkSession, pack: RulePack = BUILTIN) -> DataFrame:
    """Return one row per rule with its provider, category, typical confidence and description."""
    attributes = ["rule_id", "provider", "category", "description"]
    rules_df = local_table(
        spark,
        [
            {name: getattr(rule, name) for name in attributes}
            | {"entropy": TYPICAL_ENTROPY}
            for rule in pack
        ],
        ", ".join(f"{name} string" for name in attributes) + ", entropy double",
    )
    typical_confidence = F.round(confidence("rule_id", "entropy"), 2).alias(
        "confidence"
    )
    return rules_df.select(
        "rule_id", "provider", "category", typical_confidence, "description"
    )


def enrich_findings(findings_df: DataFrame, pack: RulePack = BUILTIN) -> DataFrame:
    """Add ``provider`` and ``category`` by exact rule id. Both are null for rules not in the pack.

    The row count is preserved: if the pack has duplicate ids, the first rule is used. A pack
    has a bounded number of rules, so it is broadcast.
    """
    rules_by_id = {rule.rule_id: rule for rule in reversed(pack.rules)}
    registry_df = secret_detectors(
        findings_df.sparkSession, RulePack(pack.name, rules_by_id.values())
    )
    lookup_df = broadcast(registry_df.select("rule_id", "provider", "category"))
    return findings_df.join(lookup_df, "rule_id", "left").select(
        *findings_df.columns, "provider", "category"
    )


def detector_activity(findings_df: DataFrame, pack: RulePack = BUILTIN) -> DataFrame:
    """Return the registry with per-rule counts of findings, distinct secrets and sources, or zeros if it has none.

    ``findings_df`` must have ``rule_id``, ``fingerprint`` and ``source`` columns.
    """
    counts_df = findings_df.groupBy("rule_id").agg(
        count("*").alias("n_findings"),
        count_distinct("fingerprint").alias("n_secrets"),
        size(collect_set("source")).alias("n_sources"),
    )
    return (
        secret_detectors(findings_df.sparkSession, pack)
        .join(counts_df, "rule_id", "left")
        .fillna(0, counts_df.columns[1:])
    )


def register(spark: SparkSession, pack: RulePack = BUILTIN) -> None:
    """Register the scanner's SQL functions and view in this session. Calling it again replaces the definitions.

    - ``secret_contains(text)``: whether the text contains a secret; null for null input.
    - ``secret_scan(text)``: the findings in text order, for a literal or, with ``LATERAL``, a column.
    - ``secret_redact(text)``, ``secret_mask(text)``, ``secret_entropy(text)``: same as the column functions.
    - ``secret_detectors``: a view of the rules.

    Catalyst inlines SQL functions, so they run as fast as the DataFrame operators.
    """
    finding_columns = ", ".join(
        f"{field} {FIELD_TYPES[field]}" for field in FINDING_FIELDS
    )
    sorted_findings_sql = f"IF({matching.may_match('text', pack.rules)}, {findings.sorted_findings('text', pack)}, array())"
    if linear_rules(pack):
        register_search(spark, pack)
    definitions = {
        "secret_contains": ("boolean", matching.has_match("text", pack.rules)),
        "secret_scan": (
            f"TABLE ({finding_columns})",
            f"SELECT inline({sorted_findings_sql})",
        ),
        "secret_redact": ("string", findings.redact_detected_secrets("text", pack)),
        "secret_mask": ("string", masking.mask("text")),
        "secret_entropy": ("double", scoring.entropy("text")),
    }
    for name, (return_type, body) in definitions.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text string) RETURNS {return_type} RETURN {body}"
        )
    secret_detectors(spark, pack).createOrReplaceTempView("secret_detectors")
