"""Validate, compare and prune rule packs against real data."""

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    create_map,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    try_validate_utf8,
    when,
)

from leaksift.functions import findings, matching
from leaksift.functions.sqltext import let
from leaksift.operators.rows import TEXT, local_table, prefilter_rows
from leaksift.operators.scan import scan, scan_distinct
from leaksift.rules import BUILTIN, RulePack
from leaksift.rules.dialect import rule_status


def validate_rules(rules: DataFrame) -> DataFrame:
    """Add each rule's ``status`` (see :func:`~leaksift.rules.dialect.rule_status`) and ``repeated_id``.

    ``repeated_id`` flags a duplicate ``rule_id`` within the same ``pack``. An invalid rule never
    fails this job.
    """
    validated_rules = rules.withColumn(
        "status", rule_statuses("pattern", "secret_group")
    )
    duplicate_flags = rules.groupBy("pack", "rule_id").agg(
        (count("*") > 1).alias("repeated_id")
    )
    return validated_rules.join(duplicate_flags, ["pack", "rule_id"], "left")


def rule_statuses(pattern_col: str, secret_group_col: str) -> Column:
    """Return each rule's validation status. A null or invalid UTF-8 pattern gets ``bad_pattern``."""
    return arrow_udf(_arrow_rule_statuses, "string")(
        try_validate_utf8(pattern_col), secret_group_col
    )


def ruleset_diff(
    df: DataFrame, text: Column | str, keys: Sequence[str], old: RulePack, new: RulePack
) -> DataFrame:
    """Return the findings ``added`` or ``removed`` by switching from ``old`` to ``new``, including duplicates.

    The table is read once, and only texts that a changed rule could match are scanned. Findings are
    weighted -1 for the old pack and +1 for the new one, so most cancel out before the shuffle.
    """
    fields = ("rule_id", "match_redacted", "start_offset")
    rule_deltas = Counter(rule.behaviour for rule in new)
    rule_deltas.subtract(rule.behaviour for rule in old)
    changed_rules = [rule for rule in (*old, *new) if rule_deltas[rule.behaviour]]
    findings_by_weight = create_map(
        lit(-1),
        expr(findings.findings(TEXT, old, fields)),
        lit(1),
        expr(findings.findings(TEXT, new, fields)),
    )
    change_type = when(col("gain") > 0, "added").otherwise("removed")
    return (
        prefilter_rows(df, text, keys, changed_rules)
        .select(*keys, explode(findings_by_weight).alias("_weight", "_found"))
        .select(*keys, "_weight", inline("_found"))
        .groupBy(*keys, *fields)
        .agg(F.sum("_weight").cast("int").alias("gain"))
        .select(
            *keys,
            *fields,
            explode(array_repeat(change_type, F.abs("gain"))).alias("change"),
        )
    )


def rule_hit_counts(
    df: DataFrame, text: Column | str, row_id: str, pack: RulePack
) -> DataFrame:
    """Aggregate findings per rule, with zero counts for unmatched rules. Rows are deduplicated by ``row_id``."""
    findings_df = scan(
        df,
        text,
        [row_id],
        pack,
        fields=["rule_no", "fingerprint", "entropy"],
        drop_copies=True,
    )
    counts = findings_df.groupBy("rule_no").agg(
        count("*").alias("n_findings"),
        count_distinct(row_id).alias("n_lines"),
        count_distinct("fingerprint").alias("n_secrets"),
        avg("entropy").alias("mean_entropy"),
    )
    rules = local_table(
        df.sparkSession,
        [
            {"rule_no": rule_no, "rule_key": rule.rule_key, "rule_id": rule.rule_id}
            for rule_no, rule in enumerate(pack)
        ],
        "rule_no int, rule_key bigint, rule_id string",
    )
    return (
        rules.join(counts, "rule_no", "left")
        .drop("rule_no")
        .fillna(0, ["n_findings", "n_lines", "n_secrets"])
    )


def rule_overlap(
    df: DataFrame, text: Column | str, row_id: str, pack: RulePack
) -> DataFrame:
    """Return pairs of rule ids that match the same secret in the same row, with shared and per-rule hit counts.

    Generic matches count even where a named rule would suppress them. Hits are pre-aggregated by rule
    set, so pairs are generated from the few distinct sets, each no larger than the pack.
    """
    hit_sql = findings.build_finding(
        "hit", findings.distinct_secrets("hits"), TEXT, pack, ["rule_id", "fingerprint"]
    )
    hits = expr(
        let(
            hits=matching.matches(TEXT, pack.rules),
            result=f"transform(hits, hit -> {hit_sql})",
        )
    )
    rule_set_members = (
        prefilter_rows(df, text, [row_id], pack.rules)
        .select(row_id, inline(hits))
        .groupBy(row_id, "fingerprint")
        .agg(sort_array(collect_set("rule_id")).alias("rule_ids"))
        .groupBy("rule_ids")
        .agg(count("*").alias("n_hits"))
        .withColumn("rule_a", explode("rule_ids"))
    )
    totals = rule_set_members.groupBy("rule_a").agg(F.sum("n_hits").alias("n_a"))
    return (
        rule_set_members.withColumn(
            "rule_b", explode(F.filter("rule_ids", lambda other: other > col("rule_a")))
        )
        .groupBy("rule_a", "rule_b")
        .agg(F.sum("n_hits").alias("n_shared"))
        .join(totals, "rule_a")
        .join(totals.toDF("rule_b", "n_b"), "rule_b")
        .select("rule_a", "rule_b", "n_shared", "n_a", "n_b")
    )


def mask_collisions(
    df: DataFrame, text: Column | str, pack: RulePack = BUILTIN
) -> DataFrame:
    """Count, per rule, the distinct secrets whose masked value collides with that of another secret."""
    group_size = col("n_sharing")
    return (
        scan_distinct(df, text, [], pack, fields=["rule_id", "masked", "fingerprint"])
        .groupBy("rule_id", "masked")
        .agg(count_distinct("fingerprint").alias("n_sharing"))
        .groupBy("rule_id")
        .agg(
            F.sum(group_size).alias("n_secrets"),
            count("*").alias("n_masks"),
            F.sum(when(group_size > 1, group_size).otherwise(0)).alias("n_ambiguous"),
            F.max(group_size).alias("largest_group"),
        )
    )


def _arrow_rule_statuses(patterns: pa.Array, secret_groups: pa.Array) -> pa.Array:
    rules = zip(patterns.to_pylist(), secret_groups.to_pylist())
    return pa.array(
        ["bad_pattern" if rule[0] is None else rule_status(*rule) for rule in rules],
        pa.string(),
    )
