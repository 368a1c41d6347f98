"""Score, filter, summarise and rank findings without rescanning the source text."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    row_number,
    when,
)

from leaksift.functions import scoring
from leaksift.functions.columns import confidence, entropy
from leaksift.functions.scoring import HIGH_CONFIDENCE, HIGH_ENTROPY
from leaksift.operators.levels import group_by_levels


def entropy_score(
    df: DataFrame, value: Column | str, min_entropy: float = HIGH_ENTROPY
) -> DataFrame:
    """Add the value's ``entropy`` and an ``is_high`` flag for whether it is at least ``min_entropy``."""
    is_high = expr(scoring.meets_entropy_threshold("entropy", f"{float(min_entropy)}D"))
    return df.withColumn("entropy", entropy(value)).withColumn("is_high", is_high)


def confidence_score(findings: DataFrame) -> DataFrame:
    """Add or replace ``confidence``, computed from ``rule_id`` and ``entropy``."""
    return findings.withColumn("confidence", confidence("rule_id", "entropy"))


def selection(
    min_confidence: float | None = None, rule_ids: Collection[str] | None = None
) -> Column:
    """Build a predicate that filters findings by minimum confidence, exact rule ids, or both."""
    condition = lit(True)
    if min_confidence is not None:
        condition &= col("confidence") >= min_confidence
    if rule_ids is not None:
        condition &= col("rule_id").isin(list(rule_ids))
    return condition


def filter_findings(
    findings: DataFrame,
    min_confidence: float | None = None,
    rule_ids: Collection[str] | None = None,
) -> DataFrame:
    """Return the findings that match the :func:`selection` predicate."""
    return findings.filter(selection(min_confidence, rule_ids))


def label_selections(
    findings: DataFrame, selections: Mapping[str, Column]
) -> DataFrame:
    """Apply multiple named predicates in one pass, returning a row per finding and matching ``selection``."""
    labels = array(*(when(condition, name) for name, condition in selections.items()))
    return findings.select(explode(labels).alias("selection"), "*").filter(
        col("selection").isNotNull()
    )


def summarize_findings(
    findings: DataFrame,
    levels: Mapping[str, Sequence[str]],
    rule_id: str,
    min_confidence: float = HIGH_CONFIDENCE,
) -> DataFrame:
    """Aggregate findings at each level of :func:`~leaksift.operators.levels.group_by_levels`.

    ``has_rule`` indicates whether ``rule_id`` matched. ``all_after_start`` indicates whether every finding
    with at least ``min_confidence`` starts after byte 0, and is null if no such finding has an offset.
    """
    with_flags = findings.withColumns(
        {
            "is_rule": col("rule_id").eqNullSafe(rule_id),
            "is_after_start": when(
                col("confidence") >= min_confidence, col("start_offset") > 0
            ),
        }
    )
    return group_by_levels(with_flags, levels).agg(
        count("is_rule").alias("n_findings"),
        (count_if("is_rule") > 0).alias("has_rule"),
        bool_and("is_after_start").alias("all_after_start"),
    )


def triage_queue(occurrences: DataFrame, repos: DataFrame, size: int = 10) -> DataFrame:
    """Return each team's top ``size`` secrets, ranked by high confidence, public exposure, then file count.

    ``occurrences`` has ``file_id``, ``repo_id``, ``fingerprint`` and ``confidence``. Repos without a
    known team are grouped under a null team. Spark limits each team to ``size`` rows before the final
    shuffle, so a very large team does not overload a single task.
    """
    per_repo = occurrences.groupBy("repo_id", "fingerprint").agg(
        (F.max("confidence") >= HIGH_CONFIDENCE).alias("is_confident"),
        count_distinct("file_id").alias("n_files"),
    )
    per_team = (
        per_repo.join(repos, "repo_id", "left")
        .groupBy("team", "fingerprint")
        .agg(
            bool_or("is_confident").alias("is_confident"),
            (count_if("is_public") > 0).alias("is_public"),
            F.sum("n_files").alias("n_files"),
        )
    )
    priority_window = Window.partitionBy("team").orderBy(
        desc("is_confident"), desc("is_public"), desc("n_files"), "fingerprint"
    )
    ranked = per_team.withColumn("priority", row_number().over(priority_window)).filter(
        col("priority") <= size
    )
    return ranked.select(
        "team", "priority", "fingerprint", "is_confident", "is_public", "n_files"
    )
