"""Mark the findings that teams have already allowlisted."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    explode_outer,
    expr,
    left,
    length,
    lit,
    sequence,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from leaksift.functions.sqltext import constant
from leaksift.operators.skew import join_per_key

_EXACT_CONDITIONS = ("repo_id", "rule_id", "fingerprint")
_CONDITIONS = (*_EXACT_CONDITIONS, "path_prefix")
_SHAPE_TYPE = (
    "struct<repo_id boolean, rule_id boolean, fingerprint boolean, prefix_length int>"
)


def active_entries(allowlist_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the entries active at ``as_of``. Entries with no conditions would match everything and are ignored."""
    is_unexpired = col("expires_at").isNull() | (col("expires_at") > lit(as_of))
    return (
        allowlist_df.filter(is_unexpired)
        .dropna("all", subset=list(_CONDITIONS))
        .withColumn("fingerprint", translate("fingerprint", "ABCDEF", "abcdef"))
    )


def apply_allowlist(
    findings_df: DataFrame, allowlist_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Add ``allow_id``, the lowest ID of the active entries matching each finding, or null. All rows are preserved.

    ``findings_df`` must have ``repo_id``, ``rule_id``, ``fingerprint`` and ``file_path``. An entry matches a
    finding if all its non-null conditions hold.
    """
    entries_df = active_entries(allowlist_df, as_of)
    min_ids_df = entries_df.groupBy(_conditions_struct()).agg(
        F.min("allow_id").alias("allow_id")
    )
    distinct_findings_df = findings_df.groupBy(*findings_df.columns).agg(
        count("*").alias("_n_copies")
    )
    return (
        join_per_key(
            _with_join_keys(distinct_findings_df, entries_df),
            min_ids_df,
            "_conditions",
            "left",
        )
        .groupBy(*findings_df.columns, "_n_copies")
        .agg(F.min("allow_id").alias("allow_id"))
        .withColumn("_copy_no", explode(sequence(lit(1), "_n_copies")))
        .drop("_n_copies", "_copy_no")
    )


def allowlist_usage(
    findings_df: DataFrame, allowlist_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Count the findings matched by each active entry. Entries with no matches can be removed."""
    entries_df = active_entries(allowlist_df, as_of)
    counts_df = (
        _with_join_keys(findings_df, entries_df)
        .groupBy("_conditions")
        .agg(count("*").alias("n_findings"))
    )
    return (
        entries_df.select("allow_id", _conditions_struct())
        .join(counts_df, "_conditions", "left")
        .select("allow_id", zeroifnull("n_findings").alias("n_findings"))
    )


def _conditions_struct() -> Column:
    return struct(*_CONDITIONS).alias("_conditions")


def _with_join_keys(findings_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Explode each finding into its distinct ``_conditions`` join keys, derived from the allowlist entry shapes.

    Joining on wildcards and prefixes would require a nested loop join. However, entries have few
    distinct shapes (which conditions are set, plus the prefix length), and a finding has exactly
    one join key per shape. This makes the match an equi-join at any scale.
    """
    shapes_df = entries_df.select(
        *(col(name).isNotNull().alias(name) for name in _EXACT_CONDITIONS),
        length("path_prefix").alias("prefix_length"),
    )
    shapes_sql = constant(
        [shape.asDict() for shape in shapes_df.distinct().collect()],
        f"array<{_SHAPE_TYPE}>",
    )

    def build_join_key(shape: Column) -> Column:
        return struct(
            *(when(shape[name], col(name)).alias(name) for name in _EXACT_CONDITIONS),
            left("file_path", shape["prefix_length"]).alias("path_prefix"),
        )

    return findings_df.withColumn(
        "_conditions",
        explode_outer(array_distinct(transform(expr(shapes_sql), build_join_key))),
    )
