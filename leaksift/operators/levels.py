"""Aggregate at several named levels in one pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, explode, lit, when

from leaksift.operators.rows import local_table


def group_by_levels(df: DataFrame, levels: Mapping[str, Sequence[str]]) -> GroupedData:
    """Group by ``level`` and each level's grouping columns; other levels' columns are null.

    Unlike Spark's grouping sets, a level without columns produces its grand total row even for empty
    input. An all-null placeholder row is added to ensure this, so count a column instead of ``*``.
    """
    columns = list(
        dict.fromkeys(column for names in levels.values() for column in names)
    )
    grouping_exprs = {
        column: when(
            col("level").isin([name for name in levels if column in levels[name]]),
            col(column),
        )
        for column in columns
    }
    expanded = df.withColumn("level", explode(lit(list(levels)))).withColumns(
        grouping_exprs
    )
    placeholders = local_table(
        df.sparkSession,
        [{"level": name} for name in levels if not levels[name]],
        "level string",
    )
    return expanded.unionByName(placeholders, allowMissingColumns=True).groupBy(
        "level", *columns
    )
