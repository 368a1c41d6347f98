"""Order-dependent operations for groups too large for one task.

A window puts all rows of a group into one task. Here the rows are range-partitioned on both the group
and sort keys, so a skewed group is spread over as many tasks as it needs. One aggregate per partition
is collected and propagated to the following partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from leaksift.functions.sqltext import constant
from leaksift.operators.skew import join_per_key
from leaksift.sources.folders import intermediate_folder
from leaksift.sources.storage import store_observed

# monotonically_increasing_id() keeps a row's number within its partition in the low 33 bits.
_ROW_NO_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class Ordered:
    """Globally sorted rows. Each ``with_`` method adds a bigint column that depends on the preceding rows."""

    _ranged: DataFrame
    _last_range: int

    @classmethod
    def by(cls, df: DataFrame, *sort_columns: str) -> "Ordered":
        """Range-partition and sort the rows. The bounds are sampled, so materialize the result to keep them stable."""
        sorted_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        row_no = monotonically_increasing_id().bitwiseAND(_ROW_NO_MASK)
        position_columns = {"_range_no": spark_partition_id(), "_row_no": row_no}
        folder = intermediate_folder(df.sparkSession, "ordered")
        stored_df, metrics = store_observed(
            sorted_df.withColumns(position_columns),
            folder,
            last_range=F.max("_range_no"),
        )
        return cls(stored_df, metrics["last_range"] or 0)

    @property
    def rows(self) -> DataFrame:
        return self._ranged.drop("_range_no", "_row_no")

    def with_position(self, name: str) -> "Ordered":
        """Add a consecutive, 0-based row number."""
        return self._with(name, self._carried(count("*"), _add, 0) + col("_row_no"))

    def with_total_before(self, name: str, number: Column) -> "Ordered":
        """Add the running total of ``number``, excluding the current row."""
        partition_running_total = coalesce(
            F.sum(number).over(_preceding_rows_window()), lit(0)
        )
        return self._with(
            name, self._carried(F.sum(number), _add, 0) + partition_running_total
        )

    def with_last_before(self, name: str, number: Column) -> "Ordered":
        """Add the last non-null value of ``number`` before the current row."""
        last_in_partition = max_by(number, when(number.isNotNull(), col("_row_no")))
        last_before_partition = self._carried(
            last_in_partition, lambda acc, value: acc if value is None else value, None
        )
        return self._with(
            name,
            coalesce(
                last(number, ignorenulls=True).over(_preceding_rows_window()),
                last_before_partition,
            ),
        )

    def _with(self, name: str, column: Column) -> "Ordered":
        return replace(self, _ranged=self._ranged.withColumn(name, column))

    def _carried(
        self, aggregate: Column, combine: Callable, initial: int | None
    ) -> Column:
        """Combine ``aggregate`` over the partitions preceding each row's own. The last partition is never needed."""
        preceding_df = self._ranged.filter(col("_range_no") < self._last_range)
        partition_aggregates = (
            dict(preceding_df.groupBy("_range_no").agg(aggregate).collect())
            if self._last_range
            else {}
        )
        cumulative = list(
            accumulate(
                [initial, *map(partition_aggregates.get, range(self._last_range))],
                combine,
            )
        )
        return expr(f"{constant(cumulative, 'array<bigint>')}[_range_no]")


def exact_median(
    df: DataFrame, group_columns: Sequence[str], value_column: str
) -> DataFrame:
    """Return ``n_values`` and the exact ``median`` of each group's non-null values.

    Spark's built-in ``median`` holds all of a group's values in one task's memory.
    """
    counts_df = (
        df.dropna(subset=value_column)
        .groupBy(struct(*group_columns).alias("group"), value_column)
        .agg(count("*").alias("n"))
    )
    ranked_df = (
        Ordered.by(counts_df, "group", value_column)
        .with_total_before("start", col("n"))
        .rows
    )
    group_bounds_df = ranked_df.groupBy("group").agg(
        F.min("start").alias("first"), F.sum("n").alias("n_values")
    )
    median_positions = expr(
        "array(first + (n_values - 1) DIV 2, first + n_values DIV 2)"
    )
    return (
        join_per_key(
            ranked_df,
            group_bounds_df.withColumn("middle", explode(median_positions)),
            "group",
        )
        .filter(col("middle").between(col("start"), col("start") + col("n") - 1))
        .select("group.*", "n_values", value_column)
        .groupBy(*group_columns, "n_values")
        .agg(avg(value_column).alias("median"))
    )


def _add(total: int, number: int | None) -> int:
    return total + (number or 0)


def _preceding_rows_window() -> WindowSpec:
    return (
        Window.partitionBy("_range_no")
        .orderBy("_row_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
