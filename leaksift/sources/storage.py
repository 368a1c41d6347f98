"""Write DataFrames to Parquet and read them back."""

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import collect_set, lit

from leaksift.sources.folders import intermediate_folder

# By default Parquet buffers 100 rows, regardless of their width, before it first checks the row group size.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 2 << 20,
    "parquet.page.size.row.check.min": 1,
}


def store(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new table and read it back. Fails if the path already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return _read_with_same_schema(df, path)


def store_observed(
    df: DataFrame, path: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`store`, but also compute aggregate ``metrics`` in the same pass."""
    observation = Observation()
    stored_df = store(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        path,
    )
    return stored_df, observation.get


def materialize(df: DataFrame) -> DataFrame:
    """Truncate the lineage by writing ``df`` to the shared folder and reading it back.

    The result survives executor loss, is computed only once, and gives the optimizer accurate size
    statistics for choosing join strategies.
    """
    return store(df, intermediate_folder(df.sparkSession, "intermediate"))


def materialize_wide(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but for wide rows of many kilobytes.

    Spark decodes up to 4,096 rows of a row group at once, regardless of their size. Small row groups keep
    a reading task's memory usage independent of how much data each task wrote.
    """
    path = intermediate_folder(df.sparkSession, "intermediate")
    df.write.options(**_SMALL_ROW_GROUPS).parquet(path)
    return _read_with_same_schema(df, path)


def materialize_observed(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also compute aggregate ``metrics`` in the same pass."""
    return store_observed(
        df, intermediate_folder(df.sparkSession, "intermediate"), **metrics
    )


def replace_partitions(
    df: DataFrame, path: str, column: str, covered: Collection = ()
) -> DataFrame:
    """Overwrite the partitions for the values of ``column`` in ``df`` and return the whole table.

    Other partitions are unchanged. ``covered`` lists the partition values this run is responsible for:
    any of them with no rows in ``df`` is truncated, so a rerun leaves no stale rows.
    """
    observation = Observation()
    output_df = (
        df.observe(observation, collect_set(column).alias("values")) if covered else df
    )
    output_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", column
    )
    if covered:
        for value in set(covered) - set(observation.get["values"]):
            df.drop(column).filter(lit(False)).write.parquet(
                f"{path}/{_partition_dir_name(column, value)}", "overwrite"
            )
    return _read_with_same_schema(df, path)


def _partition_dir_name(column: str, value: object) -> str:
    """Return a partition's directory name, using Spark's escaping so a value cannot resolve to another path."""
    escaped = re.sub(
        r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""",
        lambda match: f"%{ord(match.group()):02X}",
        str(value),
    )
    return f"{column}={escaped}"


def _read_with_same_schema(df: DataFrame, path: str) -> DataFrame:
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return (
        stored_df if stored_df.columns == df.columns else stored_df.select(*df.columns)
    )
