"""Join helpers for skewed join keys."""

from pyspark.sql import DataFrame


def join_per_key(
    df: DataFrame, aggregated_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate over the join key, allowing Spark to split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
    An aggregate over the join key is already partitioned by it and needs no further shuffle, which
    silently disables the optimization. Rebalancing the aggregate, the smaller side, re-enables it.
    """
    return df.join(aggregated_df.hint("rebalance"), on, how)
