"""Helpers shared by the scanning operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode
from pyspark.sql.types import StringType

from leaksift.functions import matching
from leaksift.functions.sqltext import constant
from leaksift.rules import Rule

# Name of the column that operators use to pass text to the SQL builders.
TEXT = "_text"


def compute_once(column: Column) -> Column:
    """Prevent re-evaluation of an expensive expression that later steps filter on or reuse.

    Catalyst inlines an aliased expression into each filter that it pushes down. It does not do that
    with generator output, so the value is exploded from a single-element array.
    """
    return explode(array(column))


def with_text(df: DataFrame, text: Column | str, keys: Sequence[str]) -> DataFrame:
    """Select ``keys`` and the text aliased as :data:`TEXT`. Fail fast if the text is not a string column."""
    column = col(text) if isinstance(text, str) else compute_once(text)
    text_df = df.select(*keys, column.alias(TEXT))
    data_type = text_df.schema[TEXT].dataType
    if not isinstance(data_type, StringType):
        raise TypeError(f"only text can be scanned, not {data_type.simpleString()}")
    return text_df


def prefilter_rows(
    df: DataFrame, text: Column | str, keys: Sequence[str], rules: Sequence[Rule]
) -> DataFrame:
    """Apply :func:`with_text` and drop rows that cannot match, using a cheap, code-generated predicate."""
    return with_text(df, text, keys).filter(matching.may_match(TEXT, rules))


def local_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, so its size is known and no Python worker starts."""
    return spark.sql(f"SELECT inline({constant(rows, f'array<struct<{schema}>>')})")
