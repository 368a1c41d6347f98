"""Column helpers shared by the corpus operators."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_count, xxhash64

from leaksift.functions.sqltext import identifier
from leaksift.operators.rows import compute_once

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """Reference a top-level column, treating dots and spaces in its name literally."""
    return col(identifier(name))


def to_udf_bytes(text: Column) -> Column:
    """Cast text to binary for a Python UDF. The bytes are not necessarily valid UTF-8."""
    return text.cast("binary")


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches of any size into non-empty batches of at most ``max_bytes``. A single row may exceed that."""
    for batch in batches:
        if batch.nbytes > max_bytes and (midpoint := batch.num_rows // 2):
            yield from split_batches([batch[:midpoint], batch[midpoint:]], max_bytes)
        elif batch.num_rows:
            yield batch


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD)).cast("long")


def row_key(doc_id: str, text: str) -> Column:
    """Build a join key that distinguishes documents even with null or duplicate ids. Duplicate rows share a key."""
    return F.struct(
        column(doc_id).alias("id"), xxhash64(column(text)).alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing any of the same name."""
    struct_col = unique_column_name(df, "fields")
    struct_df = df.select("*", compute_once(struct).alias(struct_col))
    return struct_df.withColumns(
        {
            field: col(struct_col)[field]
            for field in struct_df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)
