"""Build small DataFrames and compare results."""

from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leaksift.sources.tables import SCHEMAS


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from midnight UTC on 1 March 2025."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(**offset)


def create_arrow_table(records: Iterable[dict | tuple], schema: str) -> pa.Table:
    """Create an Arrow table from tuples in schema order, or dicts that may omit null columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(arrow_schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(
    spark: SparkSession, records: Iterable[dict | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(records, schema))


def create_table_df(
    spark: SparkSession, name: str, records: Iterable[dict]
) -> DataFrame:
    return create_df(spark, records, SCHEMAS[name])


def create_text_df(spark: SparkSession, values: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with a zero-based ``id`` column and a ``text`` column."""
    return create_df(spark, enumerate(values), "id bigint, text string")


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, rounding doubles to eight decimal places."""
    got = Counter(map(_normalise_value, rows(actual)))
    wanted = Counter(map(_normalise_value, expected))
    assert (
        got == wanted
    ), f"unexpected: {list(got - wanted)[:3]!r:.900}\nmissing: {list(wanted - got)[:3]!r:.900}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match a DuckDB query over the same tables; return the row count."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        expected = connection.sql(sql).to_arrow_table()
    assert _get_column_types(to_arrow_schema(actual.schema)) == _get_column_types(
        expected.schema
    )
    assert_rows_equal(actual, rows(expected))
    return expected.num_rows


def read_folder_text(folder: Path) -> str:
    """Concatenate all files under a folder, decoding Parquet, so tests can search for raw secrets."""
    files = [path for path in folder.rglob("*") if path.is_file()]
    return "".join(
        (
            repr(pq.ParquetFile(path).read().to_pylist())
            if path.suffix == ".parquet"
            else path.read_text("latin-1")
        )
        for path in files
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows_with_column(df: DataFrame, column: str) -> int:
    """Run a query and count the rows written by shuffle exchanges whose schema includes the column."""

    def count_in_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        shuffles_column = node.nodeName() == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        n_rows = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return n_rows + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def _get_column_types(schema: pa.Schema) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split(",")[0]) for field in schema]


def _normalise_value(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, tuple | list):
        return tuple(map(_normalise_value, value))
    # Add a small epsilon so exact binary fractions do not fall on a rounding boundary.
    return round(value + 1.234e-10, 8) if isinstance(value, float) else value
