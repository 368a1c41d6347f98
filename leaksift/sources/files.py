"""Read and write CSV, JSON Lines and Parquet directories, preserving text values byte for byte."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    json_object_keys,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from leaksift.functions import strict_json
from leaksift.functions.sqltext import identifier

# RFC 4180 CSV: a header row, doubled quotes, and line endings and whitespace preserved inside quoted values.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "csv": {**_CSV_OPTIONS, "quoteAll": "true"},
    "json": {"ignoreNullFields": "false"},
    "parquet": {},
}
FORMATS = tuple(_WRITE_OPTIONS)

_CORRUPT_RECORD_COLUMN = "_unparsed_record"


def export(df: DataFrame, path: str, file_format: str) -> None:
    """Write a DataFrame to a new directory of UTF-8 files that round-trip through :func:`read_export`."""
    df.write.format(file_format).options(**_WRITE_OPTIONS[file_format]).save(path)


def read_export(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    text_col: str,
) -> DataFrame:
    """Read a directory with an explicit schema, validating that ``text_col`` can be scanned.

    Spark reads missing columns and corrupt records as nulls, which a scan would then report as
    clean. Both raise an error here, as do non-string values. Error messages never include
    input data.
    """
    if file_format not in FORMATS:
        raise ValueError(f"unknown format {file_format!r}; choose from {FORMATS}")
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    _require_text(schema, text_col, "the declared schema")

    if file_format == "parquet":
        _require_text(spark.read.parquet(path).schema, text_col, path)
        return spark.read.schema(schema).parquet(path)
    read_schema = StructType(
        [*schema.fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    if file_format == "json":
        df = _read_json_records(spark, path, read_schema, text_col)
    else:
        options = _checked_csv_options(spark, path, schema)
        df = spark.read.load(
            path,
            "csv",
            read_schema,
            columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
            **options,
        )
    error = raise_error(
        concat(lit("a record does not fit the schema in "), col("_metadata.file_path"))
    )
    valid_df = df.withColumn(
        text_col,
        when(col(_CORRUPT_RECORD_COLUMN).isNull(), col(text_col)).otherwise(error),
    )
    return valid_df.select(*map(identifier, schema.names))


def _require_text(schema: StructType, text_col: str, source: str) -> None:
    if text_col not in schema.names:
        raise ValueError(f"column {text_col!r} is missing from {source}")
    if not isinstance(schema[text_col].dataType, StringType):
        raise TypeError(
            f"column {text_col!r} in {source} is {schema[text_col].dataType.simpleString()}, not text"
        )


def _read_json_records(
    spark: SparkSession, path: str, schema: StructType, text_col: str
) -> DataFrame:
    """Read JSON Lines, flagging records with a non-string ``text_col`` as corrupt.

    Spark coerces any JSON value into a string column, so the type is checked on the raw line.
    The first non-null value is validated eagerly, and the rest as they are read.
    """
    lines_df = spark.read.text(path).filter(col("value").rlike(r"\S"))
    text_field = strict_json.object_members(col("value"), text_col)[text_col]
    values_df = lines_df.select(explode(array(text_field)).alias("member")).dropna()
    if first_row := values_df.select(
        strict_json.is_text_or_absent(col("member"))
    ).first():
        if not first_row[0]:
            raise TypeError(f"column {text_col!r} in {path} is not text")
    elif (
        lines_df.filter(array_contains(json_object_keys("value"), text_col)).isEmpty()
        and not lines_df.isEmpty()
    ):
        raise ValueError(f"column {text_col!r} is missing from {path}")

    options = {
        **strict_json.UNLIMITED_PARSER_OPTIONS,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    record = from_json(strict_json.blank_long_names(col("value")), schema, options)
    parsed_df = lines_df.select(
        "value", "_metadata", explode(array(record)).alias("record")
    )
    may_be_non_string = col("record")[text_col].rlike(r"\A(?:[-0-9\[{]|true\z|false\z)")
    type_error = when(
        may_be_non_string, when(~strict_json.is_text_or_absent(text_field), "not text")
    )
    flagged_record = col("record").withField(
        _CORRUPT_RECORD_COLUMN,
        coalesce(col("record")[_CORRUPT_RECORD_COLUMN], type_error),
    )
    return parsed_df.withColumn("record", flagged_record).select(
        "record.*", "_metadata"
    )


def _checked_csv_options(
    spark: SparkSession, path: str, schema: StructType
) -> dict[str, str]:
    """Validate that the CSV header lists the schema's columns in order, and return the reader options.

    Setting the line separator to CRLF would make the parser drop CRs inside values too, so CRLF files
    are split on LF and the trailing CR after a final unquoted value is trimmed.
    """
    options = {**_CSV_OPTIONS, "multiLine": "true"}
    header = spark.read.options(**options).csv(path).columns
    if [name.removesuffix("\r") for name in header] != schema.names:
        raise ValueError(
            f"the header in {path} does not list the columns {schema.names}"
        )
    return (
        options
        if header == schema.names
        else {**options, "ignoreTrailingWhiteSpace": "true"}
    )
