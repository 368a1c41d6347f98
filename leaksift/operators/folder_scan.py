"""Scan a folder of files as a batch job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leaksift.operators.scan import scan
from leaksift.rules import BUILTIN, RulePack
from leaksift.sources.files import read_export
from leaksift.sources.storage import store


def scan_folder(
    spark: SparkSession,
    input_path: str,
    file_format: str,
    schema: StructType | str,
    keys: Sequence[str],
    text_col: str,
    output_path: str,
    pack: RulePack = BUILTIN,
) -> DataFrame:
    """Scan ``text_col`` of CSV, JSON Lines or Parquet files, then write and return the findings.

    The job fails before writing anything if the column is missing or is not a string. It also fails
    if the column is listed in ``keys``, which would copy its secrets into the findings.
    """
    if text_col in keys:
        raise ValueError(f"the scanned column {text_col!r} cannot be a key")
    return store(
        scan(
            read_export(spark, input_path, file_format, schema, text_col),
            text_col,
            keys,
            pack,
        ),
        output_path,
    )
