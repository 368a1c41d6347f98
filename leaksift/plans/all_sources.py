"""Scan multiple company tables and union their findings."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from leaksift.operators.scan import scan
from leaksift.sources.tables import TEXT_SOURCES, read_texts


def scan_sources(
    spark: SparkSession,
    data_dir: str,
    sources: Collection[str],
    fields: Sequence[str],
    keys: Sequence[str] = ("source", "row_id"),
    every_field: bool = False,
) -> DataFrame:
    """Return one row per finding, deduplicating source rows. Only tables with duplicates incur a shuffle."""
    findings_dfs = []
    for has_duplicates in (True, False):
        if names := [
            name for name in sources if TEXT_SOURCES[name].has_copies == has_duplicates
        ]:
            texts = read_texts(spark, data_dir, *names, every_field=every_field)
            findings_dfs.append(
                scan(texts, "text", keys, fields=fields, drop_copies=has_duplicates)
            )
    return reduce(DataFrame.unionByName, findings_dfs)
