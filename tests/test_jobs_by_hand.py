"""Test multi-table jobs against manually computed results. All credentials are synthetic."""

import pyarrow.parquet as pq
import pytest
from leaksift.sources.tables import SCHEMAS, REPARTITION_SETTING, read_for_scan
from tests.support.frames import create_arrow_table, timestamp_at, get_physical_plan


def write_table(folder, name, records):
    pq.write_table(
        create_arrow_table(records, SCHEMAS[name]), f"{folder}/{name}.parquet"
    )


def test_small_tables_are_repartitioned_only_when_enabled(spark, data_dir):
    session = spark.newSession()
    assert "Exchange" not in get_physical_plan(
        read_for_scan(session, data_dir, "documents")
    )
    session.conf.set(REPARTITION_SETTING, "true")
    assert "Exchange" in get_physical_plan(
        read_for_scan(session, data_dir, "documents")
    )
