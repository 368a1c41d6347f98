"""Test that keyed tables keep the latest row per key and that each merge writes only changed rows."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from leaksift.sources.keyed import KeyedTable
from tests.support.frames import assert_rows_equal, create_df


def added_up(rows, stored):
    return (
        (rows if stored is None else rows.unionByName(stored))
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )


def rows_by_file(folder):
    return {path: pq.read_metadata(path).num_rows for path in folder.rglob("*.parquet")}


@pytest.mark.parametrize("n_keys", [10_000, 1_000_000])
def test_merge_writes_only_updated_keys_regardless_of_state_size(
    spark, tmp_path, n_keys
):
    table = KeyedTable(spark, str(tmp_path), "key")
    table.merge(spark.range(n_keys).selectExpr("id AS key", "1L AS n"), added_up)
    existing_files = rows_by_file(tmp_path)
    keys = random.Random(0).sample(range(n_keys), 1000)
    changed_df = table.merge(
        create_df(spark, [(key, 1) for key in keys], "key long, n long"), added_up
    )
    assert_rows_equal(changed_df, [(key, 2) for key in keys])
    assert (
        sum(
            n_rows
            for path, n_rows in rows_by_file(tmp_path).items()
            if path not in existing_files
        )
        == 1000
    )


def test_state_matches_reference_after_compaction_deletes_and_retries(spark, tmp_path):
    rng, totals = random.Random(1), {}
    for batch_id in range(7):
        changes = [
            (key, rng.choice([1, -1]))
            for key in rng.sample([None, *range(7)], 0 if batch_id == 2 else 5)
        ]
        totals |= {key: totals.get(key, 0) + n for key, n in changes}
        for _ in range(1 + (batch_id == 5)):
            table = KeyedTable(spark, str(tmp_path), "key")
            changed_df = table.merge(
                create_df(spark, changes, "key long, n long"),
                added_up,
                batch_id,
                col("n") == 0,
            )
            assert_rows_equal(changed_df, [(key, totals[key]) for key, _ in changes])
    assert 0 in totals.values()
    assert_rows_equal(table.read(), [(key, n) for key, n in totals.items() if n])
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) <= 3
