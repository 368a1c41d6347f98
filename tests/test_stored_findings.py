"""Tests for stored tables, reruns, failure recovery and file formats. All credentials are made up for the tests."""

import shutil
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

import leaksift
from leaksift import RulePack
from leaksift.operators.configs import upsert_config_findings
from leaksift.operators.folder_scan import scan_folder
from leaksift.operators.reports import audit_logs
from leaksift.sources.files import export, read_export
from leaksift.sources.folders import Folder, scratch_folder, shared_root
from leaksift.sources.ledger import CommitLog
from leaksift.sources.snapshots import SnapshotTable
from leaksift.sources.storage import replace_partitions
from tests.support.frames import (
    assert_rows_equal,
    timestamp_at,
    create_df,
    rows,
    create_table_df,
)


def test_commit_log_ignores_incomplete_and_duplicate_writes(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    commit_log.write(0, spark.range(2))
    commit_log.write(1, spark.range(10, 12))
    next(tmp_path.glob("step-1-*/_SUCCESS")).unlink()
    assert_rows_equal(commit_log.read(), [(0,), (1,)])
    commit_log.write(0, spark.range(90, 99))
    commit_log.write(1, spark.range(20, 21))
    assert_rows_equal(CommitLog(spark, str(tmp_path)).read(), [(0,), (1,), (20,)])


def test_merge_prunes_old_versions_and_preserves_previous_version_on_failure(
    spark, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path))
    for start in range(5):
        table.merge(spark.range(start, start + 2), lambda df: df.distinct())
    assert len(table.steps()) == SnapshotTable.KEPT_VERSIONS
    with pytest.raises(PySparkException):
        table.merge(
            spark.range(9), lambda df: df.filter(assert_true(col("id") < 8).isNull())
        )
    assert_rows_equal(
        SnapshotTable(spark, str(tmp_path)).read(), [(i,) for i in range(6)]
    )


def test_merge_rewrites_only_affected_partitions_and_superseded_versions_can_be_deleted(
    spark, tmp_path
):
    def reopen_table(partitioning="id % 4"):
        return SnapshotTable(spark, str(tmp_path), partitioning)

    reopen_table().merge(spark.range(8), lambda df: df.distinct())
    initial_files = set(reopen_table().read().inputFiles())
    for _ in range(4):
        reopen_table().merge(spark.range(9, 10), lambda df: df.distinct())
    assert len(initial_files - set(reopen_table().read().inputFiles())) == 1
    for path in reopen_table().superseded():
        shutil.rmtree(tmp_path / path.rpartition("/")[2])
    assert len(reopen_table().steps()) == SnapshotTable.KEPT_VERSIONS
    assert_rows_equal(reopen_table().read(), [(i,) for i in [*range(8), 9]])
    with pytest.raises(ValueError, match="partitioned by"):
        reopen_table("id % 5").merge(spark.range(1), lambda df: df)


def test_insert_new_deduplicates_keys_and_compacts_fragmented_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(SnapshotTable, "MAX_FOLDERS_PER_PARTITION", 2)
    table = SnapshotTable(spark, str(tmp_path), "id DIV 100")
    for batch_id in [0, 1, 2, 2, 3]:
        batch_df = spark.range(batch_id + 1)
        assert_rows_equal(
            table.insert_new(batch_df.union(batch_df), ["id"], batch_id), [(batch_id,)]
        )
    assert len(table.read().inputFiles()) == 2
    assert_rows_equal(table.insert_new(spark.range(0), ["id"], 4), [])


def test_rerun_with_empty_input_clears_only_covered_partitions(spark, tmp_path):
    initial_df = create_df(spark, [(1, "../a:b"), (2, "kept")], "id int, part string")
    replace_partitions(initial_df, str(tmp_path), "part")
    assert_rows_equal(
        replace_partitions(
            initial_df.filter("id > 2"), str(tmp_path), "part", covered=["../a:b"]
        ),
        [(2, "kept")],
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="spark://cluster:7077", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_folder_is_deleted_on_exit(spark):
    with scratch_folder(spark, "test") as path:
        Folder(spark, path).write_note("note", "é")
        assert Folder(spark, path).read_note("note") == "é"
    assert not Folder(spark, path).exists()


def test_crlf_csv_preserves_line_endings_in_quoted_values(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(b'id,text\r\n1,"a\r\nb\nc"\r\n2,plain\r\n')
    assert_rows_equal(
        read_export(spark, str(tmp_path), "csv", "id bigint, text string", "text"),
        [(1, "a\r\nb\nc"), (2, "plain")],
    )


@pytest.mark.parametrize(
    ("first", "error"), [("null", TypeError), ('"5"', PySparkException)]
)
def test_scan_fails_on_non_string_json_value(spark, tmp_path, first, error):
    (tmp_path / "in.json").write_text(f'{{"body": {first}}}\n{{"body": 5}}\n')
    with pytest.raises(error, match="not text|does not fit"):
        scan_folder(
            spark,
            f"{tmp_path}/in.json",
            "json",
            "body string",
            [],
            "body",
            f"{tmp_path}/out",
        )
    assert not list(tmp_path.glob("out/*.parquet"))
