"""Test the physical plan properties that queries rely on to scale."""

import re

import pytest

import leaksift
from leaksift.operators import triage
from leaksift.operators.scan import scan_distinct
from leaksift.operators.skew import join_per_key
from leaksift.sources.rule_packs import read_pack
from leaksift.sources.tables import read_table
from tests.support.frames import get_physical_plan


@pytest.fixture
def files(spark, data_dir):
    return read_table(spark, data_dir, "source_files")


def assert_one_jvm_stage(df):
    assert not re.search(r"Exchange|Join|Python|InArrow", get_physical_plan(df))


def test_row_level_operators_avoid_shuffles_and_python_udfs(spark, data_dir, files):
    assert_one_jvm_stage(
        leaksift.scan(files, "body", ["file_id"], read_pack(spark, data_dir, "v2"))
    )
    for operator in (
        leaksift.scan,
        leaksift.ordered_findings,
        leaksift.locate_findings,
        leaksift.finding_context,
    ):
        assert_one_jvm_stage(operator(files, "body", ["file_id"]))
    for operator in (
        leaksift.flag_secrets,
        leaksift.filter_secrets,
        leaksift.redact_text,
    ):
        assert_one_jvm_stage(operator(files, "body"))


def test_lateral_sql_scan_is_planned_without_join(spark, files):
    leaksift.register(spark)
    assert_one_jvm_stage(
        spark.sql(
            "SELECT file_id, f.* FROM {files}, LATERAL secret_scan(body) AS f",
            files=files,
        )
    )


def test_scan_supports_column_pruning_and_predicate_pushdown(files):
    plan = get_physical_plan(
        leaksift.scan(files, "body", ["file_id"]).filter("file_id = 7")
    )
    assert "ReadSchema: struct<file_id:bigint,body:string>" in plan
    assert "EqualTo(file_id,7)" in plan


def test_scan_prefilter_uses_whole_stage_codegen(files):
    assert re.search(
        r"\*\(\d+\) Filter",
        get_physical_plan(leaksift.scan(files, "body", ["file_id"])),
    )


def test_triage_queue_applies_window_group_limit_before_final_shuffle(
    spark, data_dir, files
):
    findings_df = scan_distinct(
        files, "body", ["file_id", "repo_id"], fields=["fingerprint", "confidence"]
    )
    queue_df = triage.triage_queue(findings_df, read_table(spark, data_dir, "repos"))
    assert re.search(r"WindowGroupLimit.*Partial", get_physical_plan(queue_df))


def test_join_to_aggregate_splits_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(0, 90_000, numPartitions=6).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    joined_df = (
        join_per_key(skewed_df, skewed_df.groupBy("key").count(), "key")
        .groupBy()
        .sum("id", "count")
    )
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)
