"""Backfills of the streaming jobs.

Each backfill replays a stored table through a streaming job in several micro-batches, stops and restarts
from the checkpoint partway through, and returns the job's final output.
"""

from contextlib import AbstractContextManager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from leaksift.functions.findings import BRIEF_FIELDS
from leaksift.plans.dates import RULE_UPGRADE
from leaksift.sources.folders import new_folder
from leaksift.sources.keyed import KeyedTable
from leaksift.sources.ledger import CommitLog
from leaksift.sources.rule_packs import read_pack
from leaksift.sources.snapshots import SnapshotTable
from leaksift.sources.tables import read_for_scan, read_table
from leaksift.streaming import joins, monitors, scanning, throttle
from leaksift.streaming.replay import (
    TableReplay,
    replayed,
    run_batches,
    run_with_restart,
)
from leaksift.streaming.sink import StreamSink


def scan_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Scan log lines as they arrive and write each finding exactly once."""
    sink = _create_sink(spark, output)
    with _replay_logs(spark, data_dir) as logs:
        run_with_restart(
            partial(scanning.scan_stream, logs.stream, "message", ["log_id"], sink),
            logs,
        )
    return spark.read.parquet(sink.path).drop("pack")


def stream_rule_upgrade(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    packs: tuple[str, str] = ("v1", "v2"),
    upgrade_at: datetime = RULE_UPGRADE,
) -> DataFrame:
    """Scan log lines up to ``upgrade_at`` with the old rule pack, then restart the same job with the new one."""
    sink = _create_sink(spark, output)
    rule_packs = [read_pack(spark, data_dir, name) for name in packs]
    lines = read_for_scan(spark, data_dir, "log_lines").select(
        "log_id", "received_at", "message"
    )
    with replayed(lines, col("received_at"), cuts=[upgrade_at]) as logs:
        for pack in rule_packs:
            run_batches(
                partial(
                    scanning.scan_stream, logs.stream, "message", ["log_id"], sink, pack
                ),
                [logs],
                1,
            )
    return spark.read.parquet(sink.path).select("log_id", "pack", *BRIEF_FIELDS)


def stream_redact_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forward the log stream with its secrets masked."""
    sink = _create_sink(spark, output)
    with replayed(
        read_for_scan(spark, data_dir, "log_lines"), unix_micros("received_at")
    ) as logs:
        run_with_restart(
            partial(scanning.redact_stream, logs.stream, "message", sink), logs
        )
    return spark.read.parquet(sink.path).select(
        "log_id", "logged_at", "service", "message", "n_findings"
    )


def stream_leak_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly finding counts per service and rule, routing late-arriving lines to a separate output."""
    sink = _create_sink(spark, output)
    with _replay_logs(spark, data_dir, "service", "logged_at") as logs:
        run_with_restart(
            partial(
                monitors.hourly_leak_counts, logs.stream, sink, f"{sink.path}/late"
            ),
            logs,
        )
    return SnapshotTable(spark, sink.path).read()


def stream_leak_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionise log lines containing secrets into incidents per service."""
    sink = _create_sink(spark, output)
    with _replay_logs(spark, data_dir, "service") as logs:
        run_with_restart(partial(monitors.leak_incidents, logs.stream, sink), logs)
    return SnapshotTable(spark, sink.path).read()


def stream_throttled_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert when a secret first appears in the logs, and then at most once a day."""
    sink = _create_sink(spark, output)
    with _replay_logs(spark, data_dir) as logs:
        run_with_restart(partial(throttle.throttled_alerts, logs.stream, sink), logs)
    return CommitLog(spark, sink.path).read()


def stream_vault_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route an alert to the owning team for each vault credential found in the logs."""
    sink = _create_sink(spark, output)
    vault = read_table(spark, data_dir, "vault_entries")
    with _replay_logs(spark, data_dir, "service") as logs:
        run_with_restart(partial(joins.vault_alerts, logs.stream, vault, sink), logs)
    return CommitLog(spark, sink.path).read()


def stream_commit_to_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect secrets that appear in the logs within a day of being committed."""
    sink = _create_sink(spark, output)
    history = read_for_scan(spark, data_dir, "commit_messages").select(
        "commit_id", "committed_at", "message"
    )
    with replayed(history, col("commit_id")) as commits, _replay_logs(
        spark, data_dir, "logged_at"
    ) as logs:
        run_with_restart(
            partial(joins.commit_to_log, commits.stream, logs.stream, sink),
            commits,
            logs,
        )
    return CommitLog(spark, sink.path).read()


def stream_config_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a running count of open configuration leaks per repo."""
    sink = _create_sink(spark, output)
    with replayed(
        read_for_scan(spark, data_dir, "config_blobs"), col("change_id")
    ) as changes:
        run_with_restart(
            partial(monitors.open_config_leaks, changes.stream, sink), changes
        )
    return KeyedTable(spark, sink.path, "repo_id").read()


def _create_sink(spark: SparkSession, output: str | None) -> StreamSink:
    path = output or new_folder(spark, "stream")
    return StreamSink(f"{path}/results", f"{path}/checkpoint")


def _replay_logs(
    spark: SparkSession, data_dir: str, *columns: str
) -> AbstractContextManager[TableReplay]:
    logs = read_for_scan(spark, data_dir, "log_lines").select(
        "log_id", "received_at", "message", *columns
    )
    return replayed(logs, unix_micros("received_at"))
