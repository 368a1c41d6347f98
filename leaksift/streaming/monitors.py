"""Aggregate tables maintained incrementally by streaming queries.

Each micro-batch is aggregated and merged into a table at the sink's path, updating only the affected daily
partitions of a :class:`SnapshotTable` or the affected keys of a :class:`KeyedTable`. The merges are associative,
so the tables are always current, including open hours and incidents, regardless of batch order.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    explode,
    inline,
    lit,
    size,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from leaksift.functions.columns import count_findings
from leaksift.functions.findings import BRIEF_FIELDS
from leaksift.functions.times import to_micros, period_index, period_start
from leaksift.operators.configs import live_body
from leaksift.rules import BUILTIN, RulePack
from leaksift.sources.keyed import KeyedTable
from leaksift.sources.ledger import CommitLog
from leaksift.sources.snapshots import (
    ALL_PARTITIONS,
    SnapshotTable,
    partition_by_period,
)
from leaksift.streaming.scanning import start_leak_scan_query
from leaksift.streaming.sink import StreamSink


def hourly_leak_counts(
    logs: DataFrame,
    sink: StreamSink,
    late_path: str,
    pack: RulePack = BUILTIN,
    grace: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Count findings and leaking lines per UTC hour of ``logged_at``, service and rule.

    A line without ``logged_at``, or received more than ``grace`` after it, is late: its findings go
    to the :class:`CommitLog` at ``late_path`` instead. Lateness is evaluated per line because a single
    sender with a fast clock would advance a watermark past every other sender's lines.
    """
    counts_table = SnapshotTable(
        logs.sparkSession, sink.path, partition_by_period("window_start")
    )
    late_findings = CommitLog(logs.sparkSession, late_path)
    is_on_time = (
        unix_micros("received_at") - unix_micros("logged_at") <= to_micros(grace)
    ).eqNullSafe(True)

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("window_start", "service", "rule_id").agg(
            F.sum("n_findings").alias("n_findings"), F.sum("n_lines").alias("n_lines")
        )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        late_findings.write(
            batch_id,
            lines.filter(~is_on_time).select("*", inline("findings")).drop("findings"),
        )
        line_rule_counts = (
            lines.filter(is_on_time)
            .withColumn("rule_id", explode(array_distinct("findings.rule_id")))
            .select(
                period_start("logged_at", timedelta(hours=1)).alias("window_start"),
                "service",
                "rule_id",
                size(
                    F.filter(
                        "findings.rule_id", lambda rule_id: rule_id == col("rule_id")
                    )
                ).alias("n_findings"),
                lit(1).alias("n_lines"),
            )
        )
        counts_table.merge(line_rule_counts, sum_counts, batch_id)

    return start_leak_scan_query(
        logs, ["service", "logged_at"], BRIEF_FIELDS, pack, sink, process_batch
    )


def leak_incidents(
    logs: DataFrame,
    sink: StreamSink,
    pack: RulePack = BUILTIN,
    gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Sessionize each service's leaking lines into incidents; inactivity longer than ``gap`` starts a new one.

    Lines in the same period of length ``gap`` always belong to one incident, so they are pre-aggregated.
    The window function then processes one row per period, regardless of log volume. Spark's
    ``session_window`` would emit an incident only after the watermark closes it. Incidents are partitioned
    by end date, and a batch rewrites only the partitions from ``gap`` before its earliest line onward.
    """
    incidents_table = SnapshotTable(
        logs.sparkSession, sink.path, partition_by_period("ended_at")
    )
    aggregations = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_findings").alias("n_findings"),
    ]

    def sessionize(intervals: DataFrame) -> DataFrame:
        window = Window.partitionBy("service").orderBy("started_at")
        previous_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "follows_pause",
                unix_micros("started_at") - unix_micros(previous_end) > to_micros(gap),
            )
            .withColumn("incident_no", count_if("follows_pause").over(window))
            .groupBy("service", "incident_no")
            .agg(*aggregations)
            .drop("incident_no")
        )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        intervals = lines.withColumns(
            {
                "started_at": col("received_at"),
                "ended_at": col("received_at"),
                "n_lines": lit(1),
                "n_findings": size("findings"),
                "period_no": period_index("received_at", gap),
            }
        )
        lookback_df = lines.select(
            timestamp_micros(unix_micros("received_at") - to_micros(gap)).alias(
                "ended_at"
            )
        )
        partitions = range(
            min(
                incidents_table.partitions_of(lookback_df), default=ALL_PARTITIONS.stop
            ),
            ALL_PARTITIONS.stop,
        )
        period_totals = (
            intervals.groupBy("service", "period_no")
            .agg(*aggregations)
            .drop("period_no")
        )
        incidents_table.merge(period_totals, sessionize, batch_id, partitions)

    return start_leak_scan_query(
        logs, ["service"], ["rule_no"], pack, sink, process_batch
    )


def open_config_leaks(
    changes: DataFrame, sink: StreamSink, pack: RulePack = BUILTIN
) -> StreamingQuery:
    """Maintain counts of active configurations, leaking configurations and findings per ``repo_id``.

    The counts are derived from each configuration's latest change, which is stored alongside them,
    so they decrease when a leak is fixed or a configuration is deleted or moved. Each batch upserts only
    its own configurations and the repos whose counts changed.
    """
    configs_table = KeyedTable(
        changes.sparkSession, f"{sink.path}/configs", "config_id"
    )
    counts_table = KeyedTable(changes.sparkSession, sink.path, "repo_id")
    metric_exprs = {
        "n_configs": "1",
        "n_leaking": "int(n_findings > 0)",
        "n_findings": "n_findings",
    }
    config_state = struct("repo_id", "is_deleted", "n_findings")

    def merge_changes(batch_df: DataFrame, existing_df: DataFrame | None) -> DataFrame:
        """Return each configuration's latest change with its previous state, to avoid a second lookup."""
        versions = batch_df.withColumn("previous", when(lit(False), config_state))
        versions = (
            versions
            if existing_df is None
            else versions.unionByName(existing_df.withColumn("previous", config_state))
        )
        latest = F.max(
            struct("revision", "change_id", "repo_id", "is_deleted", "n_findings")
        ).alias("latest")
        merged_df = versions.groupBy("config_id").agg(
            latest, F.max("previous").alias("previous")
        )
        return merged_df.select("config_id", "latest.*", "previous")

    def get_signed_counts(configs: DataFrame, sign: int) -> DataFrame:
        signed_exprs = (
            f"{sign} * {expr} AS {name}" for name, expr in metric_exprs.items()
        )
        return configs.filter("NOT is_deleted").selectExpr("repo_id", *signed_exprs)

    def sum_counts(df: DataFrame, other_df: DataFrame | None) -> DataFrame:
        combined_df = df if other_df is None else df.unionByName(other_df)
        return combined_df.groupBy("repo_id").agg(
            *(F.sum(name).alias(name) for name in metric_exprs)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merged_df = configs_table.merge(batch_df, merge_changes, batch_id)
        deltas = sum_counts(
            get_signed_counts(merged_df, 1),
            get_signed_counts(merged_df.select("previous.*"), -1),
        )
        nonzero_deltas = deltas.filter(
            " OR ".join(f"{name} != 0" for name in metric_exprs)
        )
        counts_table.merge(
            nonzero_deltas, sum_counts, batch_id, is_removed=col("n_configs") == 0
        )

    n_findings = count_findings(live_body(), pack).alias("n_findings")
    scanned_df = changes.select(
        "config_id", "revision", "change_id", "repo_id", "is_deleted", n_findings
    )
    return sink.each_batch(scanned_df, process_batch)
