"""Scan streams for secrets and redact them."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, size
from pyspark.sql.streaming import StreamingQuery

from leaksift.functions import findings
from leaksift.operators.redact import redact_text
from leaksift.operators.rows import TEXT, compute_once, prefilter_rows
from leaksift.operators.scan import scan
from leaksift.rules import BUILTIN, RulePack
from leaksift.sources.snapshots import SnapshotTable, partition_by_period
from leaksift.streaming.sink import StreamSink


def scan_stream(
    stream: DataFrame,
    text: Column | str,
    keys: Sequence[str],
    sink: StreamSink,
    pack: RulePack = BUILTIN,
) -> StreamingQuery:
    """Append each finding, with the name of its ``pack``, to the sink.

    The scan is stateless, so it can be restarted on the same sink with a different pack: existing
    findings are unchanged, and no row is scanned twice or missed.
    """
    return sink.append(
        scan(stream, text, keys, pack).withColumn("pack", lit(pack.name))
    )


def redact_stream(
    stream: DataFrame, text: str, sink: StreamSink, pack: RulePack = BUILTIN
) -> StreamingQuery:
    """Append every row to the sink, with the secrets in ``text`` masked and ``n_findings`` added."""
    return sink.append(redact_text(stream, text, pack))


def start_leak_scan_query(
    logs: DataFrame,
    columns: Sequence[str],
    fields: Sequence[str],
    pack: RulePack,
    sink: StreamSink,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Start a query that passes each log line with findings to ``process_batch`` exactly once.

    Each row has ``log_id``, ``received_at``, the requested ``columns`` and a ``findings`` array. Duplicates
    are dropped no matter how late they arrive. They share the same ``received_at``, so the deduplication
    state under the sink's path is partitioned by that date, and each batch checks only its own partitions.
    """
    keys = ["log_id", "received_at", *columns]
    leaking_lines = (
        prefilter_rows(logs, "message", keys, pack.rules)
        .select(
            *keys,
            compute_once(expr(findings.findings(TEXT, pack, fields))).alias("findings"),
        )
        .filter(size("findings") > 0)
    )
    dedup_table = SnapshotTable(
        logs.sparkSession, f"{sink.path}/lines", partition_by_period("received_at")
    )

    def process_new_lines(lines: DataFrame, batch_id: int) -> None:
        process_batch(dedup_table.insert_new(lines, ["log_id"], batch_id), batch_id)

    return sink.each_batch(leaking_lines, process_new_lines)
