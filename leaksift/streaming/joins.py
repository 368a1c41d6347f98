"""Join streaming findings to other data by fingerprint.

Each micro-batch is joined as a batch query, so adaptive query execution can split the skewed partitions
caused by a frequently logged secret. Results are written to a :class:`CommitLog` at the sink's path.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    explode,
    lit,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from leaksift.functions.times import to_micros, period_index
from leaksift.operators.bloom import bloom_join
from leaksift.operators.scan import scan_distinct
from leaksift.operators.skew import join_per_key
from leaksift.operators.vault import fingerprint_entries
from leaksift.rules import BUILTIN, RulePack
from leaksift.sources.ledger import CommitLog
from leaksift.sources.snapshots import SnapshotTable, partition_by_period
from leaksift.sources.storage import materialize
from leaksift.streaming.scanning import start_leak_scan_query
from leaksift.streaming.sink import StreamSink


def vault_alerts(
    logs: DataFrame, vault: DataFrame, sink: StreamSink, pack: RulePack = BUILTIN
) -> StreamingQuery:
    """Append an alert, with the owning ``team``, for each vault entry leaked by each log line.

    The vault is fingerprinted once at job start. Each batch filters the entries by its distinct
    fingerprints before the join, so the rest of the vault is never shuffled.
    """
    entries = materialize(fingerprint_entries(vault, "entry_id", "team", "revoked_at"))
    alert_log = CommitLog(logs.sparkSession, sink.path)
    after_revocation = (
        (col("received_at") >= col("revoked_at"))
        .eqNullSafe(True)
        .alias("after_revocation")
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        occurrences = lines.withColumn(
            "fingerprint", explode(array_distinct("findings.fingerprint"))
        )
        fingerprints = occurrences.select("fingerprint").distinct()
        leaks = join_per_key(
            occurrences,
            bloom_join(entries, fingerprints, "fingerprint", fingerprints.count()),
            "fingerprint",
        )
        alert_log.write(
            batch_id,
            leaks.select("log_id", "entry_id", "service", "team", after_revocation),
        )

    return start_leak_scan_query(
        logs, ["service"], ["fingerprint"], pack, sink, process_batch
    )


def commit_to_log(
    commits: DataFrame,
    logs: DataFrame,
    sink: StreamSink,
    pack: RulePack = BUILTIN,
    horizon: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Append each (commit, log line) pair that shares a secret logged within ``horizon`` after the commit.

    Commits can be backdated and log lines can arrive arbitrarily late. To avoid missing pairs, the id,
    timestamp and fingerprint of every occurrence are stored in a table partitioned by period. Each batch
    reads only its own partitions and the adjacent ones.
    """
    match_log = CommitLog(logs.sparkSession, sink.path)
    history = SnapshotTable(
        logs.sparkSession,
        f"{sink.path}/sightings",
        partition_by_period("seen_at", horizon),
    )

    def scan_occurrences(
        stream: DataFrame, id_col: str, timestamp_col: str, is_commit: bool
    ) -> DataFrame:
        findings = scan_distinct(
            stream.dropna(subset=timestamp_col),
            "message",
            [id_col, timestamp_col],
            pack,
        )
        return findings.toDF("row_id", "seen_at", "fingerprint").withColumn(
            "is_commit", lit(is_commit)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partitions = {
            period + offset
            for period in history.partitions_of(batch_df)
            for offset in (-1, 0, 1)
        }
        new_df = history.insert_new(
            batch_df, ["row_id", "fingerprint", "is_commit"], batch_id
        )
        matches = _join_commits_to_logs(
            new_df, history.before(batch_id + 1, partitions), horizon
        )
        if (existing_df := history.before(batch_id, partitions)) is not None:
            matches = matches.union(_join_commits_to_logs(existing_df, new_df, horizon))
        match_log.write(batch_id, matches)

    occurrences = scan_occurrences(commits, "commit_id", "committed_at", True).union(
        scan_occurrences(logs, "log_id", "logged_at", False)
    )
    return sink.each_batch(occurrences, process_batch)


def _join_commits_to_logs(
    left_df: DataFrame, right_df: DataFrame, horizon: timedelta
) -> DataFrame:
    """Join the commits in ``left_df`` to the log lines in ``right_df`` by fingerprint, within ``horizon``.

    The period is part of the join key, so a line is compared only with commits from the same or previous period.
    """

    def select_join_columns(df: DataFrame, period: Column, *aliases: str) -> DataFrame:
        return df.select("fingerprint", period, "row_id", "seen_at").toDF(
            "fingerprint", "period_no", *aliases
        )

    period_no = period_index("seen_at", horizon)
    commits = select_join_columns(
        left_df.filter("is_commit"),
        explode(array(period_no, period_no + 1)),
        "commit_id",
        "committed_at",
    )
    logs = select_join_columns(
        right_df.filter("NOT is_commit"), period_no, "log_id", "logged_at"
    )
    lag = unix_micros("logged_at") - unix_micros("committed_at")
    lag_seconds = call_function("div", lag, lit(to_micros(timedelta(seconds=1))))
    joined_df = commits.join(logs, ["fingerprint", "period_no"]).filter(
        lag.between(0, to_micros(horizon))
    )
    return joined_df.select(
        "commit_id", "log_id", "fingerprint", lag_seconds.alias("lag_seconds")
    )
