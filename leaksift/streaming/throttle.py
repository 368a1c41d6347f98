"""Alert on a secret's first occurrence, and then at most once per quiet period.

Whether an occurrence triggers an alert depends on the previous alert. A naive implementation would
process all occurrences of a secret in one task, so a hot key would stall the stream. Instead, the
occurrences are first downsampled in parallel, without changing the result.

The quiet period is divided into short slots. The next alert becomes due in the same slot as the
previous one, one period later. An occurrence can therefore alert only if it is the first in its slot
for that period, or the first one due after another candidate in the same slot. Candidates are computed
independently per secret and slot, and their number depends on elapsed time rather than data volume.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    exists,
    explode,
    floor,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from leaksift.functions.scoring import HIGH_CONFIDENCE
from leaksift.functions.times import to_micros
from leaksift.rules import BUILTIN, RulePack
from leaksift.sources.keyed import KeyedTable
from leaksift.sources.ledger import CommitLog
from leaksift.streaming.scanning import start_leak_scan_query
from leaksift.streaming.sink import StreamSink

SLOTS_PER_PERIOD = 8640


def throttled_alerts(
    logs: DataFrame,
    sink: StreamSink,
    pack: RulePack = BUILTIN,
    quiet: timedelta = timedelta(hours=24),
    min_confidence: float = HIGH_CONFIDENCE,
) -> StreamingQuery:
    """Append alerts to the :class:`CommitLog` at the sink's path. Batches must arrive in ``received_at`` order.

    An alert has the secret's ``fingerprint``, the line's ``log_id`` and ``received_at``, and
    ``n_muted``, the number of occurrences suppressed since the secret's previous alert. Each secret's latest
    alert is stored as state alongside the output, and a batch updates only the state of its own secrets.
    """
    alert_log = CommitLog(logs.sparkSession, sink.path)
    state_table = KeyedTable(logs.sparkSession, f"{sink.path}/latest", "fingerprint")
    fingerprints = F.filter(
        "findings", lambda finding: finding["confidence"] >= min_confidence
    )["fingerprint"]

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        occurrences = lines.select(
            "log_id",
            "received_at",
            explode(array_distinct(fingerprints)).alias("fingerprint"),
        )
        alert_log.write(
            batch_id,
            get_new_alerts(
                state_table.merge(
                    occurrences, partial(advance_throttle, quiet=quiet), batch_id
                )
            ),
        )

    return start_leak_scan_query(
        logs, [], ["fingerprint", "confidence"], pack, sink, process_batch
    )


def advance_throttle(
    sightings: DataFrame,
    previous: DataFrame | None,
    quiet: timedelta,
    n_slots: int = SLOTS_PER_PERIOD,
) -> DataFrame:
    """Return each secret's last alert from ``previous`` and new alerts from ``sightings`` as a ``moments`` array.

    Each element has a timestamp ``at``, the ``log_id`` of its first occurrence (null if already
    reported), and a ``weight``: the number of occurrences up to the next element.
    """
    period = to_micros(quiet)
    events = sightings.groupBy(
        "fingerprint", unix_micros("received_at").alias("at")
    ).agg(F.min("log_id").alias("log_id"), count("*").alias("weight"))
    if previous is not None:
        last_alerts = previous.select(
            "fingerprint", inline(F.slice("moments", -1, 1))
        ).drop("log_id")
        events = events.unionByName(last_alerts, allowMissingColumns=True)

    def is_candidate(retained: Column, last_ts: Column, event_ts: Column) -> Column:
        is_new_period = event_ts - pmod(event_ts, period) > last_ts
        return is_new_period | exists(
            retained,
            lambda event: (event["at"] + period).between(last_ts + 1, event_ts),
        )

    slot = floor(pmod("at", period) / (period / n_slots))
    candidates = events.groupBy("fingerprint", slot).agg(
        _downsample_events(is_candidate)
    )
    return (
        candidates.select("fingerprint", inline("moments"))
        .groupBy("fingerprint")
        .agg(
            _downsample_events(
                lambda _, last_ts, event_ts: event_ts >= last_ts + period
            )
        )
    )


def get_new_alerts(state_df: DataFrame) -> DataFrame:
    """Return the alerts added by the most recent :func:`advance_throttle` call."""
    n_muted = coalesce(get("moments", col("moment_no") - 1)["weight"] - 1, lit(0))
    return (
        state_df.select("*", posexplode("moments").alias("moment_no", "moment"))
        .filter(col("moment.log_id").isNotNull())
        .select(
            "fingerprint",
            "moment.log_id",
            timestamp_micros("moment.at").alias("received_at"),
            n_muted.alias("n_muted"),
        )
    )


def _downsample_events(predicate: Callable[[Column, Column, Column], Column]) -> Column:
    """Aggregate a group's events in time order, adding each dropped event's weight to the last retained one.

    ``predicate`` decides whether to retain an event, given the events retained so far, the timestamp of
    the last of them, and the event's own timestamp.
    """

    def merge_event(acc: Column, event: Column) -> Column:
        last_event = element_at(acc, -1)
        merged_event = last_event.withField(
            "weight", last_event["weight"] + event["weight"]
        )
        should_retain = when(size(acc) == 0, True).otherwise(
            predicate(acc, last_event["at"], event["at"])
        )
        return when(should_retain, array_append(acc, event)).otherwise(
            array_append(F.slice(acc, 1, size(acc) - 1), merged_event)
        )

    sorted_events = sort_array(collect_list(struct("at", "log_id", "weight")))
    initial_value = array().cast(
        "array<struct<at bigint, log_id bigint, weight bigint>>"
    )
    return aggregate(sorted_events, initial_value, merge_event).alias("moments")
