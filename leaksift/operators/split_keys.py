"""Find private keys that a logger has split across multiple rows.

The result is equivalent to scanning each stream's messages concatenated with newlines, but no stream
is ever concatenated or held in a single task. Each line is reduced to a transition on one bit of state,
whether a key is open, which is propagated through the ordered lines. Only the lines of split keys are
read again, and no other message is shuffled.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    nullifzero,
    regexp_extract,
    regexp_extract_all,
    struct,
    substr,
    substring,
    when,
)

from leaksift.operators.bloom import bloom_join
from leaksift.operators.ordering import Ordered
from leaksift.rules.builtin import KEY_FOOTER, KEY_HEADER, PRIVATE_KEY
from leaksift.sources.storage import materialize

_MARKER = "PRIVATE KEY"
_KEY_SCHEMA = "stream_id bigint, first_log_id bigint, last_log_id bigint, n_rows bigint, fingerprint string"


def scan_split_private_keys(logs: DataFrame) -> DataFrame:
    """Return one row per private key that starts and ends on different lines of a stream, however far apart.

    ``logs`` has ``stream_id``, ``line_no``, ``log_id`` and ``message``. Lines are ordered by
    ``line_no`` and then ``log_id``; duplicate lines count once and null messages are skipped.
    """
    logs = logs.filter(col("message").isNotNull())
    spans = materialize(_key_parts(_with_open_key(_candidate_lines(logs))))
    key_lines = bloom_join(
        logs.select("log_id", "message"), spans, "log_id", spans.count()
    )
    separator = when(col("log_id") == col("first_log_id"), "").otherwise("\n")
    fragment = concat(
        separator,
        substring("message", col("start"), coalesce("length", F.length("message"))),
    )
    return (
        key_lines.select(
            "stream_id",
            "first_log_id",
            "line_no",
            "log_id",
            fragment.cast("binary").alias("piece"),
        )
        .distinct()
        .repartition("first_log_id")
        .sortWithinPartitions("first_log_id", "line_no", "log_id")
        .mapInArrow(_hash_keys, _KEY_SCHEMA)
    )


def _candidate_lines(logs: DataFrame) -> DataFrame:
    """Return the lines from each stream's first unclosed header to its last footer, without their text."""
    position = struct("line_no", "log_id")
    bounds = materialize(
        _with_segment_lengths(logs.filter(col("message").contains(_MARKER)))
        .groupBy("stream_id")
        .agg(
            F.min(when(col("tail_if_closed") > 0, position)).alias("first"),
            F.max(when(col("head") > 0, position)).alias("last"),
        )
        .filter(col("first") < col("last"))
    )
    return (
        bloom_join(_with_segment_lengths(logs), bounds, "stream_id", bounds.count())
        .filter(position.between(col("first"), col("last")))
        .withColumns(
            {"is_first": position == col("first"), "is_last": position == col("last")}
        )
        .drop("first", "last")
        .dropDuplicates(["log_id"])
    )


def _with_segment_lengths(logs: DataFrame) -> DataFrame:
    """Replace each message with three segment lengths in characters, each 0 if the segment is absent.

    ``head`` extends through the first footer. ``tail_if_closed`` and ``tail_if_open`` extend from an
    unclosed header to the end of the line, assuming the line starts outside or inside a key respectively.
    """
    message = col("message")
    head_length = F.length(regexp_extract(message, rf"(?s)\A.*?{KEY_FOOTER}", 0))

    def get_tail_length(text: Column) -> Column:
        whole_key_or_tail = lit(rf"(?s){PRIVATE_KEY.pattern}|({KEY_HEADER}.*)")
        return F.length(concat_ws("", regexp_extract_all(text, whole_key_or_tail, 1)))

    lengths = {
        "head": head_length,
        "tail_if_closed": get_tail_length(message),
        "tail_if_open": when(
            head_length > 0, get_tail_length(substr(message, head_length + 1))
        ).otherwise(0),
    }
    columns = (
        when(message.contains(_MARKER), length).otherwise(0).alias(name)
        for name, length in lengths.items()
    )
    return logs.select("stream_id", "line_no", "log_id", *columns)


def _with_open_key(lines: DataFrame) -> DataFrame:
    """Add ``entered_open``, the resulting ``tail``, and ``opened_by``, the line that opened the current key.

    Each line sets the state unconditionally, preserves it, or toggles it. A toggle requires a footer
    and a header with overlapping dashes. The current state is therefore the last value set, inverted
    once for each toggle since.
    """
    open_if_closed = col("tail_if_closed") > 0
    open_if_open = col("is_first") | (col("head") == 0) | (col("tail_if_open") > 0)
    entered_open = ~col("is_first") & ((col("settled") + col("n_flips")) % 2 == 1)
    tail_length = when(entered_open, col("tail_if_open")).otherwise(
        col("tail_if_closed")
    )
    base_state = when(
        open_if_closed == open_if_open, open_if_closed.cast("int") + col("n_flips")
    )
    return (
        Ordered.by(lines, "stream_id", "line_no", "log_id")
        .with_total_before("n_flips", (open_if_closed & ~open_if_open).cast("int"))
        .with_last_before("settled", base_state)
        .with_last_before("opened_by", when(tail_length > 0, col("log_id")))
        .rows.withColumns({"entered_open": entered_open, "tail": tail_length})
    )


def _key_parts(lines: DataFrame) -> DataFrame:
    """Return the span of each key within each line. A line can end one key and start the next."""

    def build_span(first_log_id: str, start: Column, length: Column) -> Column:
        return struct(
            col(first_log_id).alias("first_log_id"),
            start.alias("start"),
            length.alias("length"),
        )

    continuation_span = when(
        col("entered_open"), build_span("opened_by", lit(1), nullifzero("head"))
    )
    opening_span = when(
        (col("tail") > 0) & ~col("is_last"),
        build_span("log_id", -col("tail"), col("tail")),
    )
    spans = lines.select(
        "stream_id", "line_no", "log_id", inline(array(continuation_span, opening_span))
    )
    return spans.dropna(subset="first_log_id")


def _hash_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash keys incrementally from the Arrow buffers. ``sha2`` needs a single value, but key size is unbounded."""
    keys: list[dict] = []

    def finalize_keys(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        if rows:
            yield pa.RecordBatch.from_pylist(
                [key | {"fingerprint": key["fingerprint"].hexdigest()} for key in rows]
            )

    for batch in batches:
        stream_ids, first_ids, log_ids = (
            batch[name].to_numpy() for name in ("stream_id", "first_log_id", "log_id")
        )
        fragments = batch["piece"].cast(pa.large_binary())
        _, offsets, content = fragments.buffers()
        offsets = np.frombuffer(offsets, np.int64)[fragments.offset :]
        for start, stop in pairwise(
            [0, *np.flatnonzero(first_ids[1:] != first_ids[:-1]) + 1, len(first_ids)]
        ):
            if not keys or keys[-1]["first_log_id"] != first_ids[start]:
                ids = {
                    "stream_id": stream_ids[start],
                    "first_log_id": first_ids[start],
                    "last_log_id": None,
                }
                keys.append(ids | {"n_rows": 0, "fingerprint": hashlib.sha256()})
            keys[-1]["fingerprint"].update(
                memoryview(content)[offsets[start] : offsets[stop]]
            )
            keys[-1].update(
                last_log_id=log_ids[stop - 1], n_rows=keys[-1]["n_rows"] + stop - start
            )
        yield from finalize_keys(keys[:-1])
        del keys[:-1]
    yield from finalize_keys(keys)
