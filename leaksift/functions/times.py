"""UTC calendar arithmetic that does not depend on the session's time zone."""

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    period_micros = lit(to_micros(period))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate the timestamp to the start of its period, such as the UTC hour."""
    return timestamp_micros(period_index(timestamp, period) * to_micros(period))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))


def within_days(timestamp_col: str, days: Collection[date]) -> Column:
    """Check whether the timestamp falls on any of the given UTC days. The range bounds are pushed down to the scan."""
    start, stop = (
        datetime.combine(day, time(), UTC)
        for day in (min(days), max(days) + timedelta(days=1))
    )
    return (
        (col(timestamp_col) >= start)
        & (col(timestamp_col) < stop)
        & utc_date(timestamp_col).isin(list(days))
    )
