"""Time expressions that do not depend on the session time zone.

Poll times are stored as text ``yyyy-MM-ddTHH:mm:ss`` in UTC; report times are
epoch seconds. Every conversion here reads or writes UTC explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

POLL_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def poll_epoch(col: str | Column) -> Column:
    """A UTC poll-time string as epoch seconds (bigint)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_timestamp(F.concat(c, F.lit("Z")), POLL_TIME_FORMAT + "X")


def format_utc(ts: str | Column) -> Column:
    """Format a timestamp as the UTC poll-time string (whole seconds, no zone suffix)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), POLL_TIME_FORMAT)


def hour_start(epoch_seconds: str | Column) -> Column:
    """Epoch seconds truncated to the UTC hour, as a timestamp."""
    c = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.timestamp_seconds(c - F.pmod(c, F.lit(3600)))


def utc_hour_of_day(epoch_seconds: str | Column) -> Column:
    c = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return (F.pmod(c, F.lit(86400)) / 3600).cast("int")


def ts_hour_start(ts: str | Column) -> Column:
    """A timestamp truncated to the UTC hour (time-zone independent)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    secs = F.unix_seconds(c)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))
