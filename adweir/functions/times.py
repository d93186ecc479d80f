"""Arithmetic on UTC `timestamp_ntz` values, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def interval_seconds(seconds: int) -> Column:
    """Return an interval literal for the given number of seconds."""
    return F.expr(f"INTERVAL '{int(seconds)}' SECOND")


def to_epoch_micros(timestamp: Column) -> Column:
    return F.call_function("div", timestamp - F.expr(_EPOCH), F.expr(_MICROSECOND))


def from_epoch_micros(micros: Column) -> Column:
    return F.expr(_EPOCH) + micros.cast("bigint") * F.expr(_MICROSECOND)


def get_window_index(timestamp: Column, window_seconds: int) -> Column:
    """Return the index of the timestamp's epoch-aligned, half-open window (negative before 1970)."""
    micros = to_epoch_micros(timestamp)
    window_micros = F.lit(window_seconds * MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, window_micros), window_micros)


def get_window_start(window_index: Column, window_seconds: int) -> Column:
    """Return the window start time for an index from `get_window_index`."""
    return F.expr(_EPOCH) + window_index * interval_seconds(window_seconds)


def floor_time(timestamp: Column, window_seconds: int) -> Column:
    """Floor `timestamp` to its window start. Unlike `F.window`, this keeps null-timestamp rows."""
    return get_window_start(get_window_index(timestamp, window_seconds), window_seconds)


def get_load_timestamp(fixed_time: datetime | None = None) -> Column:
    """Return the load timestamp: `fixed_time` if given, else the current UTC time in whole seconds."""
    if fixed_time is None:
        return get_window_start(F.unix_seconds(F.current_timestamp()), 1)
    if fixed_time.tzinfo:
        fixed_time = fixed_time.astimezone(UTC).replace(tzinfo=None)
    return F.lit(fixed_time.isoformat()).cast("timestamp_ntz")
