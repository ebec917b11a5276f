"""Timestamp, time bucketing and window helpers.

All calculations use epoch microseconds, so results are independent of the session time zone and
a day is always 24 hours long.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.basic import ColumnOrName, to_column, floor_div
from postpulse.settings import DAY, TICK

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_micros(value: timedelta | datetime) -> int:
    """Convert a duration to microseconds, or a timezone-aware datetime to epoch microseconds."""
    duration = value - _EPOCH if isinstance(value, datetime) else value
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def timestamp_lit(epoch_micros: int | None) -> Column:
    """Create a timestamp literal from epoch microseconds."""
    return F.timestamp_micros(F.lit(epoch_micros).cast("long"))


def shift_timestamp(ts: ColumnOrName, offset: timedelta) -> Column:
    """Add `offset` to `ts`."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(offset))


def period_index(ts: ColumnOrName, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and `ts`."""
    return floor_div(F.unix_micros(ts), to_micros(period))


def period_start(ts: ColumnOrName, period: timedelta) -> Column:
    """Round `ts` down to a multiple of `period`."""
    return F.timestamp_micros(period_index(ts, period) * to_micros(period))


def next_window_end(ts: ColumnOrName, slide: timedelta = TICK) -> Column:
    """Return the first window end (a multiple of `slide`) strictly after `ts`."""
    return shift_timestamp(period_start(ts, slide), slide)


def period_index_to_timestamp(index: ColumnOrName, period: timedelta) -> Column:
    """Convert a `period_index` to the start timestamp of that period."""
    return F.timestamp_micros(to_column(index) * to_micros(period))


def utc_day(ts: ColumnOrName) -> Column:
    """Return the UTC date of `ts`."""
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def in_window(ts: ColumnOrName, window_end: Column, length: timedelta) -> Column:
    """Check whether `ts` is in [window_end - length, window_end)."""
    return (to_column(ts) >= shift_timestamp(window_end, -length)) & (
        to_column(ts) < window_end
    )
