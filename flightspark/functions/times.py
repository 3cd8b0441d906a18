"""Helpers for timestamps, UTC dates and time-of-day strings."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    regexp_substr,
    substring,
    substring_index,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Time-of-day formats: as stored (HH:mm:ss) and as displayed on flight pages.
STORED_TIME_PATTERN = r"\A([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
DISPLAY_TIME_PATTERN = r"\d{1,2}:\d{2}(?:AM|PM)?"


def as_utc(moment: datetime) -> datetime:
    """Convert `moment` to UTC, treating naive datetimes as already in UTC."""
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def from_micros(epoch_micros: int) -> datetime:
    """Convert a collected `unix_micros` value to a UTC datetime. Collecting a timestamp would give local time."""
    return EPOCH + timedelta(microseconds=epoch_micros)


def to_timestamp_column(moment: datetime | Column) -> Column:
    """Convert a datetime to a timestamp literal; a column is returned unchanged."""
    return (
        moment
        if isinstance(moment, Column)
        else timestamp_micros(lit(to_micros(as_utc(moment) - EPOCH)))
    )


def add_duration(time: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to `time`. Interval arithmetic would be affected by DST in the session time zone."""
    return timestamp_micros(unix_micros(time) + to_micros(duration))


def elapsed(start: Column | str, end: Column | str, unit: timedelta = MINUTE) -> Column:
    """Return the signed, fractional number of `unit`s from `start` to `end`."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(unit)


def older_than(time: Column | str, age: timedelta, now: Column | str) -> Column:
    """Return whether `time` is strictly more than `age` before `now`; null if either timestamp is null."""
    return unix_micros(now) - unix_micros(time) > to_micros(age)


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round the integer `number` down to the nearest multiple of `step`."""
    return number - pmod(number, lit(step))


def ceil_to_multiple(number: Column, step: int) -> Column:
    """Round the integer `number` up to the nearest multiple of `step`."""
    return number + pmod(-number, lit(step))


def period_start_micros(time: Column | str, window_duration: timedelta) -> Column:
    """Return the start of the tumbling window containing `time`, in epoch microseconds."""
    return floor_to_multiple(unix_micros(time), to_micros(window_duration))


def utc_date(time: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        (period_start_micros(time, DAY) / to_micros(DAY)).cast("int")
    )


def combine_date_time(date: Column, time_of_day: Column) -> Column:
    """Combine `date` and `time_of_day` into a UTC timestamp; null unless the time is 00:00:00 to 23:59:59."""
    hours, minutes, seconds = (
        substring(time_of_day, start, 2).cast("long") for start in (1, 4, 7)
    )
    midnight_epoch = unix_date(date).cast("long") * 86400
    return when(
        time_of_day.rlike(STORED_TIME_PATTERN),
        timestamp_seconds(midnight_epoch + hours * 3600 + minutes * 60 + seconds),
    )


def parse_clock(text: Column) -> Column:
    """Parse the first time of day in `text` into an `HH:mm:ss` string; null if it is missing or invalid.

    The 12-hour format applies only if an uppercase AM or PM follows with no space, so `2:30 PM` parses as 02:30.
    Time zones in the text are ignored.
    """
    return normalize_display_time(extract_display_time(text))


def extract_display_time(text: Column) -> Column:
    """Extract the first time of day in `text` verbatim; null if there is none."""
    return regexp_substr(text, lit(DISPLAY_TIME_PATTERN))


def normalize_display_time(time: Column) -> Column:
    """Convert the output of `extract_display_time` to an `HH:mm:ss` string.

    The expression references `time` many times, so pass a precomputed column for large inputs.
    """
    display_hour = substring_index(time, ":", 1).try_cast("int")
    after_colon = substring_index(time, ":", -1)
    minute_text = substring(after_colon, 1, 2)
    am_pm = substring(after_colon, 3, 2)
    hour = when((am_pm == "") & (display_hour < 24), display_hour).when(
        display_hour.between(1, 12),
        display_hour % 12 + when(am_pm == "PM", 12).otherwise(0),
    )
    minute = when(minute_text < "60", minute_text)
    return concat(lpad(hour.cast("string"), 2, "0"), lit(":"), minute, lit(":00"))
