"""Helpers for instants, local timestamps and hour-of-week slots.

Nothing here depends on the session time zone: instants are decomposed with epoch arithmetic,
and local timestamps (``timestamp_ntz``) are never cast to instants.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    find_in_set,
    floor,
    left,
    length,
    lit,
    minute,
    pmod,
    second,
    substring,
    substring_index,
    timestamp_seconds,
    to_date,
    trim,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# A bad timestamp can make a date range span millennia, so ranges are expanded in chunks of this many days.
DAYS_PER_TASK = 1_024

# English day and month abbreviations, as in HTTP dates.
DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_YEAR = r"(?!0000)\d{4}"
_TIME = r"\d\d:\d\d:\d\d"
_ISO_CLOCK = rf"{_YEAR}-\d\d-\d\d[T ]{_TIME}(\.\d{{1,6}})?"
_ISO_UTC = rf"\A{_ISO_CLOCK}Z?\z"
_ISO_OFFSET = rf"\A{_ISO_CLOCK}[+-]([01]\d|2[0-3]):[0-5]\d\z"
_HTTP_DATE = (
    rf"\A({'|'.join(DAY_NAMES)}), \d\d ({'|'.join(MONTH_NAMES)}) {_YEAR} {_TIME} GMT\z"
)


def parse_instant(text: Column) -> Column:
    """Read ISO 8601 (UTC unless an offset is given) or ``Wed, 09 Oct 2024 08:15:30 GMT``.

    Surrounding spaces are ignored. Any other text, and any impossible date, gives null.
    """
    text = trim(text)
    return (
        when(text.rlike(_HTTP_DATE), _parse_utc_timestamp(_http_date_to_iso(text)))
        .when(text.rlike(_ISO_UTC), _parse_utc_timestamp(substring_index(text, "Z", 1)))
        .when(
            text.rlike(_ISO_OFFSET),
            _parse_utc_timestamp(left(text, length(text) - 6))
            - _parse_utc_offset(text),
        )
    )


def _parse_utc_timestamp(iso_datetime: Column) -> Column:
    return concat(iso_datetime, lit("Z")).try_cast("timestamp")


def _parse_utc_offset(text: Column) -> Column:
    return substring(text, -6, 6).try_cast("interval hour to minute")


def _http_date_to_iso(text: Column) -> Column:
    month = find_in_set(substring(text, 9, 3), lit(",".join(MONTH_NAMES)))
    date = concat_ws("-", substring(text, 13, 4), month, substring(text, 6, 2))
    return concat_ws(" ", date, substring(text, 18, 8))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of an instant."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_slot_columns(instant: Column | str) -> dict[str, Column]:
    """Return the ``hour_of_day`` and ``day_of_week`` columns for an instant in UTC."""
    hour = pmod(floor(unix_seconds(instant) / SECONDS_PER_HOUR), 24).cast("int")
    return {"hour_of_day": hour, "day_of_week": weekday(utc_date(instant))}


def local_slot_columns(local_time: Column | str) -> dict[str, Column]:
    """Return the ``hour_of_day`` and ``day_of_week`` columns for a local timestamp."""
    return {
        "hour_of_day": F.hour(local_time),
        "day_of_week": weekday(to_date(local_time)),
    }


def is_weekend(day_of_week: Column) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for other days."""
    return (day_of_week >= 5).cast("int")


def hours_since_epoch(local_time: Column | str) -> Column:
    """Return the whole hours from 1970-01-01 00:00 to a local timestamp, for hourly range frames."""
    return unix_date(to_date(local_time)).cast("long") * 24 + F.hour(local_time)


def local_time_as_utc(local_time: Column | str) -> Column:
    """Interpret a local timestamp as a UTC instant, truncated to the second."""
    return timestamp_seconds(
        hours_since_epoch(local_time) * SECONDS_PER_HOUR
        + minute(local_time) * 60
        + second(local_time)
    )
