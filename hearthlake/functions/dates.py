"""Date and timestamp helpers. Conversions always use UTC and never depend on the system clock."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    current_timestamp,
    date_from_unix_date,
    date_sub,
    lit,
    lower,
    next_day,
    pmod,
    timestamp_micros,
    trunc,
    try_to_date,
    unix_date,
    unix_micros,
    when,
)

MICROS_PER_DAY = 86_400_000_000

_ISO_DATE = r"^\d{4}(-\d{1,2}){0,2}\z"
_ISO_DATE_TIME = r"^\d{4}-\d{1,2}-\d{1,2}[ T]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d+)?)?"
_ZONE = r"( ?(Z|UTC|GMT|[+-]\d\d(:?\d\d)?))"


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(instant)
    midnight = micros - pmod(micros, lit(MICROS_PER_DAY))
    return date_from_unix_date((midnight / MICROS_PER_DAY).cast("int"))


def utc_week(instant: Column | str) -> Column:
    """Return the first day (Monday) of a timestamp's UTC week."""
    return date_sub(next_day(utc_date(instant), "Mon"), 7)


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(instant), "month")


def utc_midnight(day: Column) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_micros(unix_date(day) * MICROS_PER_DAY)


def processing_time(run_time: datetime | None) -> Column:
    """Return `run_time` as a literal, or the current timestamp if it is None."""
    return current_timestamp() if run_time is None else lit(run_time)


def parse_instant(text: Column) -> Column:
    """Parse an ISO-style date or timestamp. Missing fields default to their minimum, and the time zone to UTC.

    The format is validated first because a plain cast would resolve `12:30:00` against the current date.
    """
    return (
        when(text.rlike(_ISO_DATE_TIME + _ZONE + r"\z"), text.try_cast("timestamp"))
        .when(
            text.rlike(_ISO_DATE_TIME + r"\z"),
            concat(text, lit("Z")).try_cast("timestamp"),
        )
        .when(text.rlike(_ISO_DATE), utc_midnight(text.try_cast("date")))
    )


def parse_month_label(text: Column) -> Column:
    """Parse a label like `Dec '26` as the first day of that month."""
    return when(text.rlike(r"^[A-Za-z]{3} '\d\d\z"), try_to_date(text, "MMM ''yy"))


def parse_day_label(text: Column) -> Column:
    """Parse a label like `Mar 05, '24` as a date."""
    return when(
        text.rlike(r"^[A-Za-z]{3} \d\d, '\d\d\z"), try_to_date(text, "MMM dd, ''yy")
    )


def parse_edit_label(text: Column, seen_at: Column | str) -> Column:
    """Parse a last-modified label as a timestamp. `Today` and `Yesterday` are relative to the date of `seen_at`."""
    lowercased = lower(text)
    days_ago = when(lowercased == "today", 0).when(lowercased == "yesterday", 1)
    day = coalesce(
        date_sub(utc_date(seen_at), days_ago),
        parse_day_label(text),
        parse_month_label(text),
    )
    return coalesce(utc_midnight(day), parse_instant(text))
