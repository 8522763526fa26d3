"""Time parsing and formatting that never depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ISO-8601 date-time with a zone: Z or +HH:MM / -HH:MM, fraction of 1-9 digits.
_ISO_WITH_ZONE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$"
_ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_SECOND = 1_000_000


def parse_event_time(text: Column) -> Column:
    """Parse ISO-8601 text with a zone into a UTC timestamp; null when unreadable.

    Digits past microseconds are cut.  Text without a zone, date-only text,
    impossible dates and words give null, never an error.
    """
    return F.when(text.rlike(_ISO_WITH_ZONE), F.try_to_timestamp(text, F.lit(_ISO_PATTERN)))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def _two(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def iso_utc_text(ts: Column) -> Column:
    """Render a timestamp as ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00`` in UTC.

    Six fraction digits, left out when the microseconds are 0 (the form Python's
    ``isoformat`` writes).  Built from integer arithmetic, so the session zone
    does not matter.
    """
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(_MICROS_PER_DAY))
    of_day = micros - day * F.lit(_MICROS_PER_DAY)
    hours = F.floor(of_day / F.lit(_MICROS_PER_HOUR))
    minutes = F.floor(of_day / F.lit(_MICROS_PER_MINUTE)) % 60
    seconds = F.floor(of_day / F.lit(_MICROS_PER_SECOND)) % 60
    fraction = of_day % F.lit(_MICROS_PER_SECOND)
    return F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.lit("T"),
        _two(hours),
        F.lit(":"),
        _two(minutes),
        F.lit(":"),
        _two(seconds),
        F.when(fraction == 0, F.lit("")).otherwise(
            F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))
        ),
        F.lit("+00:00"),
    )


def default_time_text(time_text: Column, clock: Column) -> Column:
    """The trade's own time text when present (not null, not empty), else the clock as ISO text."""
    return F.coalesce(F.nullif(time_text, F.lit("")), iso_utc_text(clock))


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(F.floor(micros / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def minute_start(ts: Column) -> Column:
    """Start of the UTC minute holding ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(
        F.floor(micros / F.lit(_MICROS_PER_MINUTE)) * F.lit(_MICROS_PER_MINUTE)
    )


def millis_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in milliseconds, fractional."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000.0)
