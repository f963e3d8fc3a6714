"""Time handling that does not depend on the session time zone.

Source times are wall-clock values without a zone (``timestamp_ntz``);
archive times are instants (``timestamp``). Every conversion here names its
zone explicitly, so a job gives the same answer whatever
``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from stowage.spec import LOCAL_ZONE


def _text(value) -> str:
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return f"{value.isoformat()} 00:00:00"
    return str(value)


def wall_time(value) -> Column:
    """A ``timestamp_ntz`` literal for a wall-clock value (datetime, date or text)."""
    return F.lit(_text(value)).cast("timestamp_ntz")


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def local_to_instant(col: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Read a wall-clock ``timestamp_ntz`` in ``zone`` as an instant (``timestamp``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
        F.date_part(F.lit("SECOND"), c), F.lit(zone),
    )


def instant_to_local(col: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Show an instant (``timestamp``) as the wall clock of ``zone`` (``timestamp_ntz``)."""
    c = F.col(col) if isinstance(col, str) else col
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch())
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def utc_to_local(col: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Shift a wall-clock value read as UTC to the wall clock of ``zone``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), c)


def local_date_of_instant(col: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """The local calendar date of an instant in ``zone``."""
    return F.to_date(instant_to_local(col, zone))


def day_start(col: Column | str) -> Column:
    """Wall-clock midnight of the value's day (``timestamp_ntz``).

    ``date_trunc`` would read the value in the session zone and return an
    instant; a date cast back to ``timestamp_ntz`` involves no zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c).cast("timestamp_ntz")


def hour_start(col: Column | str) -> Column:
    """Wall-clock start of the value's hour (``timestamp_ntz``), computed without any zone."""
    hour_us = F.lit(3_600_000_000)
    return wall_from_micros(F.floor(wall_micros(col) / hour_us) * hour_us)


def midnight(value) -> dt.datetime:
    """Local midnight of a date, datetime or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime(value.year, value.month, value.day)


def aged_window(as_of, age_days: int) -> tuple[dt.datetime, dt.datetime]:
    """The one local day that turned ``age_days`` old at ``as_of``.

    Returns ``[midnight(as_of) - (age_days + 1) days, midnight(as_of) - age_days days)``.
    """
    m = midnight(as_of)
    return m - dt.timedelta(days=age_days + 1), m - dt.timedelta(days=age_days)


def through_window(start, through) -> tuple[dt.datetime, dt.datetime]:
    """A half-open window from ``start`` midnight to the day after ``through``."""
    return midnight(start), midnight(through) + dt.timedelta(days=1)


def wall_micros(col: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock value, read without any zone."""
    return F.unix_micros(local_to_instant(col, "UTC"))


def wall_from_micros(micros: Column) -> Column:
    """The wall-clock ``timestamp_ntz`` that is ``micros`` after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def micros_of(value) -> int:
    """Python-side microseconds since 1970-01-01 00:00 of a wall-clock datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    delta = value - dt.datetime(1970, 1, 1)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
