"""Wall-clock time helpers for ``TIMESTAMP_NTZ`` columns.

Sensor times are zone-less wall-clock values.  Every helper here is built from
expressions that never consult the session time zone: clock fields
(``hour``, ``minute``, ``extract(SECOND)``), casts between ``TIMESTAMP_NTZ``
and ``DATE``, day-time interval arithmetic and ``convert_timezone`` with
explicit zones.  ``date_trunc``, ``date_format`` and ``timestampdiff`` are
avoided on purpose: they pass wall-clock values through the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tanklevel.settings import SENSOR_ZONE



def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_of(ts: Column | str) -> Column:
    """Calendar date of a wall-clock time."""
    return _c(ts).cast("date")


def month_key(ts: Column | str) -> Column:
    """``year * 100 + month`` of a wall-clock time, e.g. 202501."""
    t = _c(ts)
    return (F.year(t) * 100 + F.month(t)).cast("int")


def midnight(day: Column | str) -> Column:
    """Start of a calendar day as a wall-clock time."""
    return _c(day).cast("timestamp_ntz")


def micros_of_day(ts: Column | str) -> Column:
    """Microseconds since midnight of a wall-clock time, from its clock fields.

    The part below a second is the same in every zone, since zones lie whole seconds
    apart; so it may be taken from an instant, which spares decimal arithmetic per row.
    """
    t = _c(ts)
    whole = (F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)).cast("bigint") * 1_000_000
    return whole + F.pmod(F.unix_micros(t.cast("timestamp")), F.lit(1_000_000))


def add_micros(ts: Column | str, micros: Column) -> Column:
    """A wall-clock time moved by a (possibly negative) number of microseconds."""
    return _c(ts) + F.expr("INTERVAL '0.000001' SECOND") * micros.cast("bigint")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock time."""
    t = _c(ts)
    days = F.date_diff(day_of(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * F.lit(86_400_000_000) + micros_of_day(t)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` (both wall-clock)."""
    return epoch_micros(end) - epoch_micros(start)


def seconds_since_midnight(ts: Column | str) -> Column:
    """Seconds (with sub-second fraction) elapsed since the start of the day of ``ts``."""
    return micros_of_day(ts).cast("double") / F.lit(1e6)


def _truncate(ts: Column | str, unit_micros: int) -> Column:
    t = _c(ts)
    return add_micros(t, -(micros_of_day(t) % F.lit(unit_micros)))


def cut_to_seconds(ts: Column | str) -> Column:
    """Drop the fractional seconds of a wall-clock time."""
    return _truncate(ts, 1_000_000)


def cut_to_millis(ts: Column | str) -> Column:
    """Drop digits below the millisecond of a wall-clock time."""
    return _truncate(ts, 1_000)


def format_millis(ts: Column | str) -> Column:
    """Render a wall-clock time as ``yyyy-MM-dd HH:mm:ss.fff``; extra digits are truncated."""
    t = _c(ts)
    # The plain cast leaves out trailing zeros, and signs years that don't have four digits.
    text = t.cast("string")
    padded = F.rpad(F.when(F.length(text) == 19, F.concat(text, F.lit("."))).otherwise(text), 23, "0")
    millis = (micros_of_day(t) % F.lit(1_000_000)) / F.lit(1000)
    return F.when(F.year(t).between(0, 9999), padded).otherwise(F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d.%03d",
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t),
        F.floor(millis).cast("int"),
    ))


def wall_to_instant(ts: Column | str, zone: str = SENSOR_ZONE) -> Column:
    """The instant (``TIMESTAMP``) that a wall-clock time denotes in ``zone``."""
    utc_wall = F.convert_timezone(F.lit(zone), F.lit("UTC"), _c(ts))
    return F.timestamp_micros(epoch_micros(utc_wall))


def instant_micros(instant: Column | str) -> Column:
    """Microseconds since the epoch of an instant (``TIMESTAMP``)."""
    return F.unix_micros(_c(instant))


def hours_between_instants(start: Column, end: Column) -> Column:
    """``end - start`` in hours, counting microseconds."""
    return (instant_micros(end) - instant_micros(start)).cast("double") / F.lit(3_600_000_000.0)
