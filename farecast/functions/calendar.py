"""Calendar arithmetic on timestamp_ntz columns, free of any session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate_to_second(c) -> Column:
    """Drop the sub-second part of a timestamp_ntz, keeping the type."""
    ts = _col(c)
    seconds = F.date_part(F.lit("SECOND"), ts)
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds - F.floor(seconds))


def truncate_to_day(c) -> Column:
    """Midnight of the same calendar day, as timestamp_ntz."""
    return F.to_date(_col(c)).cast("timestamp_ntz")


def shift_calendar(c, years: int = 0, months: int = 0, days: int = 0) -> Column:
    """Calendar offset keeping the time of day; an impossible day clamps to month end.

    Years and months are applied as one interval, so Feb 29 plus one year is Feb 28.
    """
    out = _col(c)
    if years or months:
        out = out + F.make_ym_interval(F.lit(years), F.lit(months))
    if days:
        out = out + F.make_dt_interval(F.lit(days))
    return out


def days_since_epoch(c) -> Column:
    """Whole days from 1970-01-01 to the calendar day of ``c``."""
    return F.datediff(F.to_date(_col(c)), F.lit("1970-01-01").cast("date"))


def ntz_literal(value) -> Column:
    """A timestamp_ntz literal from a naive datetime, with no time zone conversion."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def micros_since_epoch(c) -> Column:
    """Microseconds from 1970-01-01 00:00 to a timestamp_ntz, as a long (no time zone)."""
    ts = _col(c)
    return (days_since_epoch(ts).cast("long") * 86_400_000_000
            + F.hour(ts).cast("long") * 3_600_000_000 + F.minute(ts).cast("long") * 60_000_000
            + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long"))
