"""Strict parsing of numbers and times that arrive as text.

Feeds send numbers as text with junk mixed in (``n/a``, ``-``, ``NaN``,
``1,234.50``). Only plain decimal text is accepted; everything else becomes NULL
rather than a guess.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"
# 'yyyy-MM-dd HH:mm:ss' with optional fractional seconds.
TIMESTAMP_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(c, to_type: str = "double", trim: bool = False) -> Column:
    """Plain decimal text cast to ``to_type``; anything else gives NULL."""
    text = F.trim(_col(c)) if trim else _col(c)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(to_type))


def plain_integer(c, to_type: str = "int") -> Column:
    text = _col(c)
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast(to_type))


def timestamp_text(c) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.fff]' parsed to timestamp_ntz, fraction dropped.

    Impossible dates (Feb 30) and other shapes give NULL. No time zone is involved.
    """
    text = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(text, TIMESTAMP_TEXT, i).cast("int")

    return F.when(
        text.rlike(TIMESTAMP_TEXT),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6)),
    )


def invalid_text_count(raw, parsed) -> Column:
    """1 when a non-empty cell failed to parse, else 0 (for per-column counters)."""
    raw = _col(raw)
    return F.when(raw.isNotNull() & (F.trim(raw) != "") & _col(parsed).isNull(), 1).otherwise(0)
