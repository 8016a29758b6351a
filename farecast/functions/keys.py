"""Series keys.

Grouping and joining always use the real key columns (NULL-safe); ``ts_id`` is
only a readable label, since labels may themselves contain the separator.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SERIES_KEY = ["customer_type", "product_type"]


def series_label(cols=SERIES_KEY, sep: str = "-") -> Column:
    """Key values joined by ``sep`` with NULL written as empty text."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def null_safe_on(left: DataFrame, right: DataFrame, cols) -> Column:
    """Join condition equal on every column, NULL matching NULL."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])
