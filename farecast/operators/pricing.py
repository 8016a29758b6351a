"""Competitor fare ranking and the weather wind override."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farecast.session import broadcast_if_bounded

ROUTE_DAY = ["SourceLocation", "DestinationLocation", "DepartureDate"]
PRICE = "SingleTicketPrice_in_USD"


def fare_search(fares: DataFrame, low: float = 100, high: float = 1_000_000, group=ROUTE_DAY) -> DataFrame:
    """Fares inside [low, high], ranked cheapest first per route and day.

    price_rank = 1 + fares strictly cheaper in the group. Counts per distinct price
    are aggregated first, so the ranking window sorts distinct prices, not every
    fare, and a busy route-day does not pile its rows into one sort.
    """
    banded = fares.where(F.col(PRICE).between(low, high))
    prices = banded.groupBy(*group, PRICE).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*group).orderBy(PRICE).rowsBetween(Window.unboundedPreceding, -1)
    ranks = prices.select(*[F.col(c).alias(f"__r_{c}") for c in group + [PRICE]],
                          (F.coalesce(F.sum("__n").over(w), F.lit(0)) + 1).cast("int").alias("price_rank"))
    cond = [banded[c].eqNullSafe(ranks[f"__r_{c}"]) for c in group + [PRICE]]
    ranked = banded.join(ranks, cond, "inner").select(*fares.columns, "price_rank")
    return ranked.orderBy(*[F.col(c).asc_nulls_first() for c in group], "price_rank")


def latest_readings(readings: DataFrame, station: str = "city", time: str = "date_time",
                    value: str = "source_wind") -> DataFrame:
    """One reading per station and time: latest fetch, then last in its list."""
    return (readings.where(F.col(value).isNotNull())
            .groupBy(station, time)
            .agg(F.max_by(value, F.struct("fetched_at", "position", "response_id")).alias("__reading")))


def weather_override(rows: DataFrame, readings: DataFrame, station_col: str = "source",
                     time_col: str = "date_time", value_col: str = "source_wind") -> DataFrame:
    """Replace ``value_col`` where a reading matches station and time exactly.

    Readings are reduced to one per key before the join, so the row count never
    changes; the reduced side is broadcast only when proven small.
    """
    best = latest_readings(readings, value=value_col).select(
        F.col("city").alias("__city"), F.col("date_time").alias("__time"), "__reading")
    best = broadcast_if_bounded(best)
    joined = rows.join(best, (rows[station_col] == best["__city"]) & (rows[time_col] == best["__time"]), "left")
    return joined.select(*[
        F.coalesce(F.col("__reading"), F.col(c)).alias(c) if c == value_col else F.col(c)
        for c in rows.columns
    ])
