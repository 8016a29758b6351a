"""Landed API responses: validation, quarantine and flattening of JSON bodies.

Bodies are parsed with declared nested schemas. A response is usable only with
HTTP status 200 and a body that parses as JSON; all others go to a quarantine
table with their response_id and the reason, so nothing is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farecast.functions.calendar import shift_calendar
from farecast.functions.text import timestamp_text
from farecast.sources.schemas import FARE_BODY, WEATHER_BODY

FARES_ENDPOINT = "flights/search"
WEATHER_ENDPOINT = "forecast/5day"


def _validated(responses: DataFrame, endpoint: str, schema) -> DataFrame:
    parsed_ok = F.try_parse_json(F.col("body")).isNotNull()
    reason = (F.when(F.col("http_status") != 200, F.concat(F.lit("http status "), F.col("http_status")))
              .when(F.col("body").isNull(), F.lit("empty body"))
              .when(~parsed_ok, F.lit("body is not valid JSON")))
    return (responses.where(F.col("endpoint") == endpoint)
            .withColumn("__reason", reason)
            .withColumn("__doc", F.when(F.col("__reason").isNull(), F.from_json("body", schema))))


def quarantined(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("__reason").isNotNull()).select(
        "response_id", "endpoint", "http_status", F.col("__reason").alias("reason"))


def fare_responses(responses: DataFrame) -> DataFrame:
    return _validated(responses, FARES_ENDPOINT, FARE_BODY)


def weather_responses(responses: DataFrame) -> DataFrame:
    return _validated(responses, WEATHER_ENDPOINT, WEATHER_BODY)


def flatten_fares(checked: DataFrame) -> DataFrame:
    """One row per distinct itinerary over all usable fare responses.

    FlightId is the first slice's id (NULL for an empty or absent slice list);
    identical rows, NULLs compared equal, are kept once.
    """
    items = checked.where(F.col("__reason").isNull()).select(
        "departure_date", "origin", "destination", F.explode("__doc.pricedItinerary").alias("it"))
    return items.select(
        F.col("departure_date").alias("DepartureDate"),
        F.col("it.pricingInfo.ticketingAirline").alias("Airline"),
        F.col("origin").alias("SourceLocation"),
        F.col("destination").alias("DestinationLocation"),
        F.try_element_at(F.col("it.slice"), F.lit(1)).getField("uniqueSliceId").alias("FlightId"),
        F.col("it.numSeats").alias("AvailableSeats"),
        F.col("it.pricingInfo.totalFare").alias("SingleTicketPrice_in_USD"),
    ).dropDuplicates()


def flatten_weather(checked: DataFrame, back_months: int = 5, back_years: int = 1) -> DataFrame:
    """One row per forecast entry with its list position and the moved-back time.

    The time moves back ``back_months`` calendar months and then ``back_years``
    years, as two steps, keeping the time of day (an impossible day clamps to the
    month's end at each step).
    """
    entries = checked.where(F.col("__reason").isNull()).select(
        "response_id", F.col("origin").alias("city"), "fetched_at",
        F.posexplode("__doc.list").alias("position", "e"))
    when = timestamp_text(F.col("e.dt_txt"))
    moved = shift_calendar(shift_calendar(when, months=-back_months), years=-back_years)
    return entries.select(
        "response_id", F.col("position").cast("int").alias("position"), "city", "fetched_at",
        moved.alias("date_time"), F.col("e.wind.speed").alias("source_wind"),
    )
