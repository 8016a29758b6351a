"""Landed feed jobs: competitor fares, weather wind readings, fare search, wind override."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farecast.operators import pricing
from farecast.plans.inputs import consolidated
from farecast.plans.revenue import CONSOLIDATED_SQL
from farecast.session import register_table, write_parquet
from farecast.sources import payloads
from farecast.sources.tables import read_source

FARES_TABLE = "competitor_pricing"
WIND_TABLE = "weather_wind_readings"

_FARE_JSON = ('{"pricedItinerary": [{"numSeats": "INTEGER", "pricingInfo": {"ticketingAirline": "VARCHAR", '
              '"totalFare": "DOUBLE"}, "slice": [{"uniqueSliceId": "VARCHAR"}]}]}')
_WEATHER_JSON = '{"list": [{"dt_txt": "VARCHAR", "wind": {"speed": "DOUBLE"}}]}'

LAND_COMPETITOR_FARES_SQL = f"""
WITH r AS (
  SELECT *, json_transform(body, '{_FARE_JSON}') AS doc FROM api_responses
  WHERE endpoint = 'flights/search' AND http_status = 200 AND body IS NOT NULL AND json_valid(body)
), i AS (SELECT departure_date, origin, destination, unnest(doc.pricedItinerary) AS it FROM r)
SELECT DISTINCT departure_date AS DepartureDate, it.pricingInfo.ticketingAirline AS Airline,
       origin AS SourceLocation, destination AS DestinationLocation,
       it.slice[1].uniqueSliceId AS FlightId, it.numSeats AS AvailableSeats,
       it.pricingInfo.totalFare AS SingleTicketPrice_in_USD
FROM i
"""

LAND_WEATHER_WIND_SQL = f"""
WITH r AS (
  SELECT *, json_transform(body, '{_WEATHER_JSON}') AS doc FROM api_responses
  WHERE endpoint = 'forecast/5day' AND http_status = 200 AND body IS NOT NULL AND json_valid(body)
), e AS (
  SELECT response_id, origin, fetched_at, unnest(doc.list) AS e,
         unnest(generate_series(0, len(doc.list) - 1)) AS position
  FROM r
)
SELECT response_id, CAST(position AS INTEGER) AS position, origin AS city, fetched_at,
       (try_strptime(e.dt_txt, '%Y-%m-%d %H:%M:%S') - INTERVAL 5 MONTH) - INTERVAL 1 YEAR AS date_time,
       e.wind.speed AS source_wind
FROM e
"""

FARE_SEARCH_SQL = f"""
SELECT *, CAST(rank() OVER (PARTITION BY SourceLocation, DestinationLocation, DepartureDate
                            ORDER BY SingleTicketPrice_in_USD) AS INTEGER) AS price_rank
FROM ({LAND_COMPETITOR_FARES_SQL})
WHERE SingleTicketPrice_in_USD BETWEEN 100 AND 1000000
"""

WEATHER_OVERRIDE_SQL = f"""
WITH w AS ({LAND_WEATHER_WIND_SQL}), best AS (
  SELECT city, date_time, source_wind FROM (
    SELECT *, row_number() OVER (PARTITION BY city, date_time
                                 ORDER BY fetched_at DESC, position DESC, response_id DESC) AS r
    FROM w WHERE source_wind IS NOT NULL) WHERE r = 1
)
SELECT c.id, c.data_category, c.data_source, c.year, c.source, c.destination, c.flight, c.price_type,
       c.promocode, c.customer_type, c.product_type, coalesce(b.source_wind, c.source_wind) AS source_wind,
       c.destination_wind, c.source_humidity, c.destination_humidity, c.date_time, c.revenue, c.description
FROM ({CONSOLIDATED_SQL}) c LEFT JOIN best b ON c.source = b.city AND c.date_time = b.date_time
"""


def competitor_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.flatten_fares(payloads.fare_responses(read_source(spark, tables_dir, "api_responses")))


def wind_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.flatten_weather(payloads.weather_responses(read_source(spark, tables_dir, "api_responses")))


def land_competitor_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten fare responses into distinct itineraries; write them and the quarantine."""
    checked = payloads.fare_responses(read_source(spark, tables_dir, "api_responses"))
    register_table(spark, f"{FARES_TABLE}_quarantine",
                   write_parquet(payloads.quarantined(checked), spark, f"{FARES_TABLE}_quarantine"))
    path = write_parquet(payloads.flatten_fares(checked), spark, FARES_TABLE)
    register_table(spark, FARES_TABLE, path)
    return spark.table(FARES_TABLE)


def land_weather_wind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten 5-day wind forecasts into moved-back readings; write them and the quarantine."""
    checked = payloads.weather_responses(read_source(spark, tables_dir, "api_responses"))
    register_table(spark, f"{WIND_TABLE}_quarantine",
                   write_parquet(payloads.quarantined(checked), spark, f"{WIND_TABLE}_quarantine"))
    path = write_parquet(payloads.flatten_weather(checked), spark, WIND_TABLE)
    register_table(spark, WIND_TABLE, path)
    return spark.table(WIND_TABLE)


def fare_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fares from 100 to 1,000,000 per route and day, ranked cheapest first."""
    return pricing.fare_search(competitor_fares(spark, tables_dir), 100, 1_000_000)


def weather_override(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated rows with source wind replaced by matching forecast readings."""
    return pricing.weather_override(consolidated(spark, tables_dir), wind_readings(spark, tables_dir))
