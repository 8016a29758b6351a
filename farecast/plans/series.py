"""Series profiling jobs over the consolidated revenue table.

Series key: (customer_type, product_type), NULL a value of its own, labels exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecast.functions.holidays import holiday_name
from farecast.operators import dedup
from farecast.operators import series as ops
from farecast.plans.inputs import consolidated
from farecast.plans.revenue import CONSOLIDATED_SQL

SERIES = "customer_type, product_type"
TS_ID_SQL = "concat(coalesce(customer_type, ''), '-', coalesce(product_type, ''))"

BUILD_PANEL_SQL = f"""
SELECT customer_type, product_type, {TS_ID_SQL} AS ts_id, date_time AS ds,
       avg(CAST(revenue AS DOUBLE)) AS y
FROM ({CONSOLIDATED_SQL}) WHERE date_time IS NOT NULL
GROUP BY customer_type, product_type, date_time
"""

SERIES_SLICE_SQL = f"""
SELECT date_time, revenue FROM ({CONSOLIDATED_SQL})
WHERE customer_type = 'FREQUENT FLYER' AND product_type = 'ECONOMY'
"""

SERIES_TIME_RANGE_SQL = f"""
SELECT {SERIES}, min(date_time) AS start_time, max(date_time) AS end_time, count(*) AS rows
FROM ({CONSOLIDATED_SQL}) GROUP BY {SERIES}
"""

SERIES_DESCRIBE_SQL = f"""
SELECT {SERIES}, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max
FROM (SELECT *, CAST(revenue AS DOUBLE) AS v FROM ({CONSOLIDATED_SQL})) GROUP BY {SERIES}
"""

SERIES_NULL_COUNTS_SQL = f"""
SELECT {SERIES}, count(*) FILTER (WHERE revenue IS NULL) AS null_revenue
FROM ({CONSOLIDATED_SQL}) GROUP BY {SERIES}
"""

DISTINCT_ROWS_SQL = f"SELECT DISTINCT * FROM ({CONSOLIDATED_SQL})"

DROP_ALL_DUPLICATES_SQL = f"""
SELECT * EXCLUDE (n) FROM (
  SELECT *, count(*) AS n FROM ({CONSOLIDATED_SQL}) GROUP BY ALL
) WHERE n = 1
"""

DISTINCT_SERIES_SQL = f"SELECT DISTINCT {SERIES} FROM ({CONSOLIDATED_SQL})"

FORECAST_TAIL_SQL = f"""
SELECT ds, ts_id, y FROM (
  SELECT *, row_number() OVER (PARTITION BY ts_id ORDER BY ds DESC) AS r FROM ({BUILD_PANEL_SQL})
) WHERE r <= 2
"""


def _fixed(month: int, day: int, since: int | None = None, shift: str = "") -> str:
    d = f"(date {shift})" if shift else "date"
    cond = f"month({d}) = {month} AND day({d}) = {day}"
    return f"{cond} AND year({d}) >= {since}" if since else cond


def _observed(month: int, day: int, since: int | None = None) -> str:
    return (f"(isodow(date) = 5 AND {_fixed(month, day, since, '+ 1')}) OR "
            f"(isodow(date) = 1 AND {_fixed(month, day, since, '- 1')})")


HOLIDAY_FEATURES_SQL = f"""
WITH days AS (
  SELECT DISTINCT CAST(date_time AS DATE) AS date FROM ({CONSOLIDATED_SQL}) WHERE date_time IS NOT NULL
), named AS (
  SELECT date, CASE
    WHEN {_fixed(1, 1)} THEN 'New Year''s Day'
    WHEN {_fixed(6, 19, 2021)} THEN 'Juneteenth'
    WHEN {_fixed(7, 4)} THEN 'Independence Day'
    WHEN {_fixed(11, 11)} THEN 'Veterans Day'
    WHEN {_fixed(12, 25)} THEN 'Christmas'
    WHEN month(date) = 1 AND isodow(date) = 1 AND day(date) BETWEEN 15 AND 21 THEN 'Martin Luther King Jr. Day'
    WHEN month(date) = 2 AND isodow(date) = 1 AND day(date) BETWEEN 15 AND 21 THEN 'Washington''s Birthday'
    WHEN month(date) = 5 AND isodow(date) = 1 AND day(date) >= 25 THEN 'Memorial Day'
    WHEN month(date) = 9 AND isodow(date) = 1 AND day(date) <= 7 THEN 'Labor Day'
    WHEN month(date) = 10 AND isodow(date) = 1 AND day(date) BETWEEN 8 AND 14 THEN 'Columbus Day'
    WHEN month(date) = 11 AND isodow(date) = 4 AND day(date) BETWEEN 22 AND 28 THEN 'Thanksgiving'
    WHEN {_observed(1, 1)} THEN 'New Year''s Day (Observed)'
    WHEN {_observed(6, 19, 2021)} THEN 'Juneteenth (Observed)'
    WHEN {_observed(7, 4)} THEN 'Independence Day (Observed)'
    WHEN {_observed(11, 11)} THEN 'Veterans Day (Observed)'
    WHEN {_observed(12, 25)} THEN 'Christmas (Observed)'
  END AS holiday_name
  FROM days
)
SELECT date, holiday_name IS NOT NULL AS is_holiday, holiday_name FROM named
"""


def build_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean revenue per series and exact timestamp."""
    return ops.build_panel(consolidated(spark, tables_dir))


def series_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time and revenue of the FREQUENT FLYER / ECONOMY series."""
    return ops.series_slice(consolidated(spark, tables_dir),
                            {"customer_type": "FREQUENT FLYER", "product_type": "ECONOMY"})


def series_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.series_time_range(consolidated(spark, tables_dir))


def series_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.series_describe(consolidated(spark, tables_dir))


def series_describe_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As series_describe, with sketch-based quartiles that scale to any series length."""
    return ops.series_describe(consolidated(spark, tables_dir), approx=True)


def series_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.series_null_counts(consolidated(spark, tables_dir))


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.distinct_rows(consolidated(spark, tables_dir))


def drop_all_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next-year model's training rows: rows that occur exactly once."""
    return dedup.drop_all_duplicates(consolidated(spark, tables_dir))


def distinct_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.distinct_series(consolidated(spark, tables_dir))


def distinct_series_count_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the nine-column key (with three weather measures) splinters the series."""
    return ops.distinct_series_count_approx(consolidated(spark, tables_dir))


def forecast_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last two panel points of every series, latest first."""
    panel = ops.build_panel(consolidated(spark, tables_dir))
    return ops.top_per_series(panel, 2).select("ds", "ts_id", "y")


def holiday_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """US federal holiday flag and name for each departure date of the consolidated table."""
    days = (consolidated(spark, tables_dir).where(F.col("date_time").isNotNull())
            .select(F.to_date("date_time").alias("date")).distinct())
    name = holiday_name("date")
    return days.select("date", name.isNotNull().alias("is_holiday"), name.alias("holiday_name"))
