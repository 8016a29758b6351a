"""Reviews of flights and routes: plan against actual, outlook, competitors, join losses, past forecasts.

These are the figures that decide whether to operate, cancel or re-price a flight.
The ``*_SQL`` constants state what a review returns in plain SQL over the source tables.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farecast.functions.calendar import ntz_literal
from farecast.operators.dedup import drop_all_duplicates
from farecast.operators.features import forecast_rows
from farecast.operators.pricing import weather_override
from farecast.operators.star import AIRLINE_ROLES, key_matches
from farecast.plans.feeds import LAND_COMPETITOR_FARES_SQL, competitor_fares, wind_readings
from farecast.plans.inputs import consolidated
from farecast.plans.regression import fit_network
from farecast.plans.revenue import CONSOLIDATED_SQL
from farecast.session import materialize, register_table, write_parquet
from farecast.sources.schemas import WAREHOUSE_TABLES
from farecast.sources.tables import read_source, read_sources

MONEY = "decimal(28,4)"

FLIGHT_PLAN_VS_ACTUAL_SQL = """
SELECT flight_id, CAST(date AS DATE) AS departure_date,
       count(*) FILTER (WHERE data_category = 'ACTUAL') AS transactions,
       CAST(coalesce(sum(revenue) FILTER (WHERE data_category = 'ACTUAL'), 0) AS DECIMAL(28,4)) AS actual_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE data_category = 'PLAN'), 0) AS DECIMAL(28,4)) AS plan_revenue,
       CAST(coalesce(sum(CASE WHEN data_category = 'PLAN' THEN -revenue ELSE revenue END), 0) AS DECIMAL(29,4)) AS variance
FROM (SELECT DISTINCT * FROM fact_revenue WHERE date IS NOT NULL AND data_category IN ('ACTUAL', 'PLAN'))
GROUP BY ALL
"""

COMPETITOR_FARE_GAP_SQL = f"""
WITH sold AS (SELECT DISTINCT * EXCLUDE (flight) FROM ({CONSOLIDATED_SQL})),
own AS (SELECT trim(source) AS source, trim(destination) AS destination, count(*) AS own_fares,
               avg(CAST(revenue AS DOUBLE)) AS own_mean_fare
        FROM sold WHERE product_type = 'ECONOMY' AND description = 'USD' AND revenue > 0
          AND date_time > (SELECT max(date_time) FROM sold) - INTERVAL 365 DAY
        GROUP BY ALL),
theirs AS (SELECT trim(SourceLocation) AS source, trim(DestinationLocation) AS destination,
                  CAST(year(DepartureDate) AS INTEGER) AS year, CAST(month(DepartureDate) AS INTEGER) AS month,
                  count(*) AS competitor_fares, min(SingleTicketPrice_in_USD) AS cheapest_fare,
                  avg(SingleTicketPrice_in_USD) AS mean_fare
           FROM ({LAND_COMPETITOR_FARES_SQL})
           WHERE DepartureDate IS NOT NULL AND SourceLocation IS NOT NULL AND DestinationLocation IS NOT NULL
             AND SingleTicketPrice_in_USD IS NOT NULL
           GROUP BY ALL)
SELECT t.*, coalesce(o.own_fares, 0) AS own_fares, o.own_mean_fare, o.own_mean_fare - t.mean_fare AS gap
FROM theirs t LEFT JOIN own o USING (source, destination)
"""


def _key_losses_sql() -> str:
    flags = ", ".join(
        f"{r.fact_key} IS NULL AS n{i}, "
        f"{r.fact_key} IS NOT NULL AND {r.fact_key} NOT IN (SELECT {r.dim_key} FROM {r.dimension}) AS u{i}, "
        f"coalesce({r.fact_key} IN (SELECT {r.dim_key} FROM {r.dimension} GROUP BY 1 HAVING count(*) > 1), false) AS r{i}"
        for i, r in enumerate(AIRLINE_ROLES))
    any_of = lambda flag: " OR ".join(f"{flag}{i}" for i in range(len(AIRLINE_ROLES)))
    groups = [(r.fact_key, f"n{i}", f"u{i}", f"r{i}") for i, r in enumerate(AIRLINE_ROLES)]
    groups.append(("any", any_of("n"), any_of("u"), any_of("r")))
    rows = " UNION ALL ".join(
        f"SELECT '{name}' AS key_column, count(*) FILTER (WHERE {n}) AS null_rows, count(*) FILTER (WHERE {u}) AS unmatched_rows, "
        f"count(*) FILTER (WHERE {r}) AS repeated_rows, "
        f"CAST(coalesce(sum(revenue) FILTER (WHERE {n} OR {u}), 0) AS DECIMAL(28,4)) AS lost_revenue FROM flagged"
        for name, n, u, r in groups)
    return f"WITH flagged AS (SELECT revenue, {flags} FROM fact_revenue) {rows}"


STAR_JOIN_LOSSES_SQL = _key_losses_sql()


def flight_plan_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual against planned revenue per flight key and departure day.

    Repeated fact rows count once. The flight key is taken from the fact itself, so a
    renumbered flight stays one flight.
    """
    fact = read_source(spark, tables_dir, "fact_revenue")
    rows = fact.where(F.col("date").isNotNull() & F.col("data_category").isin("ACTUAL", "PLAN")).distinct()
    actual = F.col("data_category") == "ACTUAL"
    revenue = lambda kind: F.coalesce(F.sum(F.when(kind, F.col("revenue"))), F.lit(0)).cast(MONEY)
    days = rows.groupBy("flight_id", F.to_date("date").alias("departure_date")).agg(
        F.count_if(actual).alias("transactions"),
        revenue(actual).alias("actual_revenue"), revenue(~actual).alias("plan_revenue"))
    return days.withColumn("variance", (F.col("actual_revenue") - F.col("plan_revenue")).cast("decimal(29,4)"))


def expected_days(history: DataFrame, last_day: datetime.date, days: int = 30, window: int = 365) -> DataFrame:
    """Expected revenue of each flight on the ``days`` days after ``last_day``, with an 80% interval.

    A flight earns its mean daily revenue over the ``window`` days up to ``last_day``, days
    without departures included, weighted by how busy the weekday is across all flights.
    The interval spans the tenth to the ninetieth percentile of the flight's daily revenue
    and always holds the expected value. ``history`` needs flight_id, departure_date,
    transactions and revenue; a flight without recent revenue is expected to earn 0.
    """
    first_day = last_day - datetime.timedelta(days=window - 1)
    between = lambda start, end: F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day")))
    recent = history.where(F.col("departure_date").between(F.lit(first_day), F.lit(last_day)))
    flights = history.select("flight_id").distinct()
    known = (flights.select("flight_id", between(first_day, last_day).alias("departure_date"))
             .join(recent, ["flight_id", "departure_date"], "left")
             .withColumn("revenue", F.coalesce(F.col("revenue").cast("double"), F.lit(0.0))))
    levels = known.groupBy("flight_id").agg(
        F.avg("revenue").alias("level"), F.percentile("revenue", F.array(F.lit(0.1), F.lit(0.9))).alias("range"))
    busy = {r["weekday"]: r["n"] for r in
            recent.groupBy(F.dayofweek("departure_date").alias("weekday")).agg(F.sum("transactions").alias("n")).collect()}
    mean = sum(busy.values()) / 7
    weights = F.array(*[F.lit(busy.get(d, 0) / mean if mean else 1.0) for d in range(1, 8)])
    ahead = levels.select("*", between(last_day + datetime.timedelta(days=1),
                                       last_day + datetime.timedelta(days=days)).alias("departure_date"))
    revenue = F.col("level") * F.element_at(weights, F.dayofweek("departure_date"))
    return ahead.select("flight_id", "departure_date", revenue.alias("revenue"), "level", "range").select(
        "flight_id", "departure_date", "revenue", F.least("revenue", F.col("range")[0]).alias("revenue_lower"),
        F.greatest("revenue", F.col("range")[1]).alias("revenue_upper"), "level")


def flight_outlook(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Expected revenue of every flight on each of the next ``days`` days; writes the outlook table.

    ``flight_outlook_errors`` holds the mean absolute error on the last ``days`` known days,
    forecast from the days before them, beside the error of each flight's plain mean.
    """
    actual = flight_plan_vs_actual(spark, tables_dir).where("flight_id IS NOT NULL AND transactions > 0")
    history = materialize(actual.select("flight_id", "departure_date", "transactions",
                                        F.col("actual_revenue").alias("revenue")), spark, "flight_days")
    last_day = history.agg(F.max("departure_date")).first()[0]
    if last_day is None:
        last_day = datetime.date(1970, 1, 1)
    cutoff = last_day - datetime.timedelta(days=days)
    tested = expected_days(history.where(F.col("departure_date") <= F.lit(cutoff)), cutoff, days)
    truth = history.select("flight_id", "departure_date", F.col("revenue").cast("double").alias("earned"))
    miss = lambda column: F.avg(F.abs(F.col(column) - F.coalesce("earned", F.lit(0.0))))
    errors = tested.join(truth, ["flight_id", "departure_date"], "left").agg(
        miss("revenue").alias("outlook_mae"), miss("level").alias("flight_mean_mae"))
    register_table(spark, "flight_outlook_errors", write_parquet(errors, spark, "flight_outlook_errors"))
    outlook = expected_days(history, last_day, days).drop("level")
    register_table(spark, "flight_outlook", write_parquet(outlook, spark, "flight_outlook"))
    return spark.table("flight_outlook")


def competitor_fare_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Competitors' fares per route and departure month against the airline's own economy fares.

    Own fares are the positive USD economy sales of the latest 365 days, each counted once
    whatever its flight label. A negative gap means that the airline sells below its competitors.
    """
    sold = materialize(consolidated(spark, tables_dir).drop("flight").distinct(), spark, "sold_fares")
    latest = sold.agg(F.max("date_time")).first()[0]
    since = ntz_literal((latest or datetime.datetime(1970, 1, 1)) - datetime.timedelta(days=365))
    own = (sold.where((F.col("product_type") == "ECONOMY") & (F.col("description") == "USD")
                      & (F.col("revenue") > 0) & (F.col("date_time") > since))
           .groupBy(F.trim("source").alias("source"), F.trim("destination").alias("destination"))
           .agg(F.count(F.lit(1)).alias("own_fares"), F.avg(F.col("revenue").cast("double")).alias("own_mean_fare")))
    fares = competitor_fares(spark, tables_dir).dropna(
        subset=["DepartureDate", "SourceLocation", "DestinationLocation", "SingleTicketPrice_in_USD"])
    price = F.col("SingleTicketPrice_in_USD")
    theirs = fares.groupBy(
        F.trim("SourceLocation").alias("source"), F.trim("DestinationLocation").alias("destination"),
        F.year("DepartureDate").alias("year"), F.month("DepartureDate").alias("month"),
    ).agg(F.count(F.lit(1)).alias("competitor_fares"), F.min(price).alias("cheapest_fare"), F.avg(price).alias("mean_fare"))
    return theirs.join(own, ["source", "destination"], "left").select(
        *theirs.columns, F.coalesce("own_fares", F.lit(0)).alias("own_fares"), "own_mean_fare",
        (F.col("own_mean_fare") - F.col("mean_fare")).alias("gap"))


def star_join_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and revenue that the wide table loses or repeats, per dimension key and for any key.

    The lost fact rows are written to ``revenue_quarantine``, each with its failing keys.
    """
    tables = read_sources(spark, tables_dir, WAREHOUSE_TABLES)
    keys = [r.fact_key for r in AIRLINE_ROLES]
    matched = key_matches(tables["fact_revenue"], tables)
    empty = {k: F.col(k).isNull() for k in keys}
    unmatched = {k: F.col(k).isNotNull() & (F.col(f"__n_{k}") == 0) for k in keys}
    repeated = {k: F.col(f"__n_{k}") > 1 for k in keys}
    for flags in (empty, unmatched, repeated):
        flags["any"] = F.greatest(*[flags[k] for k in keys])
    failing = F.array_compact(F.array(*[F.when(empty[k] | unmatched[k], F.lit(k)) for k in keys]))
    lost = matched.withColumn("failing_keys", failing).where(F.size("failing_keys") > 0)
    register_table(spark, "revenue_quarantine", write_parquet(
        lost.select(*tables["fact_revenue"].columns, "failing_keys"), spark, "revenue_quarantine"))
    totals = matched.agg(*[F.struct(
        F.lit(k).alias("key_column"), F.count_if(empty[k]).alias("null_rows"),
        F.count_if(unmatched[k]).alias("unmatched_rows"), F.count_if(repeated[k]).alias("repeated_rows"),
        F.coalesce(F.sum(F.when(empty[k] | unmatched[k], F.col("revenue"))), F.lit(0)).cast(MONEY).alias("lost_revenue"),
    ).alias(k) for k in [*keys, "any"]])
    return totals.select(F.inline(F.array(*[F.col(k) for k in [*keys, "any"]])))


def forecast_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last year's revenue per route and month as forecast from the years before, beside what was earned.

    The network, its codebook and its scaler see only rows from before the last year. The
    forecast rows are written as ``revenue_forecast_last_year``.
    """
    rows = weather_override(drop_all_duplicates(consolidated(spark, tables_dir)), wind_readings(spark, tables_dir))
    rows = materialize(rows.where(F.col("date_time").isNotNull()), spark, "dated_training_rows")
    last_year = rows.agg(F.max(F.year("date_time"))).first()[0]
    in_last_year = F.year("date_time") == F.lit(last_year)
    fit = fit_network(spark, rows.where(F.year("date_time") < F.lit(last_year)), "past_years_network")
    forecast = forecast_rows(fit.forecast(fit.split_rows.drop("split"), year_shift=1))
    register_table(spark, "revenue_forecast_last_year", write_parquet(forecast, spark, "revenue_forecast_last_year"))
    route = ["source", "destination", F.month("date_time").alias("month")]
    none = lambda kind: F.lit(None).cast(kind)
    both = (spark.table("revenue_forecast_last_year").where(in_last_year)
            .select(*route, F.col("revenue").alias("forecast"), none("decimal(18,4)").alias("actual"))
            .unionAll(rows.where(in_last_year).select(*route, none("double"), "revenue")))
    months = both.groupBy("source", "destination", "month").agg(
        F.sum("forecast").alias("forecast_revenue"), F.sum("actual").cast(MONEY).alias("actual_revenue"))
    error = F.col("forecast_revenue") - F.col("actual_revenue").cast("double")
    return months.withColumn("error", error).withColumn(
        "route_mae", F.avg(F.abs("error")).over(Window.partitionBy("source", "destination")))
