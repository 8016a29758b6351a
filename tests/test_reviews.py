"""Reviews without a plain SQL statement: laws on their rows."""

import datetime as dt

from pyspark.sql import functions as F

from farecast.operators.dedup import multisets_equal
from farecast.plans import reviews, upkeep
from farecast.sources.tables import read_source


def test_outlook_covers_every_flight_and_keeps_its_scale(spark, small_dir):
    known = reviews.flight_plan_vs_actual(spark, small_dir).where("flight_id IS NOT NULL AND transactions > 0")
    last = known.agg(F.max("departure_date")).first()[0]
    year = known.where(F.col("departure_date") > F.lit(last - dt.timedelta(days=365)))
    earned = float(year.agg(F.sum("actual_revenue")).first()[0])
    outlook = reviews.flight_outlook(spark, small_dir)
    assert outlook.count() == 30 * known.select("flight_id").distinct().count()
    assert outlook.where("revenue_lower <= revenue AND revenue <= revenue_upper").count() == outlook.count()
    assert 0.5 <= outlook.agg(F.sum("revenue")).first()[0] / (earned * 30 / 365) <= 2
    per_flight = known.groupBy("flight_id").agg(F.sum("actual_revenue").alias("past")).join(
        outlook.groupBy("flight_id").agg(F.sum("revenue").alias("ahead")), "flight_id").orderBy("past").collect()
    tenth = len(per_flight) // 10
    assert sum(r["ahead"] for r in per_flight[-tenth:]) > sum(r["ahead"] for r in per_flight[:tenth])


def test_past_forecast_covers_the_last_year_only(spark, tiny_dir):
    result = reviews.forecast_vs_actual(spark, tiny_dir)
    assert result.count() == result.select("source", "destination", "month").distinct().count() > 0
    assert result.where("forecast_revenue IS NULL AND actual_revenue IS NULL AND error IS NOT NULL").count() == 0
    years = spark.table("revenue_forecast_last_year").agg(F.max(F.year("date_time"))).first()[0]
    trained = spark.table("revenue_forecast_last_year").where(F.year("date_time") > years).count()
    assert trained == 0


def test_snapshot_at_a_time_is_the_last_version_written_by_then(spark, tiny_dir):
    written, at = 0, dt.datetime(2022, 9, 15, 12)
    newest = None
    batches = read_source(spark, tiny_dir, "revenue_updates").groupBy("batch_id").agg(F.max("changed_at").alias("t"))
    for row in sorted(batches.collect()):
        newest = row["t"] if newest is None else max(newest, row["t"])
        written = row["batch_id"] if newest <= at else written
    assert written > 0
    assert multisets_equal(upkeep.snapshot_at_time(spark, tiny_dir), upkeep.snapshot_as_of(spark, tiny_dir, written))
