"""Totals kept by a keyed stream equal totals counted afresh, however the input arrives."""

from pyspark.sql import functions as F

from farecast.operators.dedup import multisets_equal
from farecast.plans import streams, upkeep
from farecast.sources.tables import read_source
from farecast.streaming import totals
from farecast.streaming.totals import GROUP


def counted(rows):
    return rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("transactions"), F.sum("revenue").cast("decimal(28,4)").alias("revenue"))


def test_totals_equal_a_fresh_count(spark, odd_dir, tmp_path):
    got = streams.live_route_revenue(spark, odd_dir, str(tmp_path))
    assert multisets_equal(got, counted(upkeep.apply_change_batches(spark, odd_dir)))
    assert multisets_equal(streams.live_route_revenue(spark, odd_dir, str(tmp_path)), got)


def test_totals_follow_batches_in_any_order(spark, tiny_dir, tmp_path):
    feed, updates = read_source(spark, tiny_dir, "revenue_feed"), read_source(spark, tiny_dir, "revenue_updates")
    land = lambda df, name: df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
    run = lambda: streams.live_route_revenue(spark, str(tmp_path), f"{tmp_path}/state")
    late = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    steps = [("revenue_updates", updates.where("batch_id > 12")), ("revenue_feed", feed), ("revenue_updates", updates.where("batch_id = 3")),
             ("revenue_updates", updates.where("batch_id <= 12").where(~late)), ("revenue_updates", updates.where("batch_id = 3")),
             ("revenue_updates", updates.where("batch_id <= 12").where(late))]
    land(feed.limit(0), "revenue_feed")
    for name, rows in steps:
        land(rows, name)
        got = run()
    assert multisets_equal(got, counted(upkeep.apply_change_batches(spark, tiny_dir)))
    epochs = spark.read.parquet(f"{tmp_path}/state/totals").select("epoch").distinct().count()
    assert epochs >= len(steps)


def test_batch_tried_twice_counts_once(spark, tiny_dir, tmp_path, monkeypatch):
    """What an id adds is told by Spark's own operators, since a call of Python per id is too slow for large tables."""
    plans, held = [], totals.held
    monkeypatch.setattr(totals, "held", lambda events: plans.append(held(events)) or plans[-1])
    for name in ("revenue_feed", "revenue_updates"):
        rows = read_source(spark, tiny_dir, name)
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
        if name == "revenue_feed":
            read_source(spark, tiny_dir, "revenue_updates").limit(0).write.parquet(f"{tmp_path}/revenue_updates.parquet")
        got = streams.live_route_revenue(spark, str(tmp_path), f"{tmp_path}/state")
        # A micro-batch that failed after storing its events stores them again.
        again = spark.read.parquet(f"{tmp_path}/state/events/epoch=0")
        again.write.mode("append").partitionBy("part").parquet(f"{tmp_path}/state/events/epoch=0")
    assert multisets_equal(got, counted(upkeep.apply_change_batches(spark, tiny_dir)))
    assert plans and not any("Python" in p._jdf.queryExecution().toString() for p in plans)
