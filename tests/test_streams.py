"""Streams equal their batch counterparts, and checkpoints make restarts repeat nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farecast.operators.dedup import multisets_equal
from farecast.plans import streams, upkeep
from farecast.plans.inputs import wide_revenue
from farecast.plans.streams import TRAVELLER_PROFILES_SQL
from farecast.session import new_location
from farecast.sources.tables import read_source
from farecast.streaming import posts as ps
from farecast.streaming.common import run_to_sink
from tests.oracle import compare, duckdb_for


def test_stream_revenue_append_equals_batch(spark, tiny_dir):
    assert multisets_equal(streams.stream_revenue_append(spark, tiny_dir), wide_revenue(spark, tiny_dir))


def test_stream_upserts_equal_batch(spark, tiny_dir):
    assert multisets_equal(streams.stream_upsert_batches(spark, tiny_dir), upkeep.apply_change_batches(spark, tiny_dir))


def test_post_profile_equals_batch(spark, tiny_dir):
    batch = ps.post_profile(read_source(spark, tiny_dir, "social_posts"))
    assert multisets_equal(streams.stream_post_profile(spark, tiny_dir), batch)


def test_keyword_filter_equals_batch(spark, tiny_dir):
    batch = ps.keyword_filter(read_source(spark, tiny_dir, "social_posts"))
    assert multisets_equal(streams.stream_keyword_filter(spark, tiny_dir), batch)


def test_capture_is_first_matches_by_arrival(spark, small_dir):
    got = [(r["received_at"], r["post_id"]) for r in streams.stream_capture(spark, small_dir, 100).collect()]
    batch = ps.keyword_filter(read_source(spark, small_dir, "social_posts"))
    expected = [(r["received_at"], r["post_id"]) for r in batch.orderBy("received_at", "post_id").limit(100).collect()]
    assert sorted(got) == expected


def test_restart_from_checkpoint_adds_nothing(spark, tiny_dir):
    source = streams._posts(spark, tiny_dir)
    sink, checkpoint = new_location(spark, "restart_sink"), new_location(spark, "restart_checkpoint")
    run_to_sink(ps.post_profile(source), spark, "restart", sink, checkpoint)
    first = spark.read.parquet(sink).count()
    run_to_sink(ps.post_profile(streams._posts(spark, tiny_dir)), spark, "restart", sink, checkpoint)
    assert spark.read.parquet(sink).count() == first


def test_capture_limit_holds_across_restart(spark, small_dir):
    folders = {"sink": new_location(spark, "capture_sink"), "checkpoint": new_location(spark, "capture_checkpoint")}
    first = streams.stream_capture(spark, small_dir, **folders).collect()
    assert len(first) == 100 and streams.stream_capture(spark, small_dir, **folders).collect() == first


def test_capture_stops_a_running_stream_at_the_limit(spark, small_dir):
    first = ps.capture_first(spark, streams._posts(spark, small_dir), 100, processing_time="1 second", poll_seconds=0.5)
    assert first.count() == 100 and not spark.streams.active


def test_unreadable_sink_is_no_fresh_start(spark, tiny_dir):
    sink = new_location(spark, "unreadable")
    spark.createDataFrame([("no parquet",)], "t string").write.text(sink)
    with pytest.raises(Exception):
        streams.stream_capture(spark, tiny_dir, sink=sink)


def test_profiles_do_not_depend_on_runs(spark, tiny_dir):
    posts = spark.read.parquet(f"{tiny_dir}/social_posts.parquet")
    folder = new_location(spark, "posts")
    late = F.col("post_id") % 2 == 0
    for part in (posts.where(late), posts.where(~late)):
        part.write.mode("append").parquet(f"{folder}/social_posts.parquet")
        profiles = streams.traveller_profiles(spark, folder)
    compare(profiles, duckdb_for(tiny_dir), TRAVELLER_PROFILES_SQL)
    assert multisets_equal(profiles, streams.traveller_profiles(spark, folder))


def test_stream_scores_equal_batch_scores(spark, tiny_dir):
    from farecast.plans import regression

    fit = regression.fit_network(spark, regression.training_rows(spark, tiny_dir))
    sink = streams.score_update_stream(spark, tiny_dir, fit)
    streamed = spark.read.parquet(sink).collect()
    batch = fit.predict(regression._requests(spark, tiny_dir)).select("batch_id", "id", "prediction").collect()
    def key(r):
        return (r["batch_id"], r["id"], r["prediction"])

    a, b = sorted(streamed, key=key), sorted(batch, key=key)
    assert len(a) == len(b)
    assert all(x["id"] == y["id"] and abs(x["prediction"] - y["prediction"]) <= 1e-9 * max(1.0, abs(y["prediction"]))
               for x, y in zip(a, b))


def test_update_stream_restart_stages_nothing_twice(spark, tiny_dir):
    from farecast.sources.schemas import REVENUE_UPDATES
    from farecast.streaming import revenue as rs
    from farecast.streaming.common import stream_files

    staging, checkpoint = new_location(spark, "staging_restart"), new_location(spark, "staging_checkpoint")
    for _ in range(2):
        updates = stream_files(spark, streams.table_stream_path(tiny_dir, "revenue_updates"), REVENUE_UPDATES)
        rs.stage_batches(spark, updates, staging, checkpoint)
    staged = spark.read.schema(REVENUE_UPDATES).parquet(staging)
    assert staged.count() == read_source(spark, tiny_dir, "revenue_updates").count()
