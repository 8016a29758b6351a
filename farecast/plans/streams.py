"""Streaming jobs over the landed tables, each run until the available input is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecast.operators import features as fops
from farecast.operators.revenue import type_revenue_feed
from farecast.operators.star import star_denormalize
from farecast.plans.inputs import typed_feed
from farecast.plans.regression import INPUTS, stored_or_trained_network
from farecast.session import register_table, stable_location, write_parquet
from farecast.sources.schemas import REVENUE_FEED, REVENUE_UPDATES, SOCIAL_POSTS, WAREHOUSE_TABLES, WIDE_REVENUE
from farecast.sources.tables import read_sources
from farecast.streaming import posts as ps
from farecast.streaming import revenue as rs
from farecast.streaming import totals
from farecast.streaming.common import landed, run_to_sink, stream_files, table_stream_path


# The current profile of every traveller in plain SQL over all posts.
TRAVELLER_PROFILES_SQL = r"""
WITH tagged AS (
    SELECT "user".screen_name AS screen_name, "user".location AS location, lang, post_id, created_at, received_at
    FROM social_posts
    WHERE "user".screen_name IS NOT NULL AND regexp_matches(
        CASE WHEN truncated AND extended_tweet.full_text IS NOT NULL THEN extended_tweet.full_text ELSE text END,
        '(?i)(^|[\s\p{Z}])#(travel|flight)($|[^\p{L}\p{N}_])')
)
SELECT screen_name, count(DISTINCT post_id) AS posts, min(created_at) AS first_post, max(created_at) AS last_post,
       (list(location ORDER BY created_at DESC, received_at DESC, post_id DESC, location DESC)
        FILTER (WHERE location IS NOT NULL AND NOT regexp_full_match(location, '[\s\p{Z}]*')))[1] AS location,
       (list(lang ORDER BY created_at DESC, received_at DESC, post_id DESC, lang DESC) FILTER (WHERE lang IS NOT NULL))[1] AS language
FROM tagged GROUP BY screen_name
"""


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_files(spark, table_stream_path(tables_dir, "social_posts"), SOCIAL_POSTS)


def stream_keyword_filter(spark: SparkSession, tables_dir: str, sink: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Streamed posts tagged #travel or #flight, every delivery kept."""
    sink = run_to_sink(ps.keyword_filter(_posts(spark, tables_dir)), spark, "travel_posts", sink, checkpoint)
    return spark.read.parquet(sink).select("post_id", "received_at", "full_text")


def stream_post_profile(spark: SparkSession, tables_dir: str, sink: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Every streamed post flattened into a traveller profile row."""
    sink = run_to_sink(ps.post_profile(_posts(spark, tables_dir)), spark, "post_profiles", sink, checkpoint)
    return spark.read.parquet(sink).select("post_id", "User", "Tweet", "Location", "CreatedAt", "Language")


def stream_capture(spark: SparkSession, tables_dir: str, limit: int = 100, sink: str | None = None,
                   checkpoint: str | None = None) -> DataFrame:
    """The first ``limit`` matching deliveries, by arrival."""
    first = ps.capture_first(spark, _posts(spark, tables_dir), limit, sink=sink, checkpoint=checkpoint)
    return first.select("post_id", "received_at")


def traveller_posts_stream(spark: SparkSession, tables_dir: str, limit: int = 100, sink: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Profiles of the first ``limit`` #travel / #flight deliveries, written to a table."""
    first = ps.capture_first(spark, _posts(spark, tables_dir), limit, sink=sink, checkpoint=checkpoint)
    register_table(spark, "traveller_posts", write_parquet(first, spark, "traveller_posts_first"))
    return spark.table("traveller_posts").select("post_id", "User", "Tweet", "Location", "CreatedAt", "Language")


def traveller_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current profile per traveller; each run takes in the posts that arrived since the last one.

    Tagged deliveries and the stream's checkpoint stay in one folder per ``tables_dir``. The
    profile table is written anew after each run.
    """
    state = stable_location(spark, "traveller_deliveries", tables_dir)
    deliveries = ps.traveller_deliveries(_posts(spark, tables_dir))
    run_to_sink(deliveries, spark, "traveller_deliveries", f"{state}/rows", f"{state}/checkpoint")
    profiles = ps.traveller_profiles(landed(spark, f"{state}/rows", deliveries.schema))
    register_table(spark, "traveller_profiles", write_parquet(profiles, spark, "traveller_profiles"))
    return spark.table("traveller_profiles")


def stream_revenue_append(spark: SparkSession, tables_dir: str, sink: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Fact files as a stream, joined to the static dimensions, appended to the wide table."""
    dims = read_sources(spark, tables_dir, WAREHOUSE_TABLES)
    fact = stream_files(spark, table_stream_path(tables_dir, "fact_revenue"), dims["fact_revenue"].schema)
    sink = run_to_sink(star_denormalize(fact, dims), spark, "wide_revenue_stream", sink, checkpoint)
    register_table(spark, "wide_revenue_streamed", sink)
    return spark.read.schema(WIDE_REVENUE).parquet(sink)


def stream_upsert_batches(spark: SparkSession, tables_dir: str, staging: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Update batches as a stream, applied in batch order to the typed feed table."""
    updates = stream_files(spark, table_stream_path(tables_dir, "revenue_updates"), REVENUE_UPDATES)
    staging = rs.stage_batches(spark, updates, staging, checkpoint)
    current = rs.current_from_staged(spark, typed_feed(spark, tables_dir), staging, REVENUE_UPDATES)
    path = write_parquet(current, spark, "revenue_feed_current_streamed")
    register_table(spark, "revenue_feed_current_streamed", path)
    return spark.read.schema(WIDE_REVENUE).parquet(path)


def live_route_revenue(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Transactions and revenue per route, year and scenario, kept current as batches of changes stream in.

    Each run takes in the feed rows and changes that have arrived since the last one. These and the
    totals stay in ``folder``, by default one per ``tables_dir``.
    """
    feed = type_revenue_feed(stream_files(spark, table_stream_path(tables_dir, "revenue_feed"), REVENUE_FEED))
    updates = stream_files(spark, table_stream_path(tables_dir, "revenue_updates"), REVENUE_UPDATES)
    events = totals.row_events(feed).unionByName(totals.change_events(updates))
    return totals.keep_totals(spark, events, folder or stable_location(spark, "route_revenue_events", tables_dir))


def score_update_stream(spark: SparkSession, tables_dir: str, fit, sink: str | None = None,
                        checkpoint: str | None = None) -> str:
    """Stream the update table, keep UPSERT requests, score them with ``fit``; returns the sink.

    Codebook and scaler are the training ones (static sides of stream-static joins);
    the weights are unpacked once per task by the scoring UDF.
    """
    updates = stream_files(spark, table_stream_path(tables_dir, "revenue_updates"), REVENUE_UPDATES)
    requests = fops.requests_from_updates(updates)
    prepared = fops.model_inputs(requests, fit.codebook, fit.params)
    scored = prepared.select("batch_id", "id", fit.score(*[F.col(c) for c in INPUTS]).alias("prediction"))
    return run_to_sink(scored, spark, "scored_requests_stream", sink, checkpoint)


def stream_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UPSERT requests scored as they stream in, with the stored network."""
    fit = stored_or_trained_network(spark, tables_dir)
    sink = score_update_stream(spark, tables_dir, fit)
    register_table(spark, "scored_requests_streamed", sink)
    return spark.read.parquet(sink).select("batch_id", "id", "prediction")
