"""Traveller posts from the social stream: keyword filter, profile, first-N capture."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farecast.session import new_location
from farecast.streaming.common import landed, run_to_sink

# Whole-token hashtags, any case: at the start or after white space, and not
# followed by a letter, digit or underscore.
TRACKED_TAGS = ["travel", "flight"]


def tag_pattern(tags=TRACKED_TAGS) -> str:
    return r"(?i)(?:^|[\s\p{Z}])#(?:" + "|".join(tags) + r")(?![\p{L}\p{N}_])"


def full_text() -> Column:
    """The extended text of a truncated post when present, else the text."""
    return F.when(F.col("truncated") & F.col("extended_tweet.full_text").isNotNull(),
                  F.col("extended_tweet.full_text")).otherwise(F.col("text"))


def keyword_filter(posts: DataFrame, tags=TRACKED_TAGS) -> DataFrame:
    return (posts.withColumn("full_text", full_text())
            .where(F.col("full_text").rlike(tag_pattern(tags)))
            .select("post_id", "received_at", "full_text"))


def post_profile(posts: DataFrame) -> DataFrame:
    return posts.select(
        "post_id", F.col("user.screen_name").alias("User"), full_text().alias("Tweet"),
        F.col("user.location").alias("Location"), F.col("created_at").alias("CreatedAt"),
        F.col("lang").alias("Language"),
    )


def profile_columns() -> list[Column]:
    return [F.col("post_id"), F.col("user.screen_name").alias("User"), full_text().alias("Tweet"),
            F.col("user.location").alias("Location"), F.col("created_at").alias("CreatedAt"),
            F.col("lang").alias("Language"), F.col("received_at")]


def capture_first(spark: SparkSession, posts: DataFrame, limit: int = 100, tags=TRACKED_TAGS,
                  sink: str | None = None, checkpoint: str | None = None,
                  processing_time: str | None = None, poll_seconds: float = 1.0) -> DataFrame:
    """The first ``limit`` matching deliveries in arrival order; the stream stops once it has them.

    Matching posts land in ``sink`` through a checkpointed file sink, which neither loses
    nor repeats rows after a failure. A restart with the same folders goes on where the
    last run stopped, and starts no stream when the limit was reached before.

    By default the stream processes what is available and stops. With
    ``processing_time`` (say ``"10 seconds"``) it keeps running until it has ``limit`` rows.
    """
    sink = sink or new_location(spark, "traveller_posts")
    checkpoint = checkpoint or new_location(spark, "traveller_posts_checkpoint")
    matching = posts.where(full_text().rlike(tag_pattern(tags))).select(*profile_columns())

    def first() -> DataFrame:
        return landed(spark, sink, matching.schema).orderBy("received_at", "post_id").limit(limit)

    if first().count() >= limit:
        return first()
    if processing_time is None:
        run_to_sink(matching, spark, "traveller_posts", sink, checkpoint)
        return first()
    query = (matching.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
             .trigger(processingTime=processing_time).start())
    while not query.awaitTermination(poll_seconds):
        if first().count() >= limit:
            query.stop()
    return first()


def traveller_deliveries(posts: DataFrame, tags=TRACKED_TAGS) -> DataFrame:
    """What a traveller's profile is made from: the tagged deliveries of named users."""
    return posts.where(full_text().rlike(tag_pattern(tags)) & F.col("user.screen_name").isNotNull()).select(
        F.col("user.screen_name").alias("screen_name"), "post_id", "created_at", "received_at",
        F.col("user.location").alias("location"), F.col("lang").alias("language"))


def traveller_profiles(deliveries: DataFrame) -> DataFrame:
    """One row per traveller: posts, first and last post, and the latest known location and language.

    Deliveries are reduced per post first, so an account with very many posts is combined
    before it meets in one group. Only the values decide, never the order of arrival.
    """
    def latest(column: str, known) -> Column:
        return F.max(F.when(known, F.struct("created_at", "received_at", "post_id", column))).alias(column)

    blank = F.col("location").rlike(r"^[\s\p{Z}]*$")
    per_post = deliveries.groupBy("screen_name", "post_id").agg(
        F.min("created_at").alias("first_post"), F.max("created_at").alias("last_post"),
        latest("location", F.col("location").isNotNull() & ~blank), latest("language", F.col("language").isNotNull()))
    return per_post.groupBy("screen_name").agg(
        F.count(F.lit(1)).alias("posts"), F.min("first_post").alias("first_post"), F.max("last_post").alias("last_post"),
        F.max("location")["location"].alias("location"), F.max("language")["language"].alias("language"))
