"""Revenue totals per group, kept current from a stream of rows and of changes to them.

Each micro-batch is stored beside those before it. What an id adds to the totals follows from
its rows and its changes so far, so only ids with new input are looked up again and only the
differences they make reach the totals. What an id adds depends on the set of its changes
alone, not on their order or on how often one is delivered.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farecast.operators.changes import DELETE, PAYLOAD, AmbiguousChange, typed_updates
from farecast.streaming.common import landed

GROUP = ["source", "destination", "year", "data_category"]
# A group's rows, their revenue in ten-thousandths, and how many have a revenue.
SUMS = ["transactions", "units", "valued"]
TYPES = {"source": "string", "destination": "string", "year": "int", "data_category": "string",
         "transactions": "long", "units": "decimal(28,0)", "valued": "long"}
TOTALS = ", ".join(f"{c} {t}" for c, t in TYPES.items())
# An id's rows of one group, or one of its changes; only a change has a batch.
CHANGE = "struct<changed_at: timestamp_ntz, op: string, data_category: string, year: int, source: string, destination: string, customer_type: string, source_wind: double>"
EVENTS = f"{TOTALS}, id string, batch_id long, change {CHANGE}"
# Stored events are parted by a hash of their id, so that a few new ids read a few parts.
PARTS = 32


def row_events(rows: DataFrame) -> DataFrame:
    """Typed revenue rows as events: their group and revenue in ten-thousandths."""
    return rows.select(
        *GROUP, F.lit(1).cast("long").alias("transactions"), (F.col("revenue") * 10_000).cast(TYPES["units"]).alias("units"),
        F.col("revenue").isNotNull().cast("long").alias("valued"), "id", F.lit(None).cast("long").alias("batch_id"), F.lit(None).cast(CHANGE).alias("change"))


def change_events(updates: DataFrame) -> DataFrame:
    """Update rows as events."""
    change = F.struct("changed_at", "op", *PAYLOAD).cast(CHANGE)
    return typed_updates(updates).select(*[F.lit(None).cast(t).alias(c) for c, t in TYPES.items()], "id", "batch_id", change.alias("change"))


def summed(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).cast(TYPES[c]).alias(c) for c in SUMS])


def condensed(events: DataFrame) -> DataFrame:
    """The rows of each id and group summed, and each change once."""
    return summed(events, *GROUP, "id", "batch_id", "change").select(*TYPES, "id", "batch_id", "change")


def check_changes(events: DataFrame) -> None:
    """Refuse condensed events with different changes of one id in one batch that share the latest time."""
    at = events.where("batch_id IS NOT NULL").groupBy("id", "batch_id", F.col("change.changed_at").alias("changed_at")).agg(F.count(F.lit(1)).alias("n"))
    last = at.groupBy("id", "batch_id").agg(F.max_by("n", "changed_at").alias("n")).where("n > 1").first()
    if last:
        raise AmbiguousChange(f"several latest changes of {last['id']} in one batch")


def held(events: DataFrame) -> DataFrame:
    """What the ids of condensed ``events`` add to each group."""
    latest = events.where("batch_id IS NOT NULL").groupBy("id", "batch_id").agg(F.max("change").alias("change"))
    states = latest.groupBy("id").agg(F.max_by("change", "batch_id").alias("last"), F.max(F.col("change.op") == DELETE).alias("deleted"))
    rows = events.where("batch_id IS NULL").select("id", *GROUP, *SUMS)
    joined = rows.join(states, "id", "left")
    moved = [F.when(F.col("last").isNull(), F.col(c)).otherwise(F.col(f"last.{c}")).alias(c) for c in GROUP]
    kept = joined.where("last IS NULL OR NOT deleted").select(*moved, *SUMS)
    # An id that had no rows, or lost them, has one row without a revenue from its last change on.
    fresh = states.join(rows.select("id").distinct().withColumn("known", F.lit(True)), "id", "left").where(
        (F.col("last.op") != DELETE) & (F.col("deleted") | F.col("known").isNull()))
    one = [F.lit(n).cast(TYPES[c]).alias(c) for c, n in zip(SUMS, (1, 0, 0))]
    return kept.unionByName(fresh.select(*[F.col(f"last.{c}").alias(c) for c in GROUP], *one))


def _part() -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int")


def earlier_events(new: DataFrame, folder: str, epoch: int) -> DataFrame:
    """The stored events, from before ``epoch``, of all ids in ``new``."""
    spark = new.sparkSession
    stored = landed(spark, folder, f"{EVENTS}, epoch long, part int").where(F.col("epoch") < epoch)
    parts = [r["part"] for r in new.select(_part().alias("part")).distinct().collect()]
    # A micro-batch that was tried twice has stored the same events twice.
    known = stored.where(F.col("part").isin(parts)).join(new.select("id").distinct(), "id", "left_semi").distinct()
    return known.drop("epoch", "part")


def stored_totals(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """The totals after the last micro-batch, or the last one below ``before``; groups that lost all rows included."""
    schema = f"{TOTALS}, epoch long"
    try:
        rows = spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).drop("epoch")
    if before is not None:
        rows = rows.where(F.col("epoch") < before)
    # A micro-batch that was tried twice has left two files with the same totals.
    last = rows.select("epoch", F.col("_metadata.file_path").alias("file")).agg(F.max(F.struct("epoch", "file")).alias("last")).first()["last"]
    if last is None:
        return rows.drop("epoch").limit(0)
    return rows.where((F.col("epoch") == last["epoch"]) & (F.col("_metadata.file_path") == last["file"])).drop("epoch")


def keep_totals(spark: SparkSession, events: DataFrame, folder: str) -> DataFrame:
    """Run a stream of events until its input is consumed; the totals right after its last micro-batch.

    ``folder`` holds the checkpoint, the events, and the totals after each micro-batch. A later
    run with the same folder goes on from there. The totals, a row per group, are one file, so
    that they appear whole or not at all.
    """
    totals, stored = f"{folder}/totals", f"{folder}/events"

    def add(arrived: DataFrame, epoch: int) -> None:
        own = arrived.sparkSession
        condensed(arrived).withColumn("part", _part()).repartition(PARTS, "part").write.mode("append").partitionBy("part").parquet(f"{stored}/epoch={epoch}")
        new = landed(own, stored, f"{EVENTS}, epoch long, part int").where(F.col("epoch") == epoch).distinct().drop("epoch", "part")
        before = earlier_events(new, stored, epoch).persist(StorageLevel.MEMORY_AND_DISK)
        after = condensed(before.unionByName(new)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            check_changes(after)
            lost = held(condensed(before)).withColumns({c: -F.col(c) for c in SUMS})
            changed = stored_totals(own, totals, epoch).unionByName(held(after)).unionByName(lost)
            summed(changed, *GROUP).coalesce(1).write.mode("append").parquet(f"{totals}/epoch={epoch}")
        finally:
            after.unpersist()
            before.unpersist()

    query = events.writeStream.foreachBatch(add).option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return stored_totals(spark, totals).where("transactions != 0").select(
        *GROUP, "transactions", F.when(F.col("valued") > 0, (F.col("units") / 10_000).cast("decimal(28,4)")).alias("revenue"))
