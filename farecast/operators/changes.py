"""Versioned tables as data: upserts, deletes, snapshots, history, restore, retention.

A table version is the base rows plus every update batch up to that version.
Instead of replaying batches one by one, each id's state at version v follows in
closed form from its effective changes up to v:

- no change: the base rows, unchanged;
- last change DELETE: no rows;
- last change UPSERT, no DELETE before it, and base rows present: every base row
  of the id with the upserted columns replaced;
- otherwise (the id was deleted earlier, or never existed): one inserted row with
  the upserted columns and NULL elsewhere.

So any snapshot is one aggregation per id and one join with the base rows, and
applying 24 batches costs the same as applying one. Per-id groups hold at most one
effective change per batch, which bounds every window used here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farecast.functions.calendar import ntz_literal
from farecast.functions.text import plain_decimal
from farecast.session import broadcast_if_bounded

UPSERT, DELETE = "UPSERT", "DELETE"
# Columns an update sets on its id's rows, besides the id itself.
PAYLOAD = ["data_category", "year", "source", "destination", "customer_type", "source_wind"]


class AmbiguousChange(RuntimeError):
    """Two rows of one id in one batch share the latest change time."""


def typed_updates(updates: DataFrame) -> DataFrame:
    """Update rows with source_wind text trimmed and parsed (plain decimal, else NULL)."""
    return updates.withColumn("source_wind", plain_decimal("source_wind", "double", trim=True))


def effective_changes(updates: DataFrame, check_ties: bool = True) -> DataFrame:
    """The row with the latest changed_at per (batch_id, id); a conflicting tie fails the job.

    A row delivered twice is one change: identical rows collapse first, and only
    different rows sharing the latest changed_at are ambiguous. Both steps are
    grouped aggregations that combine map-side, so an id with very many rows in one
    batch never has to be sorted in a single task.
    """
    latest = updates.groupBy("batch_id", "id").agg(F.max(F.struct("changed_at", "op", *PAYLOAD)).alias("__r"))
    if check_ties:
        distinct = updates.select("batch_id", "id", "changed_at", "op", *PAYLOAD).distinct()
        per_time = distinct.groupBy("batch_id", "id", "changed_at").agg(F.count(F.lit(1)).alias("__n"))
        at_max = per_time.join(latest.select("batch_id", "id", F.col("__r.changed_at").alias("changed_at")),
                               ["batch_id", "id", "changed_at"])
        sample = at_max.where("__n > 1").limit(5).collect()
        if sample:
            raise AmbiguousChange(f"several latest rows for one id in one batch: {sample}")
    return latest.select("batch_id", "id", *[F.col(f"__r.{c}").alias(c) for c in ["op", *PAYLOAD, "changed_at"]])


def id_states(changes: DataFrame, version: int | None = None) -> DataFrame:
    """Per id: last change (op and payload) up to ``version`` and whether a DELETE came before."""
    if version is not None:
        changes = changes.where(F.col("batch_id") <= version)
    last = F.max_by(F.struct("op", *PAYLOAD), "batch_id")
    return changes.groupBy("id").agg(
        last.alias("__last"), F.max((F.col("op") == DELETE).cast("int")).alias("__deleted"))


def apply_changes(base: DataFrame, changes: DataFrame, version: int | None = None) -> DataFrame:
    """The table after every effective change up to ``version`` (all when None)."""
    states = id_states(changes, version)
    base_ids = base.select("id").distinct().withColumn("__in_base", F.lit(True))
    states = broadcast_if_bounded(states)
    cols = base.columns
    joined = base.join(states, "id", "left")
    last_op = F.col("__last.op")
    untouched = joined.where(F.col("__last").isNull()).select(*cols)
    updated = joined.where((last_op == UPSERT) & (F.col("__deleted") == 0)).select(*[
        F.col(f"__last.{c}").cast(dict(base.dtypes)[c]).alias(c) if c in PAYLOAD else F.col(c) for c in cols
    ])
    fresh = states.join(base_ids, "id", "left").where(
        (F.col("__last.op") == UPSERT) & ((F.col("__deleted") == 1) | F.col("__in_base").isNull()))
    inserted = fresh.select(*[
        F.col("id") if c == "id"
        else F.col(f"__last.{c}").cast(dict(base.dtypes)[c]).alias(c) if c in PAYLOAD
        else F.lit(None).cast(dict(base.dtypes)[c]).alias(c)
        for c in cols
    ])
    return untouched.unionAll(updated).unionAll(inserted)


def change_counts(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows inserted, updated and deleted by each batch's effective changes.

    The rows an id holds before batch b follow from its previous change (lag over
    the id's changes) and from whether any DELETE came earlier.
    """
    base_counts = base.groupBy("id").agg(F.count(F.lit(1)).alias("__base"))
    w = Window.partitionBy("id").orderBy("batch_id")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    c = (changes.select("id", "batch_id", "op").join(base_counts, "id", "left")
         .withColumn("__base", F.coalesce("__base", F.lit(0)))
         .withColumn("__prev_op", F.lag("op").over(w))
         .withColumn("__prev_deleted", F.coalesce(F.max((F.col("op") == DELETE).cast("int")).over(before), F.lit(0))))
    held = (F.when(F.col("__prev_op").isNull(), F.col("__base"))
            .when(F.col("__prev_op") == DELETE, F.lit(0))
            .when((F.col("__prev_deleted") == 1) | (F.col("__base") == 0), F.lit(1))
            .otherwise(F.col("__base")))
    return c.withColumn("__held", held).groupBy("batch_id").agg(
        F.sum(F.when((F.col("op") == UPSERT) & (F.col("__held") == 0), 1).otherwise(0)).cast("bigint").alias("rows_inserted"),
        F.sum(F.when(F.col("op") == UPSERT, F.col("__held")).otherwise(0)).cast("bigint").alias("rows_updated"),
        F.sum(F.when(F.col("op") == DELETE, F.col("__held")).otherwise(0)).cast("bigint").alias("rows_deleted"),
    )


def change_history(base: DataFrame, updates: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per version 0..max batch: time written and rows inserted/updated/deleted."""
    counts = change_counts(base, changes)
    batches = updates.groupBy("batch_id").agg(F.max("changed_at").alias("changed_at"))
    top = updates.agg(F.max("batch_id").alias("top"))
    versions = top.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("top"))).alias("version"))
    base_rows = base.count()
    hist = (versions.join(batches, versions.version == batches.batch_id, "left").drop("batch_id")
            .join(counts, versions.version == counts.batch_id, "left").drop("batch_id"))
    return hist.select(
        F.col("version").cast("bigint").alias("version"),
        F.col("changed_at"),
        F.when(F.col("version") == 0, F.lit(base_rows)).otherwise(F.coalesce("rows_inserted", F.lit(0))).cast("bigint").alias("rows_inserted"),
        F.when(F.col("version") == 0, 0).otherwise(F.coalesce("rows_updated", F.lit(0))).cast("bigint").alias("rows_updated"),
        F.when(F.col("version") == 0, 0).otherwise(F.coalesce("rows_deleted", F.lit(0))).cast("bigint").alias("rows_deleted"),
    ).orderBy("version")


def change_log(base: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per id and version: version 0 inserts of the base ids, then effective changes."""
    zero = base.select("id").distinct().select(
        "id", F.lit(0).cast("bigint").alias("version"), F.lit("INSERT").alias("op"),
        F.lit(None).cast("timestamp_ntz").alias("changed_at"))
    later = changes.select("id", F.col("batch_id").cast("bigint").alias("version"), "op", "changed_at")
    return zero.unionAll(later)


def prune_history(log: DataFrame, cutoff) -> DataFrame:
    """Drop change rows superseded strictly before ``cutoff``.

    A row is superseded at the change time of the next higher version of its id;
    rows never superseded, or superseded at or after the cutoff, stay.
    """
    w = Window.partitionBy("id").orderBy("version")
    return (log.withColumn("__superseded_at", F.lead("changed_at").over(w))
            .where(F.col("__superseded_at").isNull() | (F.col("__superseded_at") >= ntz_literal(cutoff)))
            .drop("__superseded_at"))


def retention_floor(log: DataFrame, cutoff) -> int:
    """The lowest version every snapshot of which survives pruning at ``cutoff``.

    A dropped row was replaced by its id's next version s before the cutoff, so
    snapshots below s lose it; the floor is the largest such s (0 if none is dropped).
    """
    w = Window.partitionBy("id").orderBy("version")
    dropped = (log.withColumn("__next_version", F.lead("version").over(w))
               .withColumn("__superseded_at", F.lead("changed_at").over(w))
               .where(F.col("__superseded_at") < ntz_literal(cutoff)))
    return dropped.agg(F.max("__next_version")).first()[0] or 0


def delete_update_where(df: DataFrame, delete_when, set_when, set_values: dict) -> DataFrame:
    """Delete rows where ``delete_when`` is true (NULL keeps the row), then set columns."""
    kept = df.where(~F.coalesce(delete_when, F.lit(False)))
    return kept.select(*[
        F.when(F.coalesce(set_when, F.lit(False)), F.lit(set_values[c]).cast(t)).otherwise(F.col(c)).alias(c)
        if c in set_values else F.col(c)
        for c, t in df.dtypes
    ])
