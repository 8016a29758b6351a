"""Row states of a versioned table with the versions between which they held.

A snapshot at any version is then a range filter over one table, without joining the base
rows to their changes again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farecast.operators.changes import DELETE, PAYLOAD, UPSERT
from farecast.session import broadcast_if_bounded


def _spans(changes: DataFrame) -> DataFrame:
    """Per id, its changes in order of version, each up to the next one and with whether a DELETE came before."""
    by_version = Window.partitionBy("id").orderBy("batch_id")
    spans = changes.select(
        "id", F.col("batch_id").alias("from"), F.lead("batch_id").over(by_version).alias("to"), "op",
        F.max((F.col("op") == DELETE).cast("int")).over(by_version).alias("deleted"), F.struct(*PAYLOAD).alias("set"))
    return spans.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("from", "to", "op", "deleted", "set"))).alias("__spans"))


def _runs(states: DataFrame, columns: list[str]) -> DataFrame:
    """Join states that follow each other and count equal ones, from rows with ``__from`` and ``__to``."""
    ends = states.select(*columns, F.explode(F.array(
        F.struct(F.col("__from").alias("version"), F.lit(1).alias("change")),
        F.struct(F.col("__to").alias("version"), F.lit(-1).alias("change")))).alias("__end"))
    net = ends.groupBy(*columns, F.col("__end.version").alias("__version")).agg(F.sum("__end.change").alias("__change")).where("__change != 0")
    # A state that never ends has its end at version NULL, which sorts last and starts no run.
    by_version = Window.partitionBy(*columns).orderBy(F.col("__version").asc_nulls_last())
    counted = net.select(*columns, F.sum("__change").over(by_version).alias("copies"), F.col("__version").alias("valid_from"),
                         F.lead("__version").over(by_version).alias("valid_to"))
    return counted.where((F.col("copies") > 0) & F.col("valid_from").isNotNull())


def version_intervals(base: DataFrame, changes: DataFrame) -> DataFrame:
    """``base`` columns, ``copies``, ``valid_from`` and ``valid_to`` (NULL while it still holds).

    ``base`` is version 0, without repeated rows; ``changes`` has one effective change per
    batch and id. There is one row per distinct row and unbroken run of versions that hold it
    equally often. Rows without changes, most of a table, are passed on as they are; only
    changed ids are grouped, and an id has at most one change per version.
    """
    columns, types = base.columns, dict(base.dtypes)
    spans = broadcast_if_bounded(_spans(changes))
    joined = base.join(spans, "id", "left")
    unchanged = joined.where(F.col("__spans").isNull()).select(
        *columns, F.lit(1).cast("long").alias("copies"), F.lit(0).cast("long").alias("valid_from"), F.lit(None).cast("long").alias("valid_to"))

    def changed_to(span: str) -> list:
        return [F.col(f"{span}.set.{c}").cast(types[c]).alias(c) if c in PAYLOAD else F.col(c) for c in columns]

    held = joined.where(F.col("__spans").isNotNull())
    first = held.select(*columns, F.lit(0).cast("long").alias("__from"), F.col("__spans")[0]["from"].alias("__to"))
    later = held.withColumn("__span", F.explode("__spans")).where((F.col("__span.op") == UPSERT) & (F.col("__span.deleted") == 0))
    later = later.select(*changed_to("__span"), F.col("__span.from").alias("__from"), F.col("__span.to").alias("__to"))
    known = base.select("id").distinct().withColumn("__known", F.lit(True))
    fresh = spans.join(known, "id", "left").withColumn("__span", F.explode("__spans")).where(
        (F.col("__span.op") == UPSERT) & ((F.col("__span.deleted") == 1) | F.col("__known").isNull()))
    blank = fresh.select("id", "__span", *[F.lit(None).cast(types[c]).alias(c) for c in columns if c != "id" and c not in PAYLOAD])
    inserted = blank.select(*changed_to("__span"), F.col("__span.from").alias("__from"), F.col("__span.to").alias("__to"))
    return unchanged.unionAll(_runs(first.unionAll(later).unionAll(inserted), columns))


def rows_at(intervals: DataFrame, version: int) -> DataFrame:
    """The table's rows at ``version``, each as often as it was held."""
    columns = [c for c in intervals.columns if c not in ("copies", "valid_from", "valid_to")]
    held = intervals.where((F.col("valid_from") <= version) & (F.col("valid_to").isNull() | (F.col("valid_to") > version)))
    return held.select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("__copy")).drop("__copy")
