"""Table upkeep jobs on the typed feed table: appends, upserts, versions, layout, formats.

Versions: version 0 is the typed feed with identical rows kept once; version b
applies update batch b of ``revenue_updates`` to version b - 1.
"""

from __future__ import annotations

import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from farecast.operators import changes as chg
from farecast.operators import intervals, layout
from farecast.operators.dedup import expand_counts, multiset_difference, multisets_equal, row_totals
from farecast.operators.intervals import rows_at
from farecast.plans.inputs import consolidated, typed_feed, wide_revenue
from farecast.plans.revenue import TYPED_FEED_SQL
from farecast.session import bounded_tasks, materialize, new_location, register_table, write_parquet
from farecast.sources.schemas import WAREHOUSE_TABLES, WIDE_REVENUE
from farecast.sources.stored import stored_place
from farecast.sources.tables import read_source

VERSION_INTERVALS = StructType([*WIDE_REVENUE.fields, *(StructField(c, LongType()) for c in ("copies", "valid_from", "valid_to"))])
APPEND_COLUMNS = ["id", "data_category", "year", "source", "destination", "customer_type", "source_wind"]


# Copies of the versioned table: what a prune or a restore did to each is kept in a table of its own.
LIVE, PRUNED, RESTORED = "live", "pruned", "restored"
RECORD = "tables_dir string, retained_from bigint, added_version bigint, added_path string"


def _record_changes(spark: SparkSession, tables_dir: str, copy: str, retained_from: int = 0,
                    added_version: int | None = None, added_path: str | None = None) -> None:
    name = f"revenue_versions_{copy}"
    record = spark.createDataFrame([(tables_dir, retained_from, added_version, added_path)], RECORD)
    if spark.catalog.tableExists(name):
        record = record.unionByName(spark.table(name).where(F.col("tables_dir") != tables_dir))
    register_table(spark, name, write_parquet(record, spark, name))


def version_record(spark: SparkSession, tables_dir: str, copy: str):
    """Oldest version kept and version added, of one copy of the versioned table; None if untouched."""
    name = f"revenue_versions_{copy}"
    return spark.table(name).where(F.col("tables_dir") == tables_dir).first() if spark.catalog.tableExists(name) else None


class VersionUnavailable(ValueError):
    """The requested version does not exist or its history was pruned."""


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chg.typed_updates(read_source(spark, tables_dir, "revenue_updates"))


def _effective(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chg.effective_changes(_updates(spark, tables_dir))


def _top_version(spark: SparkSession, tables_dir: str) -> int:
    return read_source(spark, tables_dir, "revenue_updates").agg(F.max("batch_id")).first()[0] or 0


def versioned_snapshot(spark: SparkSession, tables_dir: str, version: int, copy: str = LIVE) -> DataFrame:
    """The versioned table at ``version``; unknown versions and those pruned from this copy are refused."""
    record = version_record(spark, tables_dir, copy)
    if record and record["added_version"] == version:
        return spark.read.schema(WIDE_REVENUE).parquet(record["added_path"])
    top = _top_version(spark, tables_dir)
    if version < 0 or version > top:
        raise VersionUnavailable(f"version {version} is outside 0..{top}")
    if record and version < record["retained_from"]:
        raise VersionUnavailable(f"version {version} was pruned; history starts at {record['retained_from']}")
    return rows_at(version_intervals(spark, tables_dir), version)


def version_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row state of the versioned table with the versions between which it held.

    The table is written once and again only after the feed or its updates have changed;
    snapshots, copies and restores read their version from it.
    """
    def write() -> str:
        count = sum(read_source(spark, tables_dir, name).count() for name in ("revenue_feed", "revenue_updates"))
        with bounded_tasks(spark, count):
            base = typed_feed(spark, tables_dir).dropDuplicates()
            # Files in order of their versions let a snapshot skip what began later.
            rows = intervals.version_intervals(base, _effective(spark, tables_dir)).sortWithinPartitions("valid_from", "valid_to")
            return write_parquet(rows, spark, "revenue_version_intervals")

    path = stored_place(spark, "revenue_version_intervals", tables_dir, ["revenue_feed", "revenue_updates"], write)
    register_table(spark, "revenue_version_intervals", path)
    return spark.read.schema(VERSION_INTERVALS).parquet(path)


def append_enforced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append batch 1 twice: as sent (wind as text) and parsed; misfits append nothing."""
    path = write_parquet(typed_feed(spark, tables_dir), spark, "append_enforced_target")
    raw = read_source(spark, tables_dir, "revenue_updates").where("batch_id = 1").select(*APPEND_COLUMNS)
    attempts = [("as_sent", raw), ("parsed", chg.typed_updates(raw))]
    results, rejections = [], []
    for name, batch in attempts:
        target = spark.read.schema(WIDE_REVENUE).parquet(path)
        problems = layout.schema_mismatches(target.schema, batch.schema)
        appended = 0
        if not problems:
            conformed = layout.conform_to(batch, target.schema)
            appended = conformed.count()
            conformed.write.mode("append").parquet(path)
        rejections += [(name, p) for p in problems]
        results.append((name, not problems, appended, spark.read.schema(WIDE_REVENUE).parquet(path).count()))
    report = spark.createDataFrame(rejections, "attempt string, problem string")
    register_table(spark, "append_rejections", write_parquet(report, spark, "append_rejections"))
    schema = StructType([
        StructField("attempt", StringType()), StructField("accepted", BooleanType()),
        StructField("rows_appended", LongType()), StructField("target_rows", LongType()),
    ])
    return spark.createDataFrame(results, schema)


def append_evolving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append batch 1 with its op and changed_at columns, widening the table's schema."""
    target = typed_feed(spark, tables_dir)
    batch = chg.typed_updates(read_source(spark, tables_dir, "revenue_updates").where("batch_id = 1")).select(
        *APPEND_COLUMNS, "op", "changed_at")
    widened = target.unionByName(batch, allowMissingColumns=True)
    path = write_parquet(widened, spark, "revenue_feed_widened")
    register_table(spark, "revenue_feed_widened", path)
    return spark.read.schema(widened.schema).parquet(path)


def upsert_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge batch 1's effective UPSERT rows into the typed feed table by id.

    The rows updated and inserted are written as ``revenue_feed_merge_counts``.
    """
    eff = chg.effective_changes(_updates(spark, tables_dir).where("batch_id = 1")).where(F.col("op") == chg.UPSERT)
    base = typed_feed(spark, tables_dir)
    counts = chg.change_counts(base, eff).select("rows_updated", "rows_inserted")
    register_table(spark, "revenue_feed_merge_counts", write_parquet(counts, spark, "revenue_feed_merge_counts"))
    merged = chg.apply_changes(base, eff)
    path = write_parquet(merged, spark, "revenue_feed_merged")
    register_table(spark, "revenue_feed_merged", path)
    return spark.read.schema(WIDE_REVENUE).parquet(path)


def apply_change_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed feed table after every upsert and delete batch, in batch order."""
    current = chg.apply_changes(typed_feed(spark, tables_dir), _effective(spark, tables_dir))
    path = write_parquet(current, spark, "revenue_feed_current")
    register_table(spark, "revenue_feed_current", path)
    return spark.read.schema(WIDE_REVENUE).parquet(path)


def snapshot_as_of(spark: SparkSession, tables_dir: str, version: int = 12, copy: str = LIVE) -> DataFrame:
    """The versioned table, or a copy of it, at ``version``."""
    return versioned_snapshot(spark, tables_dir, version, copy)


def snapshot_at_time(spark: SparkSession, tables_dir: str, at: str = "2022-09-15 12:00:00") -> DataFrame:
    """The versioned table as it stood at a time, for audits that know a date but no version.

    A version is written once every change up to its batch has been made, so the answer is
    the version before the first batch that holds a later change.
    """
    updates = read_source(spark, tables_dir, "revenue_updates")
    later = updates.where(F.col("changed_at") > F.lit(at).cast("timestamp_ntz")).agg(F.min("batch_id")).first()[0]
    return versioned_snapshot(spark, tables_dir, _top_version(spark, tables_dir) if later is None else later - 1)


def change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = typed_feed(spark, tables_dir).dropDuplicates()
    updates = _updates(spark, tables_dir)
    return chg.change_history(base, updates, chg.effective_changes(updates))


def restore_version(spark: SparkSession, tables_dir: str, version: int = 0) -> DataFrame:
    """Row changes that take the newest version back to ``version``.

    The restored rows become the next version of the copy ``restored``; the live table keeps its versions.
    """
    top = _top_version(spark, tables_dir)
    current = versioned_snapshot(spark, tables_dir, top)
    target = versioned_snapshot(spark, tables_dir, version)
    diff = multiset_difference(current, target)
    cols = current.columns
    deletes = diff.where("__net > 0").select(F.lit("delete").alias("action"), *cols, F.col("__net").alias("__n"))
    inserts = diff.where("__net < 0").select(F.lit("insert").alias("action"), *cols, (-F.col("__net")).alias("__n"))
    actions = expand_counts(deletes.unionAll(inserts), "__n").drop("__n")
    path = write_parquet(target, spark, "revenue_versioned_restored")
    register_table(spark, "revenue_versioned_restored", path)
    _record_changes(spark, tables_dir, RESTORED, added_version=top + 1, added_path=path)
    return actions


def prune_history(spark: SparkSession, tables_dir: str, retention_days: int = 7) -> DataFrame:
    """Change rows left after dropping those superseded before (latest change - 7 days).

    The copy ``pruned`` refuses the versions that lost rows; the live table keeps them all.
    """
    updates = _updates(spark, tables_dir)
    latest = updates.agg(F.max("changed_at")).first()[0]
    cutoff = latest - datetime.timedelta(days=retention_days)
    base = typed_feed(spark, tables_dir)
    log = chg.change_log(base, chg.effective_changes(updates))
    _record_changes(spark, tables_dir, PRUNED, retained_from=chg.retention_floor(log, cutoff))
    pruned = chg.prune_history(log, cutoff)
    register_table(spark, "revenue_change_log", write_parquet(pruned, spark, "revenue_change_log"))
    return spark.table("revenue_change_log")


def delete_update_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete PLAN rows of 2019, then zero the revenue of STAFF FARE rows."""
    df = typed_feed(spark, tables_dir)
    return chg.delete_update_where(
        df,
        delete_when=(F.col("data_category") == "PLAN") & (F.col("year") == 2019),
        set_when=F.col("price_type") == "STAFF FARE",
        set_values={"revenue": 0},
    )


def compact_files(spark: SparkSession, tables_dir: str, rows_per_file: int = 100_000) -> DataFrame:
    """Rewrite the wide table into the fewest files of at most ``rows_per_file`` rows."""
    path = new_location(spark, "wide_revenue_compacted")
    layout.compact_files(wide_revenue(spark, tables_dir), path, rows_per_file)
    stats = layout.file_stats(spark, path, WIDE_REVENUE, "date_time", "date_time")
    return stats.select("file_rows", "min_date_time", "max_date_time")


def cluster_by(spark: SparkSession, tables_dir: str, max_files: int = 8) -> DataFrame:
    """Rewrite the typed feed with near customer_type values sharing files."""
    path = new_location(spark, "revenue_feed_clustered")
    layout.cluster_by(typed_feed(spark, tables_dir), path, "customer_type", max_files)
    stats = layout.file_stats(spark, path, WIDE_REVENUE, "customer_type", "customer_type")
    return stats.select("file_rows", "min_customer_type", "max_customer_type")


def cluster_by_route_day(spark: SparkSession, tables_dir: str, max_files: int = 64) -> DataFrame:
    """Rewrite the wide table so that a filter on departure airport and one on departure day each read few files."""
    rows = materialize(wide_revenue(spark, tables_dir), spark, "wide_revenue")
    path = new_location(spark, "wide_revenue_by_route_day")
    layout.cluster_by_all(rows, path, ["source", "date_time"], max_files)
    register_table(spark, "wide_revenue_by_route_day", path)
    return layout.file_stats(spark, path, WIDE_REVENUE, "source", "source", "date_time", "date_time").drop("file_path")


def copy_table(spark: SparkSession, tables_dir: str, version: int = 6) -> DataFrame:
    """Deep copy of the versioned table at ``version``, plus a read-only shallow name."""
    snapshot = versioned_snapshot(spark, tables_dir, version)
    snapshot.createOrReplaceTempView(f"revenue_versioned_v{version}_shallow")
    path = write_parquet(snapshot, spark, f"revenue_versioned_v{version}_copy")
    register_table(spark, f"revenue_versioned_v{version}_copy", path)
    return spark.read.schema(WIDE_REVENUE).parquet(path)


def cache_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RARE FLYER rows of the typed feed, held in executor memory (spilling to disk)."""
    subset = typed_feed(spark, tables_dir).where(F.col("customer_type") == "RARE FLYER")
    subset = subset.persist(StorageLevel.MEMORY_AND_DISK)
    subset.count()
    subset.createOrReplaceTempView("rare_flyer_feed")
    return subset


def external_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated rows as an external table whose files outlive DROP TABLE.

    Its place stays the same until a source changes; only whole writes are recorded as its place.
    """
    name = "revenue_consolidated_external"
    path = stored_place(spark, name, tables_dir, [*WAREHOUSE_TABLES, "revenue_feed"],
                        lambda: write_parquet(consolidated(spark, tables_dir), spark, name))
    register_table(spark, name, path)
    return spark.table(name)


CSV_OPTIONS = {
    "header": "true", "nullValue": "\\N", "emptyValue": '""', "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "escape": '"',
}
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "false"}
# Two quote marks stand for empty text in the file; read back, they are empty text again.
READ_OPTIONS = {"csv": {"emptyValue": ""}}
# Text takes several times the space of the other formats unless it is compressed as they are.
COMPRESSED = {"compression": "gzip"}
FORMATS = {"csv": CSV_OPTIONS | COMPRESSED, "json": JSON_OPTIONS | COMPRESSED, "parquet": {}, "orc": {}}


def convert_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the consolidated rows as CSV, JSON, Parquet and ORC; check each read-back."""
    rows = spark.read.schema(WIDE_REVENUE).parquet(write_parquet(consolidated(spark, tables_dir), spark, "convert_source"))
    stored = []
    for fmt, options in FORMATS.items():
        path = new_location(spark, f"revenue_consolidated_{fmt}")
        rows.write.format(fmt).options(**options).save(path)
        stored.append(spark.read.format(fmt).options(**options | READ_OPTIONS.get(fmt, {})).schema(WIDE_REVENUE).load(path))
    source, *read = row_totals(rows, *stored)
    results = [(fmt, totals[0], multisets_equal(totals, source)) for fmt, totals in zip(FORMATS, read)]
    schema = StructType([StructField("format", StringType()), StructField("rows_read", LongType()),
                         StructField("equal", BooleanType())])
    return spark.createDataFrame(results, schema)


DELETE_UPDATE_WHERE_SQL = f"""
SELECT id, data_category, data_source, year, source, destination, flight, price_type, promocode,
       customer_type, product_type, source_wind, destination_wind, source_humidity,
       destination_humidity, date_time,
       CASE WHEN price_type = 'STAFF FARE' THEN CAST(0 AS DECIMAL(18,4)) ELSE revenue END AS revenue,
       description
FROM ({TYPED_FEED_SQL})
WHERE NOT coalesce(data_category = 'PLAN' AND year = 2019, false)
"""

CACHE_SUBSET_SQL = f"SELECT * FROM ({TYPED_FEED_SQL}) WHERE customer_type = 'RARE FLYER'"
