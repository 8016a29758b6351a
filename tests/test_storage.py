"""Stored forms of the revenue tables: version intervals, buckets of ids, files by several columns."""

import datetime

import pytest
from pyspark.sql import functions as F

from farecast import session
from farecast.operators import changes as chg
from farecast.operators import intervals, layout
from farecast.operators.dedup import multisets_equal
from farecast.operators.features import keyed_features, lookup_features
from farecast.plans import features, upkeep
from farecast.plans.inputs import TREE_COLUMNS, consolidated, rows_and_features_by_id, typed_feed, wide_revenue
from farecast.sources.stored import folder_suffix

CHANGES = "batch_id long, id string, op string, data_category string, year int, source string, destination string, customer_type string, source_wind double"


def test_intervals_join_equal_states_and_count_copies(spark):
    # Rows made up for the test: id a twice, differing in a column that updates set.
    base = spark.createDataFrame([("a", "PLAN", 1), ("a", "ACTUAL", 1), ("b", "PLAN", 2), ("c", "PLAN", 3)], "id string, data_category string, revenue int")
    rows = [(1, "a", "UPSERT", "PLAN"), (2, "a", "UPSERT", "PLAN"), (4, "a", "DELETE", None), (5, "a", "UPSERT", "PLAN"),
            (2, "b", "UPSERT", "PLAN"), (3, "new", "UPSERT", "PLAN"), (6, "new", "DELETE", None), (7, "new", "UPSERT", "PLAN")]
    changes = spark.createDataFrame([(*r, None, None, None, None, None) for r in rows], CHANGES)
    full = base.select("*", *[F.lit(None).cast(t).alias(c) for c, t in changes.dtypes if c not in ("batch_id", "op", *base.columns)])
    got = intervals.version_intervals(full, changes).select(*base.columns, "copies", "valid_from", "valid_to").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        ("a", "PLAN", 1, 1, 0, 1), ("a", "ACTUAL", 1, 1, 0, 1), ("a", "PLAN", 1, 2, 1, 4), ("a", "PLAN", None, 1, 5, None),
        ("b", "PLAN", 2, 1, 0, None), ("c", "PLAN", 3, 1, 0, None), ("new", "PLAN", None, 1, 3, 6), ("new", "PLAN", None, 1, 7, None)]))


@pytest.mark.parametrize("tables", ["tiny_dir", "odd_dir"])
def test_every_version_comes_from_the_interval_table_alone(spark, request, tables):
    folder = request.getfixturevalue(tables)
    stored = upkeep.version_intervals(spark, folder)
    base = typed_feed(spark, folder).dropDuplicates().cache()
    changes = upkeep._effective(spark, folder).cache()
    top = changes.agg(F.max("batch_id")).first()[0]
    for version in (0, 1, 2, top // 2, top):
        snapshot = upkeep.snapshot_as_of(spark, folder, version)
        plan = snapshot._jdf.queryExecution().toString()
        assert "Join" not in plan and "Exchange" not in plan
        assert multisets_equal(snapshot, chg.apply_changes(base, changes, version))
    assert stored.where("copies < 1 or valid_to <= valid_from").isEmpty()
    base.unpersist()
    changes.unpersist()


def test_stored_tables_follow_their_sources(spark, tmp_path):
    from farecast.sources import stored

    write = lambda n: spark.range(n).write.mode("append").parquet(f"{tmp_path}/things.parquet")
    made = []
    place = lambda: stored.stored_place(spark, "made_up", str(tmp_path), ["things"], lambda: made.append(1) or f"place{len(made)}")
    write(3)
    assert (place(), place()) == ("place1", "place1")
    write(2)
    assert (place(), place()) == ("place2", "place2")

    def broken():
        raise OSError("made up for the test")

    write(1)
    with pytest.raises(OSError):
        stored.stored_place(spark, "made_up", str(tmp_path), ["things"], broken)
    assert place() == "place3"


def test_feature_lookups_move_no_rows(spark, small_dir):
    parts = features.colocate_features(spark, small_dir).collect()
    rows, known = rows_and_features_by_id(spark, small_dir)
    cons = consolidated(spark, small_dir)
    expected, _ = keyed_features(cons, "id", "source_humidity")
    assert [r["part"] for r in sorted(parts)] == list(range(32))
    assert sum(r["revenue_rows"] for r in parts) == cons.count() and sum(r["feature_rows"] for r in parts) == expected.count()
    assert max(r["ids"] for r in parts) <= 2 * cons.select("id").distinct().count() / 32
    assert rows.where(layout.part_number() != F.pmod(F.hash("id"), F.lit(32))).isEmpty()
    assert multisets_equal(rows, cons) and multisets_equal(known, expected)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = features.training_set(spark, small_dir)
        joined.collect()
        assert "Join" in (plan := joined._jdf.queryExecution().executedPlan().toString()) and "Exchange" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert multisets_equal(joined, lookup_features(cons.select("id", "destination_humidity", "revenue"), expected, "id").drop("id"))


def test_training_set_stores_only_what_it_reads(spark, tiny_dir):
    features.training_set(spark, tiny_dir)
    stored = [t.name for t in spark.catalog.listTables() if t.name.startswith("revenue_rows_by_id_") and t.name.endswith(folder_suffix(tiny_dir))]
    assert [sorted(spark.table(name).columns) for name in stored] == [["destination_humidity", "id", "revenue", "source_humidity"]]
    rows, known = rows_and_features_by_id(spark, tiny_dir, columns=TREE_COLUMNS)
    cons = consolidated(spark, tiny_dir)
    assert multisets_equal(rows, cons.select(*TREE_COLUMNS)) and multisets_equal(known, keyed_features(cons, "id", "source_humidity")[0])


def test_filters_on_either_column_read_few_files(spark, small_dir):
    files = upkeep.cluster_by_route_day(spark, small_dir).collect()
    wide = wide_revenue(spark, small_dir).select("source", "date_time").collect()
    assert len(files) <= 64 and sum(f["file_rows"] for f in files) == len(wide)
    assert max(f["file_rows"] for f in files) <= -(-2 * len(wide) // 64)
    assert multisets_equal(spark.table("wide_revenue_by_route_day"), wide_revenue(spark, small_dir))
    day = lambda t: datetime.datetime(t.year, t.month, t.day)
    reads = {
        "source": [sum(f["min_source"] is not None and f["min_source"] <= s <= f["max_source"] for f in files) for s in {r["source"] for r in wide} - {None}],
        "day": [sum(f["min_date_time"] is not None and f["min_date_time"] < d + datetime.timedelta(days=1) and f["max_date_time"] >= d for f in files)
                for d in {day(r["date_time"]) for r in wide if r["date_time"]}]}
    for read in reads.values():
        assert sum(read) / len(read) <= len(files) / 3


def test_clustering_holds_for_frequent_values_and_nulls(spark, tmp_path):
    rows = spark.range(6000).select(F.when(F.col("id") % 3 > 0, "hub").when(F.col("id") % 9 > 0, F.col("id").cast("string")).alias("a"),
                                    (F.col("id") % 2).alias("b"), "id")
    layout.cluster_by_all(rows, f"{tmp_path}/out", ["a", "b"], 20)
    sizes = [f["file_rows"] for f in layout.file_stats(spark, f"{tmp_path}/out", rows.schema, "a", "a").collect()]
    assert sum(sizes) == 6000 and len(sizes) <= 20 and max(sizes) <= 600
    layout.cluster_by_all(rows.limit(0), f"{tmp_path}/none", ["a"], 4)
    layout.cluster_by_all(rows, f"{tmp_path}/one", ["a", "b"], 1)
    assert spark.read.parquet(f"{tmp_path}/one").count() == 6000


def test_clustering_searches_cut_points_instead_of_reading_them_all(spark, tmp_path, monkeypatch):
    def every_cut(*_):
        raise AssertionError("each row is compared with every cut point")

    monkeypatch.setattr(layout.F, "filter", every_cut)
    rows = spark.range(4000).select((F.col("id") % 50).alias("a"), F.when(F.col("id") % 7 > 0, F.col("id").cast("double")).otherwise(float("nan")).alias("b"))
    layout.cluster_by_all(rows, f"{tmp_path}/out", ["a", "b"], 16)
    files = layout.file_stats(spark, f"{tmp_path}/out", rows.schema, "a", "a").collect()
    assert sum(f["file_rows"] for f in files) == 4000 and max(f["file_rows"] for f in files) <= 500
    assert sum(f["max_a"] - f["min_a"] for f in files) / len(files) <= 50 / 3


def test_more_rows_make_more_tasks_not_larger_ones(spark):
    before = {key: spark.conf.get(key) for key in (session.PARTITIONS_CONF, session.TASK_BYTES_CONF)}
    with session.bounded_tasks(spark, 40 * session.TASK_ROWS + 1):
        assert spark.conf.get(session.PARTITIONS_CONF) == "41"
    with session.bounded_tasks(spark, 1):
        assert spark.conf.get(session.PARTITIONS_CONF) == before[session.PARTITIONS_CONF]
    assert {key: spark.conf.get(key) for key in before} == before
