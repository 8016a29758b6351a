"""CSV feeds read from real files, catalog upkeep, and managed versus external drops."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farecast.operators.dedup import multisets_equal
from farecast.plans.inputs import typed_feed
from farecast.sources import catalog, files
from farecast.sources.tables import read_source


def test_positional_csv_round_trip(spark, tiny_dir, tmp_path):
    raw = read_source(spark, tiny_dir, "revenue_feed")
    path = str(tmp_path / "feed_csv")
    raw.write.option("header", "false").csv(path)
    from_csv = files.read_revenue_csv(spark, path)
    expected = typed_feed(spark, tiny_dir)
    # CSV writes NULL and empty text alike, so compare on the typed, non-text columns.
    cols = ["id", "year", "source_wind", "revenue", "date_time"]
    assert multisets_equal(from_csv.select(*cols), expected.select(*cols))


def test_typed_csv_with_header(spark, tmp_path):
    with open(os.path.join(str(tmp_path), "rows.csv"), "w") as f:
        f.write("id,revenue,date_time\n00001,12.5,2021-01-12 06:00:00\n00002,n/a,2021-01-12 07:00:00\n")
    schema = StructType.fromDDL("id string, revenue double, date_time timestamp_ntz")
    df = files.read_csv_typed(spark, os.path.join(str(tmp_path), "rows.csv"), schema)
    rows = sorted(df.collect(), key=lambda r: r["id"])
    assert rows[0]["id"] == "00001" and rows[0]["revenue"] == 12.5 and rows[1]["revenue"] is None


def test_managed_drop_removes_files_external_keeps_them(spark, tmp_path):
    catalog.ensure_database(spark, "farecast_test")
    df = spark.range(5).withColumn("v", F.col("id") * 2)
    ext = str(tmp_path / "ext")
    df.write.option("path", ext).saveAsTable("farecast_test.ext_t")
    df.write.saveAsTable("farecast_test.managed_t")
    managed_location = [r for r in catalog.describe(spark, "farecast_test.managed_t").collect()
                        if r["col_name"] == "Location"][0]["data_type"]
    names = {r["tableName"] for r in catalog.list_tables(spark, "farecast_test").collect()}
    assert {"ext_t", "managed_t"} <= names
    catalog.drop_table(spark, "farecast_test.ext_t")
    catalog.drop_table(spark, "farecast_test.managed_t")
    assert spark.read.parquet(ext).count() == 5
    assert not os.path.exists(managed_location.replace("file:", ""))
