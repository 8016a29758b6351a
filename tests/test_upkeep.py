"""Tables keep their rows over repeated runs, and streams their order over files."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from farecast.operators.dedup import multisets_equal, row_totals
from farecast.plans import streams, upkeep
from farecast.plans.inputs import consolidated
from farecast.session import new_location, register_table


def test_external_table_has_the_same_rows_on_a_second_run(spark, tiny_dir):
    first = upkeep.external_table(spark, tiny_dir).count()
    assert first > 0 and upkeep.external_table(spark, tiny_dir).count() == first


def test_managed_table_is_never_replaced(spark):
    spark.range(3).write.saveAsTable("kept_managed")
    with pytest.raises(ValueError, match="managed"):
        register_table(spark, "kept_managed", new_location(spark, "other"))
    assert spark.table("kept_managed").count() == 3


def test_capture_takes_the_first_posts_whichever_file_holds_them(spark, tiny_dir):
    posts = spark.read.parquet(f"{tiny_dir}/social_posts.parquet")
    middle = posts.approxQuantile("post_id", [0.5], 0.0)[0]
    folder = new_location(spark, "posts")
    posts.where(F.col("post_id") > middle).coalesce(1).write.parquet(f"{folder}/social_posts.parquet")
    posts.where(F.col("post_id") <= middle).coalesce(1).write.mode("append").parquet(f"{folder}/social_posts.parquet")
    take = lambda where: sorted(tuple(r) for r in streams.stream_capture(spark, where, limit=5).collect())
    assert take(folder) == take(tiny_dir)


def test_convert_format_reads_back_equal_rows(spark, tiny_dir):
    assert all(r["equal"] for r in upkeep.convert_format(spark, tiny_dir).collect())


def test_convert_format_reads_each_table_once_to_compare_them(spark, tiny_dir, monkeypatch):
    compared = []
    monkeypatch.setattr(upkeep, "row_totals", lambda *tables: compared.append(len(tables)) or row_totals(*tables))
    rows = consolidated(spark, tiny_dir).count()
    monkeypatch.setattr(DataFrame, "count", None)
    assert [tuple(r) for r in upkeep.convert_format(spark, tiny_dir).collect()] == [(fmt, rows, True) for fmt in upkeep.FORMATS]
    assert compared == [1 + len(upkeep.FORMATS)]


def test_equal_tables_have_the_same_rows_equally_often(spark):
    nan = float("nan")
    table = lambda *rows: spark.createDataFrame(list(rows), "a string, b double")
    rows = table(("x", 1.0), ("x", 1.0), (None, nan), ("", None))
    assert multisets_equal(rows, table(("", None), (None, nan), ("x", 1.0), ("x", 1.0)))
    assert multisets_equal(rows.limit(0), rows.limit(0)) and multisets_equal(rows, rows.select("b", "a"))
    for other in (rows.distinct(), rows.limit(0), table(("x", 1.0), ("x", 1.0), (None, nan), (None, None)), table(("x", 1.0), ("x", nan), (None, 1.0), ("", None)),
                  table(("x", 1.0), (None, nan), (None, nan), ("", None))):
        assert not multisets_equal(rows, other) and not multisets_equal(other, rows)
    assert multisets_equal(spark.range(3), spark.range(3).select(F.col("id").cast("int")))


def test_empty_text_survives_csv(spark):
    path = new_location(spark, "csv")
    rows = spark.createDataFrame([("", 1), (None, 2), ("a", 3)], "t string, n int")
    rows.coalesce(1).write.options(**upkeep.CSV_OPTIONS).csv(path)
    back = spark.read.options(**upkeep.CSV_OPTIONS | upkeep.READ_OPTIONS["csv"]).schema(rows.schema).csv(path)
    assert sorted((r["n"], r["t"]) for r in back.collect()) == [(1, ""), (2, None), (3, "a")]
