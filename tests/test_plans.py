"""Physical plans: no cartesian products, no row-at-a-time Python, filters at the scan."""

from __future__ import annotations

import re

import pytest

from farecast.plans import features, revenue, series


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_star_join_broadcasts_every_dimension(spark, tiny_dir, capsys):
    text = plan_text(revenue.monthly_revenue(spark, tiny_dir), capsys)
    nodes = [line for line in text.splitlines() if re.match(r"^\(\d+\) BroadcastHashJoin", line)]
    assert len(nodes) == 8
    assert "SortMergeJoin" not in text


def test_filters_reach_the_scans(spark, tiny_dir, capsys):
    text = plan_text(series.drop_all_duplicates(spark, tiny_dir), capsys)
    assert "EqualTo(data_category,ACTUAL)" in text and "EqualTo(_c1,ACTUAL)" in text
    lookup = plan_text(revenue.filter_scenario(spark, tiny_dir), capsys)
    assert "GreaterThanOrEqual(date," in lookup


def test_projection_is_pruned(spark, tiny_dir, capsys):
    text = plan_text(revenue.monthly_revenue(spark, tiny_dir), capsys)
    fact_schema = [line for line in text.splitlines() if line.startswith("ReadSchema: struct<data_category")]
    assert fact_schema and "source_wind" not in fact_schema[0] and "<id:" not in fact_schema[0]


def test_size_check_sees_a_table_grow(spark):
    from farecast.session import all_are_small, new_location

    path = new_location(spark, "growing")
    spark.range(5).coalesce(1).write.parquet(path)
    assert all_are_small([spark.read.parquet(path)], 100, 10**6) == [True]
    spark.range(500).coalesce(1).write.mode("append").parquet(path)
    assert all_are_small([spark.read.parquet(path)], 100, 10**6) == [False]


def test_size_check_counts_bytes(spark):
    from farecast.session import all_are_small

    wide = spark.range(3).selectExpr("id", "repeat('x', 1000) AS text", "array(repeat('y', 1000)) AS list")
    assert all_are_small([wide, wide.select("id"), wide.limit(0)], 10, 5000) == [False, True, True]
