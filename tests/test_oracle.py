"""Jobs whose result plain SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from farecast.plans import features, revenue, streams
from tests.oracle import compare, duckdb_for


@pytest.fixture(scope="module")
def tiny_db(tiny_dir):
    return duckdb_for(tiny_dir)


def test_monthly_revenue_is_ordered(spark, tiny_dir):
    rows = revenue.monthly_revenue(spark, tiny_dir).collect()
    keys = [(r["month"] if r["month"] is not None else 99, r["year"] if r["year"] is not None else 9999)
            for r in rows]
    assert keys == sorted(keys)


def test_preview_order_and_size(spark, tiny_dir, tiny_db):
    compare(revenue.preview(spark, tiny_dir), tiny_db, revenue.PREVIEW_SQL, ordered=True)


def test_describe_table_matches_written_schema(spark, tiny_dir):
    rows = revenue.describe_table(spark, tiny_dir).collect()
    assert [r["col_name"] for r in rows][:4] == ["id", "data_category", "data_source", "year"]
    assert rows[15]["data_type"] == "timestamp_ntz" and rows[16]["data_type"] == "decimal(18,4)"
    assert len(rows) == 18


def test_file_lineage_covers_every_fact_row(spark, tiny_dir):
    lineage = revenue.file_lineage(spark, tiny_dir)
    fact = spark.read.parquet(f"{tiny_dir}/fact_revenue.parquet")
    assert lineage.count() == fact.count()
    assert all(p.endswith(".parquet") for p in [r[0] for r in lineage.select("file_path").distinct().collect()])


def test_landing_fails_loudly_on_a_missing_source(spark, tmp_path):
    with pytest.raises(Exception):
        revenue.land_warehouse_tables(spark, str(tmp_path))


def test_refresh_stops_when_a_step_fails(spark, tiny_dir, tmp_path):
    import os
    import shutil

    partial = tmp_path / "partial"
    partial.mkdir()
    for name in os.listdir(tiny_dir):
        if name != "revenue_feed.parquet":
            src = os.path.join(tiny_dir, name)
            (shutil.copytree if os.path.isdir(src) else shutil.copy)(src, partial / name)
    with pytest.raises(Exception):
        revenue.revenue_refresh(spark, str(partial))
