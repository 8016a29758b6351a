"""Sketch-based answers stay within their stated error against exact DuckDB results."""

from __future__ import annotations

import math

from farecast.plans import features, series
from farecast.plans.revenue import CONSOLIDATED_SQL
from tests.oracle import duckdb_for


def test_distinct_series_count_within_five_percent(spark, small_dir):
    got = series.distinct_series_count_approx(spark, small_dir).first()
    con = duckdb_for(small_dir)
    exact = con.execute(
        "SELECT count(*) FROM (SELECT DISTINCT source, destination, price_type, promocode, customer_type, "
        f"product_type, source_wind, destination_wind, source_humidity FROM ({CONSOLIDATED_SQL}))").fetchall()[0][0]
    rows = con.execute(f"SELECT count(*) FROM ({CONSOLIDATED_SQL})").fetchall()[0][0]
    assert abs(got["approx_series"] - exact) <= 0.05 * exact and got["rows"] == rows


def test_approximate_quartiles_are_near_rank_values(spark, small_dir):
    con = duckdb_for(small_dir)
    values = {}
    for ct, pt, v in con.execute(
            f"SELECT customer_type, product_type, CAST(revenue AS DOUBLE) FROM ({CONSOLIDATED_SQL}) "
            "WHERE revenue IS NOT NULL").fetchall():
        values.setdefault((ct, pt), []).append(v)
    for r in series.series_describe_approx(spark, small_dir).collect():
        vs = sorted(values.get((r["customer_type"], r["product_type"]), []))
        n = len(vs)
        assert r["n"] == n
        if n == 0:
            continue
        for p, got in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            exact_rank = p * (n - 1)
            ranks = [i for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(i - exact_rank) for i in ranks) <= max(0.01 * n, 1), (p, got)


def test_random_split_share(spark, small_dir):
    rows = features.random_split(spark, small_dir).collect()
    share = sum(r["split"] == "train" for r in rows) / len(rows)
    assert abs(share - 0.75) <= max(0.01, 2 / math.sqrt(len(rows)))
