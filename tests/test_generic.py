"""Generic operators: per-series fits with failure capture, projection, type conformance."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql.types import  StructType

from farecast.operators import features, relational, series
from farecast.sources import catalog


def _slope(pdf):
    if pdf["ds"].nunique() < 2:
        raise ValueError("fewer than two distinct days")
    t = (pdf["ds"].values.astype("datetime64[D]") - np.datetime64("1970-01-01")).astype(float)
    slope, intercept = np.polyfit(t, pdf["y"].astype(float).to_numpy(), 1)
    return {"slope": float(slope), "intercept": float(intercept)}


def test_conform_types_is_lenient(spark):
    df = spark.createDataFrame([("1", "x"), ("n/a", "y")], "a string, b string")
    schema = StructType.fromDDL("a int, b string, c double")
    out = relational.conform_types(df, schema).collect()
    assert [r["a"] for r in out] == [1, None] and all(r["c"] is None for r in out)
    assert relational.project_columns(df, {"b": "label"}).columns == ["label"]


def test_table_helpers(spark):
    catalog.write_table(spark, spark.range(3), "helper_t")
    assert catalog.scan_table(spark, "helper_t").count() == 3
    assert catalog.create_table_as(spark, "SELECT id * 2 AS v FROM helper_t", "helper_u").count() == 3
    assert catalog.create_view(spark, "SELECT max(v) AS m FROM helper_u", "helper_v").first()["m"] == 4


def test_ingest_passes_options_to_the_source(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a;b\n1;x\n")
    rows = catalog.ingest_table(spark, "ingested_t", "csv", path=str(tmp_path / "in.csv"), sep=";", header=True)
    assert [tuple(r) for r in rows.collect()] == [("1", "x")]


def test_exact_quartiles_of_long_and_short_series(spark, monkeypatch):
    monkeypatch.setattr(series, "LONG_SERIES", 50)
    draw = np.random.default_rng(3)
    values = {"long": draw.lognormal(3, 2, 30_000).round(2), "ties": np.repeat([1.0, 2.0, 9.0], [700, 100, 201]),
              "short": draw.normal(size=6), None: np.array([4.0])}
    rows = [(k, "p", float(x)) for k, v in values.items() for x in v] + [("empty", "p", None), ("short", "p", None)]
    table = spark.createDataFrame(rows, "customer_type string, product_type string, revenue double").repartition(5)
    found = {r["customer_type"]: r for r in series.series_describe(table).collect()}
    for name, own in values.items():
        assert np.allclose([found[name][c] for c in ("p25", "p50", "p75")], np.quantile(own, [0.25, 0.5, 0.75]))
    assert found["empty"]["n"] == 0 and found["empty"]["p50"] is None


def test_holdout_of_the_latest_year(spark):
    times = [dt.datetime(2021, 12, 31, 23), dt.datetime(2022, 1, 1), dt.datetime(2022, 6, 1), None]
    table = spark.createDataFrame([(t,) for t in times], "date_time timestamp_ntz")
    assert [r["split"] for r in features.holdout_split(table, latest_year=True).collect()] == ["train", "holdout", "holdout", "train"]
