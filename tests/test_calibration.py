"""Calibrated predictions: they rise with the prediction and sum to what was sold."""

import pytest
from pyspark.sql import functions as F

from farecast.operators import calibration
from farecast.plans import regression


def test_steps_rise_and_keep_the_sum(spark):
    rows = spark.range(5000).select((F.col("id") % 700).cast("double").alias("p"),
                                    (F.when(F.col("id") % 50 == 0, 4000.0).otherwise(F.col("id") % 700) + F.pmod(F.xxhash64("id"), F.lit(90))).alias("y"))
    got = calibration.calibrated(rows, "p", calibration.fit_steps(rows, "p", "y"), "c").cache()
    assert got.agg(F.sum("c")).first()[0] == pytest.approx(got.agg(F.sum("y")).first()[0])
    values = [r["c"] for r in got.groupBy("p").agg(F.first("c").alias("c"), F.countDistinct("c").alias("n")).where("n = 1").orderBy("p").collect()]
    assert len(values) == 700 and values == sorted(values) and values[0] < values[-1]
    flat = spark.createDataFrame([(1.0, 5.0), (1.0, 7.0), (1.0, None)], "p double, y double")
    assert {r["c"] for r in calibration.calibrated(flat, "p", calibration.fit_steps(flat, "p", "y"), "c").collect()} == {6.0}


def test_tenths_have_like_sizes(spark):
    rows = spark.range(1234).select((F.col("id") % 3).alias("g"), (F.pmod(F.xxhash64("id"), F.lit(97)) * F.when(F.col("id") % 2 == 0, 0).otherwise(1)).cast("double").alias("v"))
    few = spark.createDataFrame([(9, 1.0), (9, 2.0)], "g long, v double")
    got = calibration.with_tenths(rows.union(few), "g", "v").groupBy("g", "tenth").agg(F.count("v").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect()
    for group in (0, 1, 2, 9):
        own = sorted((r["tenth"], r["n"], r["low"], r["high"]) for r in got if r["g"] == group)
        sizes = [n for _, n, *_ in own]
        assert [t for t, *_ in own] == list(range(1, len(own) + 1)) and sizes == sorted(sizes, reverse=True) and sizes[0] - sizes[-1] <= 1
        assert all(a[3] <= b[2] for a, b in zip(own, own[1:])) and len(own) == min(10, sum(sizes))


@pytest.mark.parametrize("tables", ["tiny_dir", "odd_dir", "small_dir"])
def test_network_beats_the_median_and_its_sums_hold(spark, request, tables):
    folder = request.getfixturevalue(tables)
    tenths = regression.calibrate_forecast(spark, folder).collect()
    train = [r for r in tenths if r["split"] == "train"]
    assert len(tenths) == 20 and max(r["calibrated"] for r in train) == next(r["calibrated"] for r in train if r["tenth"] == 10)
    assert sum(r["rows"] * r["calibrated"] for r in train) == pytest.approx(sum(r["rows"] * r["actual"] for r in train), rel=0.03)
    fit = regression.load_network(spark, regression._stored_model(spark, "network", folder))
    fit.split_rows = regression.fops.holdout_split(regression.training_rows(spark, folder))
    report = {r["split"]: r for r in regression.network_report(fit).collect()}
    assert report["holdout"]["mae"] <= 0.95 * report["holdout"]["baseline_mae"]
    scored = fit.forecast(fit.split_rows.where("split = 'train' and revenue is not null")).withColumn("raw", F.col("revenue").cast("double"))
    total, actual = scored.agg(F.sum("prediction"), F.sum("raw")).first()
    assert total == pytest.approx(actual, rel=0.03)
