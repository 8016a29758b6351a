"""Calibration of predictions: a rising step function from prediction to mean actual value.

A model fitted for small typical errors predicts sums that are too low where a few values are
very large. Means of actual values over ranges of predictions correct this; isotonic
regression joins neighbouring ranges until a higher prediction never means less.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 1000
ENDS = (float("-inf"), float("inf"))


def _in_ranges(df: DataFrame, column: str, starts: list[float], output: str) -> DataFrame:
    """The number of the range that holds ``column``; ``starts`` are where all ranges but the first begin."""
    if not starts:
        return df.withColumn(output, F.lit(0.0))
    return Bucketizer(splits=[ENDS[0], *starts, ENDS[1]], inputCol=column, outputCol=output).transform(df)


def range_starts(df: DataFrame, column: str, ranges: int = RANGES) -> list[float]:
    """Where ranges with about equally many rows begin, each once; equal values are never parted."""
    cuts = df.agg(F.percentile_approx(column, [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0]
    return sorted(set(cuts or []))


def fit_steps(df: DataFrame, prediction: str, actual: str) -> DataFrame:
    """Steps ``start, value``: a prediction from ``start`` up to the next step stands for ``value``.

    Values are means of ``actual``, so their sum over ``df`` is that of ``actual``. Rows are
    reduced to at most a thousand ranges before the regression.
    """
    known = df.where(F.col(actual).isNotNull()).select(F.col(prediction).cast("double").alias("x"), F.col(actual).cast("double").alias("y"))
    starts = range_starts(known, "x")
    means = _in_ranges(known, "x", starts, "feature").groupBy("feature").agg(F.avg("y").alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
    means = means.persist()
    try:
        fitted = IsotonicRegression(featuresCol="feature", labelCol="label", weightCol="weight").fit(means).transform(means)
        steps = fitted.groupBy(F.col("prediction").alias("value")).agg(F.min("feature").cast("int").alias("range")).collect()
    finally:
        means.unpersist()
    rows = [(([ENDS[0], *starts])[s["range"]], s["value"]) for s in steps]
    return df.sparkSession.createDataFrame(rows, "start double, value double")


def calibrated(df: DataFrame, prediction: str, steps: DataFrame, output: str) -> DataFrame:
    """``df`` with the calibrated value of each prediction as ``output``."""
    rows = sorted(steps.collect())
    values = F.array(*[F.lit(r["value"]) for r in rows])
    found = _in_ranges(df, prediction, [r["start"] for r in rows[1:]], "__range")
    return found.withColumn(output, F.element_at(values, F.col("__range").cast("int") + 1)).drop("__range")


def with_tenths(df: DataFrame, group: str, by: str, parts: int = 10) -> DataFrame:
    """``df`` with ``tenth``: the rows of each group in order of ``by``, in parts that differ by one row at most.

    Rows are counted per range of values. Only ranges in which a part ends are put in order,
    so no group is sorted in one task.
    """
    ranged = _in_ranges(df, by, range_starts(df, by), "__range")
    counts = ranged.groupBy(group, "__range").agg(F.count(F.lit(1)).alias("__n"))
    upto = Window.partitionBy(group).orderBy("__range")
    places = counts.select(group, "__range", F.sum("__n").over(Window.partitionBy(group)).alias("__all"),
                           (F.sum("__n").over(upto) - F.col("__n")).alias("__before"), F.sum("__n").over(upto).alias("__last"))

    def part(place: Column) -> Column:
        """The part of the row at a 1-based place; the lower parts are the larger ones."""
        small, larger = F.floor(F.col("__all") / parts), F.col("__all") % parts
        in_larger = F.floor((place - 1) / (small + 1)) + 1
        return F.when(place <= larger * (small + 1), in_larger).otherwise(
            larger + F.floor((place - 1 - larger * (small + 1)) / F.greatest(small, F.lit(1))) + 1).cast("int")

    placed = ranged.join(F.broadcast(places), [group, "__range"])
    placed = placed.withColumn("__whole", part(F.col("__before") + 1) == part(F.col("__last")))
    whole = placed.where("__whole").withColumn("tenth", part(F.col("__last")))
    order = Window.partitionBy(group, "__range").orderBy(by)
    split = placed.where("not __whole").withColumn("tenth", part(F.col("__before") + F.row_number().over(order)))
    return whole.unionByName(split).select(*df.columns, "tenth")
