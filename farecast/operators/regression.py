"""Boosted trees and the global additive regression with wind regressors, on MLlib."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farecast.functions.calendar import days_since_epoch
from farecast.operators.tsmodels import z_score
from farecast.session import materialize

# Humidity is never negative; a missing or NaN reading is sent to the trees as -1.
MISSING_FEATURE = -1.0


def filled(c: str) -> Column:
    """Humidity as the trees take it, in training and in scoring."""
    v = F.col(c).cast("double")
    return F.when(v.isNull() | F.isnan(v), F.lit(MISSING_FEATURE)).otherwise(v)


def tree_features(df: DataFrame, features) -> DataFrame:
    assembled = df.select("*", *[filled(c).alias(f"__f_{c}") for c in features])
    return VectorAssembler(inputCols=[f"__f_{c}" for c in features], outputCol="features").transform(assembled)


def train_gbt(df: DataFrame, features, label: str, rounds: int = 100, max_depth: int = 5, seed: int = 123):
    """Boosted regression trees, squared error; depth 5 bounds each tree to 32 leaves.

    Rows with equal features are first reduced to their mean label, weighted by their
    number. Squared error picks the same splits from these, and the boosting rounds scan
    each pair of readings once, however many rows share it.
    """
    labelled = df.where(F.col(label).isNotNull())
    groups = labelled.groupBy(*[filled(c).alias(f"__f_{c}") for c in features]).agg(
        F.avg(F.col(label).cast("double")).alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
    groups = materialize(groups, df.sparkSession, "tree_training_groups")
    data = VectorAssembler(inputCols=[f"__f_{c}" for c in features], outputCol="features").transform(groups)
    gbt = GBTRegressor(featuresCol="features", labelCol="label", weightCol="weight", maxIter=rounds, maxDepth=max_depth,
                       lossType="squared", seed=seed, cacheNodeIds=True, checkpointInterval=10)
    return gbt.fit(data)


def score_gbt(model: GBTRegressionModel, df: DataFrame, features) -> DataFrame:
    return model.transform(tree_features(df, features)).drop("features", *[f"__f_{c}" for c in features])


def rmse(df: DataFrame, y: str, yhat) -> Column:
    e = F.col(y).cast("double") - (F.col(yhat) if isinstance(yhat, str) else yhat)
    return F.sqrt(F.avg(e * e))


def _fourier(day: Column, period: float, order: int, tag: str) -> list[Column]:
    cols = []
    for k in range(1, order + 1):
        arg = day * F.lit(2 * math.pi * k / period)
        cols += [F.sin(arg).alias(f"__f_{tag}_sin{k}"), F.cos(arg).alias(f"__f_{tag}_cos{k}")]
    return cols


def additive_design(df: DataFrame, t0: float, span: float, n_changepoints: int = 25,
                    changepoint_range: float = 0.8, weekly_order: int = 3, yearly_order: int = 10,
                    regressors=()) -> tuple[DataFrame, list[str]]:
    """Trend hinges, weekly and yearly Fourier terms and regressors as plain columns."""
    day = days_since_epoch("ds").cast("double")
    t = (day - F.lit(t0)) / F.lit(span)
    cps = [changepoint_range * (i + 1) / (n_changepoints + 1) for i in range(n_changepoints)]
    cols = [t.alias("__t")] + [F.greatest(t - F.lit(c), F.lit(0.0)).alias(f"__cp{i}") for i, c in enumerate(cps)]
    cols += _fourier(day, 7.0, weekly_order, "weekly")
    cols += _fourier(day, 365.25, yearly_order, "yearly")
    cols += [F.col(r).cast("double").alias(f"__r_{r}") for r in regressors]
    out = df.select("*", *cols)
    return out, out.columns[len(df.columns):]


def fit_additive_regressors(train: DataFrame, regressors, label: str = "y", reg: float = 1e-4):
    """One additive model over all rows plus linear regressor terms; returns (model, spec)."""
    span_row = train.agg(F.min(days_since_epoch("ds")).alias("lo"), F.max(days_since_epoch("ds")).alias("hi")).first()
    t0, span = float(span_row["lo"]), float(max(span_row["hi"] - span_row["lo"], 1))
    design, names = additive_design(train, t0, span, regressors=regressors)
    data = VectorAssembler(inputCols=names, outputCol="features").transform(design).withColumn(
        "label", F.col(label).cast("double"))
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                          standardization=True)
    model = lr.fit(data)
    spec = {"t0": t0, "span": span, "names": names, "regressors": list(regressors),
            "sigma": float(model.summary.rootMeanSquaredError)}
    return model, spec


def predict_additive_regressors(model, spec: dict, df: DataFrame, width: float = 0.8) -> DataFrame:
    design, names = additive_design(df, spec["t0"], spec["span"], regressors=spec["regressors"])
    scored = model.transform(VectorAssembler(inputCols=names, outputCol="features").transform(design))
    half = z_score(width) * spec["sigma"]
    return (scored.withColumnRenamed("prediction", "yhat")
            .withColumn("yhat_lower", F.col("yhat") - F.lit(half))
            .withColumn("yhat_upper", F.col("yhat") + F.lit(half))
            .drop("features", *names))
