"""Revenue regression jobs: the dense network (next-year forecast, request scoring) and
boosted trees over the humidity feature table (training, batch scoring)."""

from __future__ import annotations

import json

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecast.operators import features as fops
from farecast.operators import calibration, network, regression
from farecast.operators.dedup import drop_all_duplicates
from farecast.operators.pricing import weather_override
from farecast.plans.feeds import wind_readings
from farecast.plans.inputs import TREE_COLUMNS, consolidated, rows_and_features_by_id, training_rows
from farecast.session import materialize, new_location, register_table, write_parquet
from farecast.sources.tables import read_source

MODEL_REGISTRY = "revenue_model_registry"
FEATURES = fops.MODEL_FEATURES


def _register_model(spark: SparkSession, kind: str, tables_dir: str, paths: dict) -> None:
    """Record where a trained model's parts were stored, for the scoring jobs to load."""
    row = spark.createDataFrame([(kind, tables_dir, json.dumps(paths))], "kind string, tables_dir string, parts string")
    location = write_parquet(row, spark, f"{MODEL_REGISTRY}_{kind}")
    if spark.catalog.tableExists(MODEL_REGISTRY):
        older = spark.table(MODEL_REGISTRY).where(~((F.col("kind") == kind) & (F.col("tables_dir") == tables_dir)))
        location = write_parquet(older.unionByName(spark.read.parquet(location)), spark, MODEL_REGISTRY)
    register_table(spark, MODEL_REGISTRY, location)


def _stored_model(spark: SparkSession, kind: str, tables_dir: str) -> dict | None:
    if not spark.catalog.tableExists(MODEL_REGISTRY):
        return None
    rows = spark.table(MODEL_REGISTRY).where((F.col("kind") == kind) & (F.col("tables_dir") == tables_dir)).collect()
    return json.loads(rows[0]["parts"]) if rows else None
INPUTS = [f"x_{c}" for c in FEATURES]
HUMIDITY = ["source_humidity", "destination_humidity"]


class NetworkFit:
    """A trained network with the codebook and scaler it was trained with."""

    def __init__(self, spark, codebook, params, weights, scale, split_rows, parts=None):
        self.spark, self.codebook, self.params = spark, codebook, params
        self.weights, self.scale = weights, scale
        self.split_rows = split_rows
        self.scored = None  # the split rows' revenue and prediction, once trained
        self.parts = parts or {}
        self.score = network.predictor(spark, weights, scale)

    def predict(self, df: DataFrame, year_shift: int = 0, column: str = "prediction") -> DataFrame:
        prepared = fops.model_inputs(df, self.codebook, self.params, year_shift=year_shift)
        return prepared.withColumn(column, self.score(*[F.col(c) for c in INPUTS])).drop(*INPUTS)

    def forecast(self, df: DataFrame, year_shift: int = 0) -> DataFrame:
        """Predictions calibrated so that their sums can be trusted."""
        scored = self.predict(df, year_shift, "__raw")
        return calibration.calibrated(scored, "__raw", self.spark.read.parquet(self.parts["calibration"]), "prediction").drop("__raw")


def fit_network(spark: SparkSession, rows: DataFrame, name: str = "revenue_network") -> NetworkFit:
    """Hold out the latest tenth; fit codebook, scaler, weights and calibration on the rest; store all four.

    The training rows are written once first: the cutoff search, the codebook, the
    scaler and the epochs all scan that copy instead of recomputing its plan.
    """
    rows = materialize(rows, spark, f"{name}_rows")
    split = fops.holdout_split(rows)
    train = split.where(F.col("split") == "train")
    codebook_path = write_parquet(fops.fit_codebook(train), spark, f"{name}_codebook")
    register_table(spark, f"{name}_codebook", codebook_path)
    codebook = spark.table(f"{name}_codebook")
    labels = [c for c in FEATURES if c not in fops.NUMERIC_FEATURES]
    scaler = fops.fit_scaler(fops.numeric_features(fops.encode_labels(train, codebook, labels)))
    scaler_path = write_parquet(scaler, spark, f"{name}_scaler")
    register_table(spark, f"{name}_scaler", scaler_path)
    params = fops.scaler_params(spark.table(f"{name}_scaler"))
    prepared = fops.model_inputs(fops.mask_labels(train, fops.ABSENT_FROM_REQUESTS), codebook, params)
    weights, scale = network.train(spark, prepared, INPUTS, "revenue", count=train.where(F.col("revenue").isNotNull()).count())
    weights_path = write_parquet(network.weights_table(spark, weights, scale, INPUTS), spark, f"{name}_weights")
    register_table(spark, f"{name}_weights", weights_path)
    fit = NetworkFit(spark, codebook, params, weights, scale, split,
                     parts={"codebook": codebook_path, "scaler": scaler_path, "weights": weights_path})
    fit.scored = materialize(fit.predict(split).select("split", "revenue", "prediction"), spark, f"{name}_scored")
    steps = calibration.fit_steps(fit.scored.where("split = 'train'"), "prediction", "revenue")
    fit.parts["calibration"] = write_parquet(steps, spark, f"{name}_calibration")
    register_table(spark, f"{name}_calibration", fit.parts["calibration"])
    return fit


def load_network(spark: SparkSession, parts: dict) -> NetworkFit:
    """A stored network with its codebook and scaler, as written by ``fit_network``."""
    codebook = spark.read.parquet(parts["codebook"])
    params = fops.scaler_params(spark.read.parquet(parts["scaler"]))
    weights, scale = network.load_weights(spark.read.parquet(parts["weights"]))
    return NetworkFit(spark, codebook, params, weights, scale, None, parts)


def stored_or_trained_network(spark: SparkSession, tables_dir: str) -> NetworkFit:
    """The network stored for these tables by ``train_mlp_revenue``, else a new one."""
    parts = _stored_model(spark, "network", tables_dir)
    if parts:
        return load_network(spark, parts)
    fit = fit_network(spark, training_rows(spark, tables_dir))
    _register_model(spark, "network", tables_dir, fit.parts)
    return fit


def network_report(fit: NetworkFit) -> DataFrame:
    """Rows, network MAE and median-baseline MAE per split."""
    scored = fit.scored or fit.predict(fit.split_rows)
    median = scored.where(F.col("split") == "train").agg(
        F.percentile_approx(F.col("revenue").cast("double"), 0.5, 100_000)).first()[0]
    y = F.col("revenue").cast("double")
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col("prediction") - y)).alias("mae"),
        F.avg(F.abs(y - F.lit(median))).alias("baseline_mae"),
    )


def train_mlp_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the network on the deduplicated rows; report MAE against the median baseline.

    Weights, codebook and scaler are stored as tables and recorded for scoring.
    """
    fit = fit_network(spark, training_rows(spark, tables_dir))
    _register_model(spark, "network", tables_dir, fit.parts)
    report = network_report(fit)
    register_table(spark, "revenue_network_report", write_parquet(report, spark, "revenue_network_report"))
    return spark.table("revenue_network_report")


def calibrate_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted, calibrated and actual mean revenue per split and tenth of the rows by prediction."""
    fit = fit_network(spark, training_rows(spark, tables_dir))
    _register_model(spark, "network", tables_dir, fit.parts)
    known = fit.predict(fit.split_rows.where(F.col("revenue").isNotNull()), column="predicted")
    scored = calibration.calibrated(known, "predicted", spark.read.parquet(fit.parts["calibration"]), "calibrated")
    scored = materialize(scored.select("split", F.col("revenue").cast("double").alias("actual"), "predicted", "calibrated"), spark, "calibrated_rows")
    return calibration.with_tenths(scored, "split", "predicted").groupBy("split", "tenth").agg(
        F.count(F.lit(1)).alias("rows"), *[F.avg(c).alias(c) for c in ("actual", "predicted", "calibrated")])


def next_year_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate, override wind with weather, train, and publish next-year FORECAST rows."""
    rows = weather_override(drop_all_duplicates(consolidated(spark, tables_dir)), wind_readings(spark, tables_dir))
    path = write_parquet(rows, spark, "next_year_training_rows")
    rows = spark.read.schema(rows.schema).parquet(path)
    fit = fit_network(spark, rows, "next_year_network")
    register_table(spark, "next_year_network_report",
                   write_parquet(network_report(fit), spark, "next_year_network_report"))
    forecast = fops.forecast_rows(fit.forecast(rows, year_shift=1))
    out = write_parquet(forecast, spark, "revenue_forecast_next_year")
    register_table(spark, "revenue_forecast_next_year", out)
    return spark.table("revenue_forecast_next_year")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fops.requests_from_updates(read_source(spark, tables_dir, "revenue_updates"))


def score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score UPSERT requests with the stored network and its training codebook and scaler."""
    fit = stored_or_trained_network(spark, tables_dir)
    scored = fit.predict(_requests(spark, tables_dir)).select("batch_id", "id", "prediction")
    register_table(spark, "scored_requests", write_parquet(scored, spark, "scored_requests"))
    return spark.table("scored_requests")


def _gbt_inputs(spark: SparkSession, tables_dir: str):
    rows, feats = rows_and_features_by_id(spark, tables_dir, columns=TREE_COLUMNS)
    cons = rows.select(*TREE_COLUMNS)
    _, conflicts = fops.keyed_features(cons, "id", "source_humidity")
    labels = cons.select("id", "destination_humidity", "revenue")
    return cons, feats, conflicts, fops.lookup_features(labels, feats, "id")


def fit_gbt(spark: SparkSession, tables_dir: str):
    """Train boosted trees on the seeded 75% split; store the model and its lookup spec."""
    cons, feats, conflicts, labelled = _gbt_inputs(spark, tables_dir)
    split = fops.hash_split(labelled, "id", seed=123).where(F.col("revenue").isNotNull())
    path = write_parquet(split, spark, "gbt_training_set")
    split = spark.read.schema(split.schema).parquet(path)
    model = regression.train_gbt(split.where(F.col("split") == "train"), HUMIDITY, "revenue")
    model_path = new_location(spark, "gbt_revenue_model")
    model.write().save(model_path)
    lookup = {"table": "source_humidity_features", "key": "id", "features": ["source_humidity"]}
    _register_model(spark, "gbt", tables_dir, {"model": model_path, "lookup": lookup})
    return GBTRegressionModel.load(model_path), split, cons, feats, conflicts


def gbt_report(model, split: DataFrame) -> DataFrame:
    scored = regression.score_gbt(model, split, HUMIDITY)
    mean = split.where(F.col("split") == "train").agg(F.avg(F.col("revenue").cast("double"))).first()[0]
    y = F.col("revenue").cast("double")
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg((F.col("prediction") - y) ** 2)).alias("rmse"),
        F.sqrt(F.avg((y - F.lit(mean)) ** 2)).alias("baseline_rmse"),
    )


def train_gbt_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees on the two humidity features; RMSE on the seeded train and test splits."""
    model, split, *_ = fit_gbt(spark, tables_dir)
    report = gbt_report(model, split)
    register_table(spark, "gbt_revenue_metrics", write_parquet(report, spark, "gbt_revenue_metrics"))
    return spark.table("gbt_revenue_metrics")


def _score_rows(model, cons: DataFrame, feats: DataFrame) -> DataFrame:
    rows = fops.lookup_features(cons.select("id", "destination_humidity"), feats, "id")
    return regression.score_gbt(model, rows, HUMIDITY).select("id", F.col("prediction").cast("double"))


def score_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every consolidated row with the stored trees, repeating the saved lookup.

    The trees stored for these tables by ``train_gbt_revenue`` are loaded when
    present; otherwise they are trained first.
    """
    parts = _stored_model(spark, "gbt", tables_dir)
    if parts:
        model = GBTRegressionModel.load(parts["model"])
        cons, feats, _, _ = _gbt_inputs(spark, tables_dir)
    else:
        model, _, cons, feats, _ = fit_gbt(spark, tables_dir)
    return _score_rows(model, cons, feats)


def gbt_revenue_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table, training set, seeded split, trees, test RMSE, and scored rows."""
    model, split, cons, feats, conflicts = fit_gbt(spark, tables_dir)
    register_table(spark, "source_humidity_features", write_parquet(feats, spark, "source_humidity_features"))
    register_table(spark, "source_humidity_conflicts", write_parquet(conflicts, spark, "source_humidity_conflicts"))
    register_table(spark, "gbt_revenue_metrics", write_parquet(gbt_report(model, split), spark, "gbt_revenue_metrics"))
    scored = _score_rows(model, cons, spark.table("source_humidity_features"))
    register_table(spark, "scored_revenue", write_parquet(scored, spark, "scored_revenue"))
    return spark.table("scored_revenue")


def additive_with_regressors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One additive model with both winds as regressors, trained on the earlier 90%, scoring the rest."""
    rows = fops.holdout_split(training_rows(spark, tables_dir))
    usable = rows.where(
        F.col("date_time").isNotNull() & F.col("revenue").isNotNull()
        & F.col("source_wind").isNotNull() & ~F.isnan("source_wind")
        & F.col("destination_wind").isNotNull() & ~F.isnan("destination_wind")
    ).select("id", F.col("date_time").alias("ds"), "source_wind", "destination_wind",
             F.col("revenue").cast("double").alias("y"), "split")
    model, spec = regression.fit_additive_regressors(usable.where(F.col("split") == "train"),
                                                     ["source_wind", "destination_wind"])
    held = usable.where(F.col("split") == "holdout")
    scored = regression.predict_additive_regressors(model, spec, held)
    return scored.select("id", "ds", "source_wind", "destination_wind", "yhat", "yhat_lower", "yhat_upper")


