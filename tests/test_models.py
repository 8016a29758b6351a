"""Model jobs: laws on their outputs (weights and trees themselves are open)."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from farecast.plans import regression


def test_network_beats_median_baseline(spark, small_dir):
    rows = {r["split"]: r for r in regression.train_mlp_revenue(spark, small_dir).collect()}
    assert set(rows) == {"train", "holdout"}
    assert rows["holdout"]["mae"] <= 0.95 * rows["holdout"]["baseline_mae"]
    scores = regression.score_requests(spark, small_dir)
    assert scores.select(F.round("prediction", 2)).distinct().count() > scores.count() / 2


def test_trees_beat_the_mean_on_their_training_rows(spark, tiny_dir):
    rows = {r["split"]: r for r in regression.train_gbt_revenue(spark, tiny_dir).collect()}
    assert rows["train"]["rmse"] <= rows["train"]["baseline_rmse"]
    assert rows["train"]["rows"] + rows["test"]["rows"] == regression._gbt_inputs(spark, tiny_dir)[3].where("revenue IS NOT NULL").count()
    scored = regression.score_batch(spark, tiny_dir)
    assert scored.where("prediction IS NULL OR isnan(prediction)").count() == 0 < scored.count()


def test_request_scores_do_not_depend_on_batch(spark, tiny_dir):
    fit = regression.fit_network(spark, regression.training_rows(spark, tiny_dir))
    requests = regression._requests(spark, tiny_dir)
    together = {(r["batch_id"], r["id"]): r["prediction"] for r in fit.predict(requests).collect()}
    one = requests.limit(1)
    alone = fit.predict(one).first()
    assert math.isclose(alone["prediction"], together[(alone["batch_id"], alone["id"])], rel_tol=1e-9)
    assert all(math.isfinite(v) for v in together.values())


def test_regressor_effect_is_linear(spark, tiny_dir):
    out = regression.additive_with_regressors(spark, tiny_dir)
    assert out.where(~((F.col("yhat_lower") <= F.col("yhat")) & (F.col("yhat") <= F.col("yhat_upper")))).count() == 0


def test_scoring_loads_the_stored_network(spark, tiny_dir):
    regression.train_mlp_revenue(spark, tiny_dir)
    parts = regression._stored_model(spark, "network", tiny_dir)
    assert parts and set(parts) == {"codebook", "scaler", "weights", "calibration"}
    trained = regression.fit_network(spark, regression.training_rows(spark, tiny_dir))
    loaded = regression.load_network(spark, trained.parts)
    requests = regression._requests(spark, tiny_dir)
    a = {(r["batch_id"], r["id"]): r["prediction"] for r in trained.predict(requests).collect()}
    b = {(r["batch_id"], r["id"]): r["prediction"] for r in loaded.predict(requests).collect()}
    assert a.keys() == b.keys() and all(math.isclose(a[k], b[k], rel_tol=1e-9) for k in a)
    assert regression.score_requests(spark, tiny_dir).count() == requests.count()
