"""Model jobs: trees recover a planted signal, cross-validation folds keep
training before testing, and the ensemble is the mean of the fold models."""

import numpy as np
from pyspark.sql import functions as F

from barlab.plans import models as M
from barlab.plans import splits

from conftest import sf_dir


def test_trees_recover_planted_signal(spark):
    # made-up rows for the test: the label is a noisy step function of x1
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 3))
    y = np.where(x[:, 0] > 0, 1.0, -1.0) + 0.1 * rng.normal(size=3000)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)], "x1 double, x2 double, x3 double, target double")
    model = M.gbt_pipeline(["x1", "x2", "x3"], rounds=20, step=0.3).fit(df)
    pred = model.transform(df).select("prediction", "target").toPandas()
    assert np.corrcoef(pred["prediction"], pred["target"])[0, 1] > 0.9


def test_folds_train_before_test(spark):
    rows = splits.labelled_training_rows(spark, sf_dir("sf0.01")).select("asset_id", "ts")
    tagged = splits.group_folds(rows, gap=1, trim=5)
    s = tagged.groupBy("fold", "role").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).collect()
    by = {(r.fold, r.role): r for r in s}
    for k in range(5):
        assert by[(k, "train")].hi < by[(k, "test")].lo


def test_cross_validate_ridge_runs_with_short_gap(spark):
    out = {r.split: r for r in M.cross_validate_ridge(spark, sf_dir("sf0.01"), gap=1, trim=5).collect()}
    assert set(out) == {f"fold_{k}" for k in range(5)} | {"holdout"}
    assert [out[f"fold_{k}"].n_train for k in range(5)] == sorted(out[f"fold_{k}"].n_train for k in range(5))


def test_ensemble_is_mean_of_folds(spark):
    _, _, holdout, models = M._cv_gbt_models(spark, sf_dir("sf0.01"), M.DEFAULT_LAYOUT, rounds=3, gap=1, trim=5)
    ens = M.ensemble_predictions(holdout, models).toPandas()
    folds = ens[[c for c in ens.columns if c.startswith("_fold")]]
    assert len(folds.columns) == 5
    assert np.allclose(ens["prediction"], folds.mean(axis=1))
    assert (ens["prediction"] <= folds.max(axis=1) + 1e-12).all() and (ens["prediction"] >= folds.min(axis=1) - 1e-12).all()


def test_boosted_trees_take_many_assets(spark):
    bars = spark.range(2_000).select((F.col("id") % 100).alias("asset_id"), F.rand(1).alias("x"), (F.col("id") % 100 % 2).cast("double").alias("target"))
    model = M.gbt_pipeline(["asset_id", "x"], rounds=1, step=1.0).fit(bars)
    assert model.transform(bars).agg(F.max(F.abs(F.col("prediction") - F.col("target")))).first()[0] < 0.5


def test_folds_are_read_without_moving_rows(spark):
    rows = splits.labelled_training_rows(spark, sf_dir("sf0.01")).select("asset_id", "ts").checkpoint()
    tagged, conditions = M._split_folds(rows, gap=1, trim=5)
    assert "Exchange" not in tagged._jdf.queryExecution().executedPlan().toString()
    columns = ["fold", "role", "asset_id", "ts"]
    want = sorted(map(tuple, splits.group_folds(rows, gap=1, trim=5).select(columns).collect()))
    assert want and sorted(map(tuple, tagged.select(columns).collect())) == want
    for fold, pair in enumerate(conditions):
        assert [rows.filter(c).count() for c in pair] == [sum(w[:2] == (fold, role) for w in want) for role in ("train", "test")]
    assert M._split_folds(rows.limit(3), gap=1, trim=5)[0].count() == 0


def test_training_rows_are_stored_as_columns(spark):
    before, _ = M._cv_frame(spark, sf_dir("sf0.001"), M.CV_INPUTS, M.DEFAULT_LAYOUT)
    plan = before._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan and "ExistingRDD" not in plan


def test_fits_get_a_part_per_core(spark):
    rows = spark.range(1_000).repartition(64)
    assert M.in_few_parts(rows).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
