"""Return models: ridge and least squares from cross-products, boosted trees
with MLlib, their cross-validation, ensembles and diagnostics.

Linear fits are one aggregate plus a k-by-k solve; tree fits are distributed
``GBTRegressor`` fits.  Every trained model is stored with its ordered input
list under the storage root of the input folder, and scores are the
weighted Pearson correlation with the asset weights.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.operators import linear as LIN
from barlab.operators.boosting import boost
from barlab.operators import splits as SP
from barlab.operators import stats
from barlab.operators.series import DEFAULT_LAYOUT, SeriesLayout
from barlab.plans import features as FS
from barlab.plans.feature_tables import baseline_frame
from barlab.plans.splits import GAP_DAYS, HOLDOUT_TS, N_SPLITS, TRIM_ROWS
from barlab.session import free_shuffles, list_names, storage_root, stored
from barlab.sources.tables import attach_weights, distinct_bars, read_assets

BAR_INPUTS = ["trade_count", "open", "high", "low", "close", "volume", "vwap"]
HOLDOUT_INPUTS = BAR_INPUTS + ["weight"] + FS.SHADOW + FS.RATIO + FS.VOL_MARKET
CV_INPUTS = FS.RATIO + FS.WINDOW + FS.MARKET + FS.VOLATILITY + ["weight"]
BASELINE_INPUTS = ["vwap_log_return_5", "vwap_abs_log_return_1", "upper_shadow", "lower_shadow"]
RIDGE_ALPHA = 100.0
PURGE_ROWS = 43_201
SCORE_SCHEMA = "asset_id long, n long, wcorr double"
SPLIT_SCHEMA = "split string, n_train long, n_test long, wcorr double"
FIT_PARALLELISM = 8
LARGE_FIT_PARALLELISM = 2  # each fit keeps its own copy of most rows until it ends
FIT_PART_ROWS = 500_000


def in_few_parts(rows: DataFrame) -> DataFrame:
    """``rows`` in a part per core, or in two or more for each if these would be
    large, so that no core waits for others in any round of boosting.  In every
    round each part writes a histogram per input and tree node, so with many small
    parts these soon outgrow the rows."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(cores * max(1, math.ceil(rows.count() / (FIT_PART_ROWS * cores))))


def fit_many(jobs, parallelism: int = FIT_PARALLELISM):
    """Fit independent estimators concurrently: each fit is its own set of
    distributed Spark jobs, submitted from a small thread pool (as MLlib's
    tuning does with ``parallelism``).  ``jobs`` maps a key to a
    (pipeline, training frame) pair."""

    def fit(job):
        pipeline, rows = job
        model = pipeline.fit(in_few_parts(rows))
        free_shuffles(rows.sparkSession)
        return model

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(jobs)))) as pool:
        return dict(zip(jobs, pool.map(fit, jobs.values())))


def _model_dir(spark, data_dir, name):
    return f"{storage_root(spark, data_dir)}/models/{name}"


def save_inputs(spark: SparkSession, path: str, inputs) -> None:
    """Store a model's ordered input list next to it."""
    spark.createDataFrame([(i, c) for i, c in enumerate(inputs)], "position int, feature string").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{path}/inputs")


def load_inputs(spark: SparkSession, path: str):
    return [r["feature"] for r in spark.read.parquet(f"{path}/inputs").orderBy("position").collect()]


def labelled_features(spark: SparkSession, data_dir: str, inputs, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Feature rows with a label, computed on all bars before any split."""
    bars = attach_weights(distinct_bars(spark, data_dir), read_assets(spark, data_dir))
    wanted = [c for c in inputs if c not in ("asset_id",) and c not in FS.BASE[:8]]
    keep = [c for c in BAR_INPUTS + ["target", "weight"]]
    feats = FS.build_features(bars, [c for c in wanted if c not in keep], layout, keep=keep)
    rows = stored(feats.filter(F.col("target").isNotNull()))
    free_shuffles(spark)
    return rows


def score_per_asset(pred: DataFrame, assets: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Weighted correlation of prediction and target per asset, plus a pooled
    row with a NULL asset.  The weights come from the asset dimension."""
    w = pred.drop("weight").join(F.broadcast(assets.select("asset_id", "weight")), "asset_id", "left")
    per = stats.weighted_corr(w, prediction, "target", "weight", by=["asset_id"])
    pooled = stats.weighted_corr_value(w, prediction, "target", "weight").select(
        F.lit(None).cast("long").alias("asset_id"), "n", "wcorr"
    )
    n_test = pred.groupBy("asset_id").agg(F.count(F.lit(1)).alias("_rows"))
    per = n_test.join(per, "asset_id", "left").select("asset_id", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "wcorr")
    return per.unionByName(pooled)


def mean_fill(df: DataFrame, cols) -> DataFrame:
    """NULLs of each column replaced by its mean over ``df``'s rows.  The result is
    stored, as models' formulas over all columns would otherwise repeat the filling
    in every term and outgrow the planner's memory."""
    means = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return stored(df.withColumns({c: F.coalesce(F.col(c), F.lit(means[c]).cast("double")) for c in cols}))


def _purged_fit(train: DataFrame):
    """Roles 'fit', 'purged', 'valid' by position in (ts, asset_id) order."""
    return SP.purged_holdout_roles(train, 0.2, PURGE_ROWS)


# ---------------------------------------------------------------- ridge


def _ridge_holdout_parts(spark, data_dir, layout):
    feats = labelled_features(spark, data_dir, HOLDOUT_INPUTS, layout)
    filled = mean_fill(feats, HOLDOUT_INPUTS)
    train = filled.filter(F.col("ts") < HOLDOUT_TS)
    roles = _purged_fit(train)
    return filled, roles


def train_ridge_holdout(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Ridge regression (alpha 100, intercept unpenalized) of the target on
    29 scaled, mean-filled inputs, fitted on the purged fit rows; returns
    its coefficients on the standardized scale.  The model (coefficients,
    scaling and ordered inputs) is stored and its validation rows are
    scored per asset and pooled."""
    filled, roles = _ridge_holdout_parts(spark, data_dir, layout)
    fit = roles.filter(F.col("role") == "fit")
    models = LIN.fit_groups(fit, HOLDOUT_INPUTS, "target", alpha=RIDGE_ALPHA)
    if not models:
        return spark.createDataFrame([], "feature string, coef double")
    model = models[()]
    path = _model_dir(spark, data_dir, "ridge_holdout")
    _store_linear(spark, path, {"all": model})
    valid = LIN.predict_by_group(roles.filter(F.col("role") == "valid").withColumn("_g", F.lit(0)), {(0,): model}, "_g")
    score_per_asset(valid, read_assets(spark, data_dir)).write.mode("overwrite").parquet(f"{path}/validation_scores")
    return spark.createDataFrame(LIN.coefficient_rows(model), "feature string, coef double")


def _store_linear(spark, path, models):
    rows = []
    for key, m in models.items():
        for f, mean, scale, coef in zip(m["features"], m["mean"], m["scale"], m["coef"]):
            rows.append((str(key), f, float(mean), float(scale), float(coef)))
        rows.append((str(key), "(intercept)", 0.0, 1.0, float(m["intercept"])))
    spark.createDataFrame(rows, "model string, feature string, mean double, scale double, coef double").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{path}/coefficients")
    first = next(iter(models.values()))
    save_inputs(spark, path, first["features"])


def _cv_frame(spark, data_dir, inputs, layout):
    feats = labelled_features(spark, data_dir, inputs, layout)
    filled = mean_fill(feats, [c for c in inputs if c != "asset_id"])
    before = filled.filter(F.col("ts") < HOLDOUT_TS)
    holdout = filled.filter(F.col("ts") >= HOLDOUT_TS)
    return before, holdout


def _split_folds(before, gap: int = GAP_DAYS, trim: int = TRIM_ROWS):
    """Rows tagged with ``fold`` and ``role``, once per use, and each fold's
    conditions (train, test); no folds if the days can't hold them."""
    try:
        conditions = SP.fold_conditions(before, N_SPLITS, gap, trim)
    except ValueError:
        conditions = []
    known = F.col("asset_id").isNotNull()
    conditions = [(known & train, known & test) for train, test in conditions]
    tags = [F.when(on, F.struct(F.lit(k).alias("fold"), F.lit(role).alias("role"))) for k, pair in enumerate(conditions) for role, on in zip(("train", "test"), pair)]
    none = F.array().cast("array<struct<fold:int,role:string>>")
    tagged = before.select("*", F.inline(F.array_compact(F.array(*tags)) if tags else none))
    return tagged, conditions


def cross_validate_ridge(
    spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT, gap: int = GAP_DAYS, trim: int = TRIM_ROWS
) -> DataFrame:
    """Five-fold purged cross-validation of ridge models: one cross-product
    aggregate grouped by fold fits all five, each fold's test block is
    scored, and the holdout is scored by the mean of the five models."""
    inputs = [c for c in CV_INPUTS]
    before, holdout = _cv_frame(spark, data_dir, inputs, layout)
    tagged, _ = _split_folds(before, gap, trim)
    shift = {r: v for r, v in before.agg(*[F.avg(c).alias(c) for c in inputs + ["target"]]).first().asDict().items() if v is not None}
    models = LIN.fit_groups(tagged.filter(F.col("role") == "train"), inputs, "target", alpha=RIDGE_ALPHA, by=["fold"], shift=shift)
    if len(models) < N_SPLITS:
        return spark.createDataFrame([], SPLIT_SCHEMA)
    path = _model_dir(spark, data_dir, "ridge_cv")
    _store_linear(spark, path, {f"fold_{k[0]}": m for k, m in models.items()})
    oof = LIN.predict_by_group(tagged.filter(F.col("role") == "test"), models, "fold")
    oof.select("fold", "asset_id", "ts", "prediction").write.mode("overwrite").partitionBy("fold").parquet(f"{path}/oof")
    assets = read_assets(spark, data_dir)
    w = attach_weights(oof.drop("weight"), assets)
    per_fold = stats.weighted_corr(w, "prediction", "target", "weight", by=["fold"])
    counts = tagged.groupBy("fold").agg(
        F.count_if(F.col("role") == "train").alias("n_train"), F.count_if(F.col("role") == "test").alias("n_test")
    )
    folds = counts.join(per_fold, "fold", "left").select(
        F.concat(F.lit("fold_"), F.col("fold").cast("string")).alias("split"),
        F.col("n_train").cast("long"),
        F.col("n_test").cast("long"),
        "wcorr",
    )
    mean_pred = sum(LIN.predict_column(m) for m in models.values()) / float(len(models))
    hold = attach_weights(holdout.withColumn("prediction", mean_pred).drop("weight"), assets)
    hold_score = stats.weighted_corr_value(hold, "prediction", "target", "weight")
    n_fit = tagged.filter(F.col("role") == "train").select("asset_id", "ts").distinct().count()
    hold_row = hold_score.select(
        F.lit("holdout").alias("split"), F.lit(n_fit).cast("long").alias("n_train"), F.col("n").cast("long").alias("n_test"), "wcorr"
    )
    return folds.unionByName(hold_row)


def _baseline_rows(spark, data_dir, layout):
    bars = distinct_bars(spark, data_dir)
    rows = baseline_frame(bars, 1619827200, 1625011200, layout)
    rows = rows.na.fill(0.0, subset=BASELINE_INPUTS + ["target"])
    train = rows.filter(F.col("ts").between(1619827200, 1622332800))
    test = rows.filter(F.col("ts").between(1622505600, 1625011200))
    return train, test


def baseline_ols_per_asset(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per-asset least squares on the four gap-filled baseline inputs, trained
    on May 2021 and scored by Pearson correlation on June 2021."""
    train, test = _baseline_rows(spark, data_dir, layout)
    models = LIN.fit_groups(train, BASELINE_INPUTS, "target", alpha=0.0, by=["asset_id"])
    if not models:
        return spark.createDataFrame([], "asset_id long, n_train long, n_test long, corr double")
    pred = LIN.predict_by_group(test, models, "asset_id").filter(F.col("prediction").isNotNull())
    scores = pred.groupBy("asset_id").agg(F.count(F.lit(1)).alias("n_test"), stats.pearson("prediction", "target").alias("corr"))
    n_train = spark.createDataFrame([(k[0], int(m["n"])) for k, m in models.items()], "asset_id long, n_train long")
    return n_train.join(scores, "asset_id").select("asset_id", "n_train", F.col("n_test").cast("long"), "corr")


def multi_output_linear(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT, assets=(1, 6)) -> DataFrame:
    """Each of two assets predicted from both assets' baseline inputs, joined
    on the minutes both have; one shared cross-product table per output."""
    train, test = _baseline_rows(spark, data_dir, layout)
    a, b = assets

    def wide(df):
        parts = []
        for asset in (a, b):
            p = df.filter(F.col("asset_id") == asset).select(
                "ts", *[F.col(c).alias(f"{c}_{asset}") for c in BASELINE_INPUTS], F.col("target").alias(f"target_{asset}")
            )
            parts.append(p)
        return parts[0].join(parts[1], "ts")

    wtrain, wtest = wide(train), wide(test)
    inputs = [f"{c}_{x}" for x in (a, b) for c in BASELINE_INPUTS]
    rows = []
    for asset in (a, b):
        models = LIN.fit_groups(wtrain, inputs, f"target_{asset}", alpha=0.0)
        if not models:
            continue
        m = models[()]
        pred = wtest.withColumn("prediction", LIN.predict_column(m))
        s = pred.agg(F.count(F.lit(1)).alias("n_test"), stats.pearson("prediction", f"target_{asset}").alias("corr")).first()
        rows.append((asset, int(m["n"]), int(s["n_test"]), s["corr"]))
    return spark.createDataFrame(rows, "asset_id long, n_train long, n_test long, corr double")


# ---------------------------------------------------------------- trees


class AssetTrees(GBTRegressor):
    """Boosted trees with at least one bin for every asset, as a category needs."""

    def _fit(self, dataset: DataFrame):
        if "asset_idx" in dataset.columns:
            assets = dataset.schema["asset_idx"].metadata["ml_attr"]["vals"]
            self.setMaxBins(max(self.getMaxBins(), len(assets)))
        return super()._fit(dataset)


def gbt_pipeline(inputs, rounds: int, depth: int = 3, step: float = 0.05, subsample: float = 1.0, seed: int = 55):
    """StringIndexer (asset as a category), mean imputation, assembler and a
    squared-error boosted-tree regressor."""
    stages = []
    numeric = [c for c in inputs if c != "asset_id"]
    vec_inputs = [f"{c}__imp" for c in numeric]
    if "asset_id" in inputs:
        stages.append(StringIndexer(inputCol="asset_id", outputCol="asset_idx", handleInvalid="keep"))
        vec_inputs = ["asset_idx"] + vec_inputs
    stages.append(Imputer(inputCols=numeric, outputCols=[f"{c}__imp" for c in numeric], strategy="mean"))
    stages.append(VectorAssembler(inputCols=vec_inputs, outputCol="features", handleInvalid="keep"))
    gbt = AssetTrees(
        featuresCol="features",
        labelCol="target",
        predictionCol="prediction",
        maxIter=rounds,
        maxDepth=depth,
        stepSize=step,
        featureSubsetStrategy="0.5",
        subsamplingRate=subsample,
        seed=seed,
        maxBins=64,
        checkpointInterval=50,
    )
    stages.append(gbt)
    return Pipeline(stages=stages)


def assembled(roles: DataFrame, inputs, assets: DataFrame, known: str) -> tuple[PipelineModel, DataFrame]:
    """The steps before the trees, fitted on the rows that meet ``known``, and all
    rows as these steps leave them.  Rows are stored as vectors: a fit reads its
    rows several times and would fill and assemble all inputs every time."""
    prepare = Pipeline(stages=gbt_pipeline(inputs, 1).getStages()[:-1]).fit(roles.filter(known))
    rows = attach_weights(prepare.transform(roles).drop("weight"), assets)
    return prepare, stored(rows.select("role", "asset_idx", "features", "target", "weight"))


CURVE_SCHEMA = "round int, train_rmse double, valid_rmse double, train_wcorr double, valid_wcorr double, is_best boolean"


def train_gbt_holdout(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT, max_rounds: int = 1000, patience: int = 20) -> DataFrame:
    """One boosted-tree model for all assets on 30 inputs, scored on the date
    holdout per asset and pooled.  Training stops after ``patience`` rounds
    without gain on the purged validation tail and keeps the best round.  Stores
    the model, its inputs, its learning curve and the holdout predictions."""
    inputs = ["asset_id"] + HOLDOUT_INPUTS
    feats = labelled_features(spark, data_dir, inputs, layout)
    roles = _purged_fit(feats.filter(F.col("ts") < HOLDOUT_TS)).filter(F.col("role") != "purged")
    if roles.filter("role = 'fit'").isEmpty():
        return spark.createDataFrame([], SCORE_SCHEMA)
    assets = read_assets(spark, data_dir)
    prepare, rows = assembled(roles, inputs, assets, "true")
    gbt, scores = boost(in_few_parts(rows), gbt_pipeline(inputs, max_rounds).getStages()[-1], max_rounds, patience)
    path = _model_dir(spark, data_dir, "gbt_holdout")
    model = PipelineModel([*prepare.stages, gbt])
    model.write().overwrite().save(f"{path}/model")
    save_inputs(spark, path, inputs)
    score_of = lambda role, name: F.max(F.when(F.col("role") == role, F.col(name)))
    curve = scores.groupBy("round").agg(*(score_of(role, name).alias(f"{prefix}_{name}") for name in ("rmse", "wcorr") for role, prefix in (("fit", "train"), ("valid", "valid"))))
    curve = curve.withColumn("is_best", F.col("round") == gbt.getNumTrees)
    curve.select(*(c.split()[0] for c in CURVE_SCHEMA.split(", "))).coalesce(1).write.mode("overwrite").parquet(f"{path}/curve")
    pred = model.transform(feats.filter(F.col("ts") >= HOLDOUT_TS)).select("asset_id", "ts", "target", "prediction")
    pred.write.mode("overwrite").parquet(f"{path}/holdout_predictions")
    return score_per_asset(spark.read.parquet(f"{path}/holdout_predictions"), assets)


def learning_curve(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Training and validation error and weighted correlation after each
    boosting round of the stored holdout model, with the best round flagged.
    The model is trained first if none is stored."""
    path = f"{_model_dir(spark, data_dir, 'gbt_holdout')}/curve"
    if not list_names(spark, f"{path}/_SUCCESS"):
        train_gbt_holdout(spark, data_dir, layout)
    if not list_names(spark, f"{path}/_SUCCESS"):  # too few rows to fit any
        return spark.createDataFrame([], CURVE_SCHEMA)
    return spark.read.schema(CURVE_SCHEMA).parquet(path)


def _cv_gbt_models(spark, data_dir, layout, rounds=100, gap=GAP_DAYS, trim=TRIM_ROWS):
    inputs = ["asset_id"] + CV_INPUTS
    before, holdout = _cv_frame(spark, data_dir, inputs, layout)
    tagged, conditions = _split_folds(before, gap, trim)
    jobs = {k: (gbt_pipeline(inputs, rounds), before.filter(train)) for k, (train, _) in enumerate(conditions)}
    return inputs, tagged, holdout, fit_many(jobs, LARGE_FIT_PARALLELISM) if jobs else {}


def cross_validate_gbt(
    spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT, rounds: int = 100, gap: int = GAP_DAYS, trim: int = TRIM_ROWS
) -> DataFrame:
    """Five-fold purged cross-validation of boosted trees (100 rounds each):
    out-of-fold predictions stored by fold, each fold model stored with its
    inputs, per-fold scores and the holdout scored by the fold mean."""
    inputs, tagged, holdout, models = _cv_gbt_models(spark, data_dir, layout, rounds, gap, trim)
    if not models:
        return spark.createDataFrame([], SPLIT_SCHEMA)
    path = _model_dir(spark, data_dir, "gbt_cv")
    assets = read_assets(spark, data_dir)
    oof_parts = []
    for k, m in models.items():
        m.write().overwrite().save(f"{path}/fold_{k}")
        test = tagged.filter((F.col("fold") == k) & (F.col("role") == "test"))
        p = m.transform(test).select("fold", "asset_id", "ts", "target", "prediction")
        oof_parts.append(p)
    save_inputs(spark, path, inputs)
    oof = oof_parts[0]
    for p in oof_parts[1:]:
        oof = oof.unionByName(p)
    oof.write.mode("overwrite").partitionBy("fold").parquet(f"{path}/oof")
    oof = spark.read.parquet(f"{path}/oof")
    per_fold = stats.weighted_corr(attach_weights(oof, assets), "prediction", "target", "weight", by=["fold"])
    counts = tagged.groupBy("fold").agg(
        F.count_if(F.col("role") == "train").alias("n_train"), F.count_if(F.col("role") == "test").alias("n_test")
    )
    folds = counts.join(per_fold, "fold", "left").select(
        F.concat(F.lit("fold_"), F.col("fold").cast("string")).alias("split"),
        F.col("n_train").cast("long"),
        F.col("n_test").cast("long"),
        "wcorr",
    )
    ens = ensemble_predictions(holdout, models)
    score = stats.weighted_corr_value(attach_weights(ens.drop("weight"), assets), "prediction", "target", "weight")
    n_train = tagged.filter(F.col("role") == "train").select("asset_id", "ts").distinct().count()
    hold = score.select(F.lit("holdout").alias("split"), F.lit(n_train).cast("long").alias("n_train"), F.col("n").cast("long").alias("n_test"), "wcorr")
    return folds.unionByName(hold)


def ensemble_predictions(rows: DataFrame, models) -> DataFrame:
    """Mean of the fold models' predictions per row (never the last alone)."""
    frame = rows
    names = []
    for k, m in models.items():
        frame = m.transform(frame).withColumnRenamed("prediction", f"_fold{k}")
        frame = frame.drop("features", "asset_idx", *[c for c in frame.columns if c.endswith("__imp")])
        names.append(f"_fold{k}")
    mean = sum(F.col(n) for n in names) / float(len(names))
    return frame.withColumn("prediction", mean)


def ensemble_folds(
    spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT, rounds: int = 100, gap: int = GAP_DAYS, trim: int = TRIM_ROWS
) -> DataFrame:
    """Holdout predictions as the mean of the five cross-validation models."""
    _, _, holdout, models = _cv_gbt_models(spark, data_dir, layout, rounds, gap, trim)
    if not models:
        return spark.createDataFrame([], "asset_id long, ts long, prediction double")
    return ensemble_predictions(holdout, models).select("asset_id", "ts", "prediction")


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    layout: SeriesLayout = DEFAULT_LAYOUT,
    rounds: int = 100,
    top: int = 20,
    gap: int = GAP_DAYS,
    trim: int = TRIM_ROWS,
) -> DataFrame:
    """The inputs with the largest median gain share across the five
    cross-validation models."""
    inputs, _, _, models = _cv_gbt_models(spark, data_dir, layout, rounds, gap, trim)
    if not models:
        return spark.createDataFrame([], "rank int, feature string, median_importance double")
    names = inputs
    rows = []
    for k, m in models.items():
        imp = m.stages[-1].featureImportances.toArray()
        for name, v in zip(names, imp):
            rows.append((k, name, float(v)))
    imp = spark.createDataFrame(rows, "fold int, feature string, importance double")
    med = imp.groupBy("feature").agg(F.median("importance").alias("median_importance"))
    from pyspark.sql import Window

    w = Window.orderBy(F.col("median_importance").desc(), F.col("feature").asc())
    return med.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top).select(
        "rank", "feature", "median_importance"
    )


def tune_gbt(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT, rounds: int = 50) -> DataFrame:
    """Grid search of tree depth and learning rate on the purged holdout
    split over all stored features; one row per trial, best flagged."""
    inputs = ["asset_id"] + [c for c in FS.ALL_FEATURES if c not in ("datetime", "target")]
    feats = labelled_features(spark, data_dir, inputs, layout)
    roles = _purged_fit(feats.filter(F.col("ts") < HOLDOUT_TS)).filter("role != 'purged'")
    if roles.filter("role = 'fit'").isEmpty() or roles.filter("role = 'valid'").isEmpty():
        return spark.createDataFrame([], "trial int, max_depth int, step_size double, valid_rmse double, valid_wcorr double, is_best boolean")
    _, rows = assembled(roles, inputs, read_assets(spark, data_dir), "role = 'fit'")
    fit, valid = rows.filter("role = 'fit'"), rows.filter("role = 'valid'")
    trials = []
    grid = [(d, s) for d in (2, 3) for s in (0.05, 0.1)]
    trees = {i: gbt_pipeline(inputs, rounds, depth=d, step=st).getStages()[-1] for i, (d, st) in enumerate(grid)}
    fitted = fit_many({i: (t, fit) for i, t in trees.items()}, 1)  # all inputs of most rows are kept during a fit
    for i, (d, s) in enumerate(grid):
        m = fitted[i]
        p = m.transform(valid)
        rmse = p.agg(F.sqrt(F.avg((F.col("prediction") - F.col("target")) ** 2))).first()[0]
        wc = stats.weighted_corr_value(p, "prediction", "target", "weight").first()["wcorr"]
        trials.append((i, d, s, rmse, wc))
    best = max(range(len(trials)), key=lambda j: -1e9 if trials[j][4] is None else trials[j][4])
    return spark.createDataFrame(
        [t + (j == best,) for j, t in enumerate(trials)],
        "trial int, max_depth int, step_size double, valid_rmse double, valid_wcorr double, is_best boolean",
    )


def train_gbt_per_asset(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT, rounds: int = 50) -> DataFrame:
    """One boosted-tree model per asset on raw-price model features (rows
    with any NULL dropped), scored per asset and pooled on the holdout."""
    feats = attach_weights(distinct_bars(spark, data_dir), read_assets(spark, data_dir))
    mf = FS.build_features(feats, FS.MODEL_FEATURES, layout)
    inputs = [c for c in mf.columns if c not in ("asset_id", "ts", "target")]
    complete = stored(mf.na.drop(how="any"))
    free_shuffles(spark)
    train_all = complete.filter(F.col("ts") < HOLDOUT_TS)
    test_all = complete.filter(F.col("ts") >= HOLDOUT_TS)
    ids = sorted(r["asset_id"] for r in train_all.select("asset_id").distinct().collect())
    path = _model_dir(spark, data_dir, "gbt_per_asset")
    jobs = {a: (gbt_pipeline(inputs, rounds, depth=3, subsample=0.5), train_all.filter(F.col("asset_id") == a)) for a in ids}
    fitted = fit_many(jobs)
    preds = []
    for a in ids:
        m = fitted[a]
        m.write().overwrite().save(f"{path}/asset_{a}")
        preds.append(m.transform(test_all.filter(F.col("asset_id") == a)).select("asset_id", "ts", "target", "prediction"))
    save_inputs(spark, path, inputs)
    if not preds:
        return spark.createDataFrame([], SCORE_SCHEMA)
    allp = preds[0]
    for p in preds[1:]:
        allp = allp.unionByName(p)
    return score_per_asset(allp, read_assets(spark, data_dir))


def load_asset_models(spark: SparkSession, data_dir: str):
    """The stored per-asset models and their ordered inputs; none if no model
    was stored yet."""
    path = _model_dir(spark, data_dir, "gbt_per_asset")
    if not list_names(spark, f"{path}/inputs/_SUCCESS"):
        return {}, []
    inputs = load_inputs(spark, path)
    models = {}
    for name in list_names(spark, f"{path}/asset_*"):
        if name[len("asset_") :].isdigit():
            models[int(name.split("_")[1])] = PipelineModel.load(f"{path}/{name}")
    return models, inputs

