"""Learned-model jobs per borough (and per borough and ride type, and per zone): trees,
boosting, neural network, additive model, residual correction, tuning, explanations and
the full model comparison."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.ml.feature import OneHotEncoder
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.operators import evaluation as E
from tripcast.operators import forecasting as M
from tripcast.operators import models as L
from tripcast.operators import tree_ensembles as T
from tripcast.operators import tuning as U
from tripcast.operators.features import CALENDAR_COLUMNS, HOUR_AHEAD_LAGS, PER_TYPE_LAGS, STAT_COLUMNS
from tripcast.plans.modelling import (
    CUTOFF, FEATURE_NAMES, KEYS, RIDGE, START, Run, average_rows, log_run, naive_rows, ridge_model,
)
from tripcast.plans.workspace import cut_lineage, job_dir, lasting_dir

DT_NAME, RF_NAME, GBT_NAME, NN_NAME = "Decision Tree", "Random Forest", "Boosted Trees", "Neural Network"
ADDITIVE_NAME = "Additive Trend + Seasonality"
VALIDATION_HOURS = 336
VALIDATION_START = (dt.datetime.fromisoformat(CUTOFF) - dt.timedelta(hours=VALIDATION_HOURS)).isoformat()


# settings of the tree ensembles unless a job tunes them
FOREST = {"trees": 300, "depth": 6}
BOOSTED = {"rounds": 300, "rate": 0.1, "depth": 5}


def model_input(run: Run) -> DataFrame:
    return run.scaled.withColumnRenamed("num_txns_all", "y")


def decision_tree(run: Run, max_depth: int = 10, min_leaf: int = 1):
    return L.fit_per_series(model_input(run), KEYS, lambda: DecisionTreeRegressor(
        labelCol="y", maxDepth=max_depth, minInstancesPerNode=min_leaf, maxBins=64, seed=42), DT_NAME)


def random_forest(run: Run) -> DataFrame:
    return T.forest_forecast(model_input(run), KEYS, RF_NAME, **FOREST)


def boosted_trees(run: Run) -> DataFrame:
    return T.boosted_forecast(model_input(run), KEYS, GBT_NAME, **BOOSTED)


def decision_tree_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Regression tree per borough (depth 10, one train row per leaf at least, seed 42)."""
    return decision_tree(Run(spark, root))[0]


def random_forest_forecast(spark: SparkSession, root: str) -> DataFrame:
    """300-tree random forest per borough (depth 6, all features per split, bootstrap)."""
    return random_forest(Run(spark, root))


def boosted_trees_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted trees per borough: 300 rounds of squared-error boosting."""
    return boosted_trees(Run(spark, root))


def feature_importance(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ten most important features of each borough's random forest."""
    imp = T.forest_importances(model_input(Run(spark, root)), KEYS, FEATURE_NAMES, trees=300, depth=6, top=top)
    return imp.select(*KEYS, F.lit(RF_NAME).alias("model"), "rank", "feature", "importance")


def neural(run: Run):
    return L.neural_forecast(model_input(run), KEYS)


def neural_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Feed-forward ReLU network per borough on the scaled features."""
    return neural(Run(spark, root))


def additive(run: Run, alpha: float = 1.0, cutoff=CUTOFF) -> DataFrame:
    """The additive model of each borough's total demand."""
    return additive_rows(run.feature_table.withColumnRenamed("num_txns_all", "y"), KEYS, alpha, cutoff)


def additive_rows(features: DataFrame, keys: list[str], alpha: float = 1.0, cutoff=CUTOFF) -> DataFrame:
    """Trend with changepoints, daily/weekly/yearly Fourier seasonality and the weekly lag
    mean as regressor, fitted per series by penalised least squares on every complete
    hour before the cutoff, forecasting every hour."""
    s = features.select(*keys, "timestamp_hour", "y", "rolling_avg_w1_w4_lags")
    lo = s.agg(F.min("timestamp_hour")).first()[0]
    span = (dt.datetime.fromisoformat(cutoff) - lo).total_seconds() / 3600.0
    d = s.withColumn("split", F.when(F.col("timestamp_hour") < F.lit(cutoff).cast("timestamp_ntz"), "train").otherwise("test"))
    d = d.withColumn("fv", L.additive_design(d, lo, span, regressors=["rolling_avg_w1_w4_lags"]))
    d = d.where(F.col("rolling_avg_w1_w4_lags").isNotNull())
    coefs = M.ridge_fit(d.where(F.col("split") == "train"), keys, alpha)
    pred = M.linear_predict(d, coefs, keys)
    return pred.where(F.col("timestamp_hour") >= F.lit(START).cast("timestamp_ntz")).select(
        *keys, "timestamp_hour", "split", F.lit(ADDITIVE_NAME).alias("model"), "y", "yhat")


def additive_forecast(spark: SparkSession, root: str) -> DataFrame:
    return additive(Run(spark, root))


def validation_rows(rows: DataFrame, cutoff=CUTOFF, hours: int = VALIDATION_HOURS) -> DataFrame:
    c = F.lit(cutoff).cast("timestamp_ntz")
    return rows.where((F.col("timestamp_hour") >= c - F.make_dt_interval(F.lit(0), F.lit(hours)))
                      & (F.col("timestamp_hour") < c) & F.col("yhat").isNotNull())


def garch_correction(base: DataFrame, held_out: DataFrame, orders=None, keys=KEYS):
    """Fit GARCH orders (20 seeded ones up to 30 by default) to each series' validation residuals, keep the least AIC, and
    shift every forecast by that model's one-step mean; returns (rows, chosen fits).

    ``held_out`` are forecasts of the same model trained only on hours before the
    validation weeks, so the residuals are those of hours that it has not seen."""
    resid = validation_rows(held_out).select(*keys, "timestamp_hour", (F.col("y") - F.col("yhat")).alias("e"))
    fits = L.garch_grid(resid, keys, orders or L.garch_orders())
    best = fits.groupBy(*keys).agg(F.min_by(F.struct("p", "q", "mu", "next_variance", "aic"), F.struct("aic", "p", "q")).alias("b"))
    best = cut_lineage(best.select(*keys, "b.*"))
    j = base.join(best, keys, "left")
    rows = j.select(*keys, "timestamp_hour", "split", F.concat(F.col("model"), F.lit(" + GARCH")).alias("model"), "y",
                    (F.col("yhat") + F.coalesce(F.col("mu"), F.lit(0.0))).alias("yhat"),
                    F.col("next_variance").alias("variance_forecast"))
    return rows, best


def garch_residual_correction(spark: SparkSession, root: str) -> DataFrame:
    """GARCH correction of the additive model's forecasts, fitted on validation residuals."""
    run = Run(spark, root)
    rows, _ = garch_correction(additive(run), additive(run, cutoff=VALIDATION_START))
    return rows


# ---------------------------------------------------------------------------------------
# Seeded search over model settings


SEARCHED = {U.RIDGE: RIDGE, U.TREE: DT_NAME, U.BOOSTED: GBT_NAME}


def hyperparameter_search(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Tuned forecasts of every train and test hour per borough and model.

    100 ridge penalties, 100 tree sizes and 60 boosting rates are tried on the two weeks
    before the cutoff (never the test month). The best setting of each kind is fitted again
    on all train hours; its forecasts carry the settings and their validation error. All
    trials are stored in a table of their own.
    """
    data = model_input(Run(spark, root))
    path = job_dir(spark, "hyperparameter_trials")
    U.try_settings(data, KEYS, U.draw_trials(seed=seed), VALIDATION_START).write.parquet(path)
    best = cut_lineage(U.best_settings(spark.read.parquet(path), KEYS))
    name = F.create_map(*[F.lit(x) for pair in SEARCHED.items() for x in pair])[F.col("kind")]
    return (U.refit_forecast(data, KEYS, best).join(best, [*KEYS, "kind"])
            .select(*KEYS, "timestamp_hour", "split", name.alias("model"), F.col("setting").alias("params"), "val_rmse", "y", "yhat"))


# ---------------------------------------------------------------------------------------
# Explanations


def shap_explanations(spark: SparkSession, root: str) -> DataFrame:
    """Exact Shapley contribution of every feature to each train hour's regression-tree
    forecast, per borough, with the borough's expected prediction as base value."""
    run = Run(spark, root)
    _, models = decision_tree(run)
    base = job_dir(spark, "tree_models")
    tables = {key: L.tree_nodes(m, os.path.join(base, "_".join(key)), spark) for key, m in models.items()}
    train = run.scaled.where(F.col("split") == "train")
    return L.shap_rows(train, KEYS, tables, FEATURE_NAMES)


def shap_top_features(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The features with the largest mean absolute Shapley contribution per borough."""
    return top_shap_features(shap_explanations(spark, root), top)


def top_shap_features(phi: DataFrame, top: int = 10) -> DataFrame:
    """Features with the largest mean absolute contribution per borough."""
    m = phi.groupBy(*KEYS, "feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))
    w = Window.partitionBy(*KEYS).orderBy(F.col("mean_abs_phi").desc(), "feature")
    return m.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)


# ---------------------------------------------------------------------------------------
# Full comparisons


def model_forecasts(run: Run) -> DataFrame:
    """Every forecaster's rows for the total series of each borough."""
    parts = [
        naive_rows(run.total_series),
        average_rows(run.feature_table),
        run.ridge[0],
        decision_tree(run)[0],
        cut_lineage(random_forest(run)),
        cut_lineage(boosted_trees(run)),
        neural(run),
    ]
    add = cut_lineage(additive(run))
    parts += [add, garch_correction(add, additive(run, cutoff=VALIDATION_START))[0].drop("variance_forecast")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p.select(*KEYS, "timestamp_hour", "split", "model", "y", "yhat"))
    return out


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Split, scale, fit the baselines and learned models, forecast the test month, and
    report and store RMSE, MAPE, MASE and MAE per borough and model."""
    run = Run(spark, root)
    aligned = cut_lineage(E.align(model_forecasts(run), run.total_series, KEYS))
    board = cut_lineage(E.leaderboard(aligned, KEYS))
    out = job_dir(spark, "model_leaderboard")
    board.repartition("PUBorough").write.mode("overwrite").option("header", True).partitionBy("PUBorough").csv(out)
    return board


def ride_type_forecasts(feats: DataFrame, trees: int = 300, rounds: int = 300) -> DataFrame:
    """Every forecaster's rows for each borough and ride-type series of a feature table.

    The models and settings are those of the comparison of total series; each model fits
    all series as groups of one job.
    """
    keys = ["PUBorough", "ride_type"]
    split = M.time_split(feats.withColumnRenamed("y", "num_txns_all"), START, CUTOFF)
    z = cut_lineage(M.standardize(split.withColumn("fv", M.feature_vector()), keys, len(CALENDAR_COLUMNS) + len(PER_TYPE_LAGS) + len(STAT_COLUMNS)))
    zi = z.withColumnRenamed("num_txns_all", "y")
    coefs = M.ridge_fit(zi.where(F.col("split") == "train"), keys, 10.0)
    ridge = M.linear_predict(zi, coefs, keys).select(*keys, "timestamp_hour", "split", F.lit(RIDGE).alias("model"), "y", "yhat")
    series = feats.select(*keys, "timestamp_hour", "y")
    naive = M.label_split(M.seasonal_naive(series, keys, 168), START, CUTOFF).select(
        *keys, "timestamp_hour", "split", F.lit("Naive (W-1)").alias("model"), "y", "yhat")
    avg = M.label_split(feats, START, CUTOFF).select(*keys, "timestamp_hour", "split", F.lit("Moving Average (W1-W4)").alias("model"),
                                                    "y", F.col("rolling_avg_w1_w4_lags").alias("yhat"))
    add = cut_lineage(additive_rows(feats, keys))
    parts = [
        avg,
        ridge,
        # one round at full rate is a single regression tree
        T.boosted_forecast(zi, keys, DT_NAME, rounds=1, rate=1.0, depth=10),
        cut_lineage(T.forest_forecast(zi, keys, RF_NAME, trees, depth=6)),
        cut_lineage(T.boosted_forecast(zi, keys, GBT_NAME, rounds, rate=0.1, depth=5)),
        L.neural_forecast(zi, keys),
        add,
        garch_correction(add, additive_rows(feats, keys, cutoff=VALIDATION_START), keys=keys)[0].drop("variance_forecast"),
    ]
    out = naive
    for p in parts:
        out = out.unionByName(p)
    return out


def ride_type_model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """The full model comparison for every borough and ride-type series in one job."""
    from tripcast.plans.features import per_type_feature_table

    keys = ["PUBorough", "ride_type"]
    feats = cut_lineage(per_type_feature_table(spark, root))
    aligned = cut_lineage(E.align(ride_type_forecasts(feats), feats.select(*keys, "timestamp_hour", "y"), keys))
    board = cut_lineage(E.leaderboard(aligned, keys))
    out = job_dir(spark, "ride_type_leaderboard")
    board.repartition("PUBorough").write.mode("overwrite").option("header", True).partitionBy("PUBorough").csv(out)
    return board


def pooled_zone_forecast(spark: SparkSession, root: str, cutoff=CUTOFF) -> DataFrame:
    """One ridge-penalised linear model over all pickup-zone series with the zone one-hot
    encoded, trained on zone features before the cutoff, forecasting every zone's test month.

    Inputs are the calendar columns, the zone's lags and lag statistics (NULL lags as 0
    with a missing-lag indicator); MLlib fits it from normal equations accumulated in one
    distributed pass.
    """
    from tripcast.plans.features import zone_features

    f = cut_lineage(zone_features(spark, root))
    c = F.lit(cutoff).cast("timestamp_ntz")
    d = f.withColumn("split", F.when(F.col("timestamp_hour") < c, "train").otherwise("test"))
    d = d.where(F.col("timestamp_hour") >= F.lit(START).cast("timestamp_ntz"))
    missing = F.size(F.filter("lags", lambda x: x.isNull())).cast("double")
    vec = F.concat(F.array(*[F.coalesce(F.col(x).cast("double"), F.lit(0.0)) for x in CALENDAR_COLUMNS]),
                   F.transform("lags", lambda x: F.coalesce(x, F.lit(0.0))),
                   F.array(*[F.coalesce(F.col(x), F.lit(0.0)) for x in STAT_COLUMNS]), F.array(missing))
    d = d.withColumn("num", array_to_vector(vec))
    zones = d.select("PULocationID").distinct()
    # one index per zone; the zone list is bounded by the zone id space, so it is broadcast
    idx = zones.select("PULocationID", (F.dense_rank().over(Window.orderBy("PULocationID")) - 1).cast("double").alias("zone_index"))
    d = d.join(F.broadcast(idx), "PULocationID")
    enc = OneHotEncoder(inputCols=["zone_index"], outputCols=["zone_vec"], dropLast=False).fit(d)
    d = enc.transform(d)
    d = VectorAssembler(inputCols=["num", "zone_vec"], outputCol="features").transform(d)
    d = cut_lineage(d.select("PULocationID", "timestamp_hour", "split", "y", "features"))
    # normal equations: one distributed pass accumulates X'X and X'y (a few hundred inputs)
    lr = LinearRegression(labelCol="y", featuresCol="features", regParam=1e-3, elasticNetParam=0.0,
                          standardization=True, solver="normal")
    model = lr.fit(d.where(F.col("split") == "train"))
    pred = model.transform(d.where(F.col("split") == "test"))
    return pred.select("PULocationID", "timestamp_hour", "split", F.lit("Pooled Zone Ridge").alias("model"),
                       "y", F.col("prediction").alias("yhat"))


def hour_ahead_boosted_experiment(spark: SparkSession, root: str, trials: int = 100, rounds: int = 300, log_path: str | None = None) -> DataFrame:
    """Boosted trees on the hour-ahead feature table, with the rate tuned per borough.

    Rates are tried on the two weeks before the cutoff; the best one is fitted again on all
    train hours and scored on the test month. The trees and their importances are stored,
    and the run is added to the experiment log of the data root (or at ``log_path``).
    Returns the test-month metrics and the chosen rate per borough.
    """
    from tripcast.plans.features import feature_table_hour_ahead

    names = M.feature_names(HOUR_AHEAD_LAGS)
    feats = cut_lineage(feature_table_hour_ahead(spark, root))
    split = M.time_split(feats, START, CUTOFF).withColumn("fv", M.feature_vector())
    data = cut_lineage(M.standardize(split, KEYS, len(names))).withColumnRenamed("num_txns_all", "y")
    tried = U.try_settings(data, KEYS, U.draw_trials(ridge=0, tree=0, boosted=trials, rounds=rounds), VALIDATION_START)
    rates = cut_lineage(U.best_settings(tried, KEYS).select(*KEYS, F.col("setting")["rate"].alias("rate")))
    model_dir = job_dir(spark, "hour_ahead_models")
    (T.boosted_nodes(data.join(rates, KEYS), KEYS, rounds, F.col("rate"), U.BOOSTED_DEPTH)
     .write.parquet(os.path.join(model_dir, "nodes")))
    nodes = spark.read.parquet(os.path.join(model_dir, "nodes"))
    T.importances(nodes, KEYS, names, 10).write.parquet(os.path.join(model_dir, "importances"))
    forecasts = T.tree_forecast(data, nodes, KEYS, GBT_NAME, mean=False)
    aligned = cut_lineage(E.align(forecasts, feats.select(*KEYS, "timestamp_hour", F.col("num_txns_all").alias("y")), KEYS))
    board = cut_lineage(E.leaderboard(aligned, KEYS))
    params = {GBT_NAME: {"rounds": str(rounds), "max_depth": str(U.BOOSTED_DEPTH)}}
    log_run(spark, board, log_path or lasting_dir(spark, "experiment_log", root), {GBT_NAME: model_dir}, params, {GBT_NAME: names})
    return board.join(rates, KEYS, "left")
