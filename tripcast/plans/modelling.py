"""Modelling jobs per borough: split, standardise, forecast, evaluate, store and log.

All boroughs are handled in one job per step. The feature table is computed once and
stored in the shared folder (``cut_lineage``), so the forecasters and metrics that read
it do not recompute the trip aggregation.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators import evaluation as E
from tripcast.operators import forecasting as M
from tripcast.functions.calendar import holiday_calendar
from tripcast.operators.features import CALENDAR_COLUMNS, PER_TYPE_LAGS, STAT_COLUMNS, TOTAL_LAGS, build_features
from tripcast.plans import context
from tripcast.plans.workspace import cut_lineage, job_dir, lasting_dir

KEYS = ["PUBorough"]
START, CUTOFF = "2023-01-01", "2024-08-01"
N_FEATURES = len(CALENDAR_COLUMNS) + len(TOTAL_LAGS) + len(STAT_COLUMNS)
FEATURE_NAMES = M.feature_names(TOTAL_LAGS)
NAIVE = {168: "Naive (W-1)", 24: "Naive (D-1)"}
MOVING_AVERAGE = {"weekly": ("rolling_avg_w1_w4_lags", "Moving Average (W1-W4)"),
                  "daily": ("rolling_avg_24_48_72_lags", "Moving Average (D1-D3)")}
RIDGE = "Ridge Regression"
SPLIT_COLUMNS = ["PUBorough", "timestamp_hour", "split", "num_txns_all", *CALENDAR_COLUMNS, "lags", *STAT_COLUMNS]
FORECAST_COLUMNS = ["PUBorough", "timestamp_hour", "split", "model", "y", "yhat"]


class Run(context.Demand):
    """Tables of one modelling run, each computed and stored at most once."""

    start, cutoff = START, CUTOFF

    @cached_property
    def split(self) -> DataFrame:
        return M.time_split(self.feature_table, self.start, self.cutoff).select(*SPLIT_COLUMNS)

    @cached_property
    def scaled(self) -> DataFrame:
        """Split rows with fv (all inputs, z-scored per borough with train statistics)."""
        return cut_lineage(M.standardize(self.split.withColumn("fv", M.feature_vector()), KEYS, N_FEATURES))

    @cached_property
    def ridge(self):
        return ridge_model(self.scaled)

    @cached_property
    def aligned(self) -> DataFrame:
        fc = naive_rows(self.total_series).unionByName(average_rows(self.feature_table)).unionByName(self.ridge[0])
        return cut_lineage(E.align(fc, self.total_series, KEYS))


def features(spark: SparkSession, root: str) -> DataFrame:
    return Run(spark, root).feature_table


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return Run(spark, root).split


def scaled(spark: SparkSession, root: str) -> DataFrame:
    return Run(spark, root).scaled


def _unpack(df: DataFrame) -> DataFrame:
    n_cal, n_lag = len(CALENDAR_COLUMNS), len(TOTAL_LAGS)
    cols = [F.col("fv")[i].alias(c) for i, c in enumerate(CALENDAR_COLUMNS)]
    lags = F.slice("fv", n_cal + 1, n_lag).alias("lags")
    stats = [F.col("fv")[n_cal + n_lag + i].alias(c) for i, c in enumerate(STAT_COLUMNS)]
    return df.select("PUBorough", "timestamp_hour", "split", "num_txns_all", *cols, lags, *stats)


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    return _unpack(scaled(spark, root))


def naive_rows(series: DataFrame, period: int = 168, start=START, cutoff=CUTOFF) -> DataFrame:
    s = M.label_split(M.seasonal_naive(series, KEYS, period), start, cutoff)
    return s.select("PUBorough", "timestamp_hour", "split", F.lit(NAIVE.get(period, f"Naive ({period}h)")).alias("model"), "y", "yhat")


def seasonal_naive(spark: SparkSession, root: str, period: int = 168) -> DataFrame:
    return naive_rows(context.Demand(spark, root).total_series, period)


def seasonal_naive_forecast(spark: SparkSession, root: str) -> DataFrame:
    return seasonal_naive(spark, root)


def average_rows(feats: DataFrame, kind: str = "weekly", start=START, cutoff=CUTOFF) -> DataFrame:
    col, name = MOVING_AVERAGE[kind]
    f = M.label_split(feats, start, cutoff)
    return f.select("PUBorough", "timestamp_hour", "split", F.lit(name).alias("model"),
                    F.col("num_txns_all").alias("y"), F.col(col).alias("yhat"))


def moving_average(spark: SparkSession, root: str, kind: str = "weekly") -> DataFrame:
    return average_rows(context.Demand(spark, root).feature_table, kind)


def moving_average_forecast(spark: SparkSession, root: str) -> DataFrame:
    return moving_average(spark, root)


def ridge_model(z: DataFrame, alpha: float = 10.0):
    """(forecast rows, coefficient table) of the per-borough ridge model on scaled rows."""
    coefs = cut_lineage(M.ridge_fit(z.where(F.col("split") == "train").withColumnRenamed("num_txns_all", "y"), KEYS, alpha))
    pred = M.linear_predict(z, coefs, KEYS)
    rows = pred.select("PUBorough", "timestamp_hour", "split", F.lit(RIDGE).alias("model"),
                       F.col("num_txns_all").alias("y"), "yhat")
    return rows, coefs


def ridge(spark: SparkSession, root: str, alpha: float = 10.0, z: DataFrame | None = None):
    return ridge_model(z if z is not None else scaled(spark, root), alpha)


def ridge_forecast(spark: SparkSession, root: str, alpha: float = 10.0) -> DataFrame:
    """Ridge forecasts of every train and test hour; coefficients stored per borough."""
    rows, coefs = ridge(spark, root, alpha)
    out = job_dir(spark, "ridge_coefficients")
    coefs.withColumn("alpha", F.lit(alpha)).withColumn("features", F.array(*[F.lit(n) for n in FEATURE_NAMES])) \
        .write.mode("overwrite").parquet(out)
    return rows


def aligned(spark: SparkSession, root: str) -> DataFrame:
    """Naive (W-1), moving average (W1-W4) and ridge forecasts aligned with actuals."""
    return Run(spark, root).aligned


def align_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return aligned(spark, root)


def forecast_error_metrics(spark: SparkSession, root: str) -> DataFrame:
    return E.error_metrics(aligned(spark, root), KEYS)


def mape(spark: SparkSession, root: str) -> DataFrame:
    return E.mape(aligned(spark, root), KEYS)


def mase(spark: SparkSession, root: str, m: int = 168) -> DataFrame:
    return E.mase(aligned(spark, root), KEYS, m)


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return E.leaderboard(aligned(spark, root), KEYS)


def baseline_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Test leaderboard per borough, exported as CSV with a header, one file per borough."""
    board = cut_lineage(leaderboard(spark, root))
    out = job_dir(spark, "leaderboard")
    board.repartition("PUBorough").write.mode("overwrite").option("header", True).partitionBy("PUBorough").csv(out)
    return board


def best_model_per_series(spark: SparkSession, root: str) -> DataFrame:
    return E.best_model(leaderboard(spark, root), KEYS)


def residual_mean_correction(spark: SparkSession, root: str, cutoff=CUTOFF, hours: int = 336) -> DataFrame:
    base, _ = Run(spark, root).ridge
    c = F.lit(cutoff).cast("timestamp_ntz")
    val = base.where((F.col("split") == "train") & (F.col("timestamp_hour") >= c - F.make_dt_interval(F.lit(0), F.lit(hours)))
                     & (F.col("timestamp_hour") < c) & F.col("yhat").isNotNull())
    stats = val.groupBy(*KEYS).agg(F.avg(F.col("y") - F.col("yhat")).alias("c"),
                                   F.var_pop(F.col("y") - F.col("yhat")).alias("resid_var"))
    j = base.join(F.broadcast(stats), KEYS, "left")
    return j.select("PUBorough", "timestamp_hour", "split", F.concat(F.col("model"), F.lit(" + Mean Correction")).alias("model"),
                    "y", (F.col("yhat") + F.col("c")).alias("yhat"), "resid_var")


def save_ridge(spark: SparkSession, coefs: DataFrame, path: str, alpha: float) -> None:
    """Store fitted per-borough ridge models with their feature list and settings."""
    (coefs.withColumn("alpha", F.lit(alpha)).withColumn("features", F.array(*[F.lit(n) for n in FEATURE_NAMES]))
     .withColumn("model", F.lit(RIDGE)).write.mode("overwrite").parquet(path))


def score_ridge(spark: SparkSession, path: str, z: DataFrame) -> DataFrame:
    """Load stored ridge models and score rows of a standardised table."""
    models = spark.read.parquet(path)
    pred = M.linear_predict(z, models.select(*KEYS, "intercept", "coef"), KEYS)
    return pred.select("PUBorough", "timestamp_hour", "split", F.lit(RIDGE).alias("model"),
                       F.col("num_txns_all").alias("y"), "yhat")


def model_save_and_score(spark: SparkSession, root: str, alpha: float = 10.0) -> DataFrame:
    z = scaled(spark, root)
    _, coefs = ridge_model(z, alpha)
    path = job_dir(spark, "ridge_models")
    save_ridge(spark, coefs, path, alpha)
    return score_ridge(spark, path, z.where(F.col("split") == "test"))


LOG_SCHEMA = ("run_id string, logged_at timestamp, PUBorough string, model string, params map<string,string>, "
              "metrics map<string,double>, features array<string>, artifact string")


def log_run(spark: SparkSession, board: DataFrame, log_path: str, artifacts: dict[str, str],
            params: dict[str, dict[str, str]], feature_lists: dict[str, list[str]]) -> str:
    """Append one row per (series, model) of a leaderboard to the run log; returns run_id."""
    run_id = uuid.uuid4().hex
    now = dt.datetime.now()

    artifact = F.lit(None).cast("string")
    for m, path in artifacts.items():
        artifact = F.when(F.col("model") == m, F.lit(path)).otherwise(artifact)
    param_maps = {m: F.create_map(*[x for k, v in p.items() for x in (F.lit(k), F.lit(v))]) for m, p in params.items()}
    params_col = F.lit(None).cast("map<string,string>")
    for m, mp in param_maps.items():
        params_col = F.when(F.col("model") == m, mp).otherwise(params_col)
    feats_col = F.array().cast("array<string>")
    for m, fl in feature_lists.items():
        feats_col = F.when(F.col("model") == m, F.array(*[F.lit(x) for x in fl])).otherwise(feats_col)
    metrics = F.map_filter(F.create_map(*[x for m in E.METRICS for x in (F.lit(m), F.col(m))]), lambda k, v: v.isNotNull())
    rows = board.select(
        F.lit(run_id).alias("run_id"), F.lit(now).cast("timestamp").alias("logged_at"), "PUBorough", "model",
        F.coalesce(params_col, F.create_map().cast("map<string,string>")).alias("params"), metrics.alias("metrics"),
        feats_col.alias("features"), artifact.alias("artifact"),
    )
    rows.write.mode("append").parquet(log_path)
    return run_id


def experiment_log(spark: SparkSession, root: str, alpha: float = 10.0, log_path: str | None = None) -> DataFrame:
    """Run the leaderboard with a stored ridge model, append the run to the log and return the log.

    The log is the table at ``log_path``; by default one table per data root, so every
    call on the same data adds its run to those before.
    """
    run = Run(spark, root)
    _, coefs = run.ridge
    model_path = job_dir(spark, "ridge_models")
    save_ridge(spark, coefs, model_path, alpha)
    board = cut_lineage(E.leaderboard(run.aligned, KEYS))
    log_path = log_path or lasting_dir(spark, "experiment_log", root)
    params = {"Naive (W-1)": {"period": "168"}, "Moving Average (W1-W4)": {"lags": "168,336,504,672"},
              RIDGE: {"alpha": f"{alpha:g}"}}
    log_run(spark, board, log_path, {RIDGE: model_path}, params, {RIDGE: FEATURE_NAMES})
    return spark.read.schema(LOG_SCHEMA).parquet(log_path)


ORIGINS = ["2024-03-01", "2024-04-01", "2024-05-01", "2024-06-01", "2024-07-01", "2024-08-01"]


def rolling_origin_backtest(spark: SparkSession, root: str, origins=ORIGINS, start=START, horizon: int = 168,
                            alpha: float = 10.0) -> DataFrame:
    """Per origin: train before it, test the following week; baselines and a refitted ridge.

    Rows are assigned to every origin they serve (train or test) by exploding the origin
    list, so all origins and boroughs are fitted in one job keyed by (borough, origin).
    """
    run = Run(spark, root)
    feats = run.feature_table.where(F.col("timestamp_hour") >= F.lit(start).cast("timestamp_ntz"))
    orig = F.array(*[F.lit(o).cast("timestamp_ntz") for o in origins])
    h = F.make_dt_interval(F.lit(0), F.lit(horizon))
    rows = feats.withColumn("origin", F.explode(orig)).where(F.col("timestamp_hour") < F.col("origin") + h)
    rows = rows.withColumn("split", F.when(F.col("timestamp_hour") < F.col("origin"), "train").otherwise("test"))
    split = M.complete_inputs(rows).withColumn("fv", M.feature_vector())
    keys = ["PUBorough", "origin"]
    z = cut_lineage(M.standardize(split, keys, N_FEATURES))
    coefs = M.ridge_fit(z.where(F.col("split") == "train").withColumnRenamed("num_txns_all", "y"), keys, alpha)
    test = M.linear_predict(z.where(F.col("split") == "test"), coefs, keys)
    naive = M.seasonal_naive(run.total_series, KEYS, 168).select("PUBorough", "timestamp_hour", F.col("yhat").alias("naive"))
    t = test.join(naive, KEYS + ["timestamp_hour"], "left")
    long = t.select("PUBorough", "origin", F.col("num_txns_all").alias("y"), F.explode(F.array(
        F.struct(F.lit("Naive (W-1)").alias("model"), F.col("naive").alias("yhat")),
        F.struct(F.lit("Moving Average (W1-W4)").alias("model"), F.col("rolling_avg_w1_w4_lags").alias("yhat")),
        F.struct(F.lit(RIDGE).alias("model"), F.col("yhat").alias("yhat")),
    )).alias("f")).select("PUBorough", "origin", "y", "f.model", "f.yhat").where(F.col("yhat").isNotNull())
    e = F.col("y") - F.col("yhat")
    return long.groupBy("PUBorough", "origin", "model").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"))


def zone_baseline_leaderboard(spark: SparkSession, root: str, cutoff=CUTOFF) -> DataFrame:
    from tripcast.plans.features import zone_features

    idx = sorted(set(PER_TYPE_LAGS)).index(168)
    f = zone_features(spark, root).where(F.col("timestamp_hour") >= F.lit(cutoff).cast("timestamp_ntz"))
    f = f.select("PULocationID", "y", F.col("lags")[idx].alias("yhat")).where(F.col("yhat").isNotNull())
    e = F.col("y") - F.col("yhat")
    return f.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.avg(F.when(F.col("y") != 0, F.abs(e / F.col("y")))) * 100.0).alias("mape"),
        F.count_if(F.col("y") == 0).alias("n_zero_skipped"),
    )


def next_day_features(series: DataFrame, holidays: DataFrame, hours: int = 24) -> DataFrame:
    """Feature-table rows of the hours after the end of gap-free series (PUBorough, timestamp_hour, y).

    No lag is shorter than a day, so only known demand enters the first 24 hours. The
    series runs on for another day, which the flags of the following day need.
    """
    ends = series.groupBy(*KEYS).agg(F.max("timestamp_hour").alias("end"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(hours + 24))).alias("ahead")
    unknown = ends.select(*KEYS, "end", ahead).select(*KEYS, (F.col("end") + F.make_dt_interval(F.lit(0), F.col("ahead"))).alias("timestamp_hour"),
                                                     F.lit(None).cast("double").alias("y"), F.col("ahead").alias("_ahead"))
    longer = series.select(*KEYS, "timestamp_hour", F.col("y").cast("double").alias("y"), F.lit(0).alias("_ahead")).unionByName(unknown)
    known = build_features(longer.drop("_ahead"), KEYS, holidays, TOTAL_LAGS)
    new = unknown.where(F.col("_ahead") <= hours).select(*KEYS, "timestamp_hour")
    return known.join(new, [*KEYS, "timestamp_hour"], "left_semi").withColumnRenamed("y", "num_txns_all")


def next_day_forecast(spark: SparkSession, root: str, alpha: float = 10.0) -> DataFrame:
    """The 24 hours after the data's end per borough, by the model with the least test error there.

    Ridge regression is fitted again on all complete rows up to the end of the data.
    """
    run = Run(spark, root)
    winner = E.best_model(E.leaderboard(run.aligned, KEYS), KEYS).where("metric = 'rmse'").select(*KEYS, "model")
    last = run.total_series.agg(F.max("timestamp_hour")).first()[0]
    years = context.file_years(spark, root).unionByName(spark.createDataFrame([(last.year,), ((last + dt.timedelta(days=2)).year,)], "year int"))
    new = next_day_features(run.total_series, holiday_calendar(years))
    rows = (run.feature_table.withColumn("split", F.lit("train")).select(*SPLIT_COLUMNS)
            .unionByName(new.withColumn("split", F.lit("test")).select(*SPLIT_COLUMNS)))
    z = cut_lineage(M.standardize(M.complete_inputs(rows).withColumn("fv", M.feature_vector()), KEYS, N_FEATURES))
    refitted = ridge_model(z, alpha)[0].where("split = 'test'").select(*KEYS, "timestamp_hour", F.col("yhat").alias("ridge"))
    week_before = F.col("lags")[sorted(set(TOTAL_LAGS)).index(168)]
    yhat = (F.when(F.col("model") == NAIVE[168], week_before).when(F.col("model") == RIDGE, F.col("ridge"))
            .when(F.col("model") == MOVING_AVERAGE["weekly"][1], F.col("rolling_avg_w1_w4_lags")))
    return (new.join(winner, KEYS).join(refitted, [*KEYS, "timestamp_hour"], "left")
            .select(*KEYS, F.col("timestamp_hour").cast("timestamp_ntz").alias("timestamp_hour"), "model", yhat.alias("yhat")))
