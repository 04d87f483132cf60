"""Forecast evaluation: alignment, error metrics, MAPE, MASE, leaderboards and the best
model per series. Every metric is one grouped aggregate over the long forecast table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRICS = ["rmse", "mape", "mase", "mae"]


def align(forecasts: DataFrame, actuals: DataFrame, keys: list[str], ts: str = "timestamp_hour") -> DataFrame:
    """Forecast rows matched to actuals by key and hour (never by position), with residuals."""
    f = forecasts.select(*keys, ts, "split", "model", "yhat")
    a = actuals.select(*keys, ts, F.col("y").cast("double").alias("y"))
    j = f.join(a, [*keys, ts], "left")
    return j.select(*keys, ts, "split", "model", "y", "yhat", (F.col("y") - F.col("yhat")).alias("residual"))


def error_metrics(aligned: DataFrame, keys: list[str]) -> DataFrame:
    """n, MAE, MSE, RMSE and R2 per series, model and split over rows with a forecast."""
    a = aligned.where(F.col("yhat").isNotNull())
    e = F.col("y") - F.col("yhat")
    g = a.groupBy(*keys, "model", "split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop("y") * F.count(F.lit(1))).alias("_sst"),
    )
    r2 = F.when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, 1.0).otherwise(0.0)).otherwise(
        F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    return g.select(*keys, "model", "split", "n", "mae", "mse", F.sqrt("mse").alias("rmse"), r2.alias("r2"))


def mape(aligned: DataFrame, keys: list[str]) -> DataFrame:
    """100 * mean |(y - yhat) / y| over non-zero actuals; zero actuals are counted, not used."""
    a = aligned.where(F.col("yhat").isNotNull())
    ape = F.when(F.col("y") != 0, F.abs((F.col("y") - F.col("yhat")) / F.col("y")))
    return a.groupBy(*keys, "model", "split").agg(
        (F.avg(ape) * 100.0).alias("mape"),
        F.count_if(F.col("y") == 0).alias("n_zero_skipped"),
    )


def mase(aligned: DataFrame, keys: list[str], m: int = 168, ts: str = "timestamp_hour") -> DataFrame:
    """MASE of test forecasts, scaled by the m-step naive error on the same slice."""
    a = aligned.where((F.col("split") == "test") & F.col("yhat").isNotNull())
    w = Window.partitionBy(*keys, "model").orderBy(ts)
    a = a.withColumn("_y_m", F.lag("y", m).over(w))
    g = a.groupBy(*keys, "model").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(F.col("_y_m").isNotNull(), F.abs(F.col("y") - F.col("yhat")))).alias("_num"),
        F.avg(F.when(F.col("_y_m").isNotNull(), F.abs(F.col("y") - F.col("_y_m")))).alias("_den"),
    )
    val = F.when((F.col("n") > m) & (F.col("_den") != 0), F.col("_num") / F.col("_den"))
    return g.select(*keys, "model", val.alias("mase"), "n")


def leaderboard(aligned: DataFrame, keys: list[str], m: int = 168) -> DataFrame:
    """Test-period RMSE, MAPE, MASE and MAE per series and model."""
    test = aligned.where(F.col("split") == "test")
    models = test.select(*keys, "model").distinct()
    em = error_metrics(test, keys).select(*keys, "model", "rmse", "mae")
    mp = mape(test, keys).select(*keys, "model", "mape")
    ms = mase(test, keys, m).select(*keys, "model", "mase")
    out = models.join(em, [*keys, "model"], "left").join(mp, [*keys, "model"], "left").join(ms, [*keys, "model"], "left")
    return out.select(*keys, "model", *METRICS)


def best_model(board: DataFrame, keys: list[str]) -> DataFrame:
    """Per series and metric, the model with the least non-NULL value (ties: smaller name)."""
    long = board.select(*keys, "model", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS
    ])).alias("v")).select(*keys, "model", "v.metric", "v.value").where(F.col("value").isNotNull())
    return long.groupBy(*keys, "metric").agg(
        F.min_by("model", F.struct("value", "model")).alias("model"), F.min("value").alias("value")
    )
