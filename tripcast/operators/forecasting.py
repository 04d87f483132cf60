"""Forecasting operators for many series at once: time split, per-series standardisation,
baselines, per-series ridge regression and MLlib tree models.

Every forecaster returns long rows ``(keys, timestamp_hour, split, model, y, yhat)``.
Features travel as one ARRAY<DOUBLE> column ``fv`` in a fixed order (calendar columns,
then each lag, then the lag statistics), so per-series statistics and coefficients are
arrays applied element-wise with ``transform`` / ``zip_with``.
Only per-series parameters (means, deviations, coefficients: one small row per series)
are ever joined back, by broadcast.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.operators.features import CALENDAR_COLUMNS, STAT_COLUMNS


def feature_names(lags: list[int]) -> list[str]:
    """Model input names in table order: calendar columns, lag_k, lag statistics."""
    return [*CALENDAR_COLUMNS, *[f"lag_{k}" for k in sorted(set(lags))], *STAT_COLUMNS]


def feature_vector(lags_col: str = "lags") -> F.Column:
    """All model inputs of a feature-table row as one ARRAY<DOUBLE> in table order."""
    return F.concat(
        F.array(*[F.col(c).cast("double") for c in CALENDAR_COLUMNS]),
        F.col(lags_col),
        F.array(*[F.col(c).cast("double") for c in STAT_COLUMNS]),
    )


def time_split(features: DataFrame, start, cutoff, ts: str = "timestamp_hour") -> DataFrame:
    """split 'train' for start <= ts < cutoff, 'test' from cutoff on; earlier rows dropped.

    Train rows with any NULL input are dropped; in test rows NULL inputs become 0.
    """
    f = features.where(F.col(ts) >= F.lit(start).cast("timestamp_ntz"))
    return complete_inputs(f.withColumn("split", F.when(F.col(ts) < F.lit(cutoff).cast("timestamp_ntz"), "train").otherwise("test")))


def complete_inputs(f: DataFrame) -> DataFrame:
    """Drop 'train' rows with any NULL input; in 'test' rows NULL inputs become 0."""
    any_null = F.lit(False)
    for c in [*CALENDAR_COLUMNS, *STAT_COLUMNS]:
        any_null = any_null | F.col(c).isNull()
    any_null = any_null | F.exists("lags", lambda x: x.isNull())
    f = f.where((F.col("split") == "test") | ~any_null)
    filled = {c: F.when(F.col("split") == "test", F.coalesce(F.col(c), F.lit(0).cast(f.schema[c].dataType))).otherwise(F.col(c))
              for c in [*CALENDAR_COLUMNS, *STAT_COLUMNS]}
    filled["lags"] = F.when(F.col("split") == "test", F.transform("lags", lambda x: F.coalesce(x, F.lit(0.0)))).otherwise(F.col("lags"))
    return f.withColumns(filled)


def train_stats(df: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Per series: mean and population deviation (0 replaced by 1) of each fv element over
    train rows, from one vector summary aggregate per series."""
    tr = df.where(F.col("split") == "train").select(*keys, array_to_vector("fv").alias("_v"))
    summary = Summarizer.metrics("mean", "variance", "count").summary(F.col("_v"))
    st = tr.groupBy(*keys).agg(summary.alias("_s"))
    n = F.col("_s.count").cast("double")
    pop_var = F.transform(vector_to_array(F.col("_s.variance")), lambda v: v * (n - 1) / n)
    sd = F.transform(pop_var, lambda v: F.when(v > 0, F.sqrt(v)).otherwise(F.lit(1.0)))
    return st.select(*keys, vector_to_array(F.col("_s.mean")).alias("mu"), sd.alias("sd"))


def standardize(df: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Replace fv by its z-scores with the series' train statistics (test rows never count)."""
    st = F.broadcast(train_stats(df, keys, size))
    j = df.join(st, keys, "left")
    z = F.transform("fv", lambda x, i: (x - F.col("mu")[i]) / F.col("sd")[i])
    return j.withColumn("fv", z).drop("mu", "sd")


def ridge_fit(train: DataFrame, keys: list[str], alpha: float, y: str = "y") -> DataFrame:
    """Per series ridge coefficients: minimise sum (y - b0 - z.b)^2 + alpha |b|^2, b0 free.

    One series per group: the normal equations of a series are solved in NumPy from its
    centred train rows (one row per hour, so a group is bounded by the time span).
    """
    key_schema = ", ".join(f"`{k}` {dict(train.dtypes)[k]}" for k in keys)
    schema = f"{key_schema}, intercept double, coef array<double>, n_train long"

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.vstack(pdf["fv"].to_numpy()).astype(float)
        t = pdf[y].to_numpy(dtype=float)
        xm, tm = x.mean(axis=0), t.mean()
        xc, tc = x - xm, t - tm
        a = xc.T @ xc + alpha * np.eye(x.shape[1])
        b = np.linalg.solve(a, xc.T @ tc)
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(intercept=float(tm - xm @ b), coef=b.tolist(), n_train=len(t))
        return pd.DataFrame([row])

    return train.select(*keys, "fv", F.col(y).cast("double").alias(y)).groupBy(*keys).applyInPandas(fit, schema)


def linear_predict(df: DataFrame, coefs: DataFrame, keys: list[str]) -> DataFrame:
    """yhat = intercept + fv . coef with each series' coefficients (broadcast)."""
    j = df.join(F.broadcast(coefs.select(*keys, "intercept", "coef")), keys, "inner")
    dot = F.aggregate(F.zip_with("fv", "coef", lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    return j.withColumn("yhat", F.col("intercept") + dot).drop("intercept", "coef")


def seasonal_naive(series: DataFrame, keys: list[str], period: int, ts: str = "timestamp_hour") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(ts)
    return series.withColumn("yhat", F.lag("y", period).over(w).cast("double"))


def label_split(df: DataFrame, start, cutoff, ts: str = "timestamp_hour") -> DataFrame:
    d = df.where(F.col(ts) >= F.lit(start).cast("timestamp_ntz"))
    return d.withColumn("split", F.when(F.col(ts) < F.lit(cutoff).cast("timestamp_ntz"), "train").otherwise("test"))
