"""Per-series forecasting: split, standardisation, ridge, baselines, tree laws."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tripcast.operators import forecasting as M

H = dt.datetime(2024, 1, 1)


def _rows(spark, n=60, keys=("a", "b")):
    rng = np.random.default_rng(1)
    rows = []
    for k in keys:
        for i in range(n):
            x = rng.normal(size=3)
            y = 2 * x[0] - x[1] + 0.5 + (10 if k == "b" else 0) + rng.normal() * 0.1
            rows.append((k, H + dt.timedelta(hours=i), "train" if i < 40 else "test", [float(v) for v in x], float(y)))
    return spark.createDataFrame(rows, "k string, timestamp_hour timestamp_ntz, split string, fv array<double>, y double")


def test_standardize_uses_train_rows_only(spark):
    df = _rows(spark)
    z = M.standardize(df, ["k"], 3).where(F.col("split") == "train").toPandas()
    for _, g in z.groupby("k"):
        x = np.vstack(g.fv.to_numpy())
        assert np.allclose(x.mean(0), 0, atol=1e-12) and np.allclose(x.std(0), 1, atol=1e-12)
    changed = df.withColumn("fv", F.when(F.col("split") == "test", F.array(F.lit(1e6), F.lit(1e6), F.lit(1e6))).otherwise(F.col("fv")))
    a = M.standardize(df, ["k"], 3).where(F.col("split") == "train").orderBy("k", "timestamp_hour").collect()
    b = M.standardize(changed, ["k"], 3).where(F.col("split") == "train").orderBy("k", "timestamp_hour").collect()
    assert [r["fv"] for r in a] == [r["fv"] for r in b]


def test_ridge_equals_closed_form_per_series(spark):
    df = _rows(spark)
    coefs = {r["k"]: r for r in M.ridge_fit(df.where(F.col("split") == "train"), ["k"], 10.0).collect()}
    pdf = df.where(F.col("split") == "train").toPandas()
    for k, g in pdf.groupby("k"):
        x = np.vstack(g.fv.to_numpy())
        y = g.y.to_numpy()
        xm, ym = x.mean(0), y.mean()
        b = np.linalg.solve((x - xm).T @ (x - xm) + 10 * np.eye(3), (x - xm).T @ (y - ym))
        assert np.allclose(coefs[k]["coef"], b) and abs(coefs[k]["intercept"] - (ym - xm @ b)) < 1e-9
    pred = M.linear_predict(df, M.ridge_fit(df.where(F.col("split") == "train"), ["k"], 10.0), ["k"])
    assert pred.count() == df.count()


def test_test_rows_never_change_coefficients(spark):
    df = _rows(spark)
    changed = df.withColumn("y", F.when(F.col("split") == "test", F.lit(1e9)).otherwise(F.col("y")))
    a = sorted(M.ridge_fit(df.where(F.col("split") == "train"), ["k"], 1.0).collect())
    b = sorted(M.ridge_fit(changed.where(F.col("split") == "train"), ["k"], 1.0).collect())
    assert a == b


def test_time_split_nulls(spark):
    rows = [("a", H + dt.timedelta(hours=i), float(i), [None if i == 0 else 1.0]) for i in range(4)]
    df = spark.createDataFrame(rows, "PUBorough string, timestamp_hour timestamp_ntz, num_txns_all double, lags array<double>")
    from tripcast.operators.features import CALENDAR_COLUMNS, STAT_COLUMNS

    for c in CALENDAR_COLUMNS:
        df = df.withColumn(c, F.lit(1))
    for c in STAT_COLUMNS:
        df = df.withColumn(c, F.when(F.col("num_txns_all") == 3, F.lit(None)).otherwise(F.lit(2.0)))
    out = {r["num_txns_all"]: r for r in M.time_split(df, H, H + dt.timedelta(hours=2)).collect()}
    assert set(out) == {1.0, 2.0, 3.0}  # the train row with a NULL lag is dropped
    assert out[3.0]["split"] == "test" and out[3.0][STAT_COLUMNS[0]] == 0.0
