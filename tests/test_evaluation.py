"""Forecast metrics on small hand-computed cases."""

import datetime as dt

from tripcast.operators import evaluation as E

H = dt.datetime(2024, 8, 1)
COLS = "k string, timestamp_hour timestamp_ntz, split string, model string, y double, yhat double"


def _aligned(spark, ys, yhats, split="test", model="m"):
    return spark.createDataFrame([("a", H + dt.timedelta(hours=i), split, model, float(y), None if f is None else float(f))
                                  for i, (y, f) in enumerate(zip(ys, yhats))], COLS)


def test_mape_skips_zero_actuals(spark):
    r = E.mape(_aligned(spark, [0, 10], [1, 8]), ["k"]).first()
    assert abs(r["mape"] - 20.0) < 1e-12 and r["n_zero_skipped"] == 1


def test_mape_all_zero_is_null(spark):
    assert E.mape(_aligned(spark, [0, 0], [1, 8]), ["k"]).first()["mape"] is None


def test_mase_example(spark):
    r = E.mase(_aligned(spark, [1, 2, 3, 6], [0, 0, 2, 4]), ["k"], m=2).first()
    assert abs(r["mase"] - 0.5) < 1e-12 and r["n"] == 4
    assert E.mase(_aligned(spark, [1, 2], [0, 0]), ["k"], m=2).first()["mase"] is None


def test_naive_mase_is_one(spark):
    ys = [float((i * 7) % 11) for i in range(30)]
    yhat = [None] * 3 + ys[:-3]
    r = E.mase(_aligned(spark, ys, yhat), ["k"], m=3).first()
    assert abs(r["mase"] - 1.0) < 1e-12


def test_error_metrics_and_r2(spark):
    r = E.error_metrics(_aligned(spark, [1, 2, 3], [1, 2, 5]), ["k"]).first()
    assert r["n"] == 3 and abs(r["mae"] - 2 / 3) < 1e-12 and abs(r["mse"] - 4 / 3) < 1e-12
    assert abs(r["r2"] - (1 - 4 / 2)) < 1e-12
    const = E.error_metrics(_aligned(spark, [5, 5], [5, 5]), ["k"]).first()
    assert const["r2"] == 1.0
    assert E.error_metrics(_aligned(spark, [5, 5], [4, 5]), ["k"]).first()["r2"] == 0.0


def test_best_model_ties_break_by_name(spark):
    board = spark.createDataFrame([("a", "b", 1.0, None, 2.0, 1.0), ("a", "a", 1.0, None, 3.0, 2.0)],
                                  "k string, model string, rmse double, mape double, mase double, mae double")
    got = {r["metric"]: (r["model"], r["value"]) for r in E.best_model(board, ["k"]).collect()}
    assert got == {"rmse": ("a", 1.0), "mase": ("b", 2.0), "mae": ("b", 1.0)}
