"""Experiment log: append-only runs with parameters, metrics without NULLs, features and artifacts."""

from tripcast.plans.modelling import LOG_SCHEMA, log_run


def test_two_runs_append_two_sets(spark, scratch):
    board = spark.createDataFrame(
        [("Bronx", "Ridge Regression", 1.0, None, 0.5, 0.8), ("Bronx", "Naive (W-1)", 2.0, 3.0, 1.0, 1.5)],
        "PUBorough string, model string, rmse double, mape double, mase double, mae double")
    path = f"{scratch}/log"
    params = {"Ridge Regression": {"alpha": "10"}, "Naive (W-1)": {"period": "168"}}
    first = log_run(spark, board, path, {"Ridge Regression": "/models/ridge"}, params, {"Ridge Regression": ["a", "b"]})
    second = log_run(spark, board, path, {"Ridge Regression": "/models/ridge"}, params, {"Ridge Regression": ["a", "b"]})
    rows = spark.read.schema(LOG_SCHEMA).parquet(path).collect()
    assert first != second and len(rows) == 4
    ridge = [r for r in rows if r["run_id"] == first and r["model"] == "Ridge Regression"][0]
    assert ridge["params"] == {"alpha": "10"} and "mape" not in ridge["metrics"] and ridge["metrics"]["rmse"] == 1.0
    assert ridge["features"] == ["a", "b"] and ridge["artifact"] == "/models/ridge"
    naive = [r for r in rows if r["run_id"] == first and r["model"] == "Naive (W-1)"][0]
    assert naive["features"] == [] and naive["artifact"] is None and naive["params"] == {"period": "168"}


def test_reloaded_ridge_models_reproduce_forecasts(spark, data_dir):
    from pyspark.sql import functions as F

    from tripcast.plans.modelling import model_save_and_score, ridge_forecast

    root = f"{data_dir}/sf0.001"
    scored = model_save_and_score(spark, root)
    fitted = ridge_forecast(spark, root).where(F.col("split") == "test")
    j = scored.alias("a").join(fitted.alias("b"), ["PUBorough", "timestamp_hour"])
    assert j.count() == scored.count() == fitted.count()
    assert j.where(F.abs(F.col("a.yhat") - F.col("b.yhat")) > 1e-9 * F.greatest(F.lit(1.0), F.abs("b.yhat"))).count() == 0


def test_residual_mean_correction_matches_direct_computation(spark, data_dir):
    import datetime as dt

    import numpy as np

    from tripcast.plans.modelling import residual_mean_correction, ridge_forecast

    root = f"{data_dir}/sf0.001"
    base = ridge_forecast(spark, root).toPandas()
    corr = residual_mean_correction(spark, root).toPandas()
    cutoff = dt.datetime(2024, 8, 1)
    for b, g in base.groupby("PUBorough"):
        val = g[(g.split == "train") & (g.timestamp_hour >= cutoff - dt.timedelta(hours=336)) & (g.timestamp_hour < cutoff)]
        e = val.y - val.yhat
        c = corr[corr.PUBorough == b].merge(g, on=["PUBorough", "timestamp_hour"], suffixes=("", "_base"))
        assert np.allclose(c.yhat, c.yhat_base + e.mean()) and np.allclose(c.resid_var, np.var(e))
        assert (c.model == "Ridge Regression + Mean Correction").all()


def test_rolling_origin_naive_errors(spark, data_dir):
    import datetime as dt

    import numpy as np

    from tripcast.plans.context import Demand
    from tripcast.plans.modelling import rolling_origin_backtest

    root = f"{data_dir}/sf0.001"
    bt = rolling_origin_backtest(spark, root).toPandas()
    s = Demand(spark, root).total_series.toPandas().sort_values(["PUBorough", "timestamp_hour"])
    assert set(bt.model) == {"Naive (W-1)", "Moving Average (W1-W4)", "Ridge Regression"}
    assert (bt.n <= 168).all() and len(bt.origin.unique()) == 6
    for (b, o), r in bt[bt.model == "Naive (W-1)"].set_index(["PUBorough", "origin"]).iterrows():
        g = s[s.PUBorough == b].set_index("timestamp_hour").y
        hours = [o + dt.timedelta(hours=h) for h in range(168)]
        pairs = [(g[t], g[t - dt.timedelta(hours=168)]) for t in hours if t in g.index and t - dt.timedelta(hours=168) in g.index]
        e = np.array([a - p for a, p in pairs])
        assert r.n == len(e) and abs(r.mae - np.abs(e).mean()) < 1e-9
