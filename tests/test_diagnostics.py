"""Diagnostics on planted series against direct NumPy computations."""

import datetime as dt
import math

import numpy as np

from tripcast.operators import diagnostics as D

START = dt.datetime(2024, 1, 1)


def _planted(spark, n=240, f=lambda t: 10 + math.sin(2 * math.pi * t / 24), key="s"):
    rows = [(key, START + dt.timedelta(hours=t), float(f(t))) for t in range(n)]
    return spark.createDataFrame(rows, "series string, timestamp_hour timestamp_ntz, y double")


def test_spectrum_planted_cycle(spark):
    spec = {r["k"]: r["magnitude"] for r in D.spectrum(_planted(spark), ["series"]).collect()}
    assert len(spec) == 120
    assert abs(spec[0] - 2400) < 1e-9 and abs(spec[10] - 120) < 1e-9
    top = D.dominant_periods(D.spectrum(_planted(spark), ["series"]), ["series"], 2).orderBy("rank").collect()
    assert top[0]["k"] == 0 and top[0]["period_hours"] is None and abs(top[1]["period_hours"] - 24) < 1e-9


def test_decomposition_recovers_trend_and_cycle(spark):
    rows = D.decompose(_planted(spark), ["series"], 24).orderBy("timestamp_hour").collect()
    trend = [r["trend"] for r in rows]
    assert trend[:12] == [None] * 12 and trend[-12:] == [None] * 12
    assert max(abs(t - 10) for t in trend[12:-12]) < 1e-9
    assert max(abs(r["seasonal"] - math.sin(2 * math.pi * i / 24)) for i, r in enumerate(rows)) < 1e-9


def test_acf_and_pacf_match_direct_formulas(spark):
    rng = np.random.default_rng(7)
    e = rng.normal(size=300)
    y = np.zeros(300)
    for t in range(1, 300):
        y[t] = 0.6 * y[t - 1] + e[t]
    s = _planted(spark, 300, lambda t: y[t])
    a = D.acf(s, ["series"], 10).orderBy("lag").collect()
    d = y - y.mean()
    r = np.array([np.sum(d[k:] * d[:300 - k]) for k in range(11)]) / np.sum(d * d)
    assert np.allclose([x["acf"] for x in a], r, atol=1e-12)
    p = D.pacf(D.acf(s, ["series"], 10), ["series"]).orderBy("lag").collect()
    for k in range(1, 11):
        m = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        assert abs(np.linalg.solve(m, r[1:k + 1])[-1] - p[k]["pacf"]) < 1e-10
    assert abs(p[3]["band"] - 1.96 / math.sqrt(300)) < 1e-12


def test_constant_series_gives_null_acf(spark):
    a = D.acf(_planted(spark, 50, lambda t: 3.0), ["series"], 5).collect()
    assert all(r["acf"] is None and r["band"] is None for r in a)


def test_adf_matches_least_squares(spark):
    rng = np.random.default_rng(3)
    y = np.cumsum(rng.normal(size=400)) * 0.1 + rng.normal(size=400)
    res = D.adf_one(y, max_lag=4)
    p = res["used_lag"]
    dy = np.diff(y)
    rows = len(dy) - p
    x = np.column_stack([y[-rows - 1:-1]] + [dy[-rows - i:-i] for i in range(1, p + 1)] + [np.ones(rows)])
    beta, ssr, *_ = np.linalg.lstsq(x, dy[-rows:], rcond=None)
    se = math.sqrt(ssr[0] / (rows - x.shape[1]) * np.linalg.inv(x.T @ x)[0, 0])
    assert abs(res["adf_stat"] - beta[0] / se) < 1e-9 and res["nobs"] == rows
    assert 0.0 <= res["p_value"] <= 1.0 and res["crit_1"] < res["crit_5"] < res["crit_10"]
