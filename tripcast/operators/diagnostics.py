"""Time-series diagnostics for many series at once: autocorrelation, partial
autocorrelation, augmented Dickey-Fuller test, Fourier spectrum and classical
decomposition.

Moving averages and phase means of the decomposition are Spark window expressions. The
steps that work on a whole series at once (the 201 lag products of the autocorrelation,
the Durbin-Levinson recursion, the small least-squares solves of the ADF test, the FFT)
run in ``applyInPandas`` on one series per group: a series has one row per hour, so a group
is bounded by the length of the time span, never by the trip volume.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _acf_values(y: np.ndarray, nlags: int) -> np.ndarray:
    """r_k = sum_{t>=k} d_t d_(t-k) / sum d_t^2 with d = y - mean(y); NaN for a constant series."""
    d = y - y.mean()
    denom = float(d @ d)
    if denom == 0:
        return np.full(nlags + 1, np.nan)
    n = len(d)
    return np.array([float(d[k:] @ d[:n - k]) if k < n else 0.0 for k in range(nlags + 1)]) / denom


def acf(series: DataFrame, keys: list[str], nlags: int = 200, y: str = "y", ts: str = "timestamp_hour") -> DataFrame:
    """Autocorrelation r_k for k = 0..nlags with the whole-series mean and divisor, and
    the 95% Bartlett band 1.96 * sqrt((1 + 2 * sum_{0<j<k} r_j^2) / n).

    One series per group: its lag products are summed in NumPy after Spark has gathered
    the series (one row per hour) into one task.
    """
    schema = ", ".join([f"`{k}` string" for k in keys]) + ", lag int, acf double, band double, n long"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        v = pdf[y].to_numpy(dtype=float)
        n = len(v)
        r = _acf_values(v, nlags)
        upto = np.concatenate([[0.0], np.cumsum(r[1:] ** 2)])  # upto[k] = sum_{0<j<=k} r_j^2
        cum = np.concatenate([[0.0], upto[:-1]])
        band = 1.96 * np.sqrt((1.0 + 2.0 * cum) / n)
        band[0] = 0.0
        band[np.isnan(r)] = np.nan
        out = pd.DataFrame({"lag": np.arange(nlags + 1, dtype=np.int32), "acf": r, "band": band, "n": n})
        for key in keys:
            out[key] = pdf[key].iloc[0]
        return out[[*keys, "lag", "acf", "band", "n"]]

    out = series.select(*keys, ts, F.col(y).cast("double").alias(y)).groupBy(*keys).applyInPandas(run, schema)
    return out.select(*keys, "lag", *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in ["acf", "band"]], "n")


def _durbin_levinson(r: np.ndarray) -> np.ndarray:
    """Partial autocorrelations from autocorrelations r_0..r_K (Yule-Walker)."""
    k_max = len(r) - 1
    out = np.full(k_max + 1, np.nan)
    out[0] = 1.0
    phi = np.zeros(k_max + 1)
    v = r[0]
    for k in range(1, k_max + 1):
        if v == 0 or not np.isfinite(v):
            break
        a = (r[k] - np.dot(phi[1:k], r[1:k][::-1])) / v
        new = phi.copy()
        new[k] = a
        new[1:k] = phi[1:k] - a * phi[1:k][::-1]
        phi = new
        v = v * (1 - a * a)
        out[k] = a
    return out


def pacf(acf_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Yule-Walker partial autocorrelation per series from its acf rows; band 1.96/sqrt(n)."""
    schema = ", ".join([f"`{k}` string" for k in keys]) + ", lag int, pacf double, n long"

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        r = pdf["acf"].to_numpy(dtype=float)
        out = pd.DataFrame({k: pdf[k].iloc[0] for k in keys}, index=range(len(r)))
        out["lag"] = pdf["lag"].to_numpy()
        out["pacf"] = np.nan if np.isnan(r).any() else _durbin_levinson(r)
        out["n"] = pdf["n"].iloc[0]
        return out[[*keys, "lag", "pacf", "n"]]

    rows = acf_rows.select(*keys, "lag", F.coalesce("acf", F.lit(float("nan"))).alias("acf"), "n")
    p = rows.groupBy(*keys).applyInPandas(solve, schema)
    return p.select(*keys, "lag", F.when(~F.isnan("pacf"), F.col("pacf")).alias("pacf"),
                    (F.lit(1.96) / F.sqrt(F.col("n"))).alias("band"))


# MacKinnon (1994) response-surface coefficients for the p-value of the constant-only
# Dickey-Fuller test with one series: bounds, switch point, small- and large-p polynomials.
TAU_MAX_C, TAU_MIN_C, TAU_STAR_C = 2.74, -18.83, -1.61
TAU_SMALLP_C = [2.1659, 1.4412, 0.038269]
TAU_LARGEP_C = [1.7339, 0.93202, -0.12745, -0.010368]
# MacKinnon (2010) critical values, constant only, one series: b0 + b1/T + b2/T^2 + b3/T^3
# for the 1%, 5% and 10% levels.
CRIT_C = {
    "crit_1": [-3.43035, -6.5393, -16.786, -79.433],
    "crit_5": [-2.86154, -2.8903, -4.234, -40.040],
    "crit_10": [-2.56677, -1.5384, -2.809, 0.0],
}


def _norm_cdf(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def mackinnon_p(stat: float) -> float:
    if stat > TAU_MAX_C:
        return 1.0
    if stat < TAU_MIN_C:
        return 0.0
    coefs = TAU_SMALLP_C if stat <= TAU_STAR_C else TAU_LARGEP_C
    return _norm_cdf(sum(c * stat ** i for i, c in enumerate(coefs)))


def mackinnon_crit(nobs: int) -> dict[str, float]:
    return {k: b[0] + b[1] / nobs + b[2] / nobs ** 2 + b[3] / nobs ** 3 for k, b in CRIT_C.items()}


def _ols(x: np.ndarray, y: np.ndarray):
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    return beta, float(resid @ resid)


def adf_one(y: np.ndarray, max_lag: int | None = None) -> dict:
    """ADF test with a constant, lag order by AIC on the common sample, then refitted."""
    n = len(y)
    if max_lag is None:
        max_lag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
    max_lag = max(0, min(n // 2 - 2, max_lag))
    dy = np.diff(y)

    def design(p: int, rows: int):
        # rows: number of observations, taken from the end of dy
        lagged_level = y[-rows - 1:-1]
        cols = [lagged_level]
        for i in range(1, p + 1):
            cols.append(dy[-rows - i:-i])
        cols.append(np.ones(rows))
        return np.column_stack(cols), dy[-rows:]

    common = len(dy) - max_lag
    best = None
    for p in range(0, max_lag + 1):
        x, target = design(p, common)
        _, ssr = _ols(x, target)
        k = x.shape[1]
        llf = -common / 2.0 * (math.log(2 * math.pi) + math.log(ssr / common) + 1.0) if ssr > 0 else math.inf
        aic = -2.0 * llf + 2.0 * k
        if best is None or aic < best[0]:
            best = (aic, p)
    used = best[1]
    rows = len(dy) - used
    x, target = design(used, rows)
    beta, ssr = _ols(x, target)
    dof = rows - x.shape[1]
    sigma2 = ssr / dof if dof > 0 else float("nan")
    try:
        cov = sigma2 * np.linalg.inv(x.T @ x)
        stat = float(beta[0] / math.sqrt(cov[0, 0]))
    except np.linalg.LinAlgError:
        stat = float("nan")
    out = {"adf_stat": stat, "p_value": mackinnon_p(stat) if math.isfinite(stat) else float("nan"),
           "used_lag": used, "nobs": rows}
    out.update(mackinnon_crit(rows))
    return out


def adf(series: DataFrame, keys: list[str], y: str = "y", ts: str = "timestamp_hour") -> DataFrame:
    """One ADF result row per series."""
    schema = (", ".join([f"`{k}` string" for k in keys])
              + ", adf_stat double, p_value double, used_lag int, nobs int, crit_1 double, crit_5 double, crit_10 double")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        res = adf_one(pdf[y].to_numpy(dtype=float))
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(res)
        return pd.DataFrame([row])[[*keys, "adf_stat", "p_value", "used_lag", "nobs", "crit_1", "crit_5", "crit_10"]]

    out = series.select(*keys, ts, F.col(y).cast("double").alias(y)).groupBy(*keys).applyInPandas(run, schema)
    return out.select(*keys, *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in ["adf_stat", "p_value"]],
                      "used_lag", "nobs", "crit_1", "crit_5", "crit_10")


def spectrum(series: DataFrame, keys: list[str], y: str = "y", ts: str = "timestamp_hour", rate: float = 1.0) -> DataFrame:
    """|DFT| at bins k = 0..ceil(n/2)-1 (mean not removed) and frequency k*rate/n."""
    schema = ", ".join([f"`{k}` string" for k in keys]) + ", k int, frequency double, magnitude double"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        v = pdf[y].to_numpy(dtype=float)
        n = len(v)
        m = int(math.ceil(n / 2))
        mag = np.abs(np.fft.rfft(v))[:m]
        out = pd.DataFrame({"k": np.arange(m, dtype=np.int32), "frequency": np.arange(m) * rate / n, "magnitude": mag})
        for key in keys:
            out[key] = pdf[key].iloc[0]
        return out[[*keys, "k", "frequency", "magnitude"]]

    return series.select(*keys, ts, F.col(y).cast("double").alias(y)).groupBy(*keys).applyInPandas(run, schema)


def dominant_periods(spec: DataFrame, keys: list[str], k_top: int = 40) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("magnitude").desc(), "k")
    top = spec.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k_top)
    return top.select(*keys, F.col("rank").cast("int").alias("rank"), "k", "frequency", "magnitude",
                      F.when(F.col("k") != 0, F.lit(1.0) / F.col("frequency")).alias("period_hours"))


def decompose(series: DataFrame, keys: list[str], period: int = 24, y: str = "y", ts: str = "timestamp_hour") -> DataFrame:
    """Classical additive decomposition: centred moving-average trend, per-phase seasonal
    means of the detrended values (centred to sum to 0), and the residual."""
    w = Window.partitionBy(*keys).orderBy(ts)
    half = period // 2
    if period % 2 == 0:
        inner = F.sum(y).over(w.rowsBetween(-(half - 1), half - 1))
        trend = (inner + F.lit(0.5) * (F.lag(y, half).over(w) + F.lead(y, half).over(w))) / F.lit(float(period))
    else:
        trend = F.avg(y).over(w.rowsBetween(-half, half))
        trend = F.when(F.lag(y, half).over(w).isNotNull() & F.lead(y, half).over(w).isNotNull(), trend)
    d = series.select(*keys, ts, F.col(y).cast("double").alias(y)).select(
        *keys, ts, y, trend.alias("trend"), ((F.row_number().over(w) - 1) % period).alias("phase")
    )
    phase_mean = F.avg(F.col(y) - F.col("trend")).over(Window.partitionBy(*keys, "phase"))
    d = d.withColumn("_pm", phase_mean)
    # centre: subtract the mean of the phase means (each phase counted once)
    first_of_phase = F.row_number().over(Window.partitionBy(*keys, "phase").orderBy(ts)) == 1
    d = d.withColumn("_first", first_of_phase)
    centre = F.sum(F.when(F.col("_first"), F.col("_pm"))).over(Window.partitionBy(*keys)) / F.sum(
        F.when(F.col("_first") & F.col("_pm").isNotNull(), 1)).over(Window.partitionBy(*keys))
    seasonal = F.col("_pm") - centre
    return d.select(*keys, ts, y, "trend", seasonal.alias("seasonal")).select(
        *keys, ts, y, "trend", "seasonal", (F.col(y) - F.col("trend") - F.col("seasonal")).alias("resid")
    )
