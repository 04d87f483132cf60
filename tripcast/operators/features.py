"""Model features of hourly demand series: calendar columns, lags and lag statistics.

All features of a table come from one ``select`` over one window specification
``partitionBy(keys).orderBy(ts)``; Spark evaluates every lag and lead of that spec in a
single Window operator after a single exchange on the series key. Series must be
gap-free (see ``series.densify``) so that a row offset is an hour offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions.calendar import (
    FRIDAY, LONG_WEEKEND_DAYS, MONDAY, WEEKEND, cyclical_hour, flag, hour_bands, week_day,
)


def _span(a: int, b: int) -> list[int]:
    return list(range(a, b + 1))


# Lag presets (hours). Daily-pattern lags around one to seven days earlier ...
PER_TYPE_LAGS = _span(24, 48) + _span(68, 73) + [96, 120] + _span(139, 145) + _span(164, 169)
# ... plus two to eight weeks earlier for the total series ...
TOTAL_LAGS = PER_TYPE_LAGS + [336, 504, 672, 840, 1008, 1176, 1344]
# ... and the hour-ahead preset, from one hour to four months.
HOUR_AHEAD_LAGS = _span(1, 24) + [48, 72, 96, 120, 144, 168, 336, 504, 672, 720, 1440, 2160, 2880]
DAILY_STAT_LAGS = [24, 48, 72]
WEEKLY_STAT_LAGS = [168, 336, 504, 672]

CALENDAR_COLUMNS = [
    "quarter", "month", "day_of_month", "txn_hour", "week_day", "is_weekend", "is_monday",
    "is_friday", "is_holiday", "is_holiday_next_day", "is_holiday_previous_day",
    "is_long_weekend", "is_rush_hour", "is_business_hour", "is_night_hour", "sin_hour", "cos_hour",
]
STAT_COLUMNS = ["rolling_avg_24_48_72_lags", "std_24_48_72_lags", "rolling_avg_w1_w4_lags", "std_w1_w4_lags"]


def series_window(keys: list[str], ts: str = "timestamp_hour"):
    return Window.partitionBy(*keys).orderBy(ts)


def lag_columns(y: str, lags: list[int], w) -> list[Column]:
    """lag_k: the value k rows earlier in the series, NULL before its start."""
    return [F.lag(y, k).over(w).cast("double").alias(f"lag_{k}") for k in sorted(set(lags))]


def mean_and_std(values: list[Column]) -> tuple[Column, Column]:
    """Mean (NULL if no value) and sample deviation (NULL if fewer than two) of the non-NULL values.

    Written as plain arithmetic over the few values (no lambda functions), so it stays
    inside generated code.
    """
    vals = [v.cast("double") for v in values]
    n = sum((F.when(v.isNotNull(), 1).otherwise(0) for v in vals[1:]), F.when(vals[0].isNotNull(), 1).otherwise(0))
    total = sum((F.coalesce(v, F.lit(0.0)) for v in vals[1:]), F.coalesce(vals[0], F.lit(0.0)))
    mean = F.when(n > 0, total / n)
    ss = sum((F.coalesce((v - mean) * (v - mean), F.lit(0.0)) for v in vals[1:]),
             F.coalesce((vals[0] - mean) * (vals[0] - mean), F.lit(0.0)))
    std = F.when(n >= 2, F.sqrt(ss / (n - 1)))
    return mean, std


def lag_stats(y: str, w) -> list[Column]:
    """Mean and sample deviation of y 24/48/72 hours and 1-4 weeks earlier."""
    d_mean, d_std = mean_and_std([F.lag(y, k).over(w) for k in DAILY_STAT_LAGS])
    w_mean, w_std = mean_and_std([F.lag(y, k).over(w) for k in WEEKLY_STAT_LAGS])
    return [
        d_mean.alias("rolling_avg_24_48_72_lags"),
        d_std.alias("std_24_48_72_lags"),
        w_mean.alias("rolling_avg_w1_w4_lags"),
        w_std.alias("std_w1_w4_lags"),
    ]


def with_holidays(df: DataFrame, holidays: DataFrame, ts: str = "timestamp_hour") -> DataFrame:
    """Add is_holiday (0/1) for the date of ts; the holiday table is tiny and broadcast."""
    h = F.broadcast(holidays.select(F.col("holiday_date").alias("_hd")).distinct())
    out = df.join(h, F.to_date(F.col(ts)) == F.col("_hd"), "left")
    return out.withColumn("is_holiday", flag(F.col("_hd").isNotNull())).drop("_hd")


def calendar_columns(ts: str, w, legacy: bool = False) -> list[Column]:
    """The seventeen calendar columns; needs is_holiday and the series window w."""
    d = F.to_date(F.col(ts))
    h = F.hour(F.col(ts))
    wd = week_day(d)
    nxt = F.lead("is_holiday", 24, 0).over(w)
    prv = F.lag("is_holiday", 24, 0).over(w)
    long_weekend = (F.col("is_holiday") == 1) & (
        wd.isin(*LONG_WEEKEND_DAYS[legacy]) | (nxt == 1) | (prv == 1)
    )
    return [
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        h.alias("txn_hour"),
        wd.alias("week_day"),
        flag(wd.isin(*WEEKEND[legacy])).alias("is_weekend"),
        flag(wd == MONDAY[legacy]).alias("is_monday"),
        flag(wd == FRIDAY[legacy]).alias("is_friday"),
        F.col("is_holiday").cast("int").alias("is_holiday"),
        nxt.cast("int").alias("is_holiday_next_day"),
        prv.cast("int").alias("is_holiday_previous_day"),
        flag(long_weekend).alias("is_long_weekend"),
        *hour_bands(h),
        *cyclical_hour(h),
    ]


def build_features(
    series: DataFrame,
    keys: list[str],
    holidays: DataFrame,
    lags: list[int],
    y: str = "y",
    ts: str = "timestamp_hour",
    legacy: bool = False,
    lags_as_array: bool = True,
    start=None,
) -> DataFrame:
    """Feature table of gap-free series: keys, ts, txn_date, y, calendar, lags, statistics.

    lags_as_array puts the lags in one ARRAY<DOUBLE> column ``lags`` in ascending k;
    otherwise each is a column lag_k. Rows before start are dropped after the lags are
    taken, so early rows still feed later lags.
    """
    w = series_window(keys, ts)
    base = with_holidays(series.withColumn(y, F.col(y).cast("double")), holidays, ts)
    if lags_as_array:
        lag_part = [F.array(*[F.lag(y, k).over(w).cast("double") for k in sorted(set(lags))]).alias("lags")]
    else:
        lag_part = lag_columns(y, lags, w)
    out = base.select(
        *keys,
        ts,
        F.to_date(F.col(ts)).alias("txn_date"),
        y,
        *calendar_columns(ts, w, legacy),
        *lag_part,
        *lag_stats(y, w),
    )
    if start is not None:
        out = out.where(F.col(ts) >= F.lit(start))
    return out
