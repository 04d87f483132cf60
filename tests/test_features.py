"""Calendar, holiday, pay-day and lag features."""

import datetime as dt

from pyspark.sql import functions as F

from tripcast.functions.calendar import holiday_calendar, payday_flags
from tripcast.operators.features import PER_TYPE_LAGS, TOTAL_LAGS, HOUR_AHEAD_LAGS, build_features, mean_and_std


def _series(spark, start, hours, key="a", value=lambda i: float(i)):
    rows = [(key, start + dt.timedelta(hours=i), value(i)) for i in range(hours)]
    return spark.createDataFrame(rows, "k string, timestamp_hour timestamp_ntz, y double")


def _holidays(spark, dates):
    return spark.createDataFrame([(d, False) for d in dates], "holiday_date date, observed boolean")


def test_preset_sizes():
    assert (len(PER_TYPE_LAGS), len(TOTAL_LAGS), len(HOUR_AHEAD_LAGS)) == (46, 53, 37)


def test_weekday_flags_true_and_legacy(spark):
    s = _series(spark, dt.datetime(2024, 7, 5), 72)
    h = _holidays(spark, [])
    for legacy, fri, sun in [(False, 0, 1), (True, 1, 0)]:
        f = build_features(s, ["k"], h, [], legacy=legacy)
        got = {r["txn_date"]: r["is_weekend"] for r in f.where(F.hour("timestamp_hour") == 0).collect()}
        assert got[dt.date(2024, 7, 5)] == fri and got[dt.date(2024, 7, 7)] == sun


def test_holiday_neighbours_and_long_weekend(spark):
    s = _series(spark, dt.datetime(2024, 7, 3), 72)
    f = build_features(s, ["k"], _holidays(spark, [dt.date(2024, 7, 4)]), []).where(F.hour("timestamp_hour") == 0)
    got = {r["txn_date"]: (r["is_holiday"], r["is_holiday_next_day"], r["is_holiday_previous_day"], r["is_long_weekend"]) for r in f.collect()}
    assert got[dt.date(2024, 7, 3)] == (0, 1, 0, 0)
    assert got[dt.date(2024, 7, 4)] == (1, 0, 0, 0)  # Thursday: long weekend only in legacy numbering
    assert got[dt.date(2024, 7, 5)] == (0, 0, 1, 0)


def test_hour_bands_and_cycle(spark):
    s = _series(spark, dt.datetime(2024, 7, 1), 24)
    rows = {r["txn_hour"]: r for r in build_features(s, ["k"], _holidays(spark, []), []).collect()}
    assert [h for h in range(24) if rows[h]["is_rush_hour"]] == [6, 7, 8, 9, 16, 17, 18, 19, 20]
    assert [h for h in range(24) if rows[h]["is_night_hour"]] == [0, 1, 2, 3, 4, 22, 23]
    assert rows[6]["sin_hour"] == 1.0 and rows[12]["sin_hour"] == 0.0 and rows[6]["cos_hour"] == 0.0


def test_lags_never_cross_series(spark):
    s = _series(spark, dt.datetime(2024, 7, 1), 30, "a").unionByName(_series(spark, dt.datetime(2024, 7, 1), 30, "b", lambda i: 100.0 + i))
    f = build_features(s, ["k"], _holidays(spark, []), [1, 24])
    r = {(x["k"], x["timestamp_hour"].hour, x["timestamp_hour"].day): x["lags"] for x in f.collect()}
    assert r[("b", 0, 1)] == [None, None]
    assert r[("b", 1, 2)] == [124.0, 101.0]


def test_mean_and_std_with_nulls(spark):
    df = spark.createDataFrame([(2.0, 4.0, None), (2.0, None, None), (None, None, None)], "a double, b double, c double")
    m, s = mean_and_std([F.col("a"), F.col("b"), F.col("c")])
    got = [(r[0], None if r[1] is None else round(r[1], 6)) for r in df.select(m, s).collect()]
    assert got == [(3.0, 1.414214), (2.0, None), (None, None)]


def test_payday_flags(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 28),), (dt.date(2024, 2, 29),), (dt.date(2023, 2, 27),)], "d date")
    rows = df.select(*payday_flags(F.col("d"))).collect()
    assert [(r["is_second_last_day"], r["is_last_day"]) for r in rows] == [(True, False), (False, True), (True, False)]


def test_holiday_calendar_2024(spark):
    years = spark.createDataFrame([(2024,)], "year int")
    got = {r["holiday_date"]: r["observed"] for r in holiday_calendar(years).collect()}
    expected = [
        (1, 1), (1, 15), (2, 12), (2, 15), (2, 19), (5, 27), (6, 19), (7, 4),
        (9, 2), (10, 14), (11, 5), (11, 11), (11, 28), (12, 25),
    ]
    assert sorted(got) == [dt.date(2024, m, d) for m, d in expected]
    assert not any(got.values())


def test_holiday_observed_days(spark):
    years = spark.createDataFrame([(2023,)], "year int")
    got = {r["holiday_date"]: r["observed"] for r in holiday_calendar(years).collect()}
    assert got[dt.date(2023, 1, 2)] is True  # New Year's Day on a Sunday
    assert got[dt.date(2023, 11, 10)] is True  # Veterans Day on a Saturday
    assert dt.date(2022, 12, 30) not in got
