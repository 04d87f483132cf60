"""Features of hours that the data does not reach yet."""

import datetime as dt

from pyspark.sql import functions as F

from tripcast.functions.calendar import holiday_calendar
from tripcast.operators.features import TOTAL_LAGS
from tripcast.plans.modelling import next_day_features


def test_features_past_the_end_of_the_year(spark):
    # made-up demand: the hour's number, ending on 30 December at 22:00
    end = dt.datetime(2024, 12, 30, 22)
    series = spark.range(2000).select(F.lit("Queens").alias("PUBorough"), (F.lit(end) - F.make_dt_interval(F.lit(0), (1999 - F.col("id")).cast("int"))).cast("timestamp_ntz").alias("timestamp_hour"),
                                      F.col("id").cast("double").alias("y"))
    new = next_day_features(series, holiday_calendar(spark.createDataFrame([(2024,), (2025,)], "year int")))
    rows = sorted(new.collect(), key=lambda r: r.timestamp_hour)
    assert [r.timestamp_hour for r in rows] == [end + dt.timedelta(hours=i) for i in range(1, 25)]
    for i, r in enumerate(rows, 1):
        assert r.num_txns_all is None and r.lags == [float(1999 + i - k) for k in sorted(TOTAL_LAGS)]
        # New Year's Day is the day after the last new hours
        assert r.is_holiday == 0 and r.is_holiday_next_day == (r.timestamp_hour.day == 31)
