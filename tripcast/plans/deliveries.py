"""Taking in a newly delivered month without building the stored tables anew.

The stored cube gets the month's partitions. The stored feature table is then brought up
to date from that cube: only hours whose features the month can reach are worked out again.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions.calendar import holiday_calendar
from tripcast.functions.time import file_period
from tripcast.operators.cube import od_cube
from tripcast.operators.features import CALENDAR_COLUMNS, STAT_COLUMNS, TOTAL_LAGS, build_features
from tripcast.operators.normalize import read_trips
from tripcast.operators.series import borough_hourly, borough_wide, densify, keep_boroughs, key_table, time_bounds
from tripcast.plans.workspace import cut_lineage, job_dir
from tripcast.schemas import FEEDS, MODELLED_BOROUGHS
from tripcast.sources.storage import read_cube, write_cube, write_partitioned
from tripcast.sources.tables import read_feed, read_zones

FEATURE_COLUMNS = ["PUBorough", "timestamp_hour", "txn_date", "num_txns_all", *CALENDAR_COLUMNS, "lags", *STAT_COLUMNS]
HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)
REACH = dt.timedelta(hours=max(TOTAL_LAGS))


def file_months(spark: SparkSession, root: str) -> dict[str, list[tuple[int, int]]]:
    """The (year, month) pairs that each feed's trip files name."""
    months = {}
    for feed in FEEDS.values():
        year, month = file_period(F.col("source_file"))
        files = read_feed(spark, root, feed).select("source_file").distinct()
        months[feed.name] = sorted((r.year, r.month) for r in files.select(year.alias("year"), month.alias("month")).distinct().collect() if r.year)
    return months


def store_months(spark: SparkSession, root: str, cube_path: str, months: dict[str, list[tuple[int, int]]]) -> None:
    """Build the cube cells of these months from raw trips; stored partitions of other months stay."""
    write_cube(od_cube(read_trips(spark, root, periods=months), read_zones(spark, root)), cube_path)


def features_between(spark: SparkSession, cube_path: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The total feature table's rows from start to end, worked out from the stored cube.

    Only the months are read that hold these hours, their lags or the neighbouring days.
    """
    cube = read_cube(spark, cube_path)
    first, last = time_bounds(keep_boroughs(cube))
    lo, hi = max(first, start - REACH), min(last, end + DAY)
    month = F.col("year") * 12 + F.col("month")
    part = cube.where(month.between(lo.year * 12 + lo.month, hi.year * 12 + hi.month))
    wide = borough_wide(borough_hourly(part)).select("PUBorough", "timestamp_hour", F.col("num_txns_all").alias("y"))
    series = densify(wide, key_table(spark, "PUBorough", MODELLED_BOROUGHS), (lo, hi), ["y"])
    features = build_features(series, ["PUBorough"], holiday_calendar(cube.select("year").distinct()), TOTAL_LAGS)
    features = features.withColumnRenamed("y", "num_txns_all").withColumn("timestamp_hour", F.col("timestamp_hour").cast("timestamp_ntz"))
    return features.where(F.col("timestamp_hour").between(F.lit(start), F.lit(end))).select(*FEATURE_COLUMNS)


def store_features(features: DataFrame, path: str) -> None:
    write_partitioned(features, path, ["PUBorough"], "timestamp_hour")


def refresh_features(spark: SparkSession, cube_path: str, features_path: str, year: int, month: int) -> None:
    """Bring the stored feature table up to date after one month of the stored cube has changed.

    The month's trips reach its own hours, the day before (holiday flags) and lags up to
    eight weeks later. If it moves an end of the series, the hours around both the old and
    the new end change as well.
    """
    old = spark.read.parquet(features_path).select(*FEATURE_COLUMNS)
    first, last = time_bounds(old)
    new_first, new_last = time_bounds(keep_boroughs(read_cube(spark, cube_path)))
    begins = dt.datetime(year, month, 1)
    ends = dt.datetime(year + month // 12, month % 12 + 1, 1) - HOUR
    start = min(begins, last, new_last) - DAY
    end = max(ends, first, new_first) + REACH
    hour = F.col("timestamp_hour")
    kept = old.where(~hour.between(F.lit(start), F.lit(end)) & hour.between(F.lit(new_first), F.lit(new_last)))
    # the table is read and replaced, so its new rows are stored elsewhere first
    store_features(cut_lineage(kept.unionByName(features_between(spark, cube_path, start, end))), features_path)


def take_in_month(spark: SparkSession, root: str, cube_path: str, features_path: str, year: int, month: int) -> None:
    """Add a delivered month to the stored cube and feature table, reading raw trips of that month only.

    Feeds without a file for the month add nothing. Taking in a month again changes nothing.
    """
    store_months(spark, root, cube_path, {feed: [(year, month)] for feed in FEEDS})
    refresh_features(spark, cube_path, features_path, year, month)


def month_delivery_refresh(spark: SparkSession, root: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """Store the cube and the feature table of all months but one, take in that month, and
    return the feature table. By default it is the latest month that a trip file names."""
    months = file_months(spark, root)
    delivered = (year, month) if year and month else max(m for own in months.values() for m in own)
    base = job_dir(spark, "month_delivery")
    cube_path, features_path = os.path.join(base, "cube"), os.path.join(base, "features")
    store_months(spark, root, cube_path, {feed: [m for m in own if m != delivered] for feed, own in months.items()})
    store_features(features_between(spark, cube_path, dt.datetime.min.replace(year=1900), dt.datetime(2200, 1, 1)), features_path)
    take_in_month(spark, root, cube_path, features_path, *delivered)
    return spark.read.parquet(features_path).select(*FEATURE_COLUMNS)
