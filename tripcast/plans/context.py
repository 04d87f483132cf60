"""Shared building blocks of the jobs: each takes a session and a data root.

They chain the operators the same way every job does: raw feeds -> normalised trips ->
hourly OD cube -> borough series -> gap-free series -> features. ``Demand`` keeps the
derived tables of one job run, so a job that reads the borough series or the feature
table in several places computes and stores it once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions.calendar import holiday_calendar
from tripcast.functions.time import file_period
from tripcast.operators.cube import od_cube
from tripcast.operators.features import TOTAL_LAGS, build_features
from tripcast.operators.normalize import read_trips
from tripcast.operators.series import borough_hourly, borough_total_series, borough_wide, spread
from tripcast.plans.workspace import cut_lineage
from tripcast.schemas import FEEDS
from tripcast.sources.tables import read_feed, read_zones


def trips(spark: SparkSession, root: str) -> DataFrame:
    return read_trips(spark, root)


def cube(spark: SparkSession, root: str) -> DataFrame:
    """The hourly OD cube over every file (trips outside their file's month left out)."""
    return od_cube(trips(spark, root), read_zones(spark, root))


def hourly(spark: SparkSession, root: str) -> DataFrame:
    return borough_hourly(cube(spark, root))


def wide(spark: SparkSession, root: str, materialise: bool = True) -> DataFrame:
    """The wide borough series; stored once in the shared folder when several steps read it."""
    w = borough_wide(hourly(spark, root))
    return cut_lineage(w) if materialise else w


def total_series(spark: SparkSession, root: str) -> DataFrame:
    """(PUBorough, timestamp_hour, y): each modelled borough's zero-filled hourly total."""
    return Demand(spark, root).total_series


def file_years(spark: SparkSession, root: str) -> DataFrame:
    """Distinct years named in the source_file values of the four trip tables."""
    parts = []
    for feed in FEEDS.values():
        parts.append(read_feed(spark, root, feed).select("source_file").distinct())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    fy, _ = file_period(F.col("source_file"))
    return out.select(fy.alias("year")).where(F.col("year").isNotNull()).distinct()


def holidays(spark: SparkSession, root: str) -> DataFrame:
    """Holiday calendar of the years the trip files cover."""
    return holiday_calendar(file_years(spark, root))


class Demand:
    """Derived demand tables of one job run, each computed at most once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    @cached_property
    def wide(self) -> DataFrame:
        return wide(self.spark, self.root)

    @cached_property
    def total_series(self) -> DataFrame:
        return spread(cut_lineage(borough_total_series(self.wide, self.spark)), ["PUBorough"])

    @cached_property
    def holidays(self) -> DataFrame:
        return cut_lineage(holidays(self.spark, self.root))

    def total_features(self, lags=TOTAL_LAGS, legacy: bool = False, start=None) -> DataFrame:
        return build_features(self.total_series, ["PUBorough"], self.holidays, lags, legacy=legacy, start=start)

    @cached_property
    def feature_table(self) -> DataFrame:
        """The total feature table (target num_txns_all, 53 lags), stored once."""
        from tripcast.operators.features import CALENDAR_COLUMNS, STAT_COLUMNS

        f = self.total_features()
        return cut_lineage(f.select("PUBorough", "timestamp_hour", "txn_date", F.col("y").alias("num_txns_all"),
                                    *CALENDAR_COLUMNS, "lags", *STAT_COLUMNS))
