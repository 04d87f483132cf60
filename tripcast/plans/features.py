"""Feature jobs: holiday calendar, calendar columns, pay days, lags and feature tables.

Each job reads the trip tables under a data root, builds the demand series and derives
the features of every series in one Spark job. Jobs that store their table write it
under the session's shared folder, partitioned by series key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions.calendar import payday_flags as payday_columns
from tripcast.functions.time import day_spine
from tripcast.operators.features import (
    CALENDAR_COLUMNS, HOUR_AHEAD_LAGS, PER_TYPE_LAGS, STAT_COLUMNS, TOTAL_LAGS,
    build_features, lag_columns, lag_stats, series_window,
)
from tripcast.operators.series import borough_type_series, spread, time_bounds
from tripcast.plans import context
from tripcast.plans.workspace import cut_lineage, job_dir
from tripcast.sources.storage import write_partitioned


def holiday_calendar(spark: SparkSession, root: str, years: list[int] | None = None) -> DataFrame:
    """Public holidays of the given years, by default every year named by the trip files."""
    if years is not None:
        from tripcast.functions.calendar import holiday_calendar as build

        return build(spark.createDataFrame([(int(y),) for y in years], "year int")).select("holiday_date", "observed")
    return context.holidays(spark, root).select("holiday_date", "observed")


def _total_features(spark: SparkSession, root: str, lags, legacy: bool = False, start=None) -> DataFrame:
    return context.Demand(spark, root).total_features(lags, legacy=legacy, start=start)


def calendar_features(spark: SparkSession, root: str, legacy: bool = False) -> DataFrame:
    """The seventeen calendar columns for every hour of each borough series."""
    f = _total_features(spark, root, [], legacy=legacy)
    return f.select("PUBorough", "timestamp_hour", "txn_date", *CALENDAR_COLUMNS)


def payday_flags(spark: SparkSession, root: str) -> DataFrame:
    """Pay-day flags for every date of the series range."""
    lo, hi = time_bounds(context.Demand(spark, root).wide)
    days = spark.range(1).select(F.explode(day_spine(F.to_date(F.lit(lo)), F.to_date(F.lit(hi)))).alias("txn_date"))
    return days.select("txn_date", *payday_columns(F.col("txn_date")))


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """y and the 53 lags of the total preset as columns lag_k, per borough and hour."""
    s = context.total_series(spark, root)
    w = series_window(["PUBorough"])
    return s.select("PUBorough", "timestamp_hour", "y", *lag_columns("y", TOTAL_LAGS, w))


def daily_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    s = context.total_series(spark, root)
    cols = lag_stats("y", series_window(["PUBorough"]))
    return s.select("PUBorough", "timestamp_hour", *cols[:2])


def weekly_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    s = context.total_series(spark, root)
    cols = lag_stats("y", series_window(["PUBorough"]))
    return s.select("PUBorough", "timestamp_hour", *cols[2:])


def total_feature_table(spark: SparkSession, root: str, start=None) -> DataFrame:
    """Model-ready features of each borough's total demand (target num_txns_all)."""
    f = _total_features(spark, root, TOTAL_LAGS, start=start)
    return f.select(
        "PUBorough", "timestamp_hour", "txn_date", F.col("y").alias("num_txns_all"),
        *CALENDAR_COLUMNS, "lags", *STAT_COLUMNS,
    )


def feature_table_total(spark: SparkSession, root: str, start=None) -> DataFrame:
    """Build the total feature table, store it partitioned by borough, and return the stored rows."""
    out = job_dir(spark, "feature_table_total")
    table = total_feature_table(spark, root, start)
    write_partitioned(table, out, ["PUBorough"])
    return spark.read.schema(table.schema).parquet(out).select(*total_feature_table_columns())


def total_feature_table_columns() -> list[str]:
    return ["PUBorough", "timestamp_hour", "txn_date", "num_txns_all", *CALENDAR_COLUMNS, "lags", *STAT_COLUMNS]


def per_type_feature_table(spark: SparkSession, root: str) -> DataFrame:
    d = context.Demand(spark, root)
    series = spread(cut_lineage(borough_type_series(d.wide, spark)), ["PUBorough", "ride_type"])
    f = build_features(series, ["PUBorough", "ride_type"], d.holidays, PER_TYPE_LAGS)
    return f.select("PUBorough", "ride_type", "timestamp_hour", "txn_date", "y", *CALENDAR_COLUMNS, "lags", *STAT_COLUMNS)


def feature_table_per_type(spark: SparkSession, root: str) -> DataFrame:
    """Per borough and ride-type features (46 lags), stored partitioned by both keys."""
    out = job_dir(spark, "feature_table_per_type")
    table = per_type_feature_table(spark, root)
    write_partitioned(table, out, ["PUBorough", "ride_type"])
    cols = ["PUBorough", "ride_type", "timestamp_hour", "txn_date", "y", *CALENDAR_COLUMNS, "lags", *STAT_COLUMNS]
    return spark.read.schema(table.schema).parquet(out).select(*cols)


def feature_table_hour_ahead(spark: SparkSession, root: str) -> DataFrame:
    """Hour-ahead features of each borough's total demand (lags 1 hour to 4 months)."""
    f = _total_features(spark, root, HOUR_AHEAD_LAGS)
    return f.select(
        "PUBorough", "timestamp_hour", "txn_date", F.col("y").alias("num_txns_all"),
        *CALENDAR_COLUMNS, "lags", *STAT_COLUMNS,
    )


def zone_features(spark: SparkSession, root: str) -> DataFrame:
    """Features of every non-NULL pickup zone's hourly demand over the zone table's range."""
    from tripcast.operators.series import densify
    from tripcast.plans.reports import zone_demand

    d = cut_lineage(zone_demand(spark, root))
    keys = d.where(F.col("PULocationID").isNotNull()).select("PULocationID").distinct()
    series = densify(d.select("PULocationID", "timestamp_hour", F.col("num_txns").alias("y")), keys, time_bounds(d), ["y"])
    series = spread(cut_lineage(series), ["PULocationID"])
    f = build_features(series, ["PULocationID"], context.Demand(spark, root).holidays, PER_TYPE_LAGS)
    return f.select("PULocationID", "timestamp_hour", "txn_date", "y", *CALENDAR_COLUMNS, "lags", *STAT_COLUMNS)


def zone_feature_table(spark: SparkSession, root: str) -> DataFrame:
    return zone_features(spark, root)
