"""Series and report jobs: borough series, completeness checks, demand profiles, flows,
busiest pairs, approximate statistics and the zone demand tables behind maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.operators import reports as R
from tripcast.operators.cube import with_boroughs
from tripcast.operators.normalize import in_period_trips, read_trips
from tripcast.operators.series import key_table, spine, time_bounds
from tripcast.plans import context
from tripcast.plans.workspace import cut_lineage, job_dir
from tripcast.schemas import FEEDS, MODELLED_BOROUGHS
from tripcast.sources.storage import read_csv, write_csv, write_partitioned
from tripcast.sources.tables import bounded_broadcast, read_feed, read_zone_shapes, read_zones

ZONE_DEMAND_SCHEMA = T.StructType([
    T.StructField("timestamp_hour", T.TimestampNTZType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("num_txns", T.LongType()),
])


def borough_hourly_series(spark: SparkSession, root: str) -> DataFrame:
    return context.hourly(spark, root)


def borough_wide_series(spark: SparkSession, root: str) -> DataFrame:
    """Wide borough series, stored partitioned by borough; returns the stored rows."""
    w = context.wide(spark, root, materialise=False)
    out = job_dir(spark, "borough_wide")
    write_partitioned(w, out, ["PUBorough"], "timestamp_hour")
    return spark.read.schema(w.schema).parquet(out).select(*w.columns)


def hours_per_day(spark: SparkSession, root: str) -> DataFrame:
    return R.hours_per_day(context.hourly(spark, root))


def incomplete_days(spark: SparkSession, root: str, spine: bool = False) -> DataFrame:
    return R.incomplete_days(R.hours_per_day(context.hourly(spark, root)), spine)


def missing_hours_report(spark: SparkSession, root: str) -> DataFrame:
    """Hours of the series range with no trips for a modelled borough, with their gap."""
    h = cut_lineage(context.hourly(spark, root).select("PUBorough", "timestamp_hour"))
    lo, hi = time_bounds(h)
    keys = key_table(spark, "PUBorough", MODELLED_BOROUGHS)
    if lo is None:
        return spark.createDataFrame([], "PUBorough string, timestamp_hour timestamp_ntz, gap_start timestamp_ntz, gap_hours long")
    return R.missing_hours(spine(keys, lo, hi), h, ["PUBorough"])


def recent_hours(spark: SparkSession, root: str, n: int = 336) -> DataFrame:
    w = context.wide(spark, root, materialise=False)
    return R.last_n(w.select("PUBorough", "timestamp_hour", F.col("num_txns_all").alias("y")), ["PUBorough"], n).select(
        "PUBorough", "timestamp_hour", "y", F.col("rn").cast("int").alias("rn")
    )


def hour_of_day_profile(spark: SparkSession, root: str, since=None) -> DataFrame:
    return R.hour_of_day_profile(context.hourly(spark, root), since)


def ride_type_share(spark: SparkSession, root: str) -> DataFrame:
    return R.ride_type_share(context.hourly(spark, root))


def hourly_trend(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return R.hourly_trend(context.hourly(spark, root), start, end)


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_trend(context.hourly(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    tables = {f.table: read_feed(spark, root, f) for f in FEEDS.values()}
    return R.null_profile(tables)


def borough_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    return R.borough_flow_matrix(context.cube(spark, root))


def top_od_pairs(spark: SparkSession, root: str) -> DataFrame:
    return R.top_od_pairs(context.cube(spark, root))


def approx_distinct_od_pairs(spark: SparkSession, root: str) -> DataFrame:
    t = in_period_trips(read_trips(spark, root))
    return R.approx_distinct_od_pairs(with_boroughs(t, read_zones(spark, root)))


def approx_fare_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = in_period_trips(read_trips(spark, root, feeds=["yellow", "green", "fhvhv"]))
    return R.approx_fare_quantiles(t)


def zone_demand(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return R.zone_hourly_demand(context.cube(spark, root), start, end)


def zone_hourly_demand(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Trips per hour and pickup zone, exported as CSV and read back."""
    out = job_dir(spark, "zone_hourly_demand")
    write_csv(zone_demand(spark, root, start, end), out)
    return read_csv(spark, out, ZONE_DEMAND_SCHEMA)


def zone_grid(spark: SparkSession, root: str, spine: bool = False) -> DataFrame:
    d = cut_lineage(zone_demand(spark, root))
    return R.zone_hour_grid(d, time_bounds(d), spine)


def zone_hour_grid(spark: SparkSession, root: str, spine: bool = False) -> DataFrame:
    return zone_grid(spark, root, spine)


def zone_heatmap_frames(spark: SparkSession, root: str, hours=None) -> DataFrame:
    shapes = bounded_broadcast(read_zone_shapes(spark, root))
    return R.zone_heatmap_frames(zone_grid(spark, root), shapes, hours)
