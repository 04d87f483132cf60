"""The hourly OD cube: cell counts, mean fares, boroughs, month-of-file rule, hour buckets."""

import datetime as dt
import re

from pyspark.sql import functions as F

from tripcast.functions.time import hour_bucket
from tripcast.operators.cube import CELL_KEYS, od_cube
from tripcast.schemas import TRIPS_SCHEMA, ZONES_SCHEMA
from tripcast.sources.storage import CUBE_SCHEMA, read_cube, write_cube


def _zones(spark):
    return spark.createDataFrame([(1, "Manhattan", "z1", None), (2, "Brooklyn", "z2", None), (3, "N/A", None, None)], ZONES_SCHEMA)


def _trip(ts, pu, do, fare, ride="Uber", feed="fhvhv", f="fhvhv_tripdata_2024-08.parquet"):
    return (ts, pu, do, fare, ride, feed, f)


def test_cell_count_and_mean_fare(spark):
    t = dt.datetime(2024, 8, 5, 9, 10)
    trips = spark.createDataFrame([_trip(t, 1, 2, 10.0), _trip(t + dt.timedelta(minutes=20), 1, 2, None)], TRIPS_SCHEMA)
    rows = od_cube(trips, _zones(spark)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["num_txns"], r["total_amount"], r["fare_sum"], r["fare_count"]) == (2, 10.0, 10.0, 1)
    assert (r["PUBorough"], r["DOBorough"], r["txn_hour"], r["year"], r["month"]) == ("Manhattan", "Brooklyn", 9, 2024, 8)


def test_unknown_and_null_zones_stay(spark):
    t = dt.datetime(2024, 8, 5, 9, 10)
    trips = spark.createDataFrame([_trip(t, None, 1, 1.0), _trip(t, 999, 1, 1.0), _trip(t, 3, 1, 1.0)], TRIPS_SCHEMA)
    rows = {r["PULocationID"]: r["PUBorough"] for r in od_cube(trips, _zones(spark)).collect()}
    assert rows == {None: None, 999: None, 3: "N/A"}


def test_month_of_file_rule(spark):
    f = "yellow_tripdata_2024-08.parquet"
    trips = spark.createDataFrame([
        _trip(dt.datetime(2024, 7, 31, 23, 0), 1, 1, 1.0, f=f),
        _trip(dt.datetime(2009, 8, 2, 1, 0), 1, 1, 1.0, f=f),
        _trip(dt.datetime(2024, 8, 1, 0, 0), 1, 1, 1.0, f=f),
    ], TRIPS_SCHEMA)
    rows = od_cube(trips, _zones(spark)).collect()
    assert [r["timestamp_hour"] for r in rows] == [dt.datetime(2024, 8, 1, 0, 0)]


def test_hour_bucket_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),)], "ts timestamp_ntz")
        assert df.select(hour_bucket(F.col("ts"))).first()[0] == dt.datetime(2024, 3, 10, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_counts_conserved_from_trips_to_cube(spark, data_dir):
    from tripcast.operators.normalize import in_period_trips, read_trips
    from tripcast.sources.tables import read_zones

    root = f"{data_dir}/odd"
    trips = read_trips(spark, root)
    kept = in_period_trips(trips).count()
    total = od_cube(trips, read_zones(spark, root)).agg(F.sum("num_txns")).first()[0]
    assert kept == total


def test_only_cell_keys_are_dealt(spark):
    trips = spark.createDataFrame([_trip(dt.datetime(2024, 8, 5, 9, 10), 1, 2, 10.0)], TRIPS_SCHEMA)
    plan = od_cube(trips, _zones(spark))._jdf.queryExecution().sparkPlan().toString()
    grouped = re.search(r"HashAggregate\(keys=\[([^\]]*)\]", plan).group(1)
    assert sorted(k.split("#")[0].strip() for k in grouped.split(",")) == sorted(CELL_KEYS)


def test_stored_cube_has_its_derived_columns(spark, scratch):
    hour = dt.datetime(2024, 3, 31, 23)
    cells = [(hour.date(), 23, hour, 1, "Bronx", None, None, "Uber", 4, fare and fare / 2, fare, 2 if fare else 0, 2024, 3, "fhvhv")
             for fare in (5.0, None)]
    write_cube(spark.createDataFrame(cells, CUBE_SCHEMA), scratch)
    assert sorted(map(tuple, read_cube(spark, scratch).collect()), key=repr) == sorted(cells, key=repr)
