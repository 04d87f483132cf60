"""Borough series: roll-up, pivot, gap filling; conservation and isolation."""

import datetime as dt

from pyspark.sql import functions as F

from tripcast.operators.series import borough_hourly, borough_wide, densify, key_table

H = dt.datetime(2024, 8, 5, 9, 0)
CUBE_COLS = "timestamp_hour timestamp_ntz, PUBorough string, ride_type string, num_txns long, total_amount double, fare_sum double"


def test_sum_of_means_and_revenue(spark):
    cube = spark.createDataFrame([
        (H, "Bronx", "Uber", 2, 15.0, 30.0),
        (H, "Bronx", "Uber", 1, 30.0, 30.0),
        (H, "Bronx", "Uber", 1, None, None),
    ], CUBE_COLS)
    r = borough_hourly(cube).collect()[0]
    assert (r["num_txns"], r["total_amount"], r["revenue"]) == (4, 45.0, 60.0)


def test_boroughs_never_mix_and_unknown_dropped(spark):
    cube = spark.createDataFrame([
        (H, "Bronx", "Uber", 3, 1.0, 1.0),
        (H, "Queens", "Uber", 5, 1.0, 1.0),
        (H, "Unknown", "Uber", 7, 1.0, 1.0),
        (H, None, "Uber", 7, 1.0, 1.0),
    ], CUBE_COLS)
    rows = {r["PUBorough"]: r["num_txns"] for r in borough_hourly(cube).collect()}
    assert rows == {"Bronx": 3, "Queens": 5}


def test_wide_pivot_and_total(spark):
    cube = spark.createDataFrame([
        (H, "Bronx", "Uber", 3, 1.0, 1.0),
        (H, "Bronx", "Yellow Taxi Trip Records", 2, 4.0, 8.0),
        (H, "Bronx", "HV0007", 9, 1.0, 1.0),
    ], CUBE_COLS)
    w = borough_wide(borough_hourly(cube)).collect()[0]
    assert (w["num_txns_uber"], w["num_txns_yellow"], w["num_txns_lyft"], w["num_txns_all"]) == (3, 2, 0, 5)
    assert w["total_amount_yellow"] == 4.0 and w["total_amount_via"] == 0.0


def test_densify_zero_fills_each_key(spark):
    obs = spark.createDataFrame([("a", H, 2.0), ("a", H + dt.timedelta(hours=2), 3.0)], "k string, timestamp_hour timestamp_ntz, y double")
    keys = key_table(spark, "k", ["a", "b"])
    out = densify(obs, keys, (H, H + dt.timedelta(hours=2)), ["y"]).orderBy("k", "timestamp_hour").collect()
    assert [(r["k"], r["y"]) for r in out] == [("a", 2.0), ("a", 0.0), ("a", 3.0), ("b", 0.0), ("b", 0.0), ("b", 0.0)]


def test_pivot_conserves_trips(spark, data_dir):
    from tripcast.plans import context

    root = f"{data_dir}/odd"
    hourly = context.hourly(spark, root)
    wide = context.wide(spark, root, materialise=False)
    seven = hourly.where(F.col("ride_type").isin(
        "Yellow Taxi Trip Records", "Green Taxi Trip Records", "For-Hire Vehicle Trip Records", "Uber", "Lyft", "Juno", "Via"))
    assert seven.agg(F.sum("num_txns")).first()[0] == wide.agg(F.sum("num_txns_all")).first()[0]
