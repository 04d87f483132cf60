"""Feed normalisation: voided trips, id types, fare parts, licence brands."""

import datetime as dt

from pyspark.sql import functions as F

from tripcast.functions.fares import brand
from tripcast.operators.normalize import normalize_feed
from tripcast.schemas import FEEDS

T0 = dt.datetime(2024, 8, 3, 10, 15)


def _rows(spark, feed, rows):
    return spark.createDataFrame(rows, FEEDS[feed].schema)


def test_yellow_drops_voided_and_null_payment(spark):
    raw = _rows(spark, "yellow", [
        (1, T0, T0, 1.0, 1.0, 10, 20, 1, 12.5, "yellow_tripdata_2024-08.parquet"),
        (1, T0, T0, 1.0, 1.0, 10, 20, 6, 12.5, "yellow_tripdata_2024-08.parquet"),
        (1, T0, T0, None, 1.0, 10, 20, None, 12.5, "yellow_tripdata_2024-08.parquet"),
    ])
    out = normalize_feed(raw, FEEDS["yellow"]).collect()
    assert len(out) == 1
    assert out[0]["ride_type"] == "Yellow Taxi Trip Records" and out[0]["feed"] == "yellow"


def test_green_double_payment_and_long_ids(spark):
    raw = _rows(spark, "green", [
        (2, T0, T0, 1.0, 1.0, 10, 20, 6.0, 5.0, "green_tripdata_2024-08.parquet"),
        (2, T0, T0, 1.0, 1.0, 10, 20, 2.0, 5.0, "green_tripdata_2024-08.parquet"),
    ])
    out = normalize_feed(raw, FEEDS["green"])
    assert dict(out.dtypes)["PULocationID"] == "int"
    assert out.count() == 1


def test_fhv_ids_conformed_and_no_fare(spark):
    raw = _rows(spark, "fhv", [
        ("B1", T0, T0, 132.0, None, None, "B1 ", "fhv_tripdata_2024-08.parquet"),
    ])
    r = normalize_feed(raw, FEEDS["fhv"]).collect()[0]
    assert r["PULocationID"] == 132 and r["DOLocationID"] is None and r["total_amount"] is None


def test_high_volume_fare_and_brand(spark):
    raw = _rows(spark, "fhvhv", [
        ("HV0003", "B", T0, T0, 48, 1, 2.0, 5.0, 1.0, 0.5, 0.25, 0.25, 1.0, 2.0, "N", "fhvhv_tripdata_2024-08.parquet"),
        ("HV0099", "B", T0, T0, 48, 1, 2.0, 5.0, 1.0, 0.5, 0.25, 0.25, None, 2.0, "N", "fhvhv_tripdata_2024-08.parquet"),
        ("hv0003", "B", T0, T0, 48, 1, 2.0, 5.0, 1.0, 0.5, 0.25, 0.25, 1.0, 2.0, "N", "fhvhv_tripdata_2024-08.parquet"),
    ])
    rows = normalize_feed(raw, FEEDS["fhvhv"]).collect()
    assert [r["ride_type"] for r in rows] == ["Uber", "HV0099", "hv0003"]
    assert rows[0]["total_amount"] == 5.0 + 1.0 + 0.5 + 0.25 + 0.25 + 1.0 + 2.0
    assert rows[1]["total_amount"] is None


def test_brand_exact_match(spark):
    df = spark.createDataFrame([("HV0002",), ("HV0005",), ("HV0004 ",), (None,)], "c string")
    assert [r[0] for r in df.select(brand(F.col("c"))).collect()] == ["Juno", "Lyft", "HV0004 ", None]
