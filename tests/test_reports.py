"""Report operators: gaps, grids, map frames, approximate statistics against exact ones."""

import datetime as dt

from pyspark.sql import functions as F

from tripcast.operators import reports as R
from tripcast.operators.series import key_table, spine

H = dt.datetime(2024, 5, 1)


def _h(i):
    return H + dt.timedelta(hours=i)


def test_missing_hours_gap_runs(spark):
    keys = key_table(spark, "b", ["x", "y"])
    observed = spark.createDataFrame([("x", _h(0)), ("x", _h(3)), ("x", _h(5)), ("y", _h(0)), ("y", _h(5))],
                                     "b string, timestamp_hour timestamp_ntz")
    rows = R.missing_hours(spine(keys, _h(0), _h(5)), observed, ["b"]).orderBy("b", "timestamp_hour").collect()
    got = [(r["b"], r["timestamp_hour"].hour, r["gap_start"].hour, r["gap_hours"]) for r in rows]
    assert got == [("x", 1, 1, 2), ("x", 2, 1, 2), ("x", 4, 4, 1),
                   ("y", 1, 1, 4), ("y", 2, 1, 4), ("y", 3, 1, 4), ("y", 4, 1, 4)]


def test_incomplete_days_with_and_without_spine(spark):
    per_day = spark.createDataFrame([("x", dt.date(2024, 5, 1), 24), ("x", dt.date(2024, 5, 3), 20)],
                                    "PUBorough string, txn_date date, n_hours long")
    assert [r["txn_date"].day for r in R.incomplete_days(per_day).collect()] == [3]
    got = sorted((r["txn_date"].day, r["n_hours"]) for r in R.incomplete_days(per_day, spine=True).collect())
    assert got == [(2, 0), (3, 20)]


def test_zone_grid_counts_and_heatmap(spark):
    demand = spark.createDataFrame([(_h(0), 1, 5), (_h(2), None, 2), (_h(2), 7, 400)],
                                   "timestamp_hour timestamp_ntz, PULocationID int, num_txns long")
    grid = R.zone_hour_grid(demand, (_h(0), _h(2)))
    assert grid.count() == 2 * 3 and grid.agg(F.sum("num_txns")).first()[0] == 407
    assert R.zone_hour_grid(demand, (_h(0), _h(2)), spine=True).count() == 3 * 3
    shapes = spark.createDataFrame([(10, 1, b"\x01"), (11, 7, b"\x02"), (12, 7, b"\x03")],
                                   "OBJECTID int, LocationID int, geometry binary")
    frames = {(r["timestamp_hour"].hour, r["OBJECTID"]): r["intensity"] for r in R.zone_heatmap_frames(grid, shapes).collect()}
    assert frames == {(0, 10): 5 / 300, (0, 11): 0.0, (0, 12): 0.0, (2, 10): 0.0, (2, 11): 1.0, (2, 12): 1.0}


def test_approximate_statistics_within_bounds(spark, data_dir):
    from tripcast.operators.cube import with_boroughs
    from tripcast.operators.normalize import in_period_trips, read_trips
    from tripcast.sources.tables import read_zones

    root = f"{data_dir}/odd"
    t = with_boroughs(in_period_trips(read_trips(spark, root)), read_zones(spark, root)).withColumn("txn_date", F.to_date("event_ts"))
    est = R.approx_distinct_od_pairs(t)
    exact = t.groupBy("txn_date", "PUBorough").agg(F.count_distinct(F.struct("PULocationID", "DOLocationID")).alias("n"))
    j = est.join(exact, [est["txn_date"] == exact["txn_date"], est["PUBorough"].eqNullSafe(exact["PUBorough"])])
    assert j.where(F.abs(F.col("pairs_est") - F.col("n")) > 0.05 * F.col("n")).count() == 0
    q = R.approx_fare_quantiles(t.where(F.col("total_amount").isNotNull())).collect()
    assert all(r["p50"] <= r["p90"] <= r["p99"] for r in q)
