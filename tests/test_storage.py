"""Stored tables: partition replacement, restartable backfill, CSV round trip, compaction."""

import os
from tripcast.sources.storage import read_csv, write_csv
from tripcast.plans.reports import ZONE_DEMAND_SCHEMA, zone_demand


def _files(path):
    out = {}
    for d, _, fs in os.walk(path):
        for f in fs:
            if f.endswith(".parquet"):
                p = os.path.join(d, f)
                out[os.path.relpath(p, path)] = os.stat(p).st_mtime_ns
    return out


def _rows(df):
    return sorted((tuple(r) for r in df.select("year", "month", "feed", "timestamp_hour", "PULocationID", "DOLocationID",
                                              "ride_type", "num_txns", "fare_count").collect()), key=repr)


def test_zone_demand_csv_round_trip(spark, data_dir, scratch):
    d = zone_demand(spark, f"{data_dir}/odd")
    path = os.path.join(scratch, "csv")
    write_csv(d, path)
    back = read_csv(spark, path, ZONE_DEMAND_SCHEMA)
    assert d.exceptAll(back).count() == 0 and back.exceptAll(d).count() == 0
