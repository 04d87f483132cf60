"""Hand-written deliveries that earlier went wrong: odd catalogue pages, codes, nulls and clean files."""

import datetime as dt
import os
import re

from tripcast.operators.normalize import read_trips
from tripcast.operators.series import borough_wide

HOUR = dt.datetime(2024, 1, 1, 5)


def test_hour_with_only_unmapped_codes_is_a_row_of_zeros(spark):
    rows = spark.createDataFrame([("Bronx", HOUR, "HV9999", 4, 10.0)], "PUBorough string, timestamp_hour timestamp_ntz, ride_type string, num_txns long, total_amount double")
    row = borough_wide(rows).first()
    assert row.num_txns_all == 0 and row.timestamp_hour == HOUR


def test_one_month_is_pruned_at_the_scan(spark, data_dir):
    trips = read_trips(spark, f"{data_dir}/sf0.001", ["yellow"], {"yellow": [(2024, 3)]})
    plan = trips._jdf.queryExecution().toString()
    assert re.search(r"PushedFilters: [^\n]*(EqualTo|In)\(source_file,", plan)
    assert {r[0] for r in trips.select("source_file").distinct().collect()} == {"yellow_tripdata_2024-03.parquet"}
