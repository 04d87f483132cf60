"""Wall-clock time helpers.

Event times are TIMESTAMP_NTZ: wall-clock values with no time zone. Hour buckets are
rebuilt from the date parts with make_timestamp_ntz, so no session time zone can move a
value across a daylight-saving change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_bucket(ts: Column) -> Column:
    """The wall-clock hour that contains ts, as TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def time_buckets(ts: Column) -> list[Column]:
    """timestamp_hour, txn_date and txn_hour of an event time."""
    th = hour_bucket(ts)
    return [
        th.alias("timestamp_hour"),
        F.to_date(th).alias("txn_date"),
        F.hour(th).alias("txn_hour"),
    ]


def month_start(d: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(d, "month")


def hour_spine(start: Column, end: Column) -> Column:
    """Every hour from start to end inclusive, as an array to explode."""
    return F.sequence(start, end, F.expr("INTERVAL 1 HOUR"))


def day_spine(start: Column, end: Column) -> Column:
    """Every date from start to end inclusive, as an array to explode."""
    return F.sequence(start, end, F.expr("INTERVAL 1 DAY"))


def file_period(source_file: Column) -> tuple[Column, Column]:
    """(year, month) named in a monthly file name such as yellow_tripdata_2024-03.parquet."""
    y = F.regexp_extract(source_file, r"(\d{4})-(\d{2})", 1)
    m = F.regexp_extract(source_file, r"(\d{4})-(\d{2})", 2)
    return (
        F.when(y != "", y.cast("int")).alias("file_year"),
        F.when(m != "", m.cast("int")).alias("file_month"),
    )


def file_month_key(source_file: Column) -> Column:
    """'YYYY-MM' named in a monthly file name, '' when the name has none."""
    return F.regexp_extract(source_file, r"(\d{4}-\d{2})", 1)
