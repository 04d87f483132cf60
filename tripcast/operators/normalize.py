"""Normalisation of the four raw trip feeds to one trip table.

Each feed is read with its declared schema, projected to the common columns with its own
time column, zone columns and fare rule, and the four projections are stacked with
unionByName. Voided taxi trips are removed at the scan so the filter is pushed down.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions.fares import brand, summed_fare
from tripcast.functions.time import file_month_key, file_period
from tripcast.schemas import FEEDS, TRIPS_SCHEMA, Feed
from tripcast.sources.tables import read_feed


def conform(df: DataFrame, schema=TRIPS_SCHEMA) -> DataFrame:
    """Fix column order and types to the given schema."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def keep_paid(df: DataFrame, col: str = "payment_type") -> DataFrame:
    """Drop voided taxi trips (payment type 6); a NULL payment type is dropped as well."""
    return df.where(F.col(col).isNotNull() & (F.col(col) != F.lit(6)))


def zone_id(col: str):
    """Zone id of any physical numeric type conformed to INT; NULL stays NULL."""
    return F.expr(f"try_cast(`{col}` AS INT)")


def normalize_feed(raw: DataFrame, feed: Feed) -> DataFrame:
    """One feed's raw rows in the common trip schema."""
    df = keep_paid(raw) if feed.has_payment else raw
    if feed.fare_parts:
        fare = summed_fare(feed.fare_parts)
    elif feed.has_fare:
        fare = F.col("total_amount")
    else:
        fare = F.lit(None).cast("double")
    ride_type = brand(F.col("hvfhs_license_num")) if feed.name == "fhvhv" else F.lit(feed.title)
    return df.select(
        F.col(feed.time_col).cast("timestamp_ntz").alias("event_ts"),
        zone_id(feed.pu_col).alias("PULocationID"),
        zone_id(feed.do_col).alias("DOLocationID"),
        fare.cast("double").alias("total_amount"),
        ride_type.alias("ride_type"),
        F.lit(feed.name).alias("feed"),
        F.col("source_file"),
    )


def read_trips(
    spark: SparkSession,
    root: str,
    feeds: Iterable[str] | None = None,
    periods: dict[str, list[tuple[int, int]]] | None = None,
) -> DataFrame:
    """All feeds normalised and stacked.

    periods optionally restricts each feed to the monthly files named for some
    (year, month) pairs. The names are listed first (one per monthly file), so the
    restriction is a plain list of source_file values that the Parquet reader can prune by.
    """
    names = list(feeds) if feeds is not None else list(FEEDS)
    parts = []
    for name in names:
        feed = FEEDS[name]
        raw = read_feed(spark, root, feed)
        if periods is not None:
            wanted = sorted({f"{y:04d}-{m:02d}" for y, m in periods.get(name, [])})
            if not wanted:
                continue
            named = raw.select("source_file").distinct().where(file_month_key(F.col("source_file")).isin(wanted))
            raw = raw.where(F.col("source_file").isin([r["source_file"] for r in named.collect()]))
        parts.append(conform(normalize_feed(raw, feed)))
    if not parts:
        return spark.createDataFrame([], TRIPS_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_file_period(trips: DataFrame) -> DataFrame:
    """Add file_year and file_month parsed from source_file."""
    fy, fm = file_period(F.col("source_file"))
    return trips.withColumn("file_year", fy).withColumn("file_month", fm)


def in_file_month(ts: str = "event_ts"):
    """True when the event time lies in the month named by the file (needs file_year, file_month)."""
    return (F.year(ts) == F.col("file_year")) & (F.month(ts) == F.col("file_month"))


def in_period_trips(trips: DataFrame) -> DataFrame:
    """Trips whose event time lies in their file's month, with file_year and file_month.

    The filter compares one formatted month of the event with one pattern match on the
    file name, so each row pays for a single regular-expression match before the filter.
    """
    key = file_month_key(F.col("source_file"))
    kept = trips.where(F.date_format("event_ts", "yyyy-MM") == key)
    return kept.withColumn("_ym", key).select(
        *trips.columns,
        F.substring("_ym", 1, 4).cast("int").alias("file_year"),
        F.substring("_ym", 6, 2).cast("int").alias("file_month"),
    )
