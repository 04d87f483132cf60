"""The hourly origin-destination trip cube.

One cell per (file year, file month, feed, hour, pickup zone, drop-off zone, ride type).
Trips are aggregated first and the boroughs joined afterwards: zone ids are unique in
the lookup, so the borough is a function of the zone and joining the much smaller cube
is equal to joining every trip. The aggregate is partial on the map side and final after
one shuffle on the cell key; the zone lookup is broadcast by the planner when its size is under the broadcast threshold.
Money is summed as DECIMAL so cell sums do not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.time import hour_bucket
from tripcast.operators.normalize import in_period_trips
from tripcast.schemas import CUBE_COLUMNS

CELL_KEYS = ["timestamp_hour", "PULocationID", "DOLocationID", "ride_type", "feed"]
MONEY = "decimal(38,6)"


def zone_boroughs(zones: DataFrame) -> DataFrame:
    """LocationID -> Borough. The lookup is joined without a hint: the planner broadcasts
    it when its estimated size is under spark.sql.autoBroadcastJoinThreshold and
    otherwise shuffles, so the broadcast never grows past that bound."""
    return zones.select("LocationID", "Borough")


def with_boroughs(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add PUBorough and DOBorough; an unknown or NULL zone id keeps its row with NULL."""
    z = zone_boroughs(zones)
    pu = z.select(F.col("LocationID").alias("_pu"), F.col("Borough").alias("PUBorough"))
    do = z.select(F.col("LocationID").alias("_do"), F.col("Borough").alias("DOBorough"))
    return (
        df.join(pu, df["PULocationID"] == pu["_pu"], "left")
        .join(do, df["DOLocationID"] == do["_do"], "left")
        .drop("_pu", "_do")
    )


def aggregate_cells(trips: DataFrame, keys: list[str]) -> DataFrame:
    """Count trips and sum and count fares per cell; total_amount is the mean fare."""
    agg = trips.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_txns"),
        F.sum(F.col("total_amount").cast(MONEY)).alias("_fare_sum"),
        F.count("total_amount").alias("fare_count"),
    )
    return (
        agg.withColumn("fare_sum", F.col("_fare_sum").cast("double"))
        .withColumn(
            "total_amount",
            F.when(F.col("fare_count") > 0, F.col("fare_sum") / F.col("fare_count").cast("double")),
        )
        .drop("_fare_sum")
    )


def od_cube(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """The cube of trips that lie in their file's month.

    trips is the normalised trip table; year and month of the result are the file's.
    """
    t = in_period_trips(trips).select(
        "feed",
        hour_bucket(F.col("event_ts")).alias("timestamp_hour"),
        "PULocationID",
        "DOLocationID",
        "ride_type",
        "total_amount",
    )
    # the hour lies in the file's month, so year and month need not be moved with every trip
    hour = F.col("timestamp_hour")
    cells = aggregate_cells(t, CELL_KEYS).withColumns({
        "year": F.year(hour), "month": F.month(hour), "txn_date": F.to_date(hour), "txn_hour": F.hour(hour),
    })
    return with_boroughs(cells, zones).select(*CUBE_COLUMNS)
