"""Demand series built from the trip cube.

The cube is rolled up per hour, pickup borough and ride type, pivoted to one row per
borough and hour, and turned into gap-free hourly series. Every step handles all series
in one job; the series key is always a column, never a loop on the driver.

Gap filling does not use a cross join: each series key row explodes the table's time
range with ``sequence``, and observed values are merged in by a union and an aggregate. Stored series are
hash-partitioned by their key once (``spread``), so the time-ordered windows that follow
reuse that partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.functions.time import hour_spine
from tripcast.schemas import MODELLED_BOROUGHS, RIDE_TYPE_SUFFIXES

MONEY = "decimal(38,6)"


def keep_boroughs(df: DataFrame, names=MODELLED_BOROUGHS, col: str = "PUBorough") -> DataFrame:
    """Cells whose pickup borough is one of the modelled boroughs (Unknown, N/A, NULL go)."""
    return df.where(F.col(col).isin(list(names)))


def borough_hourly(cube: DataFrame, boroughs=MODELLED_BOROUGHS) -> DataFrame:
    """Trips, summed cell mean fares and revenue per hour, pickup borough and ride type.

    total_amount sums the cells' mean fares (NULL means count as 0); revenue sums the
    cells' fare sums exactly.
    """
    g = keep_boroughs(cube, boroughs).groupBy("timestamp_hour", "PUBorough", "ride_type").agg(
        F.sum("num_txns").alias("num_txns"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_amount"),
        F.coalesce(F.sum(F.col("fare_sum").cast(MONEY)).cast("double"), F.lit(0.0)).alias("revenue"),
    )
    return g.select(
        F.to_date("timestamp_hour").alias("txn_date"),
        F.hour("timestamp_hour").alias("txn_hour"),
        "timestamp_hour", "PUBorough", "ride_type", "num_txns", "total_amount", "revenue",
    )


def borough_wide(hourly: DataFrame, types: dict[str, str] = RIDE_TYPE_SUFFIXES) -> DataFrame:
    """One row per borough and hour with a count and a fare column per ride type.

    Ride types outside the given mapping get no column and do not count in num_txns_all;
    an hour that has only such trips is a row of zeros.
    Implemented as conditional aggregation, the plan a pivot with fixed values produces.
    """
    counts = [
        F.coalesce(F.sum(F.when(F.col("ride_type") == t, F.col("num_txns"))), F.lit(0)).cast("long").alias(f"num_txns_{s}")
        for t, s in types.items()
    ]
    fares = [
        F.coalesce(F.sum(F.when(F.col("ride_type") == t, F.col("total_amount"))), F.lit(0.0)).alias(f"total_amount_{s}")
        for t, s in types.items()
    ]
    w = hourly.groupBy("PUBorough", "timestamp_hour").agg(*counts, *fares)
    total = sum((F.col(f"num_txns_{s}") for s in types.values()), F.lit(0).cast("long"))
    return w.select(
        "PUBorough",
        F.to_date("timestamp_hour").alias("txn_date"),
        F.hour("timestamp_hour").alias("txn_hour"),
        "timestamp_hour",
        *[f"num_txns_{s}" for s in types.values()],
        *[f"total_amount_{s}" for s in types.values()],
        total.alias("num_txns_all"),
    )


def time_bounds(df: DataFrame, ts: str = "timestamp_hour"):
    """(earliest, latest) value of ts: one small aggregate whose two values come back."""
    row = df.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi")).first()
    return row["lo"], row["hi"]


def key_table(spark: SparkSession, name: str, values, dtype=T.StringType()) -> DataFrame:
    """A one-column table of fixed key values (for example the modelled boroughs)."""
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField(name, dtype, True)]))


def spine(keys: DataFrame, start, end, ts: str = "timestamp_hour") -> DataFrame:
    """Every hour from start to end for every key row (each key row explodes the range)."""
    return keys.select(*keys.columns, F.explode(hour_spine(F.lit(start), F.lit(end))).alias(ts))


def densify(
    observed: DataFrame,
    keys: DataFrame,
    bounds,
    value_cols: list[str],
    ts: str = "timestamp_hour",
    partitions: int | None = None,
) -> DataFrame:
    """Zero-filled series: each key x each hour of the bounds, observed values or 0.

    Observed rows outside the bounds or for keys not in keys are left out.
    """
    start, end = bounds
    key_cols = keys.columns
    empty = [F.lit(None).cast("double").alias(c) for c in value_cols]
    if start is None:
        return observed.sparkSession.createDataFrame([], observed.select(*key_cols, ts, *empty).schema)
    sp = spine(keys, start, end, ts).select(*key_cols, ts, *empty)
    obs = observed.where((F.col(ts) >= F.lit(start)) & (F.col(ts) <= F.lit(end)))
    obs = obs.join(keys, key_cols, "left_semi").select(
        *key_cols, ts, *[F.col(c).cast("double").alias(c) for c in value_cols]
    )
    both = sp.unionByName(obs)
    return both.groupBy(*key_cols, ts).agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in value_cols])


def spread(series: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Hash-partition series by key with an explicit partition count.

    Series tables are small in bytes but the per-series windows over them are CPU work;
    an explicit count keeps adaptive execution from merging all series into one task,
    and the windows that follow reuse this partitioning without another exchange.
    """
    n = partitions or int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return series.repartition(n, *keys)


def borough_total_series(wide: DataFrame, spark: SparkSession, boroughs=MODELLED_BOROUGHS) -> DataFrame:
    """(PUBorough, timestamp_hour, y): each borough's num_txns_all on every hour of the table's range."""
    keys = key_table(spark, "PUBorough", boroughs)
    obs = wide.select("PUBorough", "timestamp_hour", F.col("num_txns_all").alias("y"))
    return densify(obs, keys, time_bounds(wide), ["y"])


def borough_type_series(wide: DataFrame, spark: SparkSession, boroughs=MODELLED_BOROUGHS,
                        types: dict[str, str] = RIDE_TYPE_SUFFIXES) -> DataFrame:
    """(PUBorough, ride_type, timestamp_hour, y) for every borough and ride-type suffix."""
    long = wide.select(
        "PUBorough", "timestamp_hour",
        F.explode(F.array(*[F.struct(F.lit(s).alias("ride_type"), F.col(f"num_txns_{s}").alias("y")) for s in types.values()])).alias("v"),
    ).select("PUBorough", F.col("v.ride_type").alias("ride_type"), "timestamp_hour", F.col("v.y").alias("y"))
    keys = spark.createDataFrame(
        [(b, s) for b in boroughs for s in types.values()], "PUBorough string, ride_type string"
    )
    return densify(long, keys, time_bounds(wide), ["y"])
