"""Report operators over the cube and the borough series: completeness checks, demand
profiles and shares, flows, busiest pairs, approximate counts and quantiles, zone grids.

Shares use a window sum over the share's denominator group, so the numerator and the
denominator come from one aggregate; top-k per group uses ``row_number`` with an explicit
tie-break, which Spark plans as a per-group limit before the final sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions.time import day_spine, hour_spine, month_start


def share_pct(value: str, group: list[str]):
    """100 * value / sum(value) over the group; NULL when the group total is 0."""
    return F.try_divide(F.col(value) * F.lit(100.0), F.sum(value).over(Window.partitionBy(*group)).cast("double"))


def hours_per_day(hourly: DataFrame) -> DataFrame:
    return hourly.groupBy("PUBorough", "txn_date").agg(F.count_distinct("txn_hour").alias("n_hours"))


def incomplete_days(per_day: DataFrame, spine: bool = False) -> DataFrame:
    """Dates with fewer than 24 hours; with spine, missing dates between a borough's first
    and last date are reported with 0 hours."""
    if spine:
        bounds = per_day.groupBy("PUBorough").agg(F.min("txn_date").alias("lo"), F.max("txn_date").alias("hi"))
        days = bounds.select("PUBorough", F.explode(day_spine(F.col("lo"), F.col("hi"))).alias("txn_date"))
        per_day = days.join(per_day, ["PUBorough", "txn_date"], "left").select(
            "PUBorough", "txn_date", F.coalesce("n_hours", F.lit(0)).cast("long").alias("n_hours")
        )
    return per_day.where(F.col("n_hours") < 24).select("PUBorough", "txn_date", "n_hours")


def missing_hours(spine_rows: DataFrame, observed: DataFrame, keys: list[str], ts: str = "timestamp_hour") -> DataFrame:
    """Spine hours without an observed row, with the start and length of their gap.

    Consecutive missing hours form one gap: hours since an origin minus the row number
    within the key is constant along a run (gaps and islands).
    """
    miss = spine_rows.select(*keys, ts).join(observed.select(*keys, ts).distinct(), [*keys, ts], "left_anti")
    w = Window.partitionBy(*keys).orderBy(ts)
    hours = F.timestamp_diff("HOUR", F.lit("2000-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts))
    runs = miss.withColumn("_run", hours - F.row_number().over(w))
    g = Window.partitionBy(*keys, "_run")
    return runs.select(
        *keys, ts, F.min(ts).over(g).alias("gap_start"), F.count(F.lit(1)).over(g).alias("gap_hours")
    )


def last_n(df: DataFrame, keys: list[str], n: int, ts: str = "timestamp_hour") -> DataFrame:
    """The n latest rows of each key, rn 1 for the latest."""
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc())
    return df.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)


def hour_of_day_profile(hourly: DataFrame, since=None) -> DataFrame:
    h = hourly if since is None else hourly.where(F.col("txn_date") >= F.lit(since).cast("date"))
    return h.groupBy("txn_hour", "ride_type").agg(F.sum("num_txns").alias("num_txns"))


def ride_type_share(hourly: DataFrame) -> DataFrame:
    d = hourly.groupBy("txn_date", "ride_type").agg(F.sum("num_txns").alias("num_txns"))
    return d.select("txn_date", "ride_type", "num_txns", share_pct("num_txns", ["txn_date"]).alias("share_pct"))


def hourly_trend(hourly: DataFrame, start=None, end=None) -> DataFrame:
    h = hourly
    if start is not None:
        h = h.where(F.col("txn_date") >= F.lit(start).cast("date"))
    if end is not None:
        h = h.where(F.col("txn_date") <= F.lit(end).cast("date"))
    return h.groupBy("timestamp_hour", "ride_type").agg(F.sum("num_txns").alias("num_txns"))


def monthly_trend(hourly: DataFrame) -> DataFrame:
    return hourly.groupBy(month_start(F.col("txn_date")).alias("txn_month"), "ride_type").agg(
        F.sum("num_txns").alias("num_txns")
    )


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count per column of each table, only columns with at least one NULL.

    One aggregate per table counts every column at once; the wide result row is turned
    into (column, count) rows by exploding an array of structs.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        long = agg.select(
            F.lit(name).alias("table_name"),
            F.col("__rows").alias("n_rows"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("n_null")) for c in cols])).alias("v"),
        ).select("table_name", "v.column_name", "v.n_null", "n_rows")
        parts.append(long)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("n_null") > 0).select(
        "table_name", "column_name", F.col("n_null").cast("long").alias("n_null"), F.col("n_rows").cast("long").alias("n_rows"),
        (F.col("n_null") * 100.0 / F.col("n_rows")).alias("null_pct"),
    )


def borough_flow_matrix(cube: DataFrame) -> DataFrame:
    d = cube.groupBy("txn_date", "PUBorough", "DOBorough").agg(F.sum("num_txns").alias("num_txns"))
    return d.select("txn_date", "PUBorough", "DOBorough", "num_txns",
                    share_pct("num_txns", ["txn_date", "PUBorough"]).alias("share_pct"))


def top_od_pairs(cube: DataFrame, k: int = 10) -> DataFrame:
    pairs = cube.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()).groupBy(
        "year", "month", "PULocationID", "DOLocationID"
    ).agg(F.sum("num_txns").alias("num_txns"))
    w = Window.partitionBy("year", "month").orderBy(F.col("num_txns").desc(), "PULocationID", "DOLocationID")
    return pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "year", "month", "rank", "PULocationID", "DOLocationID", "num_txns"
    )


def approx_distinct_od_pairs(trips_with_borough: DataFrame, method: str = "exact", rsd: float = 0.01) -> DataFrame:
    """Distinct (pickup, drop-off) pairs per date and pickup borough, and trips.

    method "exact" (default) deduplicates (date, borough, pair) map-side and counts after
    one shuffle: the pair space of a day is bounded by the number of zones squared, so the
    shuffled rows are bounded by days x zones^2 however many trips there are, and every
    count is exact. method "hll" merges HyperLogLog++ sketches instead (relative standard
    error rsd; at small counts register collisions can exceed a few percent). A NULL id
    counts as a value in both.
    """
    t = trips_with_borough.withColumn("txn_date", F.to_date("event_ts"))
    if method == "hll":
        return t.groupBy("txn_date", "PUBorough").agg(
            F.approx_count_distinct(F.struct("PULocationID", "DOLocationID"), rsd).cast("double").alias("pairs_est"),
            F.count(F.lit(1)).alias("n_trips"),
        )
    pairs = t.groupBy("txn_date", "PUBorough", "PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("txn_date", "PUBorough").agg(
        F.count(F.lit(1)).cast("double").alias("pairs_est"), F.sum("n").alias("n_trips")
    )


def approx_fare_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile fare per ride type and month from mergeable
    quantile sketches (rank error at most n / accuracy)."""
    t = trips.where(F.col("total_amount").isNotNull())
    q = t.groupBy("ride_type", F.year("event_ts").alias("year"), F.month("event_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_fares"),
        F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select("ride_type", "year", "month", "n_fares",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def zone_hourly_demand(cube: DataFrame, start=None, end=None) -> DataFrame:
    c = cube
    if start is not None:
        c = c.where(F.col("txn_date") >= F.lit(start).cast("date"))
    if end is not None:
        c = c.where(F.col("txn_date") <= F.lit(end).cast("date"))
    return c.groupBy("timestamp_hour", "PULocationID").agg(F.sum("num_txns").alias("num_txns"))


def zone_hour_grid(demand: DataFrame, bounds, spine: bool = False) -> DataFrame:
    """Every (hour, zone) pair with its count or 0; zones include the NULL zone.

    Each distinct zone explodes the hour range (no cross join); without spine the
    hours are cut back to those observed by a semi-join.
    """
    lo, hi = bounds
    zones = demand.select("PULocationID").distinct()
    grid = zones.select("PULocationID", F.explode(hour_spine(F.lit(lo), F.lit(hi))).alias("timestamp_hour"))
    if not spine:
        grid = grid.join(demand.select("timestamp_hour").distinct(), "timestamp_hour", "left_semi")
    d = demand.select(F.col("timestamp_hour").alias("_ts"), F.col("PULocationID").alias("_pu"), "num_txns")
    out = grid.join(d, (grid["timestamp_hour"] == d["_ts"]) & grid["PULocationID"].eqNullSafe(d["_pu"]), "left")
    return out.select("timestamp_hour", "PULocationID", F.coalesce("num_txns", F.lit(0)).cast("long").alias("num_txns"))


def zone_heatmap_frames(grid: DataFrame, shapes: DataFrame, hours=None, cap: int = 300) -> DataFrame:
    """Grid rows joined to zone shapes with intensity min(n, cap) / cap."""
    g = grid if hours is None else grid.where(F.col("timestamp_hour").isin(list(hours)))
    j = g.join(shapes.select("OBJECTID", "LocationID", "geometry"), g["PULocationID"] == shapes["LocationID"], "inner")
    return j.select(
        "timestamp_hour", "OBJECTID", "LocationID", "num_txns",
        (F.least(F.col("num_txns"), F.lit(cap)).cast("double") / F.lit(float(cap))).alias("intensity"),
        "geometry",
    )
