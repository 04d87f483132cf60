"""Reference SQL (DuckDB dialect) stating what several jobs return, over the raw tables
registered as views under their own names. Tests run each statement and compare it with
the Spark job of the same name.
"""

from __future__ import annotations

from tripcast.operators.features import TOTAL_LAGS
from tripcast.schemas import FEEDS, RIDE_TYPE_SUFFIXES

# (ride type, column suffix) pairs of the wide series
RIDE_TYPE_COLUMNS = list(RIDE_TYPE_SUFFIXES.items())

# Normalised trips, the hourly OD cube (with boroughs), the borough series and the
# zero-filled borough totals, as common table expressions.
TRIP_CUBE_CTES = """
WITH trips AS (
  SELECT tpep_pickup_datetime AS event_ts, CAST(PULocationID AS INT) AS PULocationID,
         CAST(DOLocationID AS INT) AS DOLocationID, CAST(total_amount AS DOUBLE) AS total_amount,
         'Yellow Taxi Trip Records' AS ride_type, 'yellow' AS feed, source_file
  FROM yellow_trips WHERE payment_type IS NOT NULL AND payment_type <> 6
  UNION ALL
  SELECT lpep_pickup_datetime, TRY_CAST(PULocationID AS INT), TRY_CAST(DOLocationID AS INT), total_amount,
         'Green Taxi Trip Records', 'green', source_file
  FROM green_trips WHERE payment_type IS NOT NULL AND payment_type <> 6
  UNION ALL
  SELECT pickup_datetime, TRY_CAST(PUlocationID AS INT), TRY_CAST(DOlocationID AS INT), CAST(NULL AS DOUBLE),
         'For-Hire Vehicle Trip Records', 'fhv', source_file
  FROM fhv_trips
  UNION ALL
  SELECT request_datetime, PULocationID, DOLocationID,
         base_passenger_fare + tolls + bcf + sales_tax + congestion_surcharge + airport_fee + tips,
         CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
              WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft' ELSE hvfhs_license_num END,
         'fhvhv', source_file
  FROM hvfhv_trips
),
dated AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 1), '') AS INT) AS file_year,
            TRY_CAST(NULLIF(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 2), '') AS INT) AS file_month
  FROM trips
),
kept AS (
  SELECT * FROM dated WHERE year(event_ts) = file_year AND month(event_ts) = file_month
),
cells AS (
  SELECT file_year AS year, file_month AS month, feed, date_trunc('hour', event_ts) AS timestamp_hour,
         PULocationID, DOLocationID, ride_type, COUNT(*) AS num_txns, AVG(total_amount) AS total_amount,
         SUM(total_amount) AS fare_sum, COUNT(total_amount) AS fare_count
  FROM kept GROUP BY ALL
),
od AS (
  SELECT c.year, c.month, c.feed, CAST(c.timestamp_hour AS DATE) AS txn_date, hour(c.timestamp_hour) AS txn_hour,
         c.timestamp_hour, c.PULocationID, zp.Borough AS PUBorough, c.DOLocationID, zd.Borough AS DOBorough,
         c.ride_type, c.num_txns, c.total_amount, c.fare_sum, c.fare_count
  FROM cells c LEFT JOIN zones zp ON c.PULocationID = zp.LocationID
               LEFT JOIN zones zd ON c.DOLocationID = zd.LocationID
),
bh AS (
  SELECT CAST(timestamp_hour AS DATE) AS txn_date, hour(timestamp_hour) AS txn_hour, timestamp_hour, PUBorough,
         ride_type, SUM(num_txns) AS num_txns, COALESCE(SUM(total_amount), 0) AS total_amount,
         COALESCE(SUM(fare_sum), 0) AS revenue
  FROM od WHERE PUBorough IN ('Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island', 'EWR')
  GROUP BY timestamp_hour, PUBorough, ride_type
),
wide AS (
  SELECT PUBorough, timestamp_hour,
         COALESCE(SUM(num_txns) FILTER (WHERE ride_type IN ('Yellow Taxi Trip Records', 'Green Taxi Trip Records',
             'For-Hire Vehicle Trip Records', 'Uber', 'Lyft', 'Juno', 'Via')), 0) AS num_txns_all
  FROM bh GROUP BY PUBorough, timestamp_hour
),
hours AS (
  SELECT unnest(generate_series(MIN(timestamp_hour), MAX(timestamp_hour), INTERVAL 1 HOUR)) AS timestamp_hour FROM wide
),
boroughs AS (
  SELECT unnest(['Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island', 'EWR']) AS PUBorough
),
ser AS (
  SELECT b.PUBorough, h.timestamp_hour, CAST(COALESCE(w.num_txns_all, 0) AS DOUBLE) AS y
  FROM boroughs b, hours h
  LEFT JOIN wide w ON w.PUBorough = b.PUBorough AND w.timestamp_hour = h.timestamp_hour
)
"""

NORMALIZE_TRIP_FEEDS_SQL = "SELECT event_ts, PULocationID, DOLocationID, total_amount, ride_type, feed, source_file FROM trips"

OD_CUBE_SQL = "SELECT * FROM od"

BOROUGH_HOURLY_SERIES_SQL = "SELECT * FROM bh"

HOURS_PER_DAY_SQL = "SELECT PUBorough, txn_date, COUNT(DISTINCT txn_hour) AS n_hours FROM bh GROUP BY ALL"

INCOMPLETE_DAYS_SQL = """
SELECT * FROM (SELECT PUBorough, txn_date, COUNT(DISTINCT txn_hour) AS n_hours FROM bh GROUP BY ALL) WHERE n_hours < 24
"""

HOUR_OF_DAY_PROFILE_SQL = "SELECT txn_hour, ride_type, SUM(num_txns) AS num_txns FROM bh GROUP BY ALL"

RIDE_TYPE_SHARE_SQL = """
SELECT txn_date, ride_type, n AS num_txns, 100.0 * n / SUM(n) OVER (PARTITION BY txn_date) AS share_pct
FROM (SELECT txn_date, ride_type, SUM(num_txns) AS n FROM bh GROUP BY ALL)
"""

HOURLY_TREND_SQL = "SELECT timestamp_hour, ride_type, SUM(num_txns) AS num_txns FROM bh GROUP BY ALL"

MONTHLY_TREND_SQL = "SELECT date_trunc('month', txn_date)::DATE AS txn_month, ride_type, SUM(num_txns) AS num_txns FROM bh GROUP BY ALL"

BOROUGH_FLOW_MATRIX_SQL = """
SELECT txn_date, PUBorough, DOBorough, n AS num_txns,
       100.0 * n / SUM(n) OVER (PARTITION BY txn_date, PUBorough) AS share_pct
FROM (SELECT txn_date, PUBorough, DOBorough, SUM(num_txns) AS n FROM od GROUP BY ALL)
"""

TOP_OD_PAIRS_SQL = """
SELECT year, month, rank, PULocationID, DOLocationID, num_txns FROM (
  SELECT year, month, PULocationID, DOLocationID, num_txns,
         CAST(row_number() OVER (PARTITION BY year, month ORDER BY num_txns DESC, PULocationID, DOLocationID) AS INT) AS rank
  FROM (SELECT year, month, PULocationID, DOLocationID, SUM(num_txns) AS num_txns FROM od
        WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY ALL)
) WHERE rank <= 10
"""

DATE_COVERAGE_SQL = """
SELECT feed, year, COUNT(DISTINCT txn_date) AS n_dates, MIN(txn_date) AS first_date, MAX(txn_date) AS last_date,
       COUNT(*) AS n_rows, SUM(num_txns) AS n_trips
FROM od GROUP BY ALL
"""

ZONE_HOURLY_DEMAND_SQL = "SELECT timestamp_hour, PULocationID, SUM(num_txns) AS num_txns FROM od GROUP BY ALL"

RECENT_HOURS_SQL = """
SELECT PUBorough, timestamp_hour, y, rn FROM (
  SELECT PUBorough, timestamp_hour, num_txns_all AS y,
         CAST(row_number() OVER (PARTITION BY PUBorough ORDER BY timestamp_hour DESC) AS INT) AS rn FROM wide
) WHERE rn <= 336
"""

OUT_OF_PERIOD_QUARANTINE_SQL = """
SELECT feed, source_file, file_year, file_month, event_ts, PULocationID, DOLocationID, ride_type, total_amount,
  CASE WHEN event_ts < make_timestamp(file_year, file_month, 1, 0, 0, 0)
            AND event_ts >= make_timestamp(file_year, file_month, 1, 0, 0, 0) - INTERVAL 31 DAY THEN 'earlier_month'
       WHEN event_ts >= make_timestamp(file_year, file_month, 1, 0, 0, 0) + INTERVAL 1 MONTH THEN 'later_month'
       ELSE 'stray_year' END AS reason,
  (month(event_ts) = file_month AND year(event_ts) <> file_year) AS same_month_name
FROM dated WHERE file_year IS NOT NULL AND NOT (year(event_ts) = file_year AND month(event_ts) = file_month)
"""

LAG_FEATURES_SQL = (
    "SELECT PUBorough, timestamp_hour, y, "
    + ", ".join(f"LAG(y, {k}) OVER (PARTITION BY PUBorough ORDER BY timestamp_hour) AS lag_{k}" for k in TOTAL_LAGS)
    + " FROM ser"
)

DAILY_LAG_STATS_SQL = """
SELECT PUBorough, timestamp_hour,
  (COALESCE(a, 0) + COALESCE(b, 0) + COALESCE(c, 0)) / NULLIF((a IS NOT NULL)::INT + (b IS NOT NULL)::INT + (c IS NOT NULL)::INT, 0)
    AS rolling_avg_24_48_72_lags,
  list_stddev_samp(list_filter([a, b, c], lambda x: x IS NOT NULL)) AS std_24_48_72_lags
FROM (SELECT PUBorough, timestamp_hour,
        LAG(y, 24) OVER w AS a, LAG(y, 48) OVER w AS b, LAG(y, 72) OVER w AS c
      FROM ser WINDOW w AS (PARTITION BY PUBorough ORDER BY timestamp_hour))
"""

WEEKLY_LAG_STATS_SQL = """
SELECT PUBorough, timestamp_hour,
  list_avg(list_filter([a, b, c, d], lambda x: x IS NOT NULL)) AS rolling_avg_w1_w4_lags,
  list_stddev_samp(list_filter([a, b, c, d], lambda x: x IS NOT NULL)) AS std_w1_w4_lags
FROM (SELECT PUBorough, timestamp_hour, LAG(y, 168) OVER w AS a, LAG(y, 336) OVER w AS b,
             LAG(y, 504) OVER w AS c, LAG(y, 672) OVER w AS d
      FROM ser WINDOW w AS (PARTITION BY PUBorough ORDER BY timestamp_hour))
"""

APPROX_DISTINCT_OD_PAIRS_SQL = """
SELECT txn_date, PUBorough, CAST(COUNT(*) AS DOUBLE) AS pairs_est, SUM(n) AS n_trips
FROM (SELECT CAST(k.event_ts AS DATE) AS txn_date, z.Borough AS PUBorough, k.PULocationID, k.DOLocationID, COUNT(*) AS n
      FROM kept k LEFT JOIN zones z ON k.PULocationID = z.LocationID GROUP BY ALL)
GROUP BY ALL
"""

SEASONAL_NAIVE_FORECAST_SQL = """
SELECT PUBorough, timestamp_hour, CASE WHEN timestamp_hour < TIMESTAMP '2024-08-01' THEN 'train' ELSE 'test' END AS split,
       'Naive (W-1)' AS model, y, yhat
FROM (SELECT *, LAG(y, 168) OVER (PARTITION BY PUBorough ORDER BY timestamp_hour) AS yhat FROM ser)
WHERE timestamp_hour >= TIMESTAMP '2023-01-01'
"""

MOVING_AVERAGE_FORECAST_SQL = """
SELECT PUBorough, timestamp_hour, CASE WHEN timestamp_hour < TIMESTAMP '2024-08-01' THEN 'train' ELSE 'test' END AS split,
       'Moving Average (W1-W4)' AS model, y, list_avg(list_filter([a, b, c, d], lambda x: x IS NOT NULL)) AS yhat
FROM (SELECT PUBorough, timestamp_hour, y, LAG(y, 168) OVER w AS a, LAG(y, 336) OVER w AS b,
             LAG(y, 504) OVER w AS c, LAG(y, 672) OVER w AS d
      FROM ser WINDOW w AS (PARTITION BY PUBorough ORDER BY timestamp_hour))
WHERE timestamp_hour >= TIMESTAMP '2023-01-01'
"""

PAYDAY_FLAGS_SQL = """
SELECT txn_date, day(txn_date) = 10 AS is_day_10, day(txn_date) = 15 AS is_day_15, day(txn_date) = 25 AS is_day_25,
       txn_date = last_day(txn_date) - INTERVAL 1 DAY AS is_second_last_day, txn_date = last_day(txn_date) AS is_last_day
FROM (SELECT CAST(unnest(generate_series(CAST(MIN(timestamp_hour) AS DATE), CAST(MAX(timestamp_hour) AS DATE), INTERVAL 1 DAY)) AS DATE)
             AS txn_date FROM wide)
"""

MISSING_HOURS_REPORT_SQL = """
, bh_hours AS (
  SELECT unnest(generate_series(MIN(timestamp_hour), MAX(timestamp_hour), INTERVAL 1 HOUR)) AS timestamp_hour FROM bh
),
miss AS (
  SELECT b.PUBorough, h.timestamp_hour FROM boroughs b, bh_hours h
  WHERE NOT EXISTS (SELECT 1 FROM bh WHERE bh.PUBorough = b.PUBorough AND bh.timestamp_hour = h.timestamp_hour)
),
runs AS (
  SELECT *, date_diff('hour', TIMESTAMP '2000-01-01', timestamp_hour)
            - row_number() OVER (PARTITION BY PUBorough ORDER BY timestamp_hour) AS run FROM miss
)
SELECT PUBorough, timestamp_hour, MIN(timestamp_hour) OVER (PARTITION BY PUBorough, run) AS gap_start,
       COUNT(*) OVER (PARTITION BY PUBorough, run) AS gap_hours
FROM runs
"""

BOROUGH_WIDE_SERIES_SQL = (
    "SELECT PUBorough, CAST(timestamp_hour AS DATE) AS txn_date, hour(timestamp_hour) AS txn_hour, timestamp_hour, "
    + ", ".join(f"CAST(COALESCE(SUM(num_txns) FILTER (WHERE ride_type = '{t}'), 0) AS BIGINT) AS num_txns_{c}" for t, c in RIDE_TYPE_COLUMNS)
    + ", "
    + ", ".join(f"COALESCE(SUM(total_amount) FILTER (WHERE ride_type = '{t}'), 0) AS total_amount_{c}" for t, c in RIDE_TYPE_COLUMNS)
    + ", CAST(COALESCE(SUM(num_txns) FILTER (WHERE ride_type IN ("
    + ", ".join(f"'{t}'" for t, _ in RIDE_TYPE_COLUMNS)
    + ")), 0) AS BIGINT) AS num_txns_all FROM bh GROUP BY PUBorough, timestamp_hour"
)

NULL_PROFILE_SQL = (
    ", counts AS ("
    + " UNION ALL ".join(
        f"SELECT '{f.table}' AS table_name, '{c.name}' AS column_name, COUNT(*) - COUNT(\"{c.name}\") AS n_null, "
        f"COUNT(*) AS n_rows FROM {f.table}"
        for f in FEEDS.values() for c in f.schema.fields
    )
    + ") SELECT table_name, column_name, n_null, n_rows, 100.0 * n_null / n_rows AS null_pct FROM counts WHERE n_null > 0"
)

def _file_checks_sql(feed) -> str:
    pu, do = f"TRY_CAST(\"{feed.pu_col}\" AS INT)", f"TRY_CAST(\"{feed.do_col}\" AS INT)"
    ts = f'"{feed.time_col}"'
    fy = "TRY_CAST(NULLIF(regexp_extract(t.source_file, '(\\d{4})-(\\d{2})', 1), '') AS INT)"
    fm = "TRY_CAST(NULLIF(regexp_extract(t.source_file, '(\\d{4})-(\\d{2})', 2), '') AS INT)"
    in_month = f"COALESCE(year({ts}) = {fy} AND month({ts}) = {fm}, FALSE)"
    if feed.fare_parts:
        fare = " + ".join(feed.fare_parts)
    elif feed.has_fare:
        fare = "total_amount"
    else:
        fare = "1"
    voided = "COUNT(*) FILTER (WHERE payment_type = 6)" if feed.has_payment else "0"
    null_pay = "COUNT(*) FILTER (WHERE payment_type IS NULL)" if feed.has_payment else "0"
    paid = "(payment_type IS NOT NULL AND payment_type <> 6)" if feed.has_payment else "TRUE"
    known = "(SELECT LocationID FROM zones)"
    return f"""
SELECT '{feed.name}' AS feed, t.source_file, COUNT(*) AS rows, {voided} AS voided, {null_pay} AS null_payment,
  COUNT(*) FILTER (WHERE {pu} IS NULL OR {do} IS NULL) AS null_zone,
  COUNT(*) FILTER (WHERE ({pu} IS NOT NULL AND {pu} NOT IN {known}) OR ({do} IS NOT NULL AND {do} NOT IN {known})) AS unknown_zone,
  COUNT(*) FILTER (WHERE NOT {in_month}) AS out_of_period,
  COUNT(*) FILTER (WHERE ({fare}) IS NULL) AS null_fare,
  COUNT(*) - MAX(d.n) AS repeated,
  COUNT(*) FILTER (WHERE {paid} AND {in_month}) AS kept
FROM {feed.table} t JOIN (SELECT source_file, COUNT(*) AS n FROM (SELECT DISTINCT * FROM {feed.table}) GROUP BY 1) d
  ON t.source_file = d.source_file
GROUP BY t.source_file"""


TRIP_FILE_VALIDATION_SQL = "SELECT * FROM (" + " UNION ALL ".join(_file_checks_sql(f) for f in FEEDS.values()) + ")"

ZONE_DEMAND_CTES = """
, zd AS (SELECT timestamp_hour, PULocationID, SUM(num_txns) AS n FROM od GROUP BY ALL)
"""

ZONE_HOUR_GRID_SQL = ZONE_DEMAND_CTES + """
, hrs AS (SELECT DISTINCT timestamp_hour FROM zd), zs AS (SELECT DISTINCT PULocationID FROM zd)
SELECT h.timestamp_hour, z.PULocationID, COALESCE(d.n, 0) AS num_txns
FROM hrs h CROSS JOIN zs z
LEFT JOIN zd d ON d.timestamp_hour = h.timestamp_hour AND d.PULocationID IS NOT DISTINCT FROM z.PULocationID
"""

ZONE_BASELINE_LEADERBOARD_SQL = ZONE_DEMAND_CTES + """
, zh AS (SELECT unnest(generate_series(MIN(timestamp_hour), MAX(timestamp_hour), INTERVAL 1 HOUR)) AS timestamp_hour FROM zd),
zk AS (SELECT DISTINCT PULocationID FROM zd WHERE PULocationID IS NOT NULL),
zser AS (SELECT k.PULocationID, h.timestamp_hour, CAST(COALESCE(d.n, 0) AS DOUBLE) AS y FROM zk k CROSS JOIN zh h
         LEFT JOIN zd d ON d.PULocationID = k.PULocationID AND d.timestamp_hour = h.timestamp_hour),
f AS (SELECT *, LAG(y, 168) OVER (PARTITION BY PULocationID ORDER BY timestamp_hour) AS yhat FROM zser)
SELECT PULocationID, COUNT(*) AS n, AVG(ABS(y - yhat)) AS mae, SQRT(AVG((y - yhat) * (y - yhat))) AS rmse,
       100 * AVG(CASE WHEN y <> 0 THEN ABS((y - yhat) / y) END) AS mape, COUNT(*) FILTER (WHERE y = 0) AS n_zero_skipped
FROM f WHERE timestamp_hour >= TIMESTAMP '2024-08-01' AND yhat IS NOT NULL GROUP BY PULocationID
"""

CUBE_CELLS_SQL = "SELECT year, month, feed, timestamp_hour, PULocationID, DOLocationID, ride_type, num_txns, total_amount FROM od"

COMPACT_NEWEST_YEAR_SQL = "SELECT * FROM od WHERE year = (SELECT MAX(year) FROM od)"

_QUERIES = {
    "borough_hourly_series": BOROUGH_HOURLY_SERIES_SQL,
    "hours_per_day": HOURS_PER_DAY_SQL,
    "incomplete_days": INCOMPLETE_DAYS_SQL,
    "hour_of_day_profile": HOUR_OF_DAY_PROFILE_SQL,
    "ride_type_share": RIDE_TYPE_SHARE_SQL,
    "hourly_trend": HOURLY_TREND_SQL,
    "monthly_trend": MONTHLY_TREND_SQL,
    "borough_flow_matrix": BOROUGH_FLOW_MATRIX_SQL,
    "top_od_pairs": TOP_OD_PAIRS_SQL,
    "zone_hourly_demand": ZONE_HOURLY_DEMAND_SQL,
    "recent_hours": RECENT_HOURS_SQL,
    "lag_features": LAG_FEATURES_SQL,
    "daily_lag_stats": DAILY_LAG_STATS_SQL,
    "seasonal_naive_forecast": SEASONAL_NAIVE_FORECAST_SQL,
    "weekly_lag_stats": WEEKLY_LAG_STATS_SQL,
    "approx_distinct_od_pairs": APPROX_DISTINCT_OD_PAIRS_SQL,
    "moving_average_forecast": MOVING_AVERAGE_FORECAST_SQL,
    "payday_flags": PAYDAY_FLAGS_SQL,
    "missing_hours_report": MISSING_HOURS_REPORT_SQL,
    "borough_wide_series": BOROUGH_WIDE_SERIES_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "zone_hour_grid": ZONE_HOUR_GRID_SQL,
    "zone_baseline_leaderboard": ZONE_BASELINE_LEADERBOARD_SQL,
}


def reference_queries() -> dict[str, str]:
    """Complete DuckDB statements, one per job name."""
    return {name: TRIP_CUBE_CTES + body for name, body in _QUERIES.items()}
