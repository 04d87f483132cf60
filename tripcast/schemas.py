"""Table layouts, feed descriptions and the fixed vocabularies of the trip data.

Every raw trip feed is described once here: which table it lives in, the schema it is
declared with on read, which column carries event time, and how its ride type and fare
are derived. The rest of the package is driven by these descriptions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Ride-type labels as they appear in the trip cube (taxi feeds carry the feed title,
# the high-volume feed carries the brand name of the licence).
YELLOW = "Yellow Taxi Trip Records"
GREEN = "Green Taxi Trip Records"
FHV = "For-Hire Vehicle Trip Records"
HVFHV = "High Volume For-Hire Vehicle Trip Records"

# High-volume licence code -> brand; any other code passes through unchanged.
LICENCE_BRANDS = {"HV0002": "Juno", "HV0003": "Uber", "HV0004": "Via", "HV0005": "Lyft"}

# The seven ride types of the wide series, with the column suffix each one gets.
RIDE_TYPE_SUFFIXES = {
    YELLOW: "yellow",
    GREEN: "green",
    FHV: "fhv",
    "Uber": "uber",
    "Lyft": "lyft",
    "Juno": "juno",
    "Via": "via",
}

# Pickup boroughs that get a demand series; the zone lookup also holds the literal values
# "Unknown" and "N/A", which are values and not modelled.
MODELLED_BOROUGHS = ["Manhattan", "Brooklyn", "Queens", "Bronx", "Staten Island", "EWR"]

MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]


@dataclass(frozen=True)
class Feed:
    """How one raw feed maps onto the common trip schema."""

    name: str  # short feed code used as a partition value
    table: str  # table name under the data root
    title: str  # title of the feed on the index page
    schema: T.StructType  # declared schema of the raw files
    time_col: str  # column holding event time
    pu_col: str
    do_col: str
    has_payment: bool = False
    fare_parts: tuple[str, ...] = ()  # summed in this order; empty means a total_amount column
    has_fare: bool = True


def _fields(*spec: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


YELLOW_FEED = Feed(
    name="yellow",
    table="yellow_trips",
    title=YELLOW,
    schema=_fields(
        ("VendorID", T.IntegerType()),
        ("tpep_pickup_datetime", T.TimestampNTZType()),
        ("tpep_dropoff_datetime", T.TimestampNTZType()),
        ("passenger_count", T.DoubleType()),
        ("trip_distance", T.DoubleType()),
        ("PULocationID", T.IntegerType()),
        ("DOLocationID", T.IntegerType()),
        ("payment_type", T.LongType()),
        ("total_amount", T.DoubleType()),
        ("source_file", T.StringType()),
    ),
    time_col="tpep_pickup_datetime",
    pu_col="PULocationID",
    do_col="DOLocationID",
    has_payment=True,
)

GREEN_FEED = Feed(
    name="green",
    table="green_trips",
    title=GREEN,
    schema=_fields(
        ("VendorID", T.IntegerType()),
        ("lpep_pickup_datetime", T.TimestampNTZType()),
        ("lpep_dropoff_datetime", T.TimestampNTZType()),
        ("passenger_count", T.DoubleType()),
        ("trip_distance", T.DoubleType()),
        ("PULocationID", T.LongType()),
        ("DOLocationID", T.LongType()),
        ("payment_type", T.DoubleType()),
        ("total_amount", T.DoubleType()),
        ("source_file", T.StringType()),
    ),
    time_col="lpep_pickup_datetime",
    pu_col="PULocationID",
    do_col="DOLocationID",
    has_payment=True,
)

FHV_FEED = Feed(
    name="fhv",
    table="fhv_trips",
    title=FHV,
    schema=_fields(
        ("dispatching_base_num", T.StringType()),
        ("pickup_datetime", T.TimestampNTZType()),
        ("dropOff_datetime", T.TimestampNTZType()),
        ("PUlocationID", T.DoubleType()),
        ("DOlocationID", T.DoubleType()),
        ("SR_Flag", T.IntegerType()),
        ("Affiliated_base_number", T.StringType()),
        ("source_file", T.StringType()),
    ),
    time_col="pickup_datetime",
    pu_col="PUlocationID",
    do_col="DOlocationID",
    has_fare=False,
)

HVFHV_FEED = Feed(
    name="fhvhv",
    table="hvfhv_trips",
    title=HVFHV,
    schema=_fields(
        ("hvfhs_license_num", T.StringType()),
        ("dispatching_base_num", T.StringType()),
        ("request_datetime", T.TimestampNTZType()),
        ("pickup_datetime", T.TimestampNTZType()),
        ("PULocationID", T.IntegerType()),
        ("DOLocationID", T.IntegerType()),
        ("trip_miles", T.DoubleType()),
        ("base_passenger_fare", T.DoubleType()),
        ("tolls", T.DoubleType()),
        ("bcf", T.DoubleType()),
        ("sales_tax", T.DoubleType()),
        ("congestion_surcharge", T.DoubleType()),
        ("airport_fee", T.DoubleType()),
        ("tips", T.DoubleType()),
        ("shared_request_flag", T.StringType()),
        ("source_file", T.StringType()),
    ),
    time_col="request_datetime",
    pu_col="PULocationID",
    do_col="DOLocationID",
    fare_parts=(
        "base_passenger_fare", "tolls", "bcf", "sales_tax",
        "congestion_surcharge", "airport_fee", "tips",
    ),
)

FEEDS: dict[str, Feed] = {f.name: f for f in (YELLOW_FEED, GREEN_FEED, FHV_FEED, HVFHV_FEED)}
FEEDS_BY_TITLE: dict[str, Feed] = {f.title: f for f in FEEDS.values()}

ZONES_SCHEMA = _fields(
    ("LocationID", T.IntegerType()),
    ("Borough", T.StringType()),
    ("Zone", T.StringType()),
    ("service_zone", T.StringType()),
)

ZONE_SHAPES_SCHEMA = _fields(
    ("OBJECTID", T.IntegerType()),
    ("LocationID", T.IntegerType()),
    ("shape_leng", T.DoubleType()),
    ("shape_area", T.DoubleType()),
    ("geometry", T.BinaryType()),
)

INDEX_PAGES_SCHEMA = _fields(
    ("page_id", T.LongType()),
    ("fetched_at", T.TimestampNTZType()),
    ("url", T.StringType()),
    ("http_status", T.IntegerType()),
    ("html", T.StringType()),
)

# The common trip schema every feed is normalised to.
TRIPS_SCHEMA = _fields(
    ("event_ts", T.TimestampNTZType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("total_amount", T.DoubleType()),
    ("ride_type", T.StringType()),
    ("feed", T.StringType()),
    ("source_file", T.StringType()),
)

# Columns of the stored hourly origin-destination cube (partition columns first).
CUBE_COLUMNS = [
    "year", "month", "feed", "txn_date", "txn_hour", "timestamp_hour",
    "PULocationID", "PUBorough", "DOLocationID", "DOBorough", "ride_type",
    "num_txns", "total_amount", "fare_sum", "fare_count",
]
