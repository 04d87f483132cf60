"""Readers of Parquet files that other tools left in a folder tree.

Such files follow no partition layout: year, month and feed stand in their names, and the
same column can have another type, another spelling or be missing from one month to the
next. Files are grouped by the types of the wanted columns, each group is one pruned scan,
and the groups are stacked in the wanted schema. Only file names and column types reach
the driver.
"""

from __future__ import annotations

import calendar
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.schemas import FEEDS, Feed
from tripcast.sources.storage import CUBE_PARTITIONS, CUBE_SCHEMA


def file_name() -> Column:
    """Name of the file that a scanned row comes from."""
    return F.url_decode("_metadata.file_name")


def files_below(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Sorted paths of all files below root, at any depth, whose name fits the glob pattern."""
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", pattern)
             .load(root).select("path"))  # names only: contents are not read
    return sorted(r["path"] for r in found.collect())


def as_type(column: Column, found: T.DataType, wanted: T.DataType) -> Column:
    """The column in the wanted type; values that do not fit become NULL.

    Event times stored as instants are taken as wall-clock time in UTC, whatever the
    session's time zone.
    """
    if isinstance(found, T.TimestampType) and isinstance(wanted, T.TimestampNTZType):
        micros = F.unix_micros(column)
        day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(micros / F.lit(86_400_000_000)).cast("int"))
        seconds = (F.pmod(micros, F.lit(86_400_000_000)) / F.lit(1_000_000)).cast("decimal(18,6)")
        return day.cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return column if found == wanted else column.try_cast(wanted)


def read_mixed(spark: SparkSession, paths: list[str], schema: T.StructType, **from_name: Column) -> DataFrame:
    """The files' rows in one schema, although their own column types differ.

    Columns are matched without regard to case; one that a file lacks is NULL there.
    ``from_name`` gives columns that are worked out from ``file_name()`` instead of read.
    """
    wanted = {f.name.lower(): f for f in schema.fields if f.name not in from_name}

    def types(path: str) -> tuple[tuple[str, T.DataType], ...]:
        own = spark.read.parquet(path).schema.fields
        return tuple(sorted(((f.name.lower(), f.dataType) for f in own if f.name.lower() in wanted), key=lambda f: f[0]))

    groups: dict[tuple, list[str]] = defaultdict(list)
    with ThreadPoolExecutor(8) as pool:
        for path, found in zip(paths, pool.map(types, paths)):
            groups[found].append(path)
    parts = [spark.createDataFrame([], schema)]
    for found, members in groups.items():
        own = dict(found)
        rows = spark.read.schema(T.StructType([T.StructField(wanted[name].name, kind) for name, kind in found])).parquet(*members)
        parts.append(rows.select([
            (from_name[f.name].cast(f.dataType) if f.name in from_name
             else as_type(F.col(f.name), own[f.name.lower()], f.dataType) if f.name.lower() in own
             else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields]))
    return reduce(DataFrame.unionByName, parts)


def read_trip_tree(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """Raw trips of a feed's monthly files (such as yellow_tripdata_2024-03.parquet) anywhere below root."""
    return read_mixed(spark, files_below(spark, root, f"{feed.name}_tripdata_*.parquet*"), feed.schema, source_file=file_name())


def read_cube_tree(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cube files (such as 'Yellow Taxi - March 2024.parquet.gz') anywhere below root, as one cube.

    Files whose name states no known feed, month and year are left out. Fare sums and
    counts are NULL where the files hold only the mean fare.
    """
    months = {name: str(n) for n, name in enumerate(calendar.month_name) if name}
    feeds = {f.title.removesuffix(" Trip Records"): f.name for f in FEEDS.values()}
    shape = rf"({'|'.join(feeds)}) - ({'|'.join(months)}) (\d{{4}})\.parquet"
    name = file_name()

    def stated(group: int, words: dict[str, str]) -> Column:
        return F.create_map(*[F.lit(x) for pair in words.items() for x in pair])[F.regexp_extract(name, shape, group)]

    year = F.regexp_extract(name, shape, 3)
    period = dict(zip(CUBE_PARTITIONS, [F.when(year != "", year), stated(2, months), stated(1, feeds)]))
    return read_mixed(spark, files_below(spark, root, "*.parquet*"), CUBE_SCHEMA, **period).where("year is not null")
