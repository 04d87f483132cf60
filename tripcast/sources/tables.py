"""Readers for the raw tables under a data root.

Each table is read with its declared schema so that a file whose physical types drift
fails loudly instead of silently changing the result; the normalisation step then
conforms the types. Column pruning and predicate pushdown reach the Parquet scan because
everything downstream is plain DataFrame expressions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.schemas import INDEX_PAGES_SCHEMA, ZONE_SHAPES_SCHEMA, ZONES_SCHEMA, Feed

# Largest dimension table that is shipped to every task; bigger ones are left to the planner.
BROADCAST_ROW_LIMIT = 100_000


def table_path(root: str, table: str) -> str:
    """Location of a table under a data root (a Parquet file or directory)."""
    return os.path.join(root, f"{table}.parquet")


def read_table(spark: SparkSession, root: str, table: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, table))


def read_feed(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """Raw rows of one feed, read with the feed's declared schema."""
    return read_table(spark, root, feed.table, feed.schema)


def read_zones(spark: SparkSession, root: str) -> DataFrame:
    """Zone lookup: LocationID and Borough (plus the descriptive columns)."""
    return read_table(spark, root, "zones", ZONES_SCHEMA)


def read_zone_shapes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "zone_shapes", ZONE_SHAPES_SCHEMA)


def read_index_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "index_pages", INDEX_PAGES_SCHEMA)


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for a dimension table whose row count has been checked.

    The count is one small job; above the limit the table is returned unhinted and the
    planner (with adaptive execution) picks a shuffle join instead.
    """
    n = df.count()
    return F.broadcast(df) if n <= limit else df
