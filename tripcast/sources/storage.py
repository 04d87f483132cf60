"""Writers and readers of the stored tables.

Partitioned tables are written with dynamic partition overwrite, so a re-run replaces
exactly the partitions it produces and leaves every other partition's files untouched.
Before writing, rows are rebalanced on the partition columns: adaptive execution groups
each partition value into few tasks, splits a hot value across several tasks and merges
small ones, without a sampling pass over the (often expensive) input; rows are then
sorted by time within each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CUBE_SCHEMA = T.StructType([
    T.StructField("txn_date", T.DateType()),
    T.StructField("txn_hour", T.IntegerType()),
    T.StructField("timestamp_hour", T.TimestampNTZType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("PUBorough", T.StringType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("DOBorough", T.StringType()),
    T.StructField("ride_type", T.StringType()),
    T.StructField("num_txns", T.LongType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("fare_sum", T.DoubleType()),
    T.StructField("fare_count", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("feed", T.StringType()),
])
CUBE_PARTITIONS = ["year", "month", "feed"]


def cube_derived() -> dict[str, Column]:
    """The cube's columns that follow from its others."""
    return {
        "txn_date": F.to_date("timestamp_hour"),
        "txn_hour": F.hour("timestamp_hour"),
        "total_amount": F.when(F.col("fare_count") > 0, F.col("fare_sum") / F.col("fare_count").cast("double")),
    }


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    order_col: str | None = None,
    compression: str = "zstd",
    mode: str = "overwrite",
    max_records_per_file: int = 0,
    derived: dict[str, Column] | None = None,
) -> None:
    """Write df as Parquet partitioned by partition_cols, replacing only those partitions.

    Columns named in ``derived`` are computed from the others after rows have been moved
    and sorted, so they take no part in the shuffle.
    """
    out = df.drop(*derived) if derived else df
    out = out.hint("rebalance", *partition_cols) if partition_cols else out
    if order_col:
        out = out.sortWithinPartitions(*partition_cols, order_col)
    if derived:
        out = out.withColumns(derived).select(*df.columns)
    w = out.write.mode(mode).option("partitionOverwriteMode", "dynamic").option("compression", compression)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.partitionBy(*partition_cols).parquet(path)


def write_cube(cube: DataFrame, path: str, compression: str = "zstd") -> None:
    """Store the OD cube partitioned by year, month and feed."""
    write_partitioned(cube, path, CUBE_PARTITIONS, "timestamp_hour", compression, derived=cube_derived())


def read_cube(spark: SparkSession, path: str) -> DataFrame:
    """The stored cube; year, month and feed come from the partition folders."""
    return spark.read.schema(CUBE_SCHEMA).parquet(path)


def write_csv(df: DataFrame, path: str, ts_format: str = "yyyy-MM-dd HH:mm:ss") -> None:
    """CSV with a header row; timestamps written in ts_format so they read back exactly."""
    (df.write.mode("overwrite").option("header", True)
     .option("timestampNTZFormat", ts_format).option("timestampFormat", ts_format).csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, ts_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    return (spark.read.schema(schema).option("header", True)
            .option("timestampNTZFormat", ts_format).option("timestampFormat", ts_format).csv(path))


def compact(src: DataFrame, path: str, order_col: str, target_rows_per_file: int = 2_000_000,
            compression: str = "zstd") -> None:
    """Rewrite rows as one dataset ordered by order_col in files of bounded size."""
    (src.repartitionByRange(order_col).sortWithinPartitions(order_col)
     .write.mode("overwrite").option("compression", compression)
     .option("maxRecordsPerFile", target_rows_per_file).parquet(path))


def drop_partition_values(df: DataFrame, partitions: list[dict]) -> DataFrame:
    """Rows of df whose partition values match none of the given partitions."""
    cond = F.lit(False)
    for p in partitions:
        c = F.lit(True)
        for k, v in p.items():
            c = c & (F.col(k) == F.lit(v))
        cond = cond | c
    return df.where(~cond)
