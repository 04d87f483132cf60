"""Monthly files of other tools: any depth, differing column types and spellings."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tripcast.sources.file_trees import read_cube_tree

MONTHS = ["2024-01", "2024-02", "2024-03"]


@pytest.fixture()
def tree(tmp_path, data_dir):
    """Three monthly yellow files: whole-number zone ids, then doubles, then instants and another spelling."""
    trips = pq.read_table(f"{data_dir}/sf0.001/yellow_trips.parquet")
    for month in MONTHS:
        name = f"yellow_tripdata_{month}.parquet"
        rows = trips.filter(pc.equal(trips["source_file"], name)).drop_columns(["source_file"])
        zone = rows.column_names.index("PULocationID")
        rows = rows.set_column(zone, "pulocationid" if month == MONTHS[2] else "PULocationID",
                               rows["PULocationID"].cast(pa.float64() if month == MONTHS[1] else pa.int64()))
        if month == MONTHS[2]:
            time = rows.column_names.index("tpep_pickup_datetime")
            rows = rows.set_column(time, "tpep_pickup_datetime", rows["tpep_pickup_datetime"].cast(pa.timestamp("us")).cast(pa.timestamp("us", "UTC")))
        folder = tmp_path / "raw" / month[:4] / month[5:]
        folder.mkdir(parents=True)
        pq.write_table(rows, folder / name)
    return tmp_path


def test_cube_files_of_a_foreign_tree(spark, tree):
    day = "DATE'2024-03-05'"
    cells = spark.range(3).select(F.expr(day).alias("txn_date"), F.lit(7).alias("txn_hour"), F.col("id").alias("PULocationID"),
                                  F.lit("Queens").alias("PUBorough"), F.lit("Yellow Taxi").alias("ride_type"), F.lit(2).alias("num_txns"))
    table = pa.Table.from_pandas(cells.toPandas())
    for folder, name in (("a/March", "Yellow Taxi - March 2024"), ("b", "High Volume For-Hire Vehicle - May 2023"), ("b", "notes")):
        os.makedirs(tree / "cubes" / folder, exist_ok=True)
        pq.write_table(table, tree / "cubes" / folder / f"{name}.parquet.gz", compression="gzip")
    rows = read_cube_tree(spark, str(tree / "cubes"))
    assert {(r.year, r.month, r.feed, r["count"]) for r in rows.groupBy("year", "month", "feed").count().collect()} == {
        (2024, 3, "yellow", 3), (2023, 5, "fhvhv", 3)}
    assert {(r.PULocationID, r.num_txns, r.DOBorough) for r in rows.collect()} == {(i, 2, None) for i in range(3)}


def test_a_tree_without_files_is_an_empty_cube(spark, tmp_path):
    assert read_cube_tree(spark, str(tmp_path)).count() == 0
