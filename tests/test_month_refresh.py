"""Taking in one month leaves the stored tables as a full build would."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tripcast.plans import deliveries as D
from tripcast.schemas import FEEDS
from tripcast.sources.storage import read_cube
from tripcast.sources.tables import read_feed, read_zones

EVER = dt.datetime(1900, 1, 1), dt.datetime(2200, 1, 1)


def rows_digest(df):
    """Row count and the sum of all rows' hashes, nulls included."""
    row = F.to_json(F.struct(*D.FEATURE_COLUMNS), {"ignoreNullFields": "false"})
    return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(row).cast("decimal(38,0)"))).first())


@pytest.fixture(scope="module")
def full(spark, data_dir, tmp_path_factory):
    """Every month's cube and feature table, built in one go."""
    root, path = os.path.join(data_dir, "sf0.001"), str(tmp_path_factory.mktemp("full"))
    D.store_months(spark, root, path, D.file_months(spark, root))
    return root, path, rows_digest(D.features_between(spark, path, *EVER))


@pytest.mark.parametrize("month", [(2023, 1), (2024, 8)])
def test_refresh_equals_a_full_build(spark, full, tmp_path, month):
    root, _, want = full
    cube, features, only = (str(tmp_path / n) for n in ("cube", "features", "only"))
    D.store_months(spark, root, cube, {feed: [m for m in own if m != month] for feed, own in D.file_months(spark, root).items()})
    D.store_features(D.features_between(spark, cube, *EVER), features)
    before = {f: os.path.getmtime(os.path.join(d, f)) for d, _, files in os.walk(cube) for f in files if f.endswith(".parquet")}
    # the refresh sees raw trips of the delivered month only
    for feed in FEEDS.values():
        (read_feed(spark, root, feed).where(F.col("source_file").contains(f"{month[0]}-{month[1]:02d}"))
         .write.parquet(os.path.join(only, f"{feed.table}.parquet")))
    read_zones(spark, root).write.parquet(os.path.join(only, "zones.parquet"))
    for _ in range(2):
        D.take_in_month(spark, only, cube, features, *month)
        assert rows_digest(spark.read.parquet(features)) == want
    after = {f: os.path.getmtime(os.path.join(d, f)) for d, _, files in os.walk(cube) for f in files if f.endswith(".parquet")}
    assert before.items() <= after.items()
    assert read_cube(spark, cube).count() == read_cube(spark, full[1]).count()
