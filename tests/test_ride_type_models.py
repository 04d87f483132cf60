"""The comparison of borough and ride-type series holds every forecaster."""

from pyspark.sql import functions as F

from tripcast.operators import evaluation as E
from tripcast.operators.features import CALENDAR_COLUMNS, PER_TYPE_LAGS, STAT_COLUMNS
from tripcast.plans import learned
from tripcast.plans.workspace import cut_lineage

KEYS = ["PUBorough", "ride_type"]


def test_every_model_forecasts_every_series(spark):
    # made-up demand with a daily wave, and a second series without any trips
    start = F.lit("2024-05-01").cast("timestamp_ntz")
    hours = spark.range(24 * 100).select(F.explode(F.array(F.lit("yellow"), F.lit("green"))).alias("ride_type"), "id",
                                         F.timestamp_add("HOUR", F.col("id").cast("int"), start).alias("timestamp_hour"))
    wave = F.when(F.col("ride_type") == "yellow", 50 + 20 * F.sin(F.col("id") * 0.2618) + F.col("id") % 7).otherwise(0.0)
    feats = cut_lineage(hours.select(F.lit("Queens").alias("PUBorough"), "ride_type", "timestamp_hour", wave.alias("y"),
                         *[(F.col("id") % (i + 2)).cast("int").alias(c) for i, c in enumerate(CALENDAR_COLUMNS)],
                         F.array(*[wave + i for i in range(len(PER_TYPE_LAGS))]).alias("lags"), *[wave.alias(c) for c in STAT_COLUMNS]))
    rows = learned.ride_type_forecasts(feats, trees=4, rounds=3)
    board = E.leaderboard(cut_lineage(E.align(rows, feats, KEYS)), KEYS).collect()
    names = {"Naive (W-1)", "Moving Average (W1-W4)", learned.RIDGE, learned.DT_NAME, learned.RF_NAME, learned.GBT_NAME,
             learned.NN_NAME, learned.ADDITIVE_NAME, f"{learned.ADDITIVE_NAME} + GARCH"}
    assert {(r.ride_type, r.model) for r in board} == {(t, m) for t in ("yellow", "green") for m in names}
    assert all(r.rmse is not None for r in board)
