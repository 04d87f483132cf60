"""Residual correction learns from hours that the corrected model was not trained on."""

import datetime as dt

import numpy as np

from tripcast.plans import learned

SCHEMA = "PUBorough string, timestamp_hour timestamp_ntz, split string, model string, y double, yhat double"


def test_correction_uses_held_out_residuals(spark):
    noise = np.random.default_rng(3).normal(0, 0.1, learned.VALIDATION_HOURS)
    start = dt.datetime.fromisoformat(learned.VALIDATION_START)
    hours = [start + dt.timedelta(hours=i) for i in range(learned.VALIDATION_HOURS)]
    fitted = spark.createDataFrame([("Queens", h, "train", "m", 10.0, 10.0) for h in hours], SCHEMA)
    held_out = spark.createDataFrame([("Queens", h, "test", "m", 10.0, 7.0 + float(e)) for h, e in zip(hours, noise)], SCHEMA)
    rows, _ = learned.garch_correction(fitted, held_out, orders=((1, 1),))
    shifted = [r["yhat"] for r in rows.collect()]
    assert len(shifted) == len(hours)
    assert np.allclose(shifted, 13.0, atol=0.1)
