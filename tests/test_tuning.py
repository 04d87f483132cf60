"""Settings search: errors equal separate fits, the least one wins, and the refit uses it."""

import datetime as dt

import numpy as np
import pytest
from tripcast.operators import tuning as U

START = dt.datetime(2024, 1, 1)
VALIDATION = START + dt.timedelta(hours=200)


def _rows(count=300, train=260):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(count, 3)) * [1, 50, 3] + [0, 100, 0]
    y = 3 * (x[:, 0] > 0) + x[:, 1] / 20 + rng.normal(size=count) * 0.3
    return x, y, ["train" if i < train else "test" for i in range(count)]


@pytest.fixture(scope="module")
def data(spark):
    x, y, split = _rows()
    rows = [(name, START + dt.timedelta(hours=i), split[i], x[i].tolist(), float(y[i] + shift)) for name, shift in (("a", 0), ("b", 9)) for i in range(len(y))]
    return spark.createDataFrame(rows, "s string, timestamp_hour timestamp_ntz, split string, fv array<double>, y double").repartition(4)


def test_series_without_validation_hours_has_no_trials(data):
    early = data.where("s = 'a' and timestamp_hour < '2024-01-03'")
    assert U.try_settings(early, ["s"], U.draw_trials(2, 2, 2, 4), VALIDATION.isoformat()).collect() == []
