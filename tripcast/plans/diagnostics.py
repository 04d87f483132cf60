"""Diagnostic jobs over each borough's zero-filled hourly total demand series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcast.operators import diagnostics as D
from tripcast.plans import context

KEYS = ["PUBorough"]


def _series(spark: SparkSession, root: str) -> DataFrame:
    return context.Demand(spark, root).total_series


def acf(spark: SparkSession, root: str, nlags: int = 200) -> DataFrame:
    return D.acf(_series(spark, root), KEYS, nlags).drop("n")


def pacf(spark: SparkSession, root: str, nlags: int = 200) -> DataFrame:
    return D.pacf(D.acf(_series(spark, root), KEYS, nlags), KEYS)


def adf_test(spark: SparkSession, root: str) -> DataFrame:
    return D.adf(_series(spark, root), KEYS)


def spectrum(spark: SparkSession, root: str) -> DataFrame:
    return D.spectrum(_series(spark, root), KEYS)


def dominant_periods(spark: SparkSession, root: str, k_top: int = 40) -> DataFrame:
    return D.dominant_periods(D.spectrum(_series(spark, root), KEYS), KEYS, k_top)


def seasonal_decompose(spark: SparkSession, root: str, period: int = 24) -> DataFrame:
    return D.decompose(_series(spark, root), KEYS, period)
