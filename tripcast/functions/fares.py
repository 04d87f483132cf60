"""Fare and brand expressions of the high-volume feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripcast.schemas import LICENCE_BRANDS


def summed_fare(parts: tuple[str, ...]) -> Column:
    """Sum of the fare parts in the given order; NULL when any part is NULL."""
    return reduce(lambda acc, c: acc + F.col(c), parts[1:], F.col(parts[0]))


def brand(licence: Column) -> Column:
    """Brand of a high-volume licence code; unknown codes pass through unchanged.

    The match is exact, so case and surrounding blanks matter.
    """
    expr = F
    for code, name in LICENCE_BRANDS.items():
        expr = expr.when(licence == F.lit(code), F.lit(name))
    return expr.otherwise(licence)
