"""Scalar helpers for floating-point data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def is_finite(x: Column) -> Column:
    """True for values that are neither NULL, NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(INF))


def sign_bit(x: Column) -> Column:
    """True when the IEEE sign bit is set: negatives and -0.0."""
    return (x < 0) | ((x == 0) & (x.cast("string") == F.lit("-0.0")))
