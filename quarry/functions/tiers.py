"""Threshold rules over numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def risk_level(c: Column | str, high: float = 1000, medium: float = 500) -> Column:
    """First match wins: above ``high`` HIGH, above ``medium`` MEDIUM, else LOW.

    Null falls through to LOW; NaN compares above every number, so it is HIGH.
    """
    c = _col(c)
    return F.when(c > high, "HIGH").when(c > medium, "MEDIUM").otherwise("LOW")


def amount_category(c: Column | str, high: float = 1000, medium: float = 500) -> Column:
    """Size tier of an amount: High, Medium or Low with strict bounds.

    Null gives null.  NaN is above neither bound, so it is Low.
    """
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(c), "Low")
        .when(c > high, "High")
        .when(c > medium, "Medium")
        .otherwise("Low")
    )


def is_adult(c: Column | str, age: int = 18) -> Column:
    """True from ``age`` up, false below, null for a null age."""
    return _col(c) >= age


def scale_amount(c: Column | str, rate: float = 1.1) -> Column:
    """Amount times a fixed rate, as an unrounded double."""
    return _col(c).cast("double") * F.lit(float(rate))
