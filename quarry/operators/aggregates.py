"""Grouped and global aggregates.

Spark plans every aggregate here as a map-side partial aggregate followed by a
final one, so only one partial row per key and task crosses the network; a
key holding a large share of the rows costs no more shuffle than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_summary(df: DataFrame, by: Sequence[str] | str, value: str) -> DataFrame:
    """Per group: ``total`` (all rows), ``avg_amount`` and ``max_amount`` of ``value``.

    Null is a group of its own; the mean and maximum skip nulls.
    """
    by = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total"),
        F.avg(value).alias("avg_amount"),
        F.max(value).alias("max_amount"),
    )


def row_count(df: DataFrame, out: str = "n") -> DataFrame:
    """Global row count as a one-row table."""
    return df.agg(F.count(F.lit(1)).alias(out))


def reduce_by_key(df: DataFrame, keys: Sequence[str] | str, aggs: Sequence[Column]) -> DataFrame:
    """Keyed reduction with map-side combining (partial, then final aggregation)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(*aggs)
