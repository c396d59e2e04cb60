"""Null handling, value replacement, de-duplication and range checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _missing(df: DataFrame, c: str):
    """Null, or NaN for floating-point columns: what ``na.drop`` treats as missing."""
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def drop_nulls_in(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with null (or NaN) in any listed column.

    Written as plain predicates rather than ``na.drop`` so the ``IS NOT NULL``
    parts reach the file scan as pushed filters.
    """
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~_missing(df, c)
    return df.where(cond)


def drop_nulls_any(df: DataFrame) -> DataFrame:
    """Drop rows with null in any column, or NaN in any floating-point column."""
    return drop_nulls_in(df, df.columns)


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Per-column defaults for null (and NaN in floating-point columns).

    Raises on an unknown column rather than silently doing nothing.
    """
    missing = [c for c in defaults if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}")
    exprs = {}
    for c, v in defaults.items():
        exprs[c] = F.when(_missing(df, c), F.lit(v).cast(df.schema[c].dataType)).otherwise(
            F.col(c)
        )
    return df.withColumns(exprs)


def replace_values(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Whole-value replacement in one column; other values and nulls stay."""
    if col not in df.columns:
        raise ValueError(f"unknown column {col!r}")
    c = F.col(col)
    expr = None
    for old, new in mapping.items():
        expr = (F.when(c == old, F.lit(new)) if expr is None else expr.when(c == old, F.lit(new)))
    if expr is None:
        return df
    return df.withColumn(col, expr.otherwise(c))


def dedup_rows(df: DataFrame) -> DataFrame:
    """Distinct rows over all columns (null equals null, NaN equals NaN)."""
    return df.dropDuplicates()


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One whole row per key; which of a key's rows is kept is unspecified.

    Runs as an aggregation with a map-side partial step, so a hot key is
    reduced to one row per input partition before the shuffle.
    """
    return df.dropDuplicates(list(keys))


def drop_outliers(df: DataFrame, col: str, lo: float = 0, hi: float = 10000) -> DataFrame:
    """Keep rows with ``lo <= col <= hi``; null and NaN drop out, nothing is clipped."""
    c = F.col(col)
    cond = c.between(lo, hi)
    if isinstance(df.schema[col].dataType, (DoubleType, FloatType)):
        cond = cond & ~F.isnan(c)
    return df.where(cond)
