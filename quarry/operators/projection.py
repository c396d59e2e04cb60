"""Projections, computed columns, filters and SQL over views."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.tiers import risk_level as _risk_level


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep only the mapped columns, each under its new name, in mapping order."""
    return df.select([F.col(a).alias(b) for a, b in mapping.items()])


def add_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add computed columns in one projection; a same-named column is replaced."""
    return df.withColumns(dict(exprs))


def drop_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Remove columns; names that do not exist are ignored."""
    return df.drop(*cols)


def filter_above(df: DataFrame, col: str, bound) -> DataFrame:
    """Rows whose ``col`` is strictly above ``bound``; nulls drop out."""
    return df.where(F.col(col) > bound)


def filter_all(df: DataFrame, *predicates: Column) -> DataFrame:
    """Rows meeting every predicate (a conjunction the scan can push down)."""
    cond = F.lit(True)
    for p in predicates:
        cond = cond & p
    return df.where(cond)


def filter_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is not null.  NaN is a value here and stays."""
    return df.where(F.col(col).isNotNull())


def with_risk_level(
    df: DataFrame, col: str, out: str = "risk_level", high: float = 1000, medium: float = 500
) -> DataFrame:
    """Add a HIGH / MEDIUM / LOW flag for ``col`` (see ``functions.risk_level``)."""
    return df.withColumn(out, _risk_level(col, high, medium))


def sql_query(spark: SparkSession, query: str, **views: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as session-scoped temporary views."""
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return spark.sql(query)
