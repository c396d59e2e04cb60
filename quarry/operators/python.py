"""Custom Python logic, batched through Arrow.

Built-in expressions stay inside generated JVM code and are always preferred;
these two entry points are for logic Spark has no expression for.  Both move
rows to Python workers in Arrow batches, never one row at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def apply_vectorized(
    df: DataFrame,
    col: str,
    fn: Callable[[pd.Series], pd.Series],
    return_type: DataType | str,
    out: str | None = None,
) -> DataFrame:
    """Apply a ``pandas.Series -> pandas.Series`` function to one column.

    ``fn`` must be self-contained (importable on every worker).
    """
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(out or col, udf(F.col(col)))


def flat_map_rows(
    df: DataFrame,
    fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    schema: StructType | str,
) -> DataFrame:
    """Zero or more output rows per input row, per Arrow batch, with a declared schema."""
    return df.mapInPandas(fn, schema)
