"""Compare two deliveries of the same table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that one delivery holds more often than the other, with ``rows_before`` and ``rows_after``.

    Copies count: a row sent once and now twice is a difference.  Columns meet
    by name; null equals null and NaN equals NaN.  Both deliveries are counted
    in one grouping, where every task first adds up its own copies, so a row
    repeated millions of times costs one row per task.
    """
    sides = before.withColumns({"rows_before": F.lit(1), "rows_after": F.lit(0)}).unionByName(
        after.withColumns({"rows_before": F.lit(0), "rows_after": F.lit(1)}))
    counts = sides.groupBy(*[F.col(f"`{c}`") for c in before.columns]).agg(
        F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after"))
    return counts.where("rows_before <> rows_after")
