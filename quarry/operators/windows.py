"""Ordered computations per group: row numbers, lags, running sums, moving means.

Spark's window functions sort each group in one task.  That suits every group
but a very large one, so groups of more than ``group_rows`` rows are cut: their
rows are range-partitioned on (group, order), numbered part by part, and then
worked on in blocks of ``group_rows`` consecutive rows.  A block also sees the
few rows before it that a lag or moving mean reaches back to.  What joins the
parts up (rows and sums before each one) has one row per part or block.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import run_dir

# The most rows of one group that a single task sorts.
GROUP_ROWS = 20_000_000


def _match(by: Sequence[str]) -> Column:
    """Equality of the group columns with their copies ``_g0``, ``_g1``, ...; null equals null."""
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(by)])


def _copies(by: Sequence[str]) -> list[Column]:
    return [F.col(c).alias(f"_g{i}") for i, c in enumerate(by)]


def _by_size(df: DataFrame, by: Sequence[str], group_rows: int) -> tuple[DataFrame, DataFrame | None]:
    """Rows of groups that fit a task, and rows of larger groups (None without any).

    The list of large groups has at most one entry per ``group_rows`` input rows.
    """
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"))
    large = sizes.where(F.col("_rows") > group_rows).select(*_copies(by))
    found = large.collect()
    if not found:
        return df, None
    keys = F.broadcast(df.sparkSession.createDataFrame(found, large.schema))
    return df.join(keys, _match(by), "left_anti"), df.join(keys, _match(by), "left_semi")


def _numbered(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rows with ``_pos``, their position in the group, without sorting a group in one task.

    The partitioned rows are written once to the shared folder: the cuts come
    from a sample, so computing them again could cut elsewhere.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tie = F.xxhash64(*df.columns)
    path = run_dir(spark, "group-parts")
    (df.withColumn("_tie", tie)
     .repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in by], *order, F.col("_tie").asc())
     .withColumn("_part", F.spark_partition_id())
     .write.parquet(path))
    rows = spark.read.parquet(path)
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*by, "_part").agg(F.count(F.lit(1)).alias("_rows")).select(
        *_copies(by), F.col("_part").alias("_p"), F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    part = Window.partitionBy(*by, "_part").orderBy(*order, F.col("_tie"))
    return (rows.withColumn("_in_part", F.row_number().over(part))
            .join(F.broadcast(before), _match(by) & (F.col("_part") == F.col("_p")))
            .select(*df.columns, (F.col("_before") + F.col("_in_part")).alias("_pos")))


def rank_in_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], out: str = "rank",
                  group_rows: int = GROUP_ROWS) -> DataFrame:
    """Number rows 1, 2, 3 ... within each group in ``order``; ties get distinct
    consecutive numbers in no fixed order."""
    small, large = _by_size(df, by, group_rows)
    ranked = small.withColumn(out, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    if large is None:
        return ranked
    return ranked.unionByName(_numbered(large, by, order).withColumn(out, F.col("_pos").cast("int")).drop("_pos"))


def window_time_series(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    value: str,
    n: int = 3,
    prev: str = "prev_amount",
    running: str = "running_total",
    moving: str = "moving_avg_3",
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Per group in ``order``: previous value, running total and the mean of
    this row and up to ``n - 1`` preceding rows.

    Nulls are skipped by the sum and the mean; NaN propagates, as in SQL.
    """
    if n < 1:
        raise ValueError("a moving average spans at least one row")
    cols = df.columns
    small, large = _by_size(df, by, group_rows)
    w = Window.partitionBy(*by).orderBy(*order, F.xxhash64(*cols))
    series = small.select(
        *cols,
        F.lag(value).over(w).alias(prev),
        F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(running),
        F.avg(value).over(w.rowsBetween(1 - n, 0)).alias(moving),
    )
    if large is None:
        return series
    reach, size = max(n - 1, 1), max(group_rows, n)
    at = F.col("_pos") - 1
    rows = _numbered(large, by, order).withColumn("_home", F.floor(at / size))
    earlier = Window.partitionBy(*by).orderBy("_home").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*by, "_home").agg(F.sum(value).alias("_sum")).select(
        *_copies(by), F.col("_home").alias("_h"), F.sum("_sum").over(earlier).alias("_before"))
    # The last rows of a block are also shown to the next one.
    shown = F.when(at % size >= size - reach, F.array("_home", F.col("_home") + 1)).otherwise(F.array("_home"))
    block = Window.partitionBy(*by, "_block").orderBy("_pos")
    own = F.col("_home") == F.col("_block")
    cut = rows.withColumn("_block", F.explode(shown)).select(
        *cols, "_home", "_block",
        F.lag(value).over(block).alias(prev),
        F.sum(F.when(own, F.col(value))).over(block.rowsBetween(Window.unboundedPreceding, 0)).alias("_sum"),
        F.avg(value).over(block.rowsBetween(1 - n, 0)).alias(moving),
    ).where(own)
    total = F.coalesce(F.col("_sum") + F.col("_before"), F.col("_sum"), F.col("_before"))
    return series.unionByName(
        cut.join(F.broadcast(before), _match(by) & (F.col("_home") == F.col("_h")))
        .select(*cols, prev, total.alias(running), moving))


def dedup_ordered(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key, the row that is greatest in ``order`` (compared left to right).

    An aggregation (``max_by`` over a struct), so each task first reduces its
    own rows to one per key: a hot key never gathers in one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(best.alias("_row")).select(
        *keys, *[F.col(f"_row.{c}").alias(c) for c in rest]
    ).select(*df.columns)
