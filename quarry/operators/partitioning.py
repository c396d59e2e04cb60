"""Partitioning and reuse of computed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def repartition_by_key(df: DataFrame, keys: Sequence[str] | str, n: int | None = None) -> DataFrame:
    """Hash-partition so equal keys share one partition; rows are unchanged.

    Without ``n`` adaptive execution may merge small partitions, which keeps
    every key in one partition.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.repartition(n, *keys) if n else df.repartition(*keys)


def spread_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition into as many partitions as the session's shuffles have, none of them merged.

    Adaptive execution merges partitions up to a size that counts packed bytes,
    so a task that sorts or groups them may hold millions of rows at once.
    """
    return repartition_by_key(df, keys, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def cache_reused(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Keep ``df`` after its first computation for several consumers.

    Memory first, spilling to local disk; a lost executor's blocks are
    recomputed from the lineage.  Call ``unpersist()`` when done.
    """
    return df.persist(level)


def partition_sizes(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition with the ratio to the mean (``ratio`` 1 is even).

    One aggregate: each task counts its own rows, so only one row per
    partition is moved.
    """
    counts = df.groupBy(F.spark_partition_id().alias("partition_id")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    # ``counts`` has one row per partition, so a global window over it is tiny.
    mean = F.avg("rows").over(Window.partitionBy(F.lit(0)))
    return counts.select(
        F.col("partition_id").cast("int"), "rows", (F.col("rows") / mean).alias("ratio")
    )
