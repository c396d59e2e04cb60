"""Global sorts, bounded previews and samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, order: Sequence[Column], spread_ties: bool = True) -> DataFrame:
    """Global sort.  Spark range-partitions on sampled bounds of the sort key.

    Rows with equal sort values (many nulls, one popular amount) would all
    fall into one range, so ``spread_ties`` appends a hash of the whole row
    as the last key: equal values may then span partitions, and the order
    among them, which the caller left open, is merely fixed.
    """
    if spread_ties:
        order = [*order, F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).asc()]
    return df.orderBy(*order)


def limit_rows(df: DataFrame, n: int = 5, order: Sequence[Column] | None = None) -> DataFrame:
    """Bounded preview; with an order it is a top-k, planned as a per-task
    top-k followed by a merge of at most ``n`` rows per task."""
    if order:
        return df.orderBy(*order).limit(n)
    return df.limit(n)


def sample_rows(df: DataFrame, fraction: float, seed: int, key: str | None = None) -> DataFrame:
    """Sample about ``fraction`` of the rows.

    Without ``key``: Bernoulli sampling, each row occurrence kept
    independently; repeatable for the same seed and input layout.  With an
    integer ``key``: all rows of a key are kept or dropped together by an
    arithmetic hash of the key and the seed, repeatable anywhere (any engine
    can evaluate ``((key * 2654435761 + seed) mod 2^32) < fraction * 2^32``).
    """
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    h = F.pmod(F.col(key).cast("long") * F.lit(2654435761) + F.lit(seed), F.lit(2**32))
    return df.where(h < F.lit(int(fraction * 2**32)))


def sample_file_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample about ``fraction`` of the rows of a table read from Parquet files.

    Each row is drawn by a hash of its file name, its position in the file and
    the seed, so the same rows come however the files are split into tasks.
    """
    h = F.pmod(F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed)), F.lit(2**32))
    return df.where(h < F.lit(int(fraction * 2**32)))


def estimate_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Estimated row count from a sample, as a one-row ``estimated_rows`` table."""
    return sample_rows(df, fraction, seed).agg(
        F.round(F.count(F.lit(1)) / F.lit(fraction)).cast("long").alias("estimated_rows")
    )
