"""Equi-joins.

Null keys never match.  Non-key columns present on both sides get ``_1``
(left) and ``_2`` (right) suffixes so later references are never ambiguous.

Broadcasting ships one side whole to every task, which only pays off and only
stays safe while that side is small.  ``broadcast_if_small`` measures the side
first and falls back to a shuffled join beyond the bound; adaptive execution
then splits skewed key partitions of that shuffled join.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DateType,
    IntegerType,
    ShortType,
    StringType,
)

log = logging.getLogger(__name__)

# Upper bounds for a side that may be broadcast; the session settings
# ``quarry.broadcast.maxBytes`` and ``quarry.broadcast.maxRows`` override them.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
DEFAULT_BROADCAST_ROWS = 20_000_000


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _suffix_clashes(l: DataFrame, r: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    clash = (set(l.columns) & set(r.columns)) - set(keys)
    for c in clash:
        l = l.withColumnRenamed(c, f"{c}_1")
        r = r.withColumnRenamed(c, f"{c}_2")
    return l, r


def _width(field) -> Column | int:
    t = field.dataType
    if isinstance(t, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(F.col(field.name)), F.lit(0))
    if isinstance(t, (BooleanType, ByteType)):
        return 1
    if isinstance(t, (ShortType,)):
        return 2
    if isinstance(t, (IntegerType, DateType)):
        return 4
    if hasattr(t, "defaultSize"):
        return t.defaultSize()
    return 8


def measure(df: DataFrame) -> tuple[int, int]:
    """Rows and approximate payload bytes of ``df``, by one aggregate job.

    Each task sums its own rows and only one partial row per task is moved.
    """
    size = F.lit(16)
    for f in df.schema.fields:
        size = size + _width(f)
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


def broadcast_if_small(
    df: DataFrame,
    max_bytes: int | None = None,
    max_rows: int | None = None,
    bound: DataFrame | None = None,
    slack_per_row: int = 0,
) -> tuple[DataFrame, bool]:
    """``broadcast(df)`` when its measured size is under both bounds, else ``df``.

    ``bound`` may name a cheaper frame that has at least as many rows as
    ``df`` and, with ``slack_per_row`` extra bytes per row, at least as many
    bytes (for example the raw input of a dedup); it is measured instead, so
    ``df`` itself is not computed twice.  Returns the frame to join with and
    whether it is broadcast.
    """
    conf = df.sparkSession.conf
    if max_bytes is None:
        max_bytes = int(conf.get("quarry.broadcast.maxBytes", str(DEFAULT_BROADCAST_BYTES)))
    if max_rows is None:
        max_rows = int(conf.get("quarry.broadcast.maxRows", str(DEFAULT_BROADCAST_ROWS)))
    n, b = measure(bound if bound is not None else df)
    b += n * slack_per_row
    if n <= max_rows and b <= max_bytes:
        return F.broadcast(df), True
    log.warning(
        "side of %d rows / %d bytes exceeds the broadcast bound (%d rows, %d bytes); "
        "using a shuffled join",
        n, b, max_rows, max_bytes,
    )
    return df, False


def hashed_side(df: DataFrame, max_bytes: int = 32 * 1024 * 1024) -> DataFrame:
    """``df`` as the side of a join that is looked up by hash, so that the other side is never sorted.

    A side under ``max_bytes`` goes whole to every task; of a larger one each
    task holds the rows of its own keys.  Meant for the side with few rows per key.
    """
    side, small = broadcast_if_small(df, max_bytes)
    return side if small else df.hint("shuffle_hash")


def join_on(l: DataFrame, r: DataFrame, keys: str | Sequence[str], how: str) -> DataFrame:
    """Equi-join on same-named key columns; the key appears once."""
    keys = _keys(keys)
    if how not in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        l, r = _suffix_clashes(l, r, keys)
    return l.join(r, keys, how)


def join_inner(l: DataFrame, r: DataFrame, keys) -> DataFrame:
    """Matching pairs; repeated rows on either side multiply."""
    return join_on(l, r, keys, "inner")


def join_left(l: DataFrame, r: DataFrame, keys) -> DataFrame:
    """All left rows, padded with nulls where nothing matches."""
    return join_on(l, r, keys, "left")


def _pad(df: DataFrame, like: DataFrame) -> DataFrame:
    """``df`` with ``like``'s columns, those it lacks filled with typed nulls."""
    have = set(df.columns)
    return df.select(
        [F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name)
         for f in like.schema.fields]
    )


def _unmatched(side: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``side`` whose key is absent from ``other`` (null keys included).

    ``other`` is first reduced to its distinct keys with a map-side partial
    step, so a key repeated in a third of its rows becomes one row.
    """
    return side.join(other.select(*keys).distinct(), keys, "left_anti")


def join_right(l: DataFrame, r: DataFrame, keys, skew_safe: bool = True) -> DataFrame:
    """All right rows, padded with nulls where nothing matches.

    ``skew_safe`` computes it as the inner join plus the unmatched right rows.
    Adaptive execution can split a hot key on either side of an inner join,
    but a plain right outer join only on the right side.
    """
    keys = _keys(keys)
    if not skew_safe:
        return join_on(l, r, keys, "right")
    inner = join_on(l, r, keys, "inner")
    l2, r2 = _suffix_clashes(l, r, keys)
    return inner.unionByName(_pad(_unmatched(r2, l2, keys), inner))


def join_full(l: DataFrame, r: DataFrame, keys, skew_safe: bool = True) -> DataFrame:
    """All rows of both sides; the key is whichever side's value is present.

    ``skew_safe`` computes it as the left outer join plus the unmatched right
    rows: adaptive execution cannot split skewed partitions of a full outer
    join, but it can split the left side of a left outer join.
    """
    keys = _keys(keys)
    if not skew_safe:
        return join_on(l, r, keys, "full")
    left = join_on(l, r, keys, "left")
    l2, r2 = _suffix_clashes(l, r, keys)
    return left.unionByName(_pad(_unmatched(r2, l2, keys), left))


def join_semi(l: DataFrame, r: DataFrame, keys) -> DataFrame:
    """Left rows with at least one match, once each; left columns in their order."""
    return join_on(l, r, keys, "left_semi").select(*l.columns)


def join_anti(l: DataFrame, r: DataFrame, keys) -> DataFrame:
    """Left rows with no match; null keys never match, so they are kept."""
    return join_on(l, r, keys, "left_anti").select(*l.columns)


def join_multi_key(
    l: DataFrame, r: DataFrame, pairs: Sequence[tuple[str, str]], how: str = "inner"
) -> DataFrame:
    """Join on differently named key pairs, keeping both sides' key columns."""
    keys_l = {a for a, _ in pairs}
    keys_r = {b for _, b in pairs}
    clash = (set(l.columns) & set(r.columns)) - (keys_l & keys_r)
    for c in clash:
        l = l.withColumnRenamed(c, f"{c}_1")
        r = r.withColumnRenamed(c, f"{c}_2")
    def ren(c: str, side: int) -> str:
        return f"{c}_{side}" if c in clash else c

    cond = None
    for a, b in pairs:
        term = l[ren(a, 1)] == r[ren(b, 2)]
        cond = term if cond is None else cond & term
    return l.join(r, cond, how)


def join_select(
    l: DataFrame,
    r: DataFrame,
    keys: Sequence[tuple[str, str]],
    left_cols: Sequence[str],
    right_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Aliased join projected to chosen columns of each side (``a.x``, ``b.y``).

    A right column whose name is also selected from the left comes out as
    ``<name>_2`` so the result has no ambiguous names.
    """
    a, b = l.alias("a"), r.alias("b")
    cond = None
    for x, y in keys:
        term = F.col(f"a.{x}") == F.col(f"b.{y}")
        cond = term if cond is None else cond & term
    cols = [F.col(f"a.{c}").alias(c) for c in left_cols]
    cols += [F.col(f"b.{c}").alias(c if c not in left_cols else f"{c}_2") for c in right_cols]
    return a.join(b, cond, how).select(cols)


def join_broadcast(large: DataFrame, small: DataFrame, keys, how: str = "inner", **size_check) -> DataFrame:
    """Join without shuffling ``large``: ``small`` is shipped whole to every task.

    Only when ``small`` measures under the broadcast bound; beyond it the join
    falls back to a shuffled join rather than risk executor memory.
    ``size_check`` are settings of ``broadcast_if_small``.
    """
    side, _ = broadcast_if_small(small, **size_check)
    return join_on(large, side, keys, how)


def join_lookup(facts: DataFrame, dim: DataFrame, keys, **size_check) -> DataFrame:
    """Broadcast left join that keeps unmatched facts (size-checked, see ``join_broadcast``)."""
    return join_broadcast(facts, dim, keys, "left", **size_check)


def join_self(
    df: DataFrame,
    key: str = "id",
    parent_key: str = "manager_id",
    label: str = "name",
    out: str = "manager_name",
) -> DataFrame:
    """Each row beside its parent's ``label``: ``key, label, out``.

    Inner, so rows whose parent is null or unknown drop out.
    """
    child = df.select(key, label, parent_key).alias("e")
    parent = df.select(F.col(key).alias("_pk"), F.col(label).alias(out)).alias("m")
    return child.join(parent, F.col(f"e.{parent_key}") == F.col("m._pk"), "inner").select(
        F.col(f"e.{key}").alias(key), F.col(f"e.{label}").alias(label), F.col(f"m.{out}")
    )


def hot_keys(df: DataFrame, keys: Sequence[str], partitions: int, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keys estimated from a sample to overfill one of ``partitions`` equal partitions.

    ``_parts`` says how many partitions' worth of rows a key holds.  Fewer than
    ``partitions`` keys can qualify; they come to the driver once, so that the
    sample isn't taken again at every use.
    """
    counts = df.select(*keys).dropna().sample(fraction=fraction, seed=seed).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 1
    load = F.col("_n") * partitions / total
    hot = counts.where(load > 1).select(*keys, F.ceil(load).cast("int").alias("_parts"))
    return df.sparkSession.createDataFrame(hot.collect(), hot.schema)


def join_copartitioned(l: DataFrame, r: DataFrame, keys, n: int | None = None, split_hot: bool = False) -> DataFrame:
    """Inner join after hash-partitioning both sides on the key.

    The sort-merge hint keeps the optimizer from broadcasting either side.
    With ``split_hot`` a key that would overfill its partition is cut into as
    many parts as its share of the left rows asks for, and the matching right
    rows are copied into each; all other keys stay whole.
    """
    keys = _keys(keys)
    l, r = _suffix_clashes(l, r, keys)
    part = keys
    if split_hot:
        hot = F.broadcast(hot_keys(l, keys, n or int(l.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
        parts = F.coalesce("_parts", F.lit(1))
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in l.columns]), parts).cast("int")
        l = l.join(hot, keys, "left").withColumn("_salt", salt).drop("_parts")
        r = r.join(hot, keys, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
        part = keys + ["_salt"]
    lp = l.repartition(n, *part) if n else l.repartition(*part)
    rp = r.repartition(n, *part) if n else r.repartition(*part)
    out = lp.join(rp.hint("merge"), part, "inner")
    return out.drop("_salt") if split_hot else out
