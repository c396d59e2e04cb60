"""File and catalog sinks.  Writers return nothing; tasks write in parallel and
the driver only commits the job."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.files import AVRO_FORMAT, CSV_NULL_MARKER, read_if_exists

OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
SAVE_MODES = ("overwrite", "append", "ignore", "errorifexists")

# Writer options that pair with ``LOSSLESS_CSV_READ``: every value quoted,
# quotes doubled inside values, blanks kept, null written as a bare marker.
LOSSLESS_CSV_WRITE = {
    "quoteAll": "true",
    "escape": '"',
    "nullValue": CSV_NULL_MARKER,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _mode(mode: str) -> str:
    m = mode.lower().replace("_", "").replace("-", "")
    if m in ("error", "errorifexists"):
        return "errorifexists"
    if m not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; use one of {SAVE_MODES}")
    return m


def write_parquet(df: DataFrame, path: str) -> None:
    """Parquet, replacing whatever the path held."""
    df.write.mode("overwrite").parquet(path)


def write_with_mode(df: DataFrame, path: str, mode: str, fmt: str = "parquet") -> None:
    """Write with an explicit save mode.

    ``overwrite`` replaces, ``append`` adds, ``ignore`` leaves existing output
    alone, and ``errorifexists`` raises when the path exists.
    """
    df.write.mode(_mode(mode)).format(fmt).save(path)


def write_csv(df: DataFrame, path: str, lossless: bool = True, **options: str) -> None:
    """CSV with header, replacing the path.

    ``lossless`` quotes every value and marks null apart from '', so text with
    commas, quotes, line breaks, blanks and leading zeros reads back unchanged.
    """
    opts = dict(LOSSLESS_CSV_WRITE) if lossless else {}
    opts.update(options)
    df.write.mode("overwrite").options(**opts).csv(path, header=True)


def write_json(df: DataFrame, path: str) -> None:
    """JSON Lines, one object per line, replacing the path; null fields are omitted."""
    df.write.mode("overwrite").json(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    mode: str = "overwrite",
    fmt: str = "parquet",
    cluster: bool = False,
    open_files: int = 0,
    compression: str | None = None,
) -> None:
    """Directory-partitioned output: one directory level per column of ``by``.

    With ``cluster`` the rows are first rebalanced on the partition columns,
    so the output is a few large files per directory instead of one small
    file per task and directory.  Rebalancing (unlike a plain repartition)
    lets adaptive execution split a directory that holds a large share of
    the rows over several tasks and merge small ones, so a hot value never
    funnels into a single writer.

    A task sorts its rows by directory.  With ``open_files`` it keeps up to so
    many files open instead, and only sorts when it meets more directories.
    ``compression`` names the codec of the files (default: the session's).
    """
    by = list(by)
    out = df.hint("rebalance", *by) if cluster else df
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES_CONF)
    conf.set(OPEN_FILES_CONF, str(open_files or before))
    try:
        options = {"compression": compression} if compression else {}
        out.write.mode(_mode(mode)).partitionBy(*by).format(fmt).options(**options).save(path)
    finally:
        conf.set(OPEN_FILES_CONF, before)


def partition_name(by: Sequence[str]) -> Column:
    """The partition of a row as text; filters on it open only the partitions named."""
    return F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in by])


#: About as many rows of a partition as one task compares and writes.
PART_ROWS = 1_000_000


def append_missing_rows(df: DataFrame, path: str, by: Sequence[str], keys: Sequence[str] | None = None) -> list[str]:
    """Add to a partitioned Parquet data set the rows that it does not hold yet.

    A row is held when a stored one has the same ``keys`` (default: all
    columns; null equals null); of several new rows with the same keys one is
    added.  Rows with the same keys must fall into the same partition: only
    partitions that ``df`` has rows for are read, and no stored file is
    rewritten.  A load that broke off can simply run again.  One load at a time.
    Returns the names of the partitions that ``df`` has rows for.
    """
    keys = list(keys or df.columns)
    partition = partition_name(by)
    new = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One value per partition of the load.
        rows = {r[0]: r[1] for r in new.groupBy(partition).agg(F.count(F.lit(1))).collect()}
        touched = list(rows)
        if not touched:
            return []
        stored = read_if_exists(df.sparkSession, path, df.schema).where(partition.isin(touched))
        # One grouping finds both repeated and stored rows.
        both = new.withColumn("_held", F.lit(False)).unionByName(
            stored.select(*keys, F.lit(True).alias("_held")), allowMissingColumns=True)
        group, gathered = keys, set(by) <= set(keys)
        if gathered:
            # Rows meet where they are written, so they are shuffled once; a large partition is cut into parts.
            for r in stored.groupBy(partition).agg(F.count(F.lit(1))).collect():
                rows[r[0]] += r[1]
            cut = [F.lit(x) for name, n in rows.items() if n > PART_ROWS for x in (name, -(-n // PART_ROWS))]
            parts = F.coalesce(F.create_map(*cut)[partition], F.lit(1)) if cut else F.lit(1)
            both = both.withColumn("_part", F.pmod(F.xxhash64(*keys), parts)).repartition(*by, "_part")
            group = [*keys, "_part"]
        rest = [F.first(c).alias(c) for c in df.columns if c not in keys]
        missing = both.groupBy(*group).agg(F.max("_held").alias("_held"), *rest).where(~F.col("_held"))
        write_partitioned(missing.select(*df.columns), path, by, mode="append", cluster=not gathered, open_files=50)
        return touched
    finally:
        new.unpersist()


def replace_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replace the partitions that ``df`` has rows for; all others keep their files."""
    rows = df.hint("rebalance", *by)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def restate_partitions(rows: DataFrame, path: str, by: Sequence[str], summarise: Callable[[DataFrame], DataFrame],
                       counted: str, partitions: Sequence[str]) -> list[str]:
    """Bring a partitioned summary of append-only ``rows`` up to date; returns the partitions it replaced.

    Of the named ``partitions`` those are summarised again whose stored summary
    counts (column ``counted``) other than all of their rows.  So a run that
    broke off between adding rows and restating them is made good by the next,
    and repeating a load rewrites nothing.
    """
    name = partition_name(by)
    rows = rows.where(name.isin(list(partitions)))
    stored = read_if_exists(rows.sparkSession, path, summarise(rows).schema).where(name.isin(list(partitions)))
    present = rows.groupBy(name.alias("name")).agg(F.count(F.lit(1)).alias("n"))
    stated = stored.groupBy(name.alias("name")).agg(F.sum(counted).alias("stated"))
    # One value per partition of the load.
    stale = [r[0] for r in present.join(stated, "name", "left").where(~F.col("n").eqNullSafe(F.col("stated"))).select("name").collect()]
    if stale:
        replace_partitions(summarise(rows.where(name.isin(stale))), path, by)
    return stale


def write_orc(df: DataFrame, path: str) -> None:
    """ORC, replacing the path."""
    df.write.mode("overwrite").orc(path)


def write_avro(df: DataFrame, path: str) -> None:
    """Avro, replacing the path."""
    df.write.mode("overwrite").format(AVRO_FORMAT).save(path)


def _create_database(spark: SparkSession, table: str, location: str | None) -> None:
    """Create the database of ``database.table`` when it is missing, at ``location`` if given."""
    if "." in table:
        place = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.', 1)[0]}`{place}")


def save_table(df: DataFrame, name: str, location: str | None = None) -> None:
    """Replace catalog table ``name`` (``database.table``) with ``df``.

    The database is created when missing, at ``location`` if given.
    """
    _create_database(df.sparkSession, name, location)
    df.write.mode("overwrite").saveAsTable(name)


def save_bucketed_table(df: DataFrame, name: str, key: str, buckets: int, location: str | None = None) -> None:
    """Replace catalog table ``name`` with ``df``, divided by ``key`` into ``buckets``.

    Tables divided alike can be joined and grouped by ``key`` again and again
    without a shuffle.  Rows are gathered per bucket before the write, so a
    bucket has few files; several tasks write the bucket of a hot key.
    """
    _create_database(df.sparkSession, name, location)
    df.hint("rebalance", buckets, key).write.mode("overwrite").bucketBy(buckets, key).saveAsTable(name)
