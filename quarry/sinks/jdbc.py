"""Relational database sinks over JDBC.

Every task opens its own connection and commits its partition, so an append
that is re-run adds the rows again.  Connection URL, table and credentials
come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", **props: str) -> None:
    """Append (by default) ``df`` to a database table."""
    df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table).options(
        **props
    ).save()


def write_jdbc_batched(
    df: DataFrame,
    url: str,
    table: str,
    n: int,
    batch: int = 5000,
    isolation: str = "READ_COMMITTED",
    **props: str,
) -> None:
    """Append with ``n`` parallel writers, ``batch`` rows per insert batch.

    ``n`` bounds the number of concurrent connections the database sees.
    """
    (
        df.repartition(n)
        .write.format("jdbc")
        .mode("append")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch))
        .option("isolationLevel", isolation)
        .options(**props)
        .save()
    )
