"""Relational database sources over JDBC.

Connection URL, table and credentials always come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _reader(spark: SparkSession, url: str, props: dict[str, str]):
    return spark.read.format("jdbc").option("url", url).options(**props)


def read_jdbc(spark: SparkSession, url: str, table: str, **props: str) -> DataFrame:
    """A whole table in one partition (one connection, one task)."""
    return _reader(spark, url, props).option("dbtable", table).load()


def read_jdbc_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    n: int,
    **props: str,
) -> DataFrame:
    """Parallel read in ``n`` ranges of a numeric column.

    The bounds only set the stride of the ranges; they filter nothing.  Rows
    below ``lower`` land in the first range, rows above ``upper`` in the last,
    and rows whose column is null are read by the first range.
    """
    return (
        _reader(spark, url, props)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(n))
        .load()
    )


def read_jdbc_query(spark: SparkSession, url: str, query: str, **props: str) -> DataFrame:
    """Let the database run ``query`` and transfer only its result."""
    return _reader(spark, url, props).option("query", query).load()
