"""File sources: CSV, Parquet, JSON, Avro and ORC.

Columnar formats carry their schema and support filter and column pushdown,
so they are the default.  CSV and JSON are interchange formats; for large
inputs pass a declared schema, which skips the extra inference scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

# The marker written for null so that it cannot be confused with an empty string.
CSV_NULL_MARKER = "\\N"

# Reader options under which CSV text reads back exactly as written: quoted
# values may hold delimiters, quotes and line breaks; blanks around values are
# kept; an empty quoted value stays empty and the marker alone means null.
LOSSLESS_CSV_READ = {
    "multiLine": "true",
    "escape": '"',
    "nullValue": CSV_NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

# Avro's data source class; the short name ``avro`` resolves only when the
# external module is registered under that alias.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def read_csv_inferred(
    spark: SparkSession, path: str, sep: str = ",", **options: str
) -> DataFrame:
    """CSV with header; Spark infers column types (costs one extra scan)."""
    return (
        spark.read.options(**options)
        .csv(path, header=True, inferSchema=True, sep=sep)
    )


def widen_integers(df: DataFrame) -> DataFrame:
    """Cast 8-, 16- and 32-bit integer columns to 64-bit (inference may pick narrow types)."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import ByteType, IntegerType, ShortType

    return df.select(
        [
            F.col(f"`{f.name}`").cast("bigint").alias(f.name)
            if isinstance(f.dataType, (ByteType, ShortType, IntegerType))
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    header: bool = True,
    **options: str,
) -> DataFrame:
    """CSV through a declared schema, fields bound by position.

    With a header, its names must equal the schema's (``enforceSchema`` off),
    so a file whose columns moved fails instead of loading shifted values.
    """
    reader = spark.read.schema(schema).options(**options)
    if header:
        reader = reader.option("enforceSchema", "false")
    return reader.csv(path, header=header)


def read_csv_strings(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """CSV with header and no inference: every column is text."""
    return spark.read.options(**options).csv(path, header=True, inferSchema=False)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet scan with the stored schema."""
    return spark.read.parquet(path)


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """JSON documents; ``multiline`` reads pretty-printed documents and arrays.

    A multi-line file holds one document or one array: Spark reads nothing behind its end.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path, multiLine=multiline)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Avro files."""
    return spark.read.format(AVRO_FORMAT).load(path)


def read_orc(spark: SparkSession, path: str) -> DataFrame:
    """ORC files."""
    return spark.read.orc(path)


def read_partitions(
    spark: SparkSession,
    path: str,
    predicate: Column | str,
    fmt: str = "parquet",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a directory-partitioned data set, keeping only the selected directories.

    A predicate on partition columns is applied while listing files
    (``PartitionFilters`` in the plan), so other directories are never opened.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path).where(predicate)


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame:
    """Parquet data set at ``path``, or no rows when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
