"""Readers for files, databases and topic streams."""

from quarry.sources.files import (
    AVRO_FORMAT,
    CSV_NULL_MARKER,
    LOSSLESS_CSV_READ,
    read_avro,
    read_csv_inferred,
    read_csv_strings,
    read_csv_typed,
    read_json,
    read_orc,
    read_parquet,
    read_partitions,
    widen_integers,
)
from quarry.sources.jdbc import read_jdbc, read_jdbc_partitioned, read_jdbc_query

__all__ = [
    "AVRO_FORMAT",
    "CSV_NULL_MARKER",
    "LOSSLESS_CSV_READ",
    "read_avro",
    "read_csv_inferred",
    "read_csv_strings",
    "read_csv_typed",
    "read_jdbc",
    "read_jdbc_partitioned",
    "read_jdbc_query",
    "read_json",
    "read_orc",
    "read_parquet",
    "read_partitions",
    "widen_integers",
]
