"""Nested data: struct fields, arrays and JSON text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def flatten_fields(df: DataFrame, paths: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Lift nested fields (``a.b.c``) into top-level columns named by their leaf.

    A null struct anywhere on the path gives null.  Only the listed leaves are
    read from columnar files (nested column pruning).
    """
    return df.select(*keep, *[F.col(p).alias(p.split(".")[-1]) for p in paths])


def explode_items(df: DataFrame, col: str, out: str = "item") -> DataFrame:
    """One row per array element, keeping the array column.

    Null elements give rows with a null ``out``; null and empty arrays give none.
    """
    return df.withColumn(out, F.explode(F.col(col)))


def parse_json_column(df: DataFrame, col: str, schema: StructType | str, out: str | None = None) -> DataFrame:
    """Replace (or add as ``out``) a JSON text column with its typed struct."""
    return df.withColumn(out or col, F.from_json(F.col(col), schema))


def uppercase_all(df: DataFrame) -> DataFrame:
    """Upper-case every string value in one projection; names and other types stay."""
    return df.select(
        [
            F.upper(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )
