"""SQL-callable functions for the session."""

from __future__ import annotations

from pyspark.sql import SparkSession

from quarry.functions.text import JVM_TRIM_CHARS


def _sql_string(s: str) -> str:
    """A SQL string literal holding ``s`` exactly, control characters included."""
    return "concat(" + ", ".join(f"char({ord(ch)})" for ch in s) + ")"


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``normalizeString(s)`` callable from SQL text in this session.

    It is a SQL function over built-in expressions, so calls stay inside
    generated code; no Python worker is involved.
    """
    chars = _sql_string(JVM_TRIM_CHARS)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION normalizeString(s STRING) RETURNS STRING "
        f"RETURN lower(btrim(s, {chars}))"
    )
