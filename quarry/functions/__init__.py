"""``Column -> Column`` helpers built from Spark's own expressions."""

from quarry.functions.dates import date_part, ingest_date, parse_date, utc_today
from quarry.functions.sql import register_sql_functions
from quarry.functions.text import (
    JVM_TRIM_CHARS,
    digits_only,
    full_name,
    jvm_trim,
    lowercase,
    normalize_string,
    standardize_text,
    uppercase,
)
from quarry.functions.tiers import amount_category, is_adult, risk_level, scale_amount

__all__ = [
    "JVM_TRIM_CHARS",
    "amount_category",
    "date_part",
    "digits_only",
    "full_name",
    "ingest_date",
    "is_adult",
    "jvm_trim",
    "lowercase",
    "normalize_string",
    "parse_date",
    "register_sql_functions",
    "risk_level",
    "scale_amount",
    "standardize_text",
    "uppercase",
    "utc_today",
]
