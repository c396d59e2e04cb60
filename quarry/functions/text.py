"""Text ``Column -> Column`` helpers, all built-in Spark expressions (no Python)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 through U+0020: what the JVM's String.trim removes at both
# ends (controls, tabs, line breaks and the space).  U+00A0 is not among them.
JVM_TRIM_CHARS = "".join(chr(c) for c in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(c: Column | str) -> Column:
    """Lower-case by the default Unicode mapping; null stays null."""
    return F.lower(_col(c))


def uppercase(c: Column | str) -> Column:
    """Upper-case by the default Unicode mapping ('ß' becomes 'SS')."""
    return F.upper(_col(c))


def standardize_text(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only, then lower-case."""
    return F.lower(F.trim(_col(c)))


def jvm_trim(c: Column | str) -> Column:
    """Strip every character from U+0000 to U+0020 at both ends."""
    return F.btrim(_col(c), F.lit(JVM_TRIM_CHARS))


def normalize_string(c: Column | str) -> Column:
    """Trim control and space characters at both ends, then lower-case."""
    return F.lower(jvm_trim(c))


def digits_only(c: Column | str) -> Column:
    """Keep the ASCII digits 0-9 in order, as text; null stays null."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def full_name(*cols: Column | str, sep: str = " ") -> Column:
    """Join the non-null parts with ``sep``; all parts null gives ''."""
    return F.concat_ws(sep, *[_col(c) for c in cols])
