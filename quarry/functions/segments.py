"""Customer segments: folding free-text category values onto the known segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import jvm_trim

# The customer segments of the customer master, in their canonical spelling.
SEGMENTS = ("Retail", "Online", "Wholesale", "Corporate", "Public Sector", "Partner")
# Values that stand for "no segment" (compared after trimming and lower-casing).
PLACEHOLDERS = ("", "n/a", "na", "-", "unknown", "none", "null")


def canonical_segment(c: Column | str, segments=SEGMENTS, placeholders=PLACEHOLDERS) -> Column:
    """Fold a category onto ``segments`` ignoring case and surrounding blanks.

    Null and placeholder values give 'Unknown'; anything else gives 'Other'.
    """
    c = F.col(c) if isinstance(c, str) else c
    key = F.lower(jvm_trim(c))
    expr = F.when(c.isNull() | key.isin(*placeholders), F.lit("Unknown"))
    for seg in segments:
        expr = expr.when(key == seg.lower(), F.lit(seg))
    return expr.otherwise(F.lit("Other"))
