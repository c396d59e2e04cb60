"""Helpers for checking query results against reference SQL run by DuckDB.

Rows are compared as multisets after normalising values: doubles to 9
significant digits (summation order may differ), NaN and null kept apart,
dates and timestamps as ISO text, arrays and structs as tuples.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

TABLES = (
    "transaction_records", "customer_records", "person_records", "payment_records",
    "profile_records", "message_records", "contact_sheet", "person_versions", "message_arrivals",
)


def _norm(v, round_floats: bool = False):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}") if round_floats else v
    if isinstance(v, Decimal):
        return _norm(float(v), round_floats)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple((k, _norm(x, round_floats)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, round_floats)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, round_floats) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), round_floats)
    return v


def _rounded(rows: Counter) -> Counter:
    return Counter(tuple(_norm(x, True) for x in r) for r in rows.elements())


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duckdb_rows(sql: str, base: str) -> tuple[Counter, list[str]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return Counter(tuple(_norm(x) for x in r) for r in rows), cols


def _close(a, b, rel: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _same_within_tolerance(got: Counter, want: Counter) -> bool:
    """Pair rows in sorted order and compare doubles with a relative tolerance.

    Values that differ only in their last bits sort to the same place.
    """
    a = sorted(got.elements(), key=repr)
    b = sorted(want.elements(), key=repr)
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def compare(df, sql: str, base: str) -> str | None:
    """None when ``df`` equals the SQL result as a multiset; else a short diff."""
    got = spark_rows(df)
    want, cols = duckdb_rows(sql, base)
    if list(df.columns) != cols:
        return f"columns {df.columns} != {cols}"
    if _rounded(got) == _rounded(want) or _same_within_tolerance(got, want):
        return None
    extra, missing = got - want, want - got
    return (f"{sum(got.values())} rows vs {sum(want.values())}; "
            f"unexpected {list(extra.items())[:2]}; missing {list(missing.items())[:2]}")
