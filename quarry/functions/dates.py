"""Date helpers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text shape of an ISO calendar day: four-digit year, two-digit month and day.
ISO_DAY_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to date, null (never an error) unless the whole text is a real day.

    The shape check keeps out blanks, time suffixes and short fields; the
    parser itself rejects impossible days such as 2023-02-30.
    """
    c = _col(c)
    if fmt == "yyyy-MM-dd":
        # Once the shape is fixed, a plain cast parses it (and rejects impossible
        # days) several times faster than a pattern-driven parser.
        return F.when(c.rlike(ISO_DAY_PATTERN), c.try_cast("date"))
    return F.try_to_date(c, fmt)


def date_part(c: Column | str, part: str) -> Column:
    """Calendar ``year``, ``month`` or ``day`` of a date, as int."""
    fns = {"year": F.year, "month": F.month, "day": F.dayofmonth}
    if part not in fns:
        raise ValueError(f"unknown date part {part!r}")
    return fns[part](_col(c))


def utc_day(c: Column | str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))


def utc_start(c: Column | str, seconds: int) -> Column:
    """Start of the UTC interval of ``seconds`` that a timestamp falls into (3600: its hour)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(c)) / seconds) * seconds)


def utc_today() -> _dt.date:
    return _dt.datetime.now(_dt.timezone.utc).date()


def ingest_date(as_of: _dt.date | str | None = None) -> Column:
    """The run's date as a literal, so every row and every task sees the same day.

    ``as_of`` defaults to today's date in UTC, fixed once on the driver.
    """
    if as_of is None:
        as_of = utc_today()
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of).cast("date")
