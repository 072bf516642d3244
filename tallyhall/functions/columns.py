"""Scalar column expressions shared by the jobs."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of the export's date columns: month/day/year hour:minute, e.g. 2/3/2018 1:05.
US_DATETIME_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"

_EPOCH_NTZ = dt.datetime(1970, 1, 1)


def snake_case(name: str) -> str:
    """Lower-case, turn each run of non-alphanumeric characters into ``_`` and trim ``_``."""
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")


def parse_us_datetime(text: Column | str) -> Column:
    """Parse ``M/d/yyyy H:mm`` into a zone-free timestamp; anything else becomes null.

    The text must match the pattern exactly and name a real calendar time, so ``2/30/2018 1:00``
    and ``1/1/2018 24:00`` are null. Built from regex captures so the result never depends on the
    session time zone.
    """
    text = F.col(text) if isinstance(text, str) else text

    def part(i: int) -> Column:
        return F.regexp_extract(text, US_DATETIME_PATTERN, i).try_cast("int")

    return F.try_make_timestamp_ntz(part(3), part(1), part(2), part(4), part(5), F.lit(0))


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds since 1970 of a zone-free timestamp, for ordering and arithmetic."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), ts)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed hours from ``start`` to ``end`` as a double (zone-free timestamps)."""
    return (ntz_micros(end) - ntz_micros(start)) / F.lit(3_600_000_000.0)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; null when the divisor is 0 or null."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def month_start(day: Column | str) -> Column:
    """First day of the month of a date or timestamp."""
    day = F.col(day) if isinstance(day, str) else day
    return F.trunc(day.cast("date"), "month")


def date_key(day: Column | str) -> Column:
    """A date as the integer yyyyMMdd."""
    day = F.col(day) if isinstance(day, str) else day
    d = day.cast("date")
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def row_hash(cols: Sequence[str]) -> Column:
    """SHA-256 of the values, telling null from empty text and never confusing column borders.

    Each value is written as ``N`` when null, else ``V<length>:<text>``, so (a, null) and
    (null, a) hash differently, as do ('', null) and (null, '').
    """
    parts = []
    for c in cols:
        text = F.col(c).cast("string")
        parts.append(
            F.when(F.col(c).isNull(), F.lit("N")).otherwise(
                F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text)
            )
        )
    return F.sha2(F.concat(*parts), 256) if parts else F.sha2(F.lit(""), 256)


def dec(value: str) -> Column:
    """An exact decimal literal."""
    return F.lit(Decimal(value))
