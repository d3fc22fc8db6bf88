"""Log key and value codecs, money and calendar helpers as column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_key(key: Column) -> Column:
    """Big-endian unsigned key bytes to a bigint id (null when it does not fit)."""
    digits = F.regexp_replace(F.hex(key), "^0+(?=.)", "")
    return F.when(F.length(digits) <= 16, F.conv(digits, 16, 10).try_cast("bigint"))


def encode_key(sale_id: Column) -> Column:
    """Id to 8 big-endian bytes: 1001 gives 00000000000003E9."""
    return F.unhex(F.lpad(F.hex(sale_id.cast("bigint")), 16, "0"))


def is_tombstone_value(value: Column) -> Column:
    """Null value, empty bytes, or the JSON literal null with white space around it."""
    text = value.cast("string")
    return value.isNull() | (F.length(value) == 0) | text.rlike(r"^\s*null\s*\z")


def money(x: Column, scale_type: str = "decimal(10,2)") -> Column:
    """A double amount to cents: its shortest decimal text rounded half away from zero,
    in one step; null when the amount does not fit the type."""
    return F.round(x.cast("string").try_cast("decimal(38,22)"), 2).try_cast(scale_type)


def avg2(cents_sum: Column, rows: Column) -> Column:
    """Average in cents, integer-divided by the row count and truncated toward zero."""
    truncated = F.when(rows > 0, F.call_function("div", cents_sum.cast("decimal(38,0)"), rows.cast("decimal(20,0)")))
    return (truncated.cast("decimal(38,0)") / F.lit(100)).cast("decimal(15,2)")


def month_key(d: Column) -> Column:
    """Partition key such as 202506."""
    return (F.year(d) * 100 + F.month(d)).cast("int")


def utc_midnight(day: dt.date) -> Column:
    """Timestamp literal for 00:00 UTC of a day, independent of the session zone."""
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def utc_wall_clock(ts: Column, session_tz: str) -> Column:
    """Shift an instant so that calendar functions see its UTC wall-clock time."""
    if session_tz.upper() in ("UTC", "Z", "ETC/UTC", "GMT", "+00:00"):
        return ts
    return F.to_utc_timestamp(ts, session_tz)

