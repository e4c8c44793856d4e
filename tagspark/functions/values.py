"""Typed sample values as Column expressions.

`numeric_value` is the numeric view of a sample: booleans as 1.0/0.0, integers
and floats as double, String and Null missing. A sample is *usable* for
aggregation when its quality is Good and its numeric value is present and not
NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagspark.model import FLOAT_TYPES, INTEGER_TYPES


def numeric_value(prefix: str = "") -> Column:
    """Double view of the typed slots of a sample (NaN is kept as NaN)."""
    vt = F.col(f"{prefix}value_type")
    return (
        F.when(vt == "Boolean", F.col(f"{prefix}v_bool").cast("double"))
        .when(vt.isin(*INTEGER_TYPES), F.col(f"{prefix}v_int").cast("double"))
        .when(vt.isin(*FLOAT_TYPES), F.col(f"{prefix}v_double"))
    )


def severity(quality="quality") -> Column:
    """Top two bits of a status code: 0 Good, 1 Uncertain, 2 or 3 Bad."""
    q = F.col(quality) if isinstance(quality, str) else quality
    return F.shiftright(q, 30)


def is_good(quality="quality") -> Column:
    return severity(quality) == 0


def is_usable(value: Column, quality="quality") -> Column:
    """Good quality and a numeric value that is neither NULL nor NaN."""
    return is_good(quality) & value.isNotNull() & ~F.isnan(value)


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(_floor_div(F.unix_micros(t), 86_400_000_000).cast("int"))


def rfc3339(ts) -> Column:
    """A timestamp as RFC 3339 text in UTC, whatever the session time zone.

    Whole seconds have no fraction, whole milliseconds three digits, others six.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(t)
    second = F.pmod(_floor_div(micros, 1_000_000), F.lit(86_400))
    fraction = F.pmod(micros, F.lit(1_000_000))

    def digits(number: Column, width: int) -> Column:
        return F.lpad(number.cast("long").cast("string"), width, "0")

    return F.concat(
        utc_day(t).cast("string"),
        F.lit("T"),
        digits(F.floor(second / 3600), 2),
        F.lit(":"),
        digits(F.floor(second / 60) % 60, 2),
        F.lit(":"),
        digits(second % 60, 2),
        F.when(fraction == 0, F.lit(""))
        .when(fraction % 1000 == 0, F.concat(F.lit("."), digits(fraction / 1000, 3)))
        .otherwise(F.concat(F.lit("."), digits(fraction, 6))),
        F.lit("+00:00"),
    )


def floor_to(ts, seconds: int) -> Column:
    """Start of the epoch-aligned interval of `seconds` holding a timestamp."""
    t = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(t)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def _floor_div(micros: Column, step: int) -> Column:
    """Exact integer floor division, also for times before the epoch."""
    return ((micros - F.pmod(micros, F.lit(step))) / F.lit(step)).cast("long")
