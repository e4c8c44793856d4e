"""Small builders for hand-made test tables."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from tagspark.model import SAMPLE_SCHEMA

T0 = datetime(2025, 3, 1, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def sample(node_id, t, value, quality=0, seq=0, value_type=None):
    """A stored sample row; the type follows the Python value unless given."""
    v_bool = v_int = v_double = v_string = None
    if value_type is None:
        if value is None:
            value_type = "Null"
        elif isinstance(value, bool):
            value_type = "Boolean"
        elif isinstance(value, int):
            value_type = "Int32"
        elif isinstance(value, float):
            value_type = "Double"
        else:
            value_type = "String"
    if value_type == "Boolean":
        v_bool = value
    elif value_type in ("Int32", "Int64", "UInt16", "UInt32", "UInt64"):
        v_int = None if value is None else Decimal(value)
    elif value_type in ("Float", "Double"):
        v_double = None if value is None else float(value)
    elif value_type == "String":
        v_string = value
    ts = t if isinstance(t, datetime) else at(t)
    return (node_id, ts, quality, value_type, v_bool, v_int, v_double, v_string, seq)


def samples_df(spark, rows):
    return spark.createDataFrame(rows, SAMPLE_SCHEMA)


def utc(value):
    """Collected timestamps are naive UTC (the tests run in UTC); make them aware."""
    if isinstance(value, datetime) and value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value


def rows_by(df, *keys):
    """Collect a DataFrame into a dict keyed by the given columns."""
    out = {}
    for r in df.collect():
        d = {k: utc(v) for k, v in r.asDict().items()}
        out[tuple(d[k] for k in keys) if len(keys) > 1 else d[keys[0]]] = d
    return out
