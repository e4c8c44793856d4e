"""Multiset comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb

TABLES = (
    "tag_samples",
    "current_values",
    "landed_readings",
    "value_writes",
    "tag_requests",
    "address_nodes",
    "address_refs",
    "model_files",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    """Hashable, engine-neutral form of a value; floats stay floats."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _split(row):
    """(exact part, float part) of a normalized row."""
    exact = tuple(None if isinstance(x, float) else x for x in row)
    floats = tuple(x for x in row if isinstance(x, float))
    return exact, floats


def _close(a: tuple, b: tuple, rel: float) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=rel, abs_tol=rel) for x, y in zip(a, b))


def compare_rows(got_rows: list[tuple], want_rows: list[tuple], rel: float = 1e-9) -> tuple[list, list]:
    """Rows of `want` not matched in `got` and rows of `got` left over.

    Rows match when their non-float values are equal and their floats agree
    within a relative tolerance (sums in another order differ in last digits).
    """
    groups: dict = {}
    for r in got_rows:
        exact, floats = _split(r)
        groups.setdefault(exact, []).append(floats)
    missing = []
    for r in want_rows:
        exact, floats = _split(r)
        bucket = groups.get(exact, [])
        for i, candidate in enumerate(bucket):
            if _close(candidate, floats, rel):
                bucket.pop(i)
                break
        else:
            missing.append(r)
    extra = [(k, f) for k, fs in groups.items() for f in fs]
    return missing, extra


def assert_same(spark_df, folder: str, sql: str, rel: float = 1e-9) -> None:
    cols, expected = duckdb_rows(folder, sql)
    spark_cols = spark_df.columns
    assert [c.lower() for c in spark_cols] == [c.lower() for c in cols], (spark_cols, cols)
    got = [tuple(_norm(r[c]) for c in spark_cols) for r in spark_df.collect()]
    want = [tuple(_norm(x) for x in r) for r in expected]
    missing, extra = compare_rows(got, want, rel)
    assert not missing and not extra, (
        f"{len(missing)} rows missing, {len(extra)} extra of {len(want)}; "
        f"e.g. missing {missing[:3]} extra {extra[:3]}"
    )
