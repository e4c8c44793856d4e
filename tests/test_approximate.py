"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

import bisect
import os
from collections import defaultdict

import duckdb
import pytest

from tagspark.plans import history_jobs


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW tag_samples AS SELECT * FROM read_parquet('{os.path.join(folder, 'tag_samples.parquet')}')")
    return con.execute(sql).fetchall()


def test_active_tags_within_six_percent(spark, folder):
    exact = dict(
        _duck(folder, "SELECT CAST(timezone('UTC', timestamp) AS DATE), count(DISTINCT node_id) FROM tag_samples GROUP BY 1")
    )
    got = {r["day"]: r["active_tags"] for r in history_jobs.approx_active_tags_daily(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.06 * n, (day, got[day], n)


def test_percentiles_within_one_percent_of_rank(spark, folder):
    rows = _duck(
        folder,
        """
        WITH v AS (
          SELECT node_id, timestamp, quality,
                 CASE WHEN value_type = 'Boolean' THEN CAST(v_bool AS DOUBLE)
                      WHEN value_type IN ('Int32', 'Int64', 'UInt16', 'UInt32', 'UInt64') THEN CAST(v_int AS DOUBLE)
                      WHEN value_type IN ('Float', 'Double') THEN v_double END AS value
          FROM tag_samples QUALIFY row_number() OVER (PARTITION BY node_id, timestamp ORDER BY seq DESC) = 1
        )
        SELECT node_id, CAST(timezone('UTC', timestamp) AS DATE) AS day, value FROM v
        WHERE (quality >> 30) = 0 AND value IS NOT NULL AND NOT isnan(value)
        """,
    )
    values = defaultdict(list)
    for node_id, day, value in rows:
        values[(node_id, day)].append(value)
    got = {(r["node_id"], r["day"]): r for r in history_jobs.approx_value_percentiles(spark, folder).collect()}
    assert set(got) == set(values)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        r = got[key]
        assert r["n"] == n
        for q, name in ((0.5, "p50"), (0.95, "p95")):
            # Ranks the returned value occupies among the exact values.
            lo = bisect.bisect_left(vs, r[name])
            hi = bisect.bisect_right(vs, r[name])
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (key, name, r[name], lo, hi, target)
