"""Plan checks: work stays in the JVM, filters and column pruning reach the scan,
no window runs over a whole table, and results do not depend on partitioning."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tagspark.plans import graph_jobs, history_jobs, sql_jobs

# A window operator prints its partition keys and its ordering as the last two
# bracketed lists; a window over the whole input prints only the ordering.
_WINDOW_TAIL = re.compile(r"\], \[([^\[\]]*)\], \[([^\[\]]*)\]$")

HISTORY_JOBS = [
    "read_current",
    "read_history_raw",
    "read_history_series",
    "resample_average",
    "resample_interpolative",
    "resample_total",
    "tag_daily_profile",
    "history_coverage",
    "sample_gaps",
    "conflicting_samples",
    "late_arrivals",
    "quality_transitions",
    "approx_value_percentiles",
    "equipment_daily_average",
    "high_alarm_exceedances",
]
GRAPH_JOBS = ["browse", "browse_until", "crawl_tree", "descendants", "transitive_closure"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _global_windows(plan: str) -> list[str]:
    """Window operators of a plan that have no partition keys."""
    out = []
    for line in plan.splitlines():
        if "Window [" not in line:
            continue
        m = _WINDOW_TAIL.search(line.strip())
        keys = m.group(1) if m else ""
        if not keys or " ASC" in keys or " DESC" in keys:
            out.append(line.strip())
    return out


@pytest.fixture()
def static_plans(spark):
    """Plans without adaptive re-planning, so the whole plan is visible before it runs."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("name", HISTORY_JOBS + GRAPH_JOBS)
def test_no_python_and_no_global_window(static_plans, small_dir, name):
    module = history_jobs if name in HISTORY_JOBS else graph_jobs
    plan = _plan(getattr(module, name)(static_plans, small_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    assert _global_windows(plan) == []


def test_the_window_check_sees_a_global_window(static_plans):
    df = static_plans.range(10).withColumn("k", F.col("id") % 2)
    keyed = df.withColumn("l", F.lag("id").over(Window.partitionBy("k").orderBy("id")))
    whole = df.withColumn("l", F.lag("id").over(Window.orderBy("id")))
    assert _global_windows(_plan(keyed)) == []
    assert len(_global_windows(_plan(whole))) == 1


@pytest.mark.parametrize(
    "name", ["read_history_raw", "resample_average", "read_history_series", "resample_interpolative", "resample_total"]
)
def test_time_range_reaches_the_scan(static_plans, small_dir, name):
    plan = _plan(getattr(history_jobs, name)(static_plans, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "tag_samples" in line]
    assert scans
    assert all("PushedFilters: [IsNotNull(timestamp)" in line and "GreaterThanOrEqual(timestamp" in line for line in scans)


def test_sql_resampling_reads_only_the_range(static_plans, small_dir):
    plan = _plan(sql_jobs.sql_tag_read_history(static_plans, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "tag_samples" in line]
    assert scans and all("GreaterThanOrEqual(timestamp" in line and "LessThan(timestamp" in line for line in scans)


@pytest.mark.parametrize("name", ["resample_average", "resample_total", "tag_daily_profile", "history_coverage"])
def test_text_values_are_not_read_for_numbers(static_plans, small_dir, name):
    plan = _plan(getattr(history_jobs, name)(static_plans, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "tag_samples" in line]
    assert scans and not any("v_string" in line for line in scans)


@pytest.mark.parametrize("name", ["resample_interpolative", "late_arrivals", "quality_transitions", "sample_gaps"])
def test_results_do_not_depend_on_partitioning(spark, odd_dir, name):
    def rows(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        try:
            return sorted(map(repr, getattr(history_jobs, name)(spark, odd_dir).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    assert rows(1) == rows(13)
