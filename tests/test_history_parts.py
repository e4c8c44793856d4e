"""Long histories are worked through in parts of bounded size, and wide rows are moved and sorted as little as possible."""

from __future__ import annotations

import pytest

from tagspark.operators import archive, history, quality
from tests.helpers import rows_by, sample, samples_df


@pytest.fixture()
def rows():
    return [sample(f"i={n % 3}", n // 6, float(n), seq=n) for n in range(300)]


@pytest.fixture()
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_compaction_has_more_parts_for_a_longer_history(spark, rows, monkeypatch):
    monkeypatch.setattr(history, "ROWS_PER_PART", 10)
    compacted = history.compact_history(samples_df(spark, rows))
    assert compacted.rdd.getNumPartitions() == 30
    assert sorted(r.seq for r in compacted.collect()) == [n for n in range(300) if n % 6 >= 3]


def test_coverage_has_more_parts_for_a_longer_history(static_plans, rows, monkeypatch):
    monkeypatch.setattr(history, "ROWS_PER_PART", 10)
    covered = quality.history_coverage(samples_df(static_plans, rows))
    assert ", 30), REPARTITION_BY_NUM" in plan(covered)
    assert {(r["rows"], r["distinct_times"], r["corrections"]) for r in rows_by(covered, "node_id").values()} == {(100, 50, 50)}


def test_the_newest_sample_is_found_without_sorting_all_rows(static_plans, rows):
    current = samples_df(static_plans, [sample("i=0", 900, 1.5, seq=1), sample("i=1", 49, 2.5, seq=1), sample("i=7", 1, None, seq=1)])
    merged = history.refresh_current(current, samples_df(static_plans, rows))
    assert "LeftSemi" in plan(merged)
    assert {k: r["seq"] for k, r in rows_by(merged, "node_id").items()} == {"i=0": 1, "i=1": 298, "i=2": 299, "i=7": 1}


def test_the_archive_orders_and_compacts_with_one_shuffle(static_plans, rows):
    ordered = archive.versions_in_order(samples_df(static_plans, rows))
    assert plan(ordered).count("Exchange") == 1
    assert [(r.node_id, r.seq) for r in ordered.collect()] == sorted((f"i={n % 3}", n) for n in range(300) if n % 6 >= 3)
