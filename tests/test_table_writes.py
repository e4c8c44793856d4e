"""Jobs that produce tables write them: reruns are idempotent and inputs are never overwritten."""

from __future__ import annotations

import glob
import os
from datetime import datetime, time, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tagspark.model import SAMPLE_COLUMNS
from tagspark.operators.history import in_range
from tagspark.plans import graph_jobs, history_jobs
from tagspark.sinks import store
from tagspark.sources.tables import table_path


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_rerun_appends_nothing_twice(spark, small_dir, scratch_dir):
    first = history_jobs.ingest_readings(spark, small_dir, out_dir=scratch_dir)
    once = first.count()
    history_jobs.ingest_readings(spark, small_dir, out_dir=scratch_dir)
    history = store.read_batches(spark, os.path.join(scratch_dir, "history"), SAMPLE_COLUMNS)
    assert history.count() == once
    assert history.select("seq").distinct().count() == once


def test_ingest_writes_quarantine_with_reasons(spark, odd_dir, scratch_dir):
    rejected = history_jobs.ingest_quarantine(spark, odd_dir, out_dir=scratch_dir)
    accepted = spark.read.parquet(os.path.join(scratch_dir, "history"))
    landed = spark.read.parquet(table_path(odd_dir, "landed_readings"))
    assert rejected.where("reason IS NULL").count() == 0
    assert rejected.count() + accepted.count() == landed.select("reading_id").distinct().count()


def test_a_new_batch_is_appended(spark, small_dir, scratch_dir):
    a = history_jobs.ingest_readings(spark, small_dir, out_dir=scratch_dir, batch_id="a").count()
    b = history_jobs.ingest_readings(spark, small_dir, out_dir=scratch_dir, batch_id="b").count()
    history = store.read_batches(spark, os.path.join(scratch_dir, "history"), SAMPLE_COLUMNS)
    assert history.count() == a + b


def test_snapshot_is_never_written_over_its_input(spark, small_dir, scratch_dir):
    copy = os.path.join(scratch_dir, "current_values")
    spark.read.parquet(table_path(small_dir, "current_values")).write.parquet(copy)
    with pytest.raises(ValueError):
        history_jobs.refresh_current_from_history(spark, small_dir, out_dir=scratch_dir, current_dir=copy)
    with pytest.raises(ValueError):
        store.write_snapshot(spark.read.parquet(copy), os.path.join(copy, "inner"), reads=[copy])


def test_refresh_is_idempotent(spark, odd_dir, scratch_dir):
    once = history_jobs.refresh_current_from_history(spark, odd_dir, out_dir=os.path.join(scratch_dir, "one"))
    twice = history_jobs.refresh_current_from_history(
        spark, odd_dir, out_dir=os.path.join(scratch_dir, "two"), current_dir=os.path.join(scratch_dir, "one", "current_values")
    )
    assert _rows(once) == _rows(twice)


def test_replaced_history_keeps_row_count(spark, odd_dir, scratch_dir):
    history_jobs.replace_history(spark, odd_dir, out_dir=scratch_dir)
    written = spark.read.parquet(os.path.join(scratch_dir, "tag_samples"))
    assert written.count() == spark.read.parquet(table_path(odd_dir, "tag_samples")).count()


def test_current_writes_leave_one_row_per_node(spark, odd_dir, scratch_dir):
    history_jobs.apply_current_writes(spark, odd_dir, out_dir=scratch_dir)
    written = spark.read.parquet(os.path.join(scratch_dir, "current_values"))
    assert written.count() == written.select("node_id").distinct().count()


def test_daily_table_is_partitioned_by_day(spark, small_dir, scratch_dir):
    rows = history_jobs.resample_all_tags_daily(spark, small_dir, out_dir=scratch_dir)
    days = sorted(d for d in os.listdir(os.path.join(scratch_dir, "daily_average")) if d.startswith("day="))
    assert len(days) == 31
    assert rows.columns == ["node_id", "bucket_start", "value", "quality"]
    per_tag = rows.groupBy("node_id").count().where("count <> 31").count()
    assert per_tag == 0


def test_catalog_is_written_and_read_back(spark, small_dir, scratch_dir):
    built = graph_jobs.crawl_to_catalog(spark, small_dir, out_dir=scratch_dir)
    assert sorted(os.listdir(scratch_dir)) == ["edges", "nodes"]
    assert built.nodes.count() == built.nodes.select("id").distinct().count()
    assert built.edges.count() >= 1


def test_compacted_history_lets_a_request_skip_most_rows(spark, odd_dir, scratch_dir):
    """A reader that uses folder names and Parquet statistics alone opens few of the rows for one tag and day."""
    compacted = history_jobs.compact_history(spark, odd_dir, out_dir=scratch_dir)
    path = os.path.join(scratch_dir, "tag_samples")
    first = compacted.orderBy("node_id").first()
    start = datetime.combine(first.timestamp.date(), time(), timezone.utc)
    opened = total = 0
    for file in glob.glob(f"{path}/day=*/*.parquet"):
        metadata = pq.ParquetFile(file).metadata
        column = metadata.schema.names.index("node_id")
        for group in (metadata.row_group(i) for i in range(metadata.num_row_groups)):
            stats = group.column(column).statistics
            total += group.num_rows
            if f"day={start.date()}" in file and stats.min <= first.node_id <= stats.max:
                opened += group.num_rows
    assert total == compacted.count()
    assert 0 < opened < total / 15

    day = in_range(spark.read.parquet(path), start, start + timedelta(days=1)).where(F.col("node_id") == first.node_id)
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    plain = in_range(compacted, start, start + timedelta(days=1)).where(F.col("node_id") == first.node_id)
    assert _rows(day.select(*SAMPLE_COLUMNS)) == _rows(plain) != []
