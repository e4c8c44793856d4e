"""Streaming jobs, run in two phases with a restart from their checkpoints, equal the batch result.

The stored landed readings are laid out as arrival files in received_at order;
the first half is processed, the query stops, the rest lands and the query
restarts from its checkpoint. The final tables must equal a batch computation
over all readings: nothing lost, nothing counted twice, late readings in
their own hour.
"""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F
from tagspark.model import LANDED_SCHEMA
from tagspark.sinks import store
from tagspark.sources.tables import table_path
from tagspark.streaming import alarms
from tagspark.streaming import readings as rs

FILES = 4


def _stage(spark, folder, landing, parts):
    """Append arrival files `parts` (of FILES, split by received_at) to the landing folder."""
    landed = spark.read.parquet(table_path(folder, "landed_readings"))
    edges = landed.agg(F.min(F.unix_micros("received_at")), F.max(F.unix_micros("received_at"))).first()
    lo, hi = edges[0], edges[1] + 1
    step = -(-(hi - lo) // FILES)
    for k in parts:
        us = F.unix_micros("received_at")
        landed.where((us >= lo + k * step) & (us < lo + (k + 1) * step)).coalesce(1).write.mode("append").parquet(landing)


def _run_two_phases(spark, folder, run, start):
    landing = os.path.join(run, "landing")
    for parts in (range(0, FILES // 2), range(FILES // 2, FILES)):
        _stage(spark, folder, landing, parts)
        queries = start(rs.landed_stream(spark, landing, files_per_trigger=1))
        for q in queries if isinstance(queries, tuple) else (queries,):
            q.awaitTermination()


def _rows(df, cols):
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else v for v in r))
    return sorted(out, key=repr)


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def _journal(samples, limits):
    """(node_id, equipment, raised_at, cleared_at, limit, peak, samples) of each alarm, by a walk through sorted samples."""
    latest, out = {}, []
    for row in samples:
        if (row.node_id, row.timestamp) not in latest or latest[row.node_id, row.timestamp].seq < row.seq:
            latest[row.node_id, row.timestamp] = row
    by_tag = {}
    for key in sorted(latest):
        row = latest[key]
        value = row.v_double if row.v_int is None else float(row.v_int)
        if row.quality >> 30 == 0 and value is not None and not math.isnan(value):
            by_tag.setdefault(row.node_id, []).append((row.timestamp, value))
    for node_id, equipment, limit in limits:
        alarm = None
        for time, value in by_tag.get(node_id, []):
            if value > limit:
                alarm = alarm or [node_id, equipment, time, None, limit, value, 0]
                alarm[5], alarm[6] = max(alarm[5], value), alarm[6] + 1
            elif alarm:
                alarm[3] = time
                out.append(tuple(alarm))
                alarm = None
        out += [tuple(alarm)] if alarm else []
    return sorted(out, key=repr)


def test_late_readings_join_split_and_move_alarms(spark, scratch_dir):
    """Made-up readings of one tag with a limit of 10; each arrival restarts the query."""
    landing, journal = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "journal")
    limits = spark.createDataFrame([("ns=2;s=A", "E", 10.0)], "node_id string, equipment string, limit_value double")
    expected = [
        ([(1, "09:00", "12"), (2, "11:00", "15")], [("09:00", None, 15.0, 2)]),
        ([(3, "10:00", "3")], [("09:00", "10:00", 12.0, 1), ("11:00", None, 15.0, 1)]),  # splits
        ([(4, "10:00", "11"), (5, "08:59", "20")], [("08:59", None, 20.0, 4)]),  # corrects, joins and moves
        ([(6, "12:00", '"off"'), (7, "12:30", "1")], [("08:59", "12:30", 20.0, 4)]),  # a text clears nothing
        ([(8, "08:59", "1"), (9, "09:00", "1"), (10, "10:00", "1"), (11, "11:00", "1")], []),  # no alarm is left
    ]
    for rows, alarm_rows in expected:
        text = [(i, "2025-03-02T00:00:00Z", "g", "ns=2;s=A", v, None, 0, f"2025-03-01T{t}:00Z") for i, t, v in rows]
        df = spark.createDataFrame(text, "reading_id long, received_at string, gateway string, node_id string, value string, value_type string, quality long, source_time string")
        df.select(*(F.col(f.name).cast(f.dataType) for f in LANDED_SCHEMA)).coalesce(1).write.mode("append").parquet(landing)
        alarms.start_alarm_journal(rs.landed_stream(spark, landing), limits, journal, os.path.join(scratch_dir, "c")).awaitTermination()
        found = alarms.read_alarm_journal(spark, journal).orderBy("raised_at").collect()
        clock = lambda t: t and t.strftime("%H:%M")
        assert [(clock(r.raised_at), clock(r.cleared_at), r.peak, r.samples) for r in found] == alarm_rows


def test_a_version_written_again_replaces_itself(spark, scratch_dir):
    table = os.path.join(scratch_dir, "versions")
    for version, rows in ((0, 1), (3, 2), (4, 3), (4, 5)):
        before = store.read_version(spark, table, before=version)
        assert (before.count() if before is not None else 0) == {0: 0, 3: 1, 4: 2}[version]
        store.write_version(spark.range(rows), table, version)
        assert store.read_version(spark, table).count() == rows


def test_update_log_compacts_to_latest_rows(spark, scratch_dir):
    log = os.path.join(scratch_dir, "log")
    rs.append_updates(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int"), log, 0)
    rs.append_updates(spark.createDataFrame([("a", 2)], "k string, v int"), log, 1)
    rs.append_updates(spark.createDataFrame([("a", 3)], "k string, v int"), log, 1)  # batch 1 replayed
    compacted = rs.compact_updates(spark, log, ["k"], os.path.join(scratch_dir, "compacted"))
    assert sorted(tuple(r) for r in compacted.collect()) == [("a", 3), ("b", 1)]


def test_readings_delivered_hours_late_count_exactly_once(spark, scratch_dir):
    """Made-up readings of two gateways: one reconnects after hours, and an old reading is delivered again."""
    landing, run = os.path.join(scratch_dir, "landing"), lambda name: os.path.join(scratch_dir, name)

    def land(*rows):
        text = [(i, f"2025-03-01T{t}:00:00Z", g, "ns=2;s=A", str(float(i)), "Double", 0, f"2025-03-01T{s}:30:00Z") for i, t, g, s in rows]
        df = spark.createDataFrame(text, "reading_id long, received_at string, gateway string, node_id string, value string, value_type string, quality long, source_time string")
        df.select(*(F.col(f.name).cast(f.dataType) for f in LANDED_SCHEMA)).coalesce(1).write.mode("append").parquet(landing)

    arrivals = [[(1, "10", "g1", "09")], [(2, "11", "g1", "09")], [(3, "07", "g2", "06"), (4, "12", "g1", "09")], [(1, "10", "g1", "09"), (3, "07", "g2", "06")]]
    for rows in arrivals:  # every arrival restarts the queries
        land(*rows)
        stream = rs.landed_stream(spark, landing)
        for query in (
            rs.start_ingest(stream, run("history"), run("quarantine"), run("c1")),
            rs.start_hourly_average(stream, run("hourly"), run("c2")),
            rs.start_gateway_health(stream, run("health"), run("c3")),
        ):
            query.awaitTermination()
    assert sorted(r.seq for r in rs.read_history(spark, run("history")).collect()) == [1, 2, 3, 4]
    assert sorted((r.avg_value, r.readings) for r in rs.read_hourly_average(spark, run("hourly")).collect()) == [(7 / 3, 3), (3.0, 1)]
    health = {(r.gateway, r.hour_start.hour): (r.rows, r.distinct_readings) for r in rs.read_gateway_health(spark, run("health")).collect()}
    assert health == {("g1", 10): (2, 1), ("g1", 11): (1, 1), ("g1", 12): (1, 1), ("g2", 7): (2, 1)}


def test_a_replayed_batch_of_current_values_loses_no_tag(spark, scratch_dir):
    log = os.path.join(scratch_dir, "log")
    rows = lambda *r: spark.createDataFrame(r, "node_id string, timestamp int, seq int")
    rs.append_updates(rows(("a", 5, 1), ("b", 5, 2)), log, 0)
    rs.append_updates(rows(("a", 9, 3)), log, 1)
    rs.append_updates(rows(("a", 9, 3), ("c", 1, 4), ("b", 4, 5)), log, 1)  # replayed in full after a crash
    latest = rs.latest_updates(spark, log, ["node_id"], ("timestamp", "seq"))
    assert sorted(tuple(r) for r in latest.collect()) == [("a", 9, 3), ("b", 5, 2), ("c", 1, 4)]
