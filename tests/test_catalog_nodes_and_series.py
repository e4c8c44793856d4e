"""Attributes of the node catalog, order of nested series, and texts that only look like numbers or ids."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tagspark.model import RAW_NODE_SCHEMA, SAMPLE_SCHEMA
from tagspark.operators import assets, catalog, history, writes
from tagspark.plans import history_jobs

START = datetime(2025, 3, 1)


def sample(node, minute, seq, value):
    filled = {"node_id": node, "timestamp": START + timedelta(minutes=minute), "quality": 0, "value_type": "Double", "v_double": value, "seq": seq}
    return tuple(filled.get(name) for name in SAMPLE_SCHEMA.fieldNames())


def test_series_are_in_time_order_and_never_null(spark):
    rows = [sample("i=1", 5, 9, 3.0), sample("i=1", 1, 7, 2.0), sample("i=1", 1, 3, 1.0), sample("i=1", 90, 1, 9.0), sample("i=3", 2, 2, 5.0)]
    requests = spark.createDataFrame([(0, " i=1 "), (1, "i=2"), (2, None), (3, "i=1"), (4, "junk")], "pos long, requested string")
    series = history.to_series(spark.createDataFrame(rows, SAMPLE_SCHEMA), requests, START, START + timedelta(hours=1))
    found = {r.pos: (r.node_id, [(s.v_double, s.seq) for s in r.samples]) for r in series.collect()}
    ordered = [(1.0, 3), (2.0, 7), (3.0, 9)]
    assert found == {0: ("i=1", ordered), 1: ("i=2", []), 3: ("i=1", ordered)}
    assert sorted((r.pos, r.v_double) for r in history.from_series(series).collect()) == [(p, v) for p in (0, 3) for v in (1.0, 2.0, 3.0)]


def test_series_of_an_often_requested_id_is_flattened_by_many_tasks(spark, scratch_dir):
    rows = [sample("i=1", minute % 60, minute, float(minute)) for minute in range(100)] + [sample("i=1", 3, 3, 3.0), sample("ns=0;i=1", 3, 3, 3.0)]
    spark.createDataFrame(rows, SAMPLE_SCHEMA).write.parquet(f"{scratch_dir}/tag_samples.parquet")
    requests = [(pos, "i=1" if pos % 2 else " ns=0;i=1 ") for pos in range(40)] + [(40, "ns=0;ns=0;i=1"), (41, "i=9"), (42, None), (43, "junk")]
    spark.createDataFrame(requests, "pos long, requested string").write.parquet(f"{scratch_dir}/tag_requests.parquet")
    span = START, START + timedelta(hours=1)
    flat, raw = (job(spark, scratch_dir, *span) for job in (history_jobs.series_flatten, history_jobs.read_history_raw))
    assert sorted(map(repr, flat.collect())) == sorted(map(repr, raw.select(flat.columns).collect()))
    assert flat.count() == 40 * 101 + 1
    assert flat.select(F.spark_partition_id()).distinct().count() > 4


def test_long_series_of_an_often_requested_id_are_returned_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(history, "SAMPLES_PER_TASK", 250, raising=False)
    rows = [sample("i=1", minute % 60, minute, float(minute)) for minute in range(100)] + [sample("i=3", 2, 2, 5.0)]
    requests = spark.createDataFrame([(pos, "i=1") for pos in range(40)] + [(40, "i=3"), (41, "i=2")], "pos long, requested string")
    series = history.to_series(spark.createDataFrame(rows, SAMPLE_SCHEMA), requests, START, START + timedelta(hours=1))
    found = series.select("pos", "samples.seq", F.spark_partition_id().alias("task")).collect()
    ordered = sorted(range(100), key=lambda minute: (minute % 60, minute))
    assert {r.pos: r.seq for r in found} == {**dict.fromkeys(range(40), ordered), 40: [2], 41: []} and len(found) == 42
    assert max(sum(len(r.seq) for r in found if r.task == task) for task in {r.task for r in found}) <= 251


def test_samples_of_one_file_are_repeated_for_requests_by_many_tasks(spark):
    rows = [sample("i=1", minute % 60, minute, float(minute)) for minute in range(100)]
    requests = spark.createDataFrame([(pos, "i=1") for pos in range(40)], "pos long, requested string")
    raw = history.read_history_raw(spark.createDataFrame(rows, SAMPLE_SCHEMA).coalesce(1), requests, START, START + timedelta(hours=1))
    tasks = [r["count"] for r in raw.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 4000 and max(tasks) < 2000


def test_catalog_nodes_carry_converted_attributes(spark):
    full = ("i=1", 2, "1:X", "X", "d", 4294967295, True, False, "inv", True, 1, '{"é": 1}', "i=11", -1, [2, 3], 3, 99.9, True, False)
    bare = ("i=2", 1, "1:Y", *[None] * 16)
    tree = spark.createDataFrame([("i=1", 1, None), ("i=2", 2, 1), ("i=3", 3, 1)], "nodeid string, id long, parentid long")
    types = spark.createDataFrame([("i=1", 3)], "nodeid string, typeid long")
    folded = spark.createDataFrame([("i=2", "{}")], "nodeid string, properties string")
    found = {r.nodeid: r for r in catalog.build_nodes(tree, spark.createDataFrame([full, bare], RAW_NODE_SCHEMA), types, folded).collect()}
    x, y, missing = found["i=1"], found["i=2"], found["i=3"]
    assert len(x) == 30
    assert x.writemask is None  # exceeds 32 bits
    assert (x.isabstract, x.symmetric, x.containsnoloops, x.historizing, x.executable) == (1, 0, 1, 1, 0)
    assert (bytes(x.datavalue).decode(), x.arraydimensions, x.minimumsamplinginterval, x.typeid) == ('{"é": 1}', "[2, 3]", 99, 3)
    assert (y.parentid, y.properties, y.isabstract, y.datavalue, y.arraydimensions, y.accesslevel) == (1, "{}", None, None, None, None)
    assert (missing.id, missing.nodeclass, missing.browsename) == (3, None, None)


def test_alarm_limits_are_json_numbers(spark):
    texts = {"a": "80.5", "b": " 9e1 ", "c": "12d", "d": "-Infinity", "e": '"7"', "f": None, "g": "NaN"}
    nodes = spark.createDataFrame([(f"{e}.HighAlarm", text) for e, text in texts.items()], "nodeid string, value string")
    refs = [(e, f"{e}.HighAlarm", "i=46", 0) for e in texts] + [(e, f"{e}.Speed", "i=47", 1) for e in texts]
    limits = assets.high_alarm_limits(spark.createDataFrame(refs, "source string, target string, reftype string, ordinal int"), nodes)
    assert {r.node_id: r.limit_value for r in limits.collect()} == {"a.Speed": 80.5, "b.Speed": 90.0}


def test_ids_of_writes_are_trimmed_of_all_white_space(spark):
    found = spark.createDataFrame([("\t ns=2;s=A b\n",)], "node_id string").select(writes.trimmed_node_id("node_id")).first()[0]
    assert found == "ns=2;s=A b"
