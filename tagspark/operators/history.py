"""Reads over stored history: current values, raw ranges and nested series.

All reads aggregate over the distinct requested ids first and join the request
list last, so a repeated request repeats rows without repeating work. Picking
the newest row of a key is a `max_by` aggregate, which Spark combines
map-side before the shuffle; a tag that holds a large share of all rows
therefore still sends only one partial row per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagspark.functions.nodeid import valid_node_id
from tagspark.functions.values import numeric_value, rfc3339, utc_day
from tagspark.model import BAD_NODE_ID_UNKNOWN, NULL_TYPE, SAMPLE_COLUMNS, SLOT_COLUMNS, VALUE_COLUMNS
from tagspark.operators.joins import join_small
from tagspark.session import stored
from tagspark.sources.tables import requested_ids, resolve_requests

SERIES_FIELDS = ["timestamp", "quality", "value_type", "v_bool", "v_int", "v_double", "v_string", "seq"]
# Samples that one task sorts or counts, as a text-bearing sample takes some 250 bytes in memory.
ROWS_PER_PART = 500_000
# Samples in all nested series that one task returns, unless a single series is longer.
SAMPLES_PER_TASK = 10_000_000


def part_count(samples: DataFrame) -> int:
    """Parts of at most about ROWS_PER_PART rows, so that memory per task does not grow with the history.

    Counting a stored table reads only the footers of its files.
    """
    return max(int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-samples.count() // ROWS_PER_PART))


def latest_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per `keys`: the row with the greatest `order` tuple, all columns kept."""
    rest = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_winner"))
        .select(*keys, *[F.col(f"_winner.{c}").alias(c) for c in rest])
    )


def compact_history(samples: DataFrame) -> DataFrame:
    """One row per (node_id, timestamp): the version with the greatest seq.

    Exact repeats collapse, later corrections win. The shuffle is keyed by
    (node_id, timestamp), so a hot tag spreads over all partitions, and comes
    before the only sort, whose parts keep their size however long the history is.
    """
    keys = ["node_id", "timestamp"]
    return latest_by(samples.select(*SAMPLE_COLUMNS).repartition(part_count(samples), *keys), keys, ["seq"]).select(*SAMPLE_COLUMNS)


def newest_by_tag(samples: DataFrame) -> DataFrame:
    """Newest row (greatest timestamp, then seq) of every tag.

    The newest time of each tag is found first, from two columns and without
    a sort, so that only rows of that time are compared as a whole.
    """
    times = stored(samples.groupBy("node_id").agg(F.max("timestamp").alias("timestamp")))
    return latest_by(join_small(samples, times, ["node_id", "timestamp"], "left_semi"), ["node_id"], ["timestamp", "seq"])


def refresh_current(current: DataFrame, samples: DataFrame) -> DataFrame:
    """Upsert a current-value snapshot with the newest history sample of every tag.

    Candidates for a tag are its snapshot row and all of its history rows; the
    latest timestamp wins and ties go to the greater seq. Running it again on
    its own output gives the same rows.
    """
    both = current.select(*SAMPLE_COLUMNS).unionByName(samples.select(*SAMPLE_COLUMNS))
    return newest_by_tag(both).select(*SAMPLE_COLUMNS)


def latest_samples(samples: DataFrame, ids: DataFrame) -> DataFrame:
    """Newest stored sample (greatest timestamp, then seq) of each id in `ids`."""
    wanted = join_small(samples, ids, "node_id", "left_semi").select(*SAMPLE_COLUMNS)
    return newest_by_tag(wanted)


def read_current(samples: DataFrame, requests: DataFrame) -> DataFrame:
    """Current value of every request row, in request order via `pos`.

    A NULL, malformed or unknown id still gets a row: type Null, empty slots,
    quality Bad_NodeIdUnknown and no timestamp.
    """
    resolved = resolve_requests(requests)
    latest = latest_samples(samples, requested_ids(requests))
    found = F.col("l.node_id").isNotNull()
    return resolved.alias("r").join(latest.alias("l"), F.col("r.node_id") == F.col("l.node_id"), "left").select(
        F.col("r.pos").alias("pos"),
        F.col("r.node_id").alias("node_id"),
        F.when(found, F.col("l.value_type")).otherwise(F.lit(NULL_TYPE)).alias("value_type"),
        *[F.col(f"l.{c}").alias(c) for c in SLOT_COLUMNS],
        F.when(found, F.col("l.quality")).otherwise(F.lit(BAD_NODE_ID_UNKNOWN)).cast("long").alias("quality"),
        F.col("l.timestamp").alias("timestamp"),
    )


def _check_range(start: datetime, end: datetime) -> None:
    if not start < end:
        raise ValueError(f"history range must have start < end, got [{start}, {end})")


def in_range(samples: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Samples with start <= timestamp < end; the bounds reach the Parquet scan.

    Of a history stored by day, only the folders of these days are opened.
    """
    _check_range(start, end)
    if "day" in samples.columns:
        samples = samples.where(F.col("day").between(utc_day(F.lit(start)), utc_day(F.lit(end))))
    return samples.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))


def requested_samples(samples: DataFrame, requests: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Stored samples of the requested ids in [start, end), each once."""
    return join_small(in_range(samples, start, end), requested_ids(requests), "node_id", "left_semi").select(*SAMPLE_COLUMNS)


def spread(rows: DataFrame) -> DataFrame:
    """Deal samples evenly over all tasks, in a number that is not reduced for small tables.

    A stored range lies in few files and a series in one row. Repeating each
    sample for every request of its id would else be left to the few tasks
    that read them.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, "node_id", "timestamp", "seq")


def read_history_raw(samples: DataFrame, requests: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Every stored sample of the requested ids in [start, end), one row per request and sample.

    Repeats, Bad quality, NaN and Null values are all returned. Requests whose
    id is NULL or malformed give no rows.
    """
    resolved = resolve_requests(requests).where(F.col("node_id").isNotNull())
    return join_small(spread(requested_samples(samples, requests, start, end)), resolved, "node_id", "inner").select("pos", *SAMPLE_COLUMNS)


def nested_rows(pieces: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per request of an id, given its requests (without a timestamp), followed by its samples in order."""
    rows = pa.Table.from_batches(pieces)
    asked = rows["timestamp"].null_count
    items = rows.slice(asked).select(SERIES_FIELDS).to_struct_array().combine_chunks()
    series = pa.ListArray.from_arrays(pa.array([0, len(items)], pa.int32()), items)
    for request in rows.slice(0, asked).select(["pos", "node_id"]).to_batches(max_chunksize=1):
        yield pa.RecordBatch.from_arrays([*request.columns, series], ["pos", "node_id", "samples"])


def nest_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nested series of every request in a partition sorted by id.

    The list of an id is built once and passed on with one request at a time,
    so that no two copies of it are held.
    """
    pieces = []
    for batch in batches:
        ids = batch["node_id"]
        changes = np.flatnonzero(pc.not_equal(ids[1:], ids[:-1])) + 1
        for first, end in pairwise([0, *changes.tolist(), len(ids)]):
            if pieces and pieces[-1]["node_id"][0] != ids[first]:
                yield from nested_rows(pieces)
                pieces = []
            pieces.append(batch.slice(first, end - first))
    if pieces:
        yield from nested_rows(pieces)


def to_series(samples: DataFrame, requests: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """One row per well-formed request: its samples in range as a time-ordered list.

    The list is ordered by timestamp, then seq, and is empty (never NULL) when
    the id has no samples in range. The requests of an id with a long list are
    dealt over several tasks, as whoever writes the lists of a task may keep
    them all in memory. One list must fit in memory: the range bounds it.
    """
    resolved = resolve_requests(requests).where(F.col("node_id").isNotNull())
    rows = requested_samples(samples, requests, start, end)
    size = F.coalesce(F.col("count"), F.lit(0))
    together = F.greatest(F.lit(1), F.floor(F.lit(SAMPLES_PER_TASK) / F.greatest(size, F.lit(1))))
    place = F.row_number().over(Window.partitionBy("node_id").orderBy("pos")) - 1
    sized = resolved.join(rows.groupBy("node_id").count(), "node_id", "left")
    asked = stored(sized.select("pos", "node_id", size.alias("size"), F.floor(place / together).alias("part")))

    # At least as many tasks as any id has parts, so that no two parts of an id meet in one.
    total = asked.agg(F.sum("size")).first()[0] or 0
    tasks = max(int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * -(-total // SAMPLES_PER_TASK))
    task = (F.pmod(F.xxhash64("node_id"), F.lit(tasks)) + F.col("part")).alias("task")
    asked = asked.select("pos", "node_id", task)
    copies = join_small(spread(rows), asked.select("node_id", "task").distinct(), "node_id")
    both = asked.unionByName(copies, allowMissingColumns=True).repartitionById(tasks, F.col("task").cast("int"))
    order = ["node_id", "timestamp", "seq", "quality", "value_type", *SLOT_COLUMNS]
    item = T.StructType([rows.schema[name] for name in SERIES_FIELDS])
    schema = T.StructType().add("pos", T.LongType()).add("node_id", T.StringType()).add("samples", T.ArrayType(item))
    return both.sortWithinPartitions(*order).select("pos", "node_id", *SERIES_FIELDS).mapInArrow(nest_sorted, schema)


def from_series(series: DataFrame) -> DataFrame:
    """Flatten nested series back to one row per sample; empty lists give no row."""
    return series.select("pos", "node_id", F.inline("samples")).select("pos", "node_id", *SERIES_FIELDS)


def flatten_requested(samples: DataFrame, requests: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """The nested series of every request, flattened to one row per request and sample.

    Requests of one id have equal series, so each series is nested and
    flattened once. Its rows are dealt over all tasks before they are repeated
    for every request.
    """
    once = requests.groupBy(valid_node_id("requested")).agg(F.min("pos").alias("pos"), F.min("requested").alias("requested"))
    flat = from_series(to_series(samples, once.select("pos", "requested"), start, end)).drop("pos")
    resolved = resolve_requests(requests).where(F.col("node_id").isNotNull())
    return join_small(spread(flat), resolved, "node_id").select("pos", "node_id", *SERIES_FIELDS)


def numeric_view(samples: DataFrame, missing: str = "null") -> DataFrame:
    """Four-column numeric table: node_id, value, quality, timestamp; one row per input row.

    Booleans become 1.0/0.0, integers and floats doubles; String and Null
    values are NULL, or NaN with `missing="nan"`.
    """
    value: Column = numeric_value()
    if missing == "nan":
        value = F.when(F.col("value_type").isin("String", NULL_TYPE), F.lit(float("nan"))).otherwise(value)
    elif missing != "null":
        raise ValueError("missing must be 'null' or 'nan'")
    return samples.select("node_id", value.alias("value"), F.col("quality").cast("long"), "timestamp")


def export_view(samples: DataFrame) -> DataFrame:
    """Samples in the forms other systems read: one row per input row.

    Numbers as in `numeric_view` with NaN for String and Null values; the
    time as RFC 3339 text in UTC, with no, three or six digits of a second as
    needed, and as seconds since the epoch.
    """
    numbers = numeric_view(samples, missing="nan")
    return numbers.select(
        "node_id",
        "value",
        "quality",
        rfc3339("timestamp").alias("timestamp"),
        (F.unix_micros("timestamp").cast("double") / F.lit(1e6)).alias("epoch_seconds"),
    )


__all__ = [
    "VALUE_COLUMNS",
    "compact_history",
    "export_view",
    "flatten_requested",
    "from_series",
    "in_range",
    "latest_by",
    "latest_samples",
    "newest_by_tag",
    "numeric_view",
    "part_count",
    "read_current",
    "read_history_raw",
    "refresh_current",
    "to_series",
]
