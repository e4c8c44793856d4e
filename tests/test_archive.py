"""The thinned archive equals a plain walk through each tag's history, wherever blocks are cut."""

from __future__ import annotations

import math
import random
from itertools import groupby

import pytest

from tagspark.operators.archive import archive_samples
from tagspark.sources.tables import table_path
from tests.helpers import sample, samples_df


def _number(row):
    value = row.v_double if row.v_int is None else float(row.v_int)
    return value if value is not None and math.isfinite(value) else None


def _differ(a, b, band):
    if (a.quality, a.value_type) != (b.quality, b.value_type):
        return True
    x, y = _number(a), _number(b)
    if x is not None and y is not None:
        return abs(x - y) > band
    return repr((a.v_bool, a.v_int, a.v_double, a.v_string)) != repr((b.v_bool, b.v_int, b.v_double, b.v_string))


def _walk(rows):
    """(node_id, timestamp, seq) of the kept samples, one after the other."""
    latest = {}
    for row in sorted(rows, key=lambda r: r.seq):
        latest[row.node_id, row.timestamp] = row
    kept = set()
    for _, tag in groupby(sorted(latest.values(), key=lambda r: (r.node_id, r.timestamp)), key=lambda r: r.node_id):
        tag = list(tag)
        numbers = [x for x in map(_number, tag) if x is not None]
        band = 0.01 * (max(numbers) - min(numbers)) if numbers else 0.0
        last = None
        for row in tag:
            if last is None or _differ(last, row, band) or row is tag[-1]:
                kept.add((row.node_id, row.timestamp, row.seq))
                last = row
    return kept


def _archived(samples, block_rows):
    rows = archive_samples(samples, block_rows=block_rows).collect()
    keys = {(r.node_id, r.timestamp, r.seq) for r in rows}
    assert len(keys) == len(rows)
    return keys


@pytest.mark.parametrize("block_rows", [7, 50_000])
def test_archive_of_made_up_signals(spark, block_rows):
    """Slow drifts, noise, steps, texts and gaps in quality, with runs far longer than a small block."""
    draw = random.Random(5)
    rows, seq = [], 0
    signals = {
        "drift": lambda i: i * 0.37,
        "wave": lambda i: 50 * math.sin(i / 60),
        "noise": lambda i: draw.gauss(0, 1) if i % 90 else 60.0,
        "flat": lambda i: 4.0,
        "odd": lambda i: [float("nan"), float("inf"), 1.0][i // 20 % 3],
        "text": lambda i: "on" if i // 30 % 2 else "",
        "count": lambda i: i // 25,
        "nothing": lambda i: None,
    }
    for name, signal in signals.items():
        for i in range(300):
            seq += 1
            rows.append(sample(name, i, signal(i), quality=1 << 30 if name == "wave" and i == 150 else 0, seq=seq))
    rows += rows[:40] + [sample("drift", 12, 100.0, seq=seq + 1), sample("single", 0, 1.0, seq=seq + 2)]
    samples = samples_df(spark, rows)
    assert _archived(samples, block_rows) == _walk(samples.collect())


def test_archive_of_stored_history(spark, odd_dir):
    samples = spark.read.parquet(table_path(odd_dir, "tag_samples"))
    assert _archived(samples, 1_000) == _walk(samples.collect())


def test_archive_of_nothing(spark):
    assert archive_samples(samples_df(spark, [])).count() == 0
