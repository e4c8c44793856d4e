"""Thinning of history for a long-term archive, by a deadband.

What is kept depends on the latest sample kept before, which looks like a
walk through a tag's whole history. It is cut into blocks of equal size
instead, whatever share of the rows one tag has:

1. Samples of another quality, type or text than the sample before are always
   kept, whatever was kept earlier. They start a new run.
2. Within a block, each sample knows the next one that would be kept after it.
   So a block can say which sample it ends with, for every value that it may be
   entered with, in a short list.
3. These lists, one for each block, are followed per tag. With the value that
   each block is entered with, all blocks pick their samples independently.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagspark.model import SAMPLE_COLUMNS
from tagspark.operators.graph import number_ordered
from tagspark.operators.history import latest_by, part_count
from tagspark.operators.joins import join_small
from tagspark.session import stored

DEADBAND = 0.01
BLOCK_ROWS = 50_000


def next_kept(x: np.ndarray, band: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each sample, the first later one that starts a run or differs by more than `band`; the length if there is none.

    Greatest and smallest values over 1, 2, 4, ... samples let all samples
    skip the ones within their band at once.
    """
    n = len(x)
    first = np.flatnonzero(starts)
    stop = np.append(first, n)[np.searchsorted(first, np.arange(n), "right")]
    highs, lows, width = [x], [x], 1
    while 2 * width <= n:
        highs.append(np.maximum(highs[-1][:-width], highs[-1][width:]))
        lows.append(np.minimum(lows[-1][:-width], lows[-1][width:]))
        width *= 2
    at = np.arange(1, n + 1)
    for high, low in zip(reversed(highs), reversed(lows)):
        inside = at + width <= stop
        place = np.where(inside, at, 0)
        at += width * (inside & (high[place] - x <= band) & (x - low[place] <= band))
        width //= 2
    return at


def _arrays(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Table]:
    block = block.sort_by("_rank")
    return tuple(block[name].to_numpy() for name in ("x", "band", "starts")) + (block,)


def block_exits(block: pa.Table) -> pa.Table:
    """One row: the value of the last kept sample of a block, or what it is for each value the block is entered with.

    `exits[i]` holds if the entering value is more than the band away from
    `highs[i]` or `lows[i]`, for the smallest such i; if there is none, no sample is kept.
    """
    x, band, starts, block = _arrays(block)
    following = next_kept(x, band, starts).tolist()
    last = list(range(len(x)))
    for i in reversed(last):
        if following[i] < len(x):
            last[i] = last[following[i]]
    if starts.any():
        highs = lows = exits = []
        value = x[last[int(np.argmax(starts))]]
    else:
        value = None
        high, low, exits = np.maximum.accumulate(x), np.minimum.accumulate(x), x[last]
        needed = np.append(0, (high - low)[:-1]) <= 3 * band  # beyond, every entering value has left the band
        high, low, exits = high[needed], low[needed], exits[needed]
        # The first sample that widens the range is the one that is kept.
        wider = np.append(True, (high[1:] > high[:-1]) | (low[1:] < low[:-1]))
        high, low, exits = high[wider], low[wider], exits[wider]
        ends = np.append(exits[1:] != exits[:-1], True)
        highs, lows, exits = high[ends], low[ends], exits[ends]
    row = {"block": block["block"][:1], "node_id": block["node_id"][-1:], "band": block["band"][-1:], "value": pa.array([value], pa.float64())}
    lists = {name: pa.array([values], pa.list_(pa.float64())) for name, values in (("highs", highs), ("lows", lows), ("exits", exits))}
    return pa.table(row | lists)


def follow_blocks(tag: pa.Table) -> pa.Table:
    """`block, entered`: the value of the latest sample kept before each block that continues a tag."""
    value, entered = None, []
    for row in tag.sort_by("block").to_pylist():
        if row["value"] is not None:
            value = row["value"]
        else:
            for high, low, exit in zip(row["highs"], row["lows"], row["exits"]):
                if high - value > row["band"] or value - low > row["band"]:
                    value = exit
                    break
        entered.append((row["block"] + 1, value))
    return pa.table({"block": pa.array([b for b, _ in entered], pa.int64()), "entered": pa.array([v for _, v in entered], pa.float64())})


def kept_in_block(block: pa.Table) -> pa.Table:
    """`_rank` of the samples that a block keeps, given the value it is entered with."""
    x, band, starts, block = _arrays(block)
    following = next_kept(x, band, starts).tolist()
    entered = block["entered"][0].as_py()
    differs = starts if entered is None else starts | (np.abs(x - entered) > band)
    kept, at = [], int(np.argmax(differs)) if differs.any() else len(x)
    while at < len(x):
        kept.append(at)
        at = following[at]
    return block.select(["_rank"]).take(pa.array(kept, pa.int64()))


def versions_in_order(samples: DataFrame) -> DataFrame:
    """The latest version of every sample, range-partitioned and sorted by tag and time.

    All versions of a sample lie in one range, so the history is shuffled once for both.
    """
    keys = ["node_id", "timestamp"]
    ranges = samples.select(*SAMPLE_COLUMNS).repartitionByRange(part_count(samples), *keys)
    return latest_by(ranges, keys, ["seq"]).select(*SAMPLE_COLUMNS).sortWithinPartitions(*keys)


def archive_samples(samples: DataFrame, deadband: float = DEADBAND, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The samples that differ from the latest one kept before them, and each tag's first and last.

    Samples differ if their quality or type does, if finite numbers are more
    than `deadband` times the tag's range of numbers apart, or if other values
    are unequal (NaN equals NaN, Null equals Null). Superseded versions of a
    sample do not count. An empty table gives an empty archive.
    """
    ranked = number_ordered(versions_in_order(samples), "_rank")
    number = F.coalesce(F.col("v_int").cast("double"), F.col("v_double"))
    finite = number.isNotNull() & ~F.isnan(number) & (F.abs(number) < float("inf"))
    rows = ranked.select(
        "_rank",
        "node_id",
        F.when(finite, number).alias("number"),
        F.struct("node_id", "quality", "value_type", F.when(~finite, F.struct("v_bool", "v_double", "v_string")).alias("other")).alias("kind"),
    )
    tags = rows.groupBy("node_id").agg(
        F.coalesce(F.lit(deadband) * (F.max("number") - F.min("number")), F.lit(0.0)).alias("band"), F.max("_rank").alias("_last")
    )
    tags = stored(tags)

    # The last row of each block also stands before the next one, to compare its first row with.
    own = F.floor(F.col("_rank") / block_rows).cast("long")
    blocks = F.when(F.col("_rank") % block_rows == block_rows - 1, F.array(own, own + 1)).otherwise(F.array(own))
    rows = rows.select("*", own.alias("own"), F.explode(blocks).alias("block"))
    before = F.lag("kind").over(Window.partitionBy("block").orderBy("_rank"))
    rows = rows.withColumn("starts", ~F.col("kind").eqNullSafe(before)).where("own = block")
    rows = rows.select("block", "_rank", "node_id", F.coalesce("number", F.lit(0.0)).alias("x"), "starts")
    marked = stored(join_small(rows, tags.select("node_id", "band"), "node_id"))

    lists = "highs array<double>, lows array<double>, exits array<double>"
    exits = marked.groupBy("block").applyInArrow(block_exits, f"block long, node_id string, band double, value double, {lists}")
    entered = exits.groupBy("node_id").applyInArrow(follow_blocks, "block long, entered double")
    kept = marked.join(entered, "block", "left").groupBy("block").applyInArrow(kept_in_block, "_rank long")
    kept = kept.unionByName(tags.select(F.col("_last").alias("_rank")))
    return ranked.join(kept, "_rank", "left_semi").select(*SAMPLE_COLUMNS)
