"""Data-quality reports over stored history and the current snapshot.

Each report is a handful of aggregations. Where a report needs order within a
tag (gaps, late arrivals, quality transitions), it first reduces rows to fixed-size time or arrival
blocks, so no task ever sorts one tag's whole history, even when one tag holds
a large share of all rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagspark.functions.values import severity, utc_day
from tagspark.operators.history import latest_by, part_count
from tagspark.operators.resample import sample_versions, to_micros


def stale_tags(current: DataFrame, as_of: datetime, max_age_seconds: float) -> DataFrame:
    """Snapshot rows older than `max_age_seconds` at `as_of`, or not Good."""
    as_of_us = to_micros(as_of)
    age = (F.lit(as_of_us) - F.unix_micros("timestamp")).cast("double") / 1_000_000
    sev = severity("quality")
    limit_us = as_of_us - int(round(max_age_seconds * 1_000_000))
    return current.where((F.unix_micros("timestamp") < F.lit(limit_us)) | (sev != 0)).select(
        "node_id", "timestamp", "quality", age.alias("age_seconds"), sev.cast("long").alias("severity")
    )


def history_coverage(samples: DataFrame) -> DataFrame:
    """Per tag: span, row count, distinct times, repeats, corrections and quality mix.

    Rows equal in seq are copies, so the work is two reductions: copies of a
    seq collapse to one row, then versions of a time collapse to one row. Both
    run after a single shuffle keyed by (node_id, timestamp), in parts that keep
    their size however long the history is; the last step sums per tag with
    map-side partial aggregation.
    """
    sev = severity("quality")
    per_seq = (
        samples.select("node_id", "timestamp", "seq", "quality", "value_type")
        .repartition(part_count(samples), "node_id", "timestamp")
        .groupBy("node_id", "timestamp", "seq")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.first(sev).alias("sev"),
            F.first(F.col("value_type") == "Null").alias("is_null"),
        )
    )
    per_time = per_seq.groupBy("node_id", "timestamp").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("sev") == 0).alias("good"),
        F.count_if(F.col("sev") == 1).alias("uncertain"),
        F.count_if(F.col("sev") >= 2).alias("bad"),
        F.count_if(F.col("is_null")).alias("null_values"),
    )
    return per_time.groupBy("node_id").agg(
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_times"),
        (F.sum("rows") - F.sum("versions")).cast("long").alias("repeats"),
        (F.sum("versions") - F.count(F.lit(1))).cast("long").alias("corrections"),
        F.sum("good").cast("long").alias("good"),
        F.sum("uncertain").cast("long").alias("uncertain"),
        F.sum("bad").cast("long").alias("bad"),
        F.sum("null_values").cast("long").alias("null_values"),
    )


def orphan_samples(samples: DataFrame, nodes: DataFrame) -> DataFrame:
    """History tags with no node in the address space (exact id match).

    Aggregates first, so the anti-join sees one row per tag.
    """
    per_tag = samples.groupBy("node_id").agg(F.count(F.lit(1)).alias("rows"), F.max("timestamp").alias("last_ts"))
    known = nodes.select(F.col("nodeid").alias("node_id"))
    return per_tag.join(known, "node_id", "left_anti").select("node_id", "rows", "last_ts")


def sample_gaps(samples: DataFrame, gap_seconds: float) -> DataFrame:
    """Consecutive distinct sample times of a tag more than `gap_seconds` apart.

    Times are cut into blocks as wide as the threshold. No gap that long fits
    inside one block, so only the first and last time of each non-empty block
    matter; these are plain min/max aggregates, and the ordered walk runs over
    one row per block instead of one row per sample.
    """
    width_us = int(round(gap_seconds * 1_000_000))
    t = F.unix_micros("timestamp")
    blocks = (
        samples.select("node_id", t.alias("t"))
        .withColumn("block", ((F.col("t") - F.pmod(F.col("t"), F.lit(width_us))) / F.lit(width_us)).cast("long"))
        .groupBy("node_id", "block")
        .agg(F.min("t").alias("t_min"), F.max("t").alias("t_max"))
    )
    ordered = Window.partitionBy("node_id").orderBy("block")
    pairs = blocks.withColumn("t_prev", F.lag("t_max").over(ordered))
    gap_us = F.col("t_min") - F.col("t_prev")
    return pairs.where(gap_us > F.lit(width_us)).select(
        "node_id",
        F.timestamp_micros("t_prev").alias("gap_start"),
        F.timestamp_micros("t_min").alias("gap_end"),
        (gap_us.cast("double") / 1_000_000).alias("gap_seconds"),
    )


def conflicting_samples(samples: DataFrame) -> DataFrame:
    """(node_id, timestamp) keys stored with differing values or qualities.

    Rows are compared ignoring seq; NaN equals NaN and NULL equals NULL (Spark's
    ordering of structs), so exact repeats alone never conflict.
    """
    body = F.struct("quality", "value_type", "v_bool", "v_int", "v_double", "v_string")
    per_seq = (
        samples.select("node_id", "timestamp", "seq", body.alias("body"))
        .repartition(part_count(samples), "node_id", "timestamp")
        .groupBy("node_id", "timestamp", "seq")
        .agg(F.min("body").alias("lo"), F.max("body").alias("hi"))
    )
    per_key = per_seq.groupBy("node_id", "timestamp").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max("seq").alias("latest_seq"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    return per_key.where(~F.col("lo").eqNullSafe(F.col("hi"))).select("node_id", "timestamp", "versions", "latest_seq")


def late_arrivals(samples: DataFrame, lag_seconds: float, block_size: int = 1 << 20) -> DataFrame:
    """Samples that arrived (by seq) after a sample of the same tag stamped more
    than `lag_seconds` later.

    Arrival order is cut into blocks of `block_size` seq values. The running
    maximum of earlier timestamps is the maximum over earlier blocks (one row
    per tag and block) combined with a running maximum inside the block, so
    each ordered window covers at most one block of one tag.
    """
    lag_us = int(round(lag_seconds * 1_000_000))
    per_seq = samples.groupBy("node_id", "seq").agg(F.max("timestamp").alias("timestamp"))
    per_seq = per_seq.withColumn("block", F.floor(F.col("seq") / F.lit(block_size)).cast("long"))
    block_max = per_seq.groupBy("node_id", "block").agg(F.max("timestamp").alias("block_max"))
    earlier_blocks = Window.partitionBy("node_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    block_max = block_max.withColumn("before_block", F.max("block_max").over(earlier_blocks)).select(
        "node_id", "block", "before_block"
    )
    earlier_in_block = Window.partitionBy("node_id", "block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_seq.withColumn("in_block", F.max("timestamp").over(earlier_in_block))
    joined = ranked.join(block_max, ["node_id", "block"], "inner")
    max_earlier = F.greatest(F.col("in_block"), F.col("before_block"))
    late = F.unix_micros(max_earlier) - F.unix_micros("timestamp") > F.lit(lag_us)
    return joined.where(late).select("node_id", "seq", "timestamp", max_earlier.alias("max_earlier_ts"))


def approx_active_tags_daily(samples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tags reporting per UTC day (HyperLogLog++, mergeable partials)."""
    return (
        samples.select(utc_day("timestamp").alias("day"), "node_id")
        .groupBy("day")
        .agg(F.approx_count_distinct("node_id", rsd=rsd).alias("active_tags"))
    )


def approx_value_percentiles(samples: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily median and 95th percentile of each tag's usable values.

    `percentile_approx` keeps a bounded quantile sketch per group and merges
    sketches across tasks, so a hot tag's day never gathers its values in one
    place; the rank error is at most 1/accuracy of the count.
    """
    versions = sample_versions(samples).where(F.col("usable"))
    pct = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return (
        versions.withColumn("day", utc_day("timestamp"))
        .groupBy("node_id", "day")
        .agg(pct.alias("p"), F.count(F.lit(1)).alias("n"))
        .select("node_id", "day", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"), "n")
    )


def _severity_name(sev: Column) -> Column:
    return F.when(sev == 0, F.lit("Good")).when(sev == 1, F.lit("Uncertain")).otherwise(F.lit("Bad"))


def quality_transitions(samples: DataFrame, block_seconds: float = 60) -> DataFrame:
    """Times at which a tag's quality severity (Good, Uncertain, Bad) changes.

    Samples are the counted versions (greatest seq per tag and time), in time
    order. A row is reported when its severity differs from the previous
    sample's: node_id, timestamp, quality, from_severity, to_severity. A tag's
    first sample is no transition.

    Time is cut into blocks of `block_seconds`. Order inside a block comes from
    a window over one tag's block; the sample before a block's first one is
    the last sample of the tag's previous non-empty block, found by a window
    over one row per block. No task sorts a whole tag's history.
    """
    width_us = int(round(block_seconds * 1_000_000))
    t = F.unix_micros("timestamp")
    # One shuffle on (tag, block) serves the de-duplication (the block is a
    # function of the time), the ordered window, the block summary and the
    # join back; a hot tag is spread over its blocks.
    keyed = samples.select(
        "node_id",
        "timestamp",
        "seq",
        "quality",
        ((t - F.pmod(t, F.lit(width_us))) / F.lit(width_us)).cast("long").alias("block"),
    ).repartition("node_id", "block")
    versions = latest_by(keyed, ["node_id", "block", "timestamp"], ["seq"])
    rows = versions.select(
        "node_id",
        "block",
        "timestamp",
        "quality",
        F.unix_micros("timestamp").alias("t"),
        F.least(severity("quality"), F.lit(2)).alias("sev"),
    )
    in_block = Window.partitionBy("node_id", "block").orderBy("t")
    rows = rows.withColumn("prev_sev", F.lag("sev").over(in_block))
    blocks = rows.groupBy("node_id", "block").agg(F.max_by("sev", "t").alias("last_sev"))
    earlier = Window.partitionBy("node_id").orderBy("block")
    blocks = blocks.withColumn("before_block", F.lag("last_sev").over(earlier)).select("node_id", "block", "before_block")
    joined = rows.join(blocks, ["node_id", "block"], "inner")
    before = F.coalesce(F.col("prev_sev"), F.col("before_block"))
    return joined.where(before.isNotNull() & (before != F.col("sev"))).select(
        "node_id",
        "timestamp",
        "quality",
        _severity_name(before).alias("from_severity"),
        _severity_name(F.col("sev")).alias("to_severity"),
    )
