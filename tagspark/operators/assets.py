"""Reports that join tag history with the address space.

History is reduced per tag (and day) before it meets the address space, so
the joins see one row per tag and day rather than one row per sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagspark.functions.values import utc_day
from tagspark.model import ACCESS_WRITE_BIT, FLOAT_TYPES, HAS_COMPONENT, HAS_PROPERTY, NODECLASS_VARIABLE, SLOT_COLUMNS
from tagspark.operators.joins import join_small
from tagspark.operators.resample import sample_versions

# Data type nodes of Float and Double.
ANALOG_DATATYPES = ("i=10", "i=11")
# A limit is written as a JSON number; casts would accept `12d` or `-Infinity` too.
JSON_NUMBER = r"^-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?$"


def tag_owners(refs: DataFrame) -> DataFrame:
    """(equipment, node_id) for each HasComponent reference; a tag may have several owners."""
    return (
        refs.where(F.col("reftype") == HAS_COMPONENT)
        .select(F.col("source").alias("equipment"), F.col("target").alias("node_id"))
        .distinct()
    )


def equipment_daily_average(samples: DataFrame, refs: DataFrame) -> DataFrame:
    """Daily mean of usable samples per owning equipment and tag name.

    The tag name is the text after the last '.' of the tag id. Sums and counts
    are taken per tag and day first, then joined to the owners and combined.
    """
    usable = sample_versions(samples).where(F.col("usable"))
    per_tag_day = (
        usable.withColumn("day", utc_day("timestamp"))
        .groupBy("node_id", "day")
        .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n"))
    )
    owned = per_tag_day.join(tag_owners(refs), "node_id", "inner")
    return (
        owned.withColumn("tag_name", F.substring_index("node_id", ".", -1))
        .groupBy("equipment", "tag_name", "day")
        .agg((F.sum("total") / F.sum("n")).alias("avg_value"), F.sum("n").cast("long").alias("samples"))
    )


def high_alarm_limits(refs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(equipment, node_id, limit_value): the numeric `<equipment>.HighAlarm`
    property limit of each equipment, paired with each tag it owns."""
    alarm_nodes = (
        refs.where((F.col("reftype") == HAS_PROPERTY) & (F.col("target") == F.concat(F.col("source"), F.lit(".HighAlarm"))))
        .select(F.col("source").alias("equipment"), F.col("target").alias("alarm_id"))
        .distinct()
    )
    limits = alarm_nodes.join(nodes.select(F.col("nodeid").alias("alarm_id"), "value"), "alarm_id", "inner")
    limit_value = F.when(F.trim("value").rlike(JSON_NUMBER), F.trim("value").try_cast("double"))
    limits = limits.select("equipment", limit_value.alias("limit_value")).where(
        F.col("limit_value").isNotNull() & ~F.isnan("limit_value")
    )
    return tag_owners(refs).join(limits, "equipment", "inner")


def analog_alarm_limits(refs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(equipment, node_id, limit_value) of the tags whose data type is Float or Double."""
    analog = nodes.where(F.col("datatype").isin(*ANALOG_DATATYPES)).select(F.col("nodeid").alias("node_id"))
    return high_alarm_limits(refs, nodes).join(analog, "node_id", "left_semi").distinct()


def high_alarm_exceedances(samples: DataFrame, refs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Usable Float or Double samples above a high-alarm limit of an owner."""
    limits = high_alarm_limits(refs, nodes)
    # Only tags with a limit are de-duplicated; the limits (one row per tag and
    # owner) are broadcast when they fit, so the samples are not shuffled to meet them.
    limited = sample_versions(samples, limits.select("node_id").distinct())
    usable = limited.where(F.col("usable") & F.col("value_type").isin(*FLOAT_TYPES))
    return (
        join_small(usable, limits, "node_id", "inner")
        .where(F.col("value") > F.col("limit_value"))
        .select("node_id", "timestamp", "value", "limit_value", "equipment")
    )


def writable_tag_snapshot(nodes: DataFrame, current: DataFrame) -> DataFrame:
    """Writable variables with their snapshot value (NULLs when no snapshot row)."""
    writable = nodes.where(
        (F.col("nodeclass") == NODECLASS_VARIABLE) & ((F.col("accesslevel").bitwiseAND(ACCESS_WRITE_BIT)) != 0)
    ).select("nodeid", "datatype")
    snap = current.select(F.col("node_id").alias("nodeid"), "value_type", *SLOT_COLUMNS, "quality", "timestamp")
    return writable.join(snap, "nodeid", "left").select(
        "nodeid", "datatype", "value_type", *SLOT_COLUMNS, "quality", "timestamp"
    )


def dangling_references(refs: DataFrame, nodes: DataFrame) -> DataFrame:
    """References whose target has no node row (exact id match)."""
    known = nodes.select(F.col("nodeid").alias("target"))
    return refs.join(known, "target", "left_anti").select("source", "ordinal", "reftype", "target")
