"""States of equipment over time, derived from tag history.

`machine_runtime_daily` measures how long each machine ran per day;
`pump_hourly_state` lines the tags of every pump up on an hourly grid. Both
reduce samples to one row per tag and day (or hour) first; only these summary
rows are walked in time order per tag, so no task sorts a tag's whole history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagspark.functions.values import is_good, utc_day
from tagspark.model import HAS_TYPE_DEFINITION
from tagspark.operators.history import latest_by
from tagspark.operators.joins import join_small
from tagspark.operators.resample import to_micros

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000
RUNNING_SUFFIX = ".Running"
RUNNING, STOPPED, UNKNOWN = "running", "stopped", "unknown"

# Pump tags: column of the grid, tag name after the last dot, value slot.
PUMP_TAGS = (
    ("speed", "Speed", "v_double"),
    ("discharge_pressure", "DischargePressure", "v_double"),
    ("motor_current", "MotorCurrent", "v_double"),
    ("run_hours", "RunHours", "v_int"),
    ("running", "Running", "v_bool"),
    ("mode", "Mode", "v_string"),
)


def _day_start_us(day: str) -> Column:
    return F.unix_date(day).cast("long") * F.lit(_DAY_US)


def machine_runtime_daily(samples: DataFrame, until: datetime) -> DataFrame:
    """Running, stopped and unknown seconds and starts per Running tag and UTC day.

    A Good Boolean sample says running or stopped, any other sample unknown;
    the state holds until the tag's next sample, the last one until `until`.
    Days without samples get a row too. A start is a running sample whose
    latest earlier known state is stopped. Samples from `until` on, repeats and
    superseded versions of a sample do not count.
    """
    rows = samples.where(F.col("node_id").endswith(RUNNING_SUFFIX) & (F.col("timestamp") < F.lit(until)))
    versions = latest_by(rows.select("node_id", "timestamp", "seq", "quality", "value_type", "v_bool"), ["node_id", "timestamp"], ["seq"])
    known = is_good() & (F.col("value_type") == "Boolean") & F.col("v_bool").isNotNull()
    states = versions.select(
        "node_id",
        utc_day("timestamp").alias("day"),
        F.unix_micros("timestamp").alias("t"),
        F.when(known, F.when(F.col("v_bool"), F.lit(RUNNING)).otherwise(F.lit(STOPPED))).alias("known"),
    ).withColumn("state", F.coalesce("known", F.lit(UNKNOWN)))

    in_day = Window.partitionBy("node_id", "day").orderBy("t")
    before = in_day.rowsBetween(Window.unboundedPreceding, -1)
    states = states.select(
        "*",
        (F.lead("t").over(in_day) - F.col("t")).alias("held"),
        F.last("known", ignorenulls=True).over(before).alias("known_before"),
    )
    by_day = states.groupBy("node_id", "day").agg(
        *[F.coalesce(F.sum(F.when(F.col("state") == s, F.col("held"))), F.lit(0)).alias(s) for s in (RUNNING, STOPPED, UNKNOWN)],
        F.count_if((F.col("known") == RUNNING) & (F.col("known_before") == STOPPED)).alias("starts"),
        F.min("t").alias("first_t"),
        F.max("t").alias("last_t"),
        F.max_by("state", "t").alias("last_state"),
        F.min_by("known", F.when(F.col("known").isNotNull(), F.col("t"))).alias("first_known"),
        F.max_by("known", F.when(F.col("known").isNotNull(), F.col("t"))).alias("last_known"),
    )

    over_days = Window.partitionBy("node_id").orderBy("day")
    earlier_days = over_days.rowsBetween(Window.unboundedPreceding, -1)
    last_day = F.date_from_unix_date(F.lit((to_micros(until) - 1) // _DAY_US).cast("int"))
    by_day = by_day.select(
        "*",
        F.lag("last_state").over(over_days).alias("carried"),
        F.last("last_known", ignorenulls=True).over(earlier_days).alias("carried_known"),
        F.coalesce(F.date_sub(F.lead("day").over(over_days), 1), last_day).alias("until_day"),
    )
    days = by_day.select("*", F.explode(F.sequence("day", "until_day")).alias("on_day"))

    sampled = F.col("on_day") == F.col("day")
    day_end = F.least(_day_start_us("on_day") + F.lit(_DAY_US), F.lit(to_micros(until)))
    head = F.when(sampled & F.col("carried").isNotNull(), F.col("first_t") - _day_start_us("on_day")).otherwise(F.lit(0))
    tail = day_end - F.when(sampled, F.col("last_t")).otherwise(_day_start_us("on_day"))

    def seconds(state: str) -> Column:
        micros = (
            F.when(sampled, F.col(state)).otherwise(F.lit(0))
            + F.when(F.col("carried") == state, head).otherwise(F.lit(0))
            + F.when(F.col("last_state") == state, tail).otherwise(F.lit(0))
        )
        return (micros.cast("double") / F.lit(1e6)).alias(f"{state}_seconds")

    first_is_start = (F.col("first_known") == RUNNING) & (F.col("carried_known") == STOPPED)
    starts = F.when(sampled, F.col("starts") + F.coalesce(first_is_start.cast("long"), F.lit(0))).otherwise(F.lit(0))
    return days.select(
        "node_id",
        F.col("on_day").alias("day"),
        *[seconds(s) for s in (RUNNING, STOPPED, UNKNOWN)],
        starts.cast("long").alias("starts"),
    )


def equipment_of_type(refs: DataFrame, type_id: str) -> DataFrame:
    """`equipment`: distinct nodes with a type definition reference to `type_id`."""
    typed = refs.where((F.col("reftype") == HAS_TYPE_DEFINITION) & (F.col("target") == type_id))
    return typed.select(F.col("source").alias("equipment")).distinct()


def pump_hourly_state(samples: DataFrame, pumps: DataFrame, first_hour: datetime, last_hour: datetime) -> DataFrame:
    """Last known value of every pump tag at each whole hour, one row per pump and hour.

    `pumps` has one `equipment` id per row. A value is known from a Good sample
    whose slot is neither NULL nor NaN, however old; superseded versions of a
    sample do not count. Pumps without samples get rows with NULL values.
    """
    lo, hi = to_micros(first_hour), to_micros(last_hour)
    tag = F.substring_index("node_id", ".", -1)
    names = [name for _, name, _ in PUMP_TAGS]
    rows = samples.where((F.col("timestamp") <= F.lit(last_hour)) & F.col("node_id").contains(".") & tag.isin(names))
    rows = rows.select(
        F.expr("left(node_id, length(node_id) - length(substring_index(node_id, '.', -1)) - 1)").alias("equipment"),
        tag.alias("tag"),
        "timestamp",
        "seq",
        "quality",
        "v_double",
        "v_int",
        "v_bool",
        # Other tags can hold long texts that the grid never shows.
        F.when(tag == "Mode", F.col("v_string")).alias("v_string"),
    )
    versions = latest_by(join_small(rows, pumps, "equipment", "left_semi"), ["equipment", "tag", "timestamp"], ["seq"])

    t = F.unix_micros("timestamp")
    hour = F.greatest(t + F.pmod(-t, F.lit(_HOUR_US)), F.lit(lo)).alias("hour_us")
    good = versions.where(is_good()).select("equipment", "tag", "timestamp", hour, *sorted({slot for _, _, slot in PUMP_TAGS}))

    def newest(name: str, slot: str) -> Column:
        known = (F.col("tag") == name) & F.col(slot).isNotNull()
        if slot == "v_double":
            known = known & ~F.isnan(slot)
        return F.max_by(slot, F.when(known, F.col("timestamp")))

    per_hour = good.groupBy("equipment", "hour_us").agg(*[newest(name, slot).alias(column) for column, name, slot in PUMP_TAGS])
    hours = F.sequence(F.lit(lo), F.lit(hi), F.lit(_HOUR_US))
    grid = pumps.select("equipment", F.explode(hours).alias("hour_us"))
    so_far = Window.partitionBy("equipment").orderBy("hour_us")
    return grid.join(per_hour, ["equipment", "hour_us"], "left").select(
        "equipment",
        F.timestamp_micros("hour_us").alias("hour"),
        *[F.last(column, ignorenulls=True).over(so_far).alias(column) for column, _, _ in PUMP_TAGS],
    )
