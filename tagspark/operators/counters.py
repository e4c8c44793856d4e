"""Consumption read off cumulative counters, such as the totalizers of flow meters.

Samples are reduced to one row per tag and day first; only these rows are
walked from day to day, so no task sorts a tag's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagspark.functions.values import is_good, utc_day
from tagspark.operators.history import latest_by

TOTALIZER_SUFFIX = ".Totalizer"


def _amount(value: Column, before: Column) -> Column:
    """What a counter added since the value `before`, NULL without one; a smaller value means that it restarted from 0."""
    return F.when(value < before, value).otherwise(value - before)


def daily_consumption(samples: DataFrame, suffix: str = TOTALIZER_SUFFIX) -> DataFrame:
    """Consumption and restarts of every counter tag per UTC day with a usable sample.

    Tags are those whose id ends in `suffix`. A sample is usable if it is Good
    and holds a finite number of 0 or more; superseded versions of a sample do
    not count. What was added since the latest usable sample before, however
    old, belongs to the day of the later one; a tag's first sample adds nothing.
    """
    rows = samples.where(F.col("node_id").endswith(suffix)).select("node_id", "timestamp", "seq", "quality", "v_int", "v_double")
    versions = latest_by(rows, ["node_id", "timestamp"], ["seq"])
    value = F.coalesce(F.col("v_int").cast("double"), F.col("v_double"))
    usable = versions.where(is_good() & (value >= 0) & (value < float("inf"))).select(
        "node_id", utc_day("timestamp").alias("day"), "timestamp", value.alias("value")
    )
    before = F.lag("value").over(Window.partitionBy("node_id", "day").orderBy("timestamp"))
    by_day = (
        usable.withColumn("before", before)
        .groupBy("node_id", "day")
        .agg(
            F.coalesce(F.sum(_amount(F.col("value"), F.col("before"))), F.lit(0.0)).alias("inside"),
            F.count_if(F.col("value") < F.col("before")).alias("restarts"),
            F.min_by("value", "timestamp").alias("first"),
            F.max_by("value", "timestamp").alias("last"),
        )
        .withColumn("carried", F.lag("last").over(Window.partitionBy("node_id").orderBy("day")))
    )
    overnight = F.coalesce(_amount(F.col("first"), F.col("carried")), F.lit(0.0))
    restarted = F.coalesce((F.col("first") < F.col("carried")).cast("long"), F.lit(0))
    return by_day.select(
        "node_id",
        "day",
        (F.col("inside") + overnight).alias("consumption"),
        (F.col("restarts") + restarted).alias("restarts"),
    )
