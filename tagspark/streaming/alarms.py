"""A journal of high alarms, kept up to date from the stream of landed readings.

Readings may arrive days late and then join, split or move alarms that are
already in the journal. Three tables make that cheap:

* the samples of all tags with a limit, logged by day;
* for every tag and hour, its runs of samples above and not above the limit.
  Only the hours that a micro-batch touches are computed again;
* the journal itself, joined together from the runs. Only the alarms of the
  tags that a micro-batch touches are replaced.

The first two stand beside the query's checkpoint and live as long as it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagspark.functions.values import floor_to, is_usable, utc_day
from tagspark.operators.history import latest_by
from tagspark.operators.ingest import accepted_samples
from tagspark.session import cut_lineage, stored
from tagspark.sinks import store
from tagspark.streaming.readings import append_updates, read_table, start_sink, typed_stream

JOURNAL_SCHEMA = (
    "node_id string, equipment string, raised_at timestamp, cleared_at timestamp, limit_value double, peak double, samples long"
)
_TAG = ["node_id", "equipment"]


def hourly_runs(samples: DataFrame, limits: DataFrame) -> DataFrame:
    """`node_id, equipment, hour, runs`: the runs of usable samples on one side of the limit, in every tag's hours.

    `samples` holds node_id, timestamp, quality, value and seq; of equal times
    the greatest seq counts. An hour without a usable sample has no runs.
    """
    counted = latest_by(samples.select("node_id", "timestamp", "seq", "quality", "value"), ["node_id", "timestamp"], ["seq"])
    rows = counted.join(limits, "node_id").select(
        *_TAG, floor_to("timestamp", 3600).alias("hour"), "timestamp", "value", "limit_value", is_usable(F.col("value")).alias("usable")
    )
    above = F.when(F.col("usable"), F.col("value") > F.col("limit_value"))
    in_hour = Window.partitionBy(*_TAG, "hour").orderBy("timestamp")
    rows = rows.withColumn("above", above)
    before = F.last("above", ignorenulls=True).over(in_hour.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("begins", (F.col("usable") & ~F.col("above").eqNullSafe(before)).cast("int"))
    runs = (
        rows.withColumn("run", F.sum("begins").over(in_hour))
        .groupBy(*_TAG, "hour", "run")
        .agg(
            F.min(F.when(F.col("usable"), F.col("timestamp"))).alias("first"),
            F.max("above").alias("above"),
            F.max(F.when(F.col("usable"), F.col("value"))).alias("peak"),
            F.count_if("usable").alias("samples"),
        )
    )
    run = F.when(F.col("samples") > 0, F.struct("first", "above", "peak", "samples"))
    return runs.groupBy(*_TAG, "hour").agg(F.collect_list(run).alias("runs"))


def alarms(runs: DataFrame, limits: DataFrame) -> DataFrame:
    """The journal rows of the given tags, from all of their hourly runs."""
    in_time = Window.partitionBy(*_TAG).orderBy("first")
    rows = runs.select(*_TAG, F.inline("runs"))
    rows = rows.withColumn("begins", (~F.col("above").eqNullSafe(F.lag("above").over(in_time))).cast("int"))
    joined = (
        rows.withColumn("run", F.sum("begins").over(in_time))
        .groupBy(*_TAG, "run", "above")
        .agg(F.min("first").alias("first"), F.max("peak").alias("peak"), F.sum("samples").alias("samples"))
        .withColumn("cleared_at", F.lead("first").over(in_time))
    )
    return joined.where("above").join(limits, _TAG).select(
        *_TAG, F.col("first").alias("raised_at"), "cleared_at", "limit_value", "peak", "samples"
    )


def start_alarm_journal(
    stream: DataFrame, limits: DataFrame, journal_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the journal of all high alarms in `journal_dir`; read it with `read_alarm_journal`.

    `limits` holds node_id, equipment and limit_value, one row per tag and
    equipment, and must stay the same as long as the checkpoint is in use. An
    alarm is a longest run of Good numeric samples above the limit; other
    samples neither raise nor clear one. Readings delivered twice change nothing.
    """
    spark = stream.sparkSession
    limits = stored(limits.select(*_TAG, "limit_value").distinct())
    limited_tags = stored(limits.select("node_id").distinct())
    samples_dir, runs_dir = (f"{checkpoint_dir.rstrip('/')}-{name}" for name in ("samples", "runs"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        number = F.coalesce(F.col("v_int").cast("double"), F.col("v_double"))
        rows = accepted_samples(typed_stream(batch)).join(limited_tags, "node_id", "left_semi")
        new = cut_lineage(rows.select("node_id", "timestamp", "quality", number.alias("value"), "seq", utc_day("timestamp").alias("day")))
        if new.isEmpty():
            return
        new.write.mode("overwrite").partitionBy("day").parquet(f"{samples_dir}/batch={batch_id}")

        hours = new.select("node_id", floor_to("timestamp", 3600).alias("hour")).distinct()
        days = [row.day for row in new.select("day").distinct().collect()]  # one row per day
        logged = read_table(spark, samples_dir).where(F.col("day").isin(days)).withColumn("hour", floor_to("timestamp", 3600))
        append_updates(hourly_runs(logged.join(hours, ["node_id", "hour"], "left_semi"), limits), runs_dir, batch_id)

        tags = cut_lineage(new.select("node_id").distinct())
        runs = latest_by(read_table(spark, runs_dir).join(tags, "node_id", "left_semi"), [*_TAG, "hour"], ["batch"])
        journal = alarms(runs, limits)
        before = store.read_version(spark, journal_dir, before=batch_id)
        if before is not None:
            journal = before.join(tags, "node_id", "left_anti").unionByName(journal)
        store.write_version(journal, journal_dir, batch_id)

    return start_sink(stream, sink, checkpoint_dir, trigger)


def read_alarm_journal(spark: SparkSession, journal_dir: str) -> DataFrame:
    """The journal as of the latest finished micro-batch, one row per tag, equipment and alarm."""
    journal = store.read_version(spark, journal_dir)
    return spark.createDataFrame([], JOURNAL_SCHEMA) if journal is None else journal
