"""Structured Streaming jobs over landed gateway readings.

Landed readings arrive as Parquet files in a landing folder, in order of
`received_at`. Every job types readings exactly like the batch ingest, except
that a reading without a source time takes its own `received_at`.

Redelivered messages are exact copies, so they share `reading_id` and
`received_at`. Every micro-batch looks its readings up among those that earlier
batches took, which are logged by arrival day; only the days that occur in the
batch are read. No watermark is involved: a reading counts exactly once, however
long after the others it is delivered.

Sinks are restart-safe without a transactional table format. Every micro-batch
writes to folders of its own, which a replay after a failure writes again, and
never over anything that it still needs:

* accepted and quarantined readings are appended;
* hourly and gateway figures are partial sums, added up when read;
* current values are merged into a snapshot of one row per tag, of which the
  version before stays until the new one is finished.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tagspark.functions.values import floor_to, is_usable, numeric_value, utc_day
from tagspark.model import LANDED_SCHEMA, SAMPLE_COLUMNS, SAMPLE_SCHEMA
from tagspark.operators.history import latest_by
from tagspark.operators.ingest import accepted_samples, quarantined, type_readings
from tagspark.session import cut_lineage
from tagspark.sinks import store

LATE_SECONDS = 3600


def landed_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of the Parquet files arriving in `landing_dir`."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def take_new_readings(batch: DataFrame, batch_id: int, seen_dir: str) -> DataFrame:
    """The readings of a micro-batch that no earlier batch took, one row each; logs their ids in `seen_dir`."""
    spark = batch.sparkSession
    rows = batch.dropDuplicates(["reading_id"]).withColumn("arrival_day", utc_day("received_at"))
    seen = read_table(spark, seen_dir)
    if seen is not None:
        days = [r[0] for r in rows.select("arrival_day").distinct().collect()]  # one row per arrival day
        earlier = seen.where((F.col("batch") < batch_id) & F.col("arrival_day").isin(days))
        rows = rows.join(earlier.select("reading_id"), "reading_id", "left_anti")
    new = cut_lineage(rows)
    log = new.select("reading_id", "arrival_day").write.mode("overwrite").partitionBy("arrival_day")
    log.parquet(f"{seen_dir.rstrip('/')}/batch={batch_id}")
    return new.select(*batch.columns)


def typed_stream(stream: DataFrame) -> DataFrame:
    """Typed readings; a missing source time takes the reading's `received_at`."""
    return type_readings(stream, F.col("received_at"))


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None when nothing has been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def append_updates(updates: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's changed rows as `batch=<id>`; a replayed batch overwrites its own folder."""
    updates.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch={batch_id}")


def latest_updates(spark: SparkSession, table_dir: str, keys: list[str], order: tuple[str, ...] = ("batch",)) -> DataFrame | None:
    """The row of each key that is greatest in `order` (by default, of the latest batch); None before the first batch."""
    log = read_table(spark, table_dir)
    if log is None:
        return None
    columns = [c for c in log.columns if c != "batch"]
    return latest_by(log, keys, list(order)).select(*columns)


def compact_updates(
    spark: SparkSession, table_dir: str, keys: list[str], out_dir: str, order: tuple[str, ...] = ("batch",)
) -> DataFrame | None:
    """Fold an update log into one snapshot written to `out_dir` (never over the log) and return it."""
    if out_dir.rstrip("/") == table_dir.rstrip("/"):
        raise ValueError("write the compacted snapshot to a new folder")
    latest = latest_updates(spark, table_dir, keys, order)
    if latest is None:
        return None
    latest.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def start_sink(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint_dir: str, trigger: dict | None) -> StreamingQuery:
    """Hand every micro-batch to `sink`; by default, process what has landed and stop."""
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _seen_dir(checkpoint_dir: str) -> str:
    """The log of taken readings stands beside the query's checkpoint and lives as long."""
    return f"{checkpoint_dir.rstrip('/')}-seen"


def start_ingest(
    stream: DataFrame, history_dir: str, quarantine_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Continuously type landed readings into history samples and quarantine.

    Each micro-batch appends its accepted rows to `history_dir/batch=<id>` and
    its rejects to `quarantine_dir/batch=<id>`.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        typed = cut_lineage(typed_stream(take_new_readings(batch, batch_id, _seen_dir(checkpoint_dir))))
        append_updates(accepted_samples(typed), history_dir, batch_id)
        append_updates(quarantined(typed), quarantine_dir, batch_id)

    return start_sink(stream, sink, checkpoint_dir, trigger)


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The nine sample columns of a streamed history table."""
    return spark.read.parquet(history_dir).select(*SAMPLE_COLUMNS)


def start_current_values(stream: DataFrame, snapshot_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the current value of every tag (greatest source time, then seq).

    Each micro-batch merges its newest accepted reading per tag into the
    snapshot, which holds one row per tag; a late reading only counts if it is
    newer than the tag's row. Copies need no check, as they cannot change which
    reading is newest.
    """
    spark = stream.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = latest_by(accepted_samples(typed_stream(batch)), ["node_id"], ["timestamp", "seq"])
        before = store.read_version(spark, snapshot_dir, before=batch_id)
        if before is not None:
            rows = latest_by(before.unionByName(rows), ["node_id"], ["timestamp", "seq"])
        store.write_version(rows.select(*SAMPLE_COLUMNS), snapshot_dir, batch_id)

    return start_sink(stream, sink, checkpoint_dir, trigger)


def read_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The current value of every tag as of the latest finished micro-batch of `start_current_values`."""
    snapshot = store.read_version(spark, snapshot_dir)
    return spark.createDataFrame([], SAMPLE_SCHEMA) if snapshot is None else snapshot


def start_hourly_average(stream: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Hourly (epoch-aligned, by source time) sums and counts of usable readings per tag.

    Each micro-batch appends what its new readings add to their hours, late
    readings to their own hour.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        typed = typed_stream(take_new_readings(batch, batch_id, _seen_dir(checkpoint_dir)))
        # The numeric value is projected once and the usable test is folded into
        # the aggregate; a filter here would be pushed down and inline the whole
        # typing expression once per reference.
        keyed = typed.select(
            "node_id",
            floor_to("timestamp", 3600).alias("hour_start"),
            "quality",
            F.col("reason").isNull().alias("_accepted"),
            numeric_value("typed.").alias("value"),
        )
        usable = F.col("_accepted") & is_usable(F.col("value"))
        totals = keyed.groupBy("node_id", "hour_start").agg(
            F.sum(F.when(usable, F.col("value"))).alias("total"), F.count_if(usable).alias("readings")
        )
        append_updates(totals, table_dir, batch_id)

    return start_sink(stream, sink, checkpoint_dir, trigger)


def read_hourly_average(spark: SparkSession, table_dir: str) -> DataFrame:
    """Average and number of readings of every tag and hour with a usable reading."""
    parts = read_table(spark, table_dir)
    if parts is None:
        return spark.createDataFrame([], "node_id string, hour_start timestamp, avg_value double, readings bigint")
    sums = parts.groupBy("node_id", "hour_start").agg(F.sum("total").alias("total"), F.sum("readings").alias("readings"))
    return sums.where(F.col("readings") > 0).select("node_id", "hour_start", (F.col("total") / F.col("readings")).alias("avg_value"), "readings")


def start_gateway_health(
    stream: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None, late_seconds: int = LATE_SECONDS
) -> StreamingQuery:
    """Per gateway and arrival hour: delivered rows, distinct readings, rejects and late readings.

    Each micro-batch appends its delivered rows and what its new readings add.
    """
    hour = floor_to("received_at", 3600).alias("hour_start")

    def sink(batch: DataFrame, batch_id: int) -> None:
        typed = typed_stream(take_new_readings(batch, batch_id, _seen_dir(checkpoint_dir)))
        accepted = F.col("reason").isNull()
        late = accepted & (F.unix_micros("received_at") - F.unix_micros("timestamp") > F.lit(late_seconds * 1_000_000))
        new = typed.groupBy("gateway", hour).agg(
            F.count(F.lit(1)).alias("distinct_readings"),
            F.count_if(~accepted).alias("rejected"),
            F.count_if(late).alias("late"),
        )
        rows = batch.groupBy("gateway", hour).agg(F.count(F.lit(1)).alias("rows"))
        append_updates(rows.join(new, ["gateway", "hour_start"], "left"), table_dir, batch_id)

    return start_sink(stream, sink, checkpoint_dir, trigger)


def read_gateway_health(spark: SparkSession, table_dir: str) -> DataFrame:
    """The figures of every gateway and arrival hour, added up over all micro-batches."""
    figures = ["rows", "distinct_readings", "rejected", "late"]
    parts = read_table(spark, table_dir)
    if parts is None:
        return spark.createDataFrame([], "gateway string, hour_start timestamp, " + ", ".join(f"{c} bigint" for c in figures))
    return parts.groupBy("gateway", "hour_start").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in figures))
