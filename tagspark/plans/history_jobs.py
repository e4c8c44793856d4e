"""Named history jobs over a folder of stored tables.

Each job takes a SparkSession and the folder holding the tables and returns
its result as a DataFrame (nothing is collected). Jobs that produce a table
(ingest, writes, compaction, publishing, snapshot refresh, the daily table)
write it to `out_dir`, or to a new folder below the shared checkpoint folder
when none is given, and return the rows they wrote. The parameters below are
the standard settings of each report and can be overridden per call.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagspark.functions.values import utc_day
from tagspark.operators import archive, assets, availability, counters, day_summary, equipment_state, history, ingest, quality, resample, writes
from tagspark.session import cut_lineage
from tagspark.sinks import store
from tagspark.sources.tables import Tables, table_path

UTC = timezone.utc

# Standard report parameters.
INGEST_NOW = datetime(2025, 4, 1, tzinfo=UTC)
WRITE_NOW = datetime(2025, 4, 1, 1, tzinfo=UTC)
RAW_START = datetime(2025, 3, 10, tzinfo=UTC)
RAW_END = datetime(2025, 3, 17, tzinfo=UTC)
RESAMPLE_START = datetime(2025, 3, 3, tzinfo=UTC)
RESAMPLE_END = datetime(2025, 3, 24, tzinfo=UTC)
RESAMPLE_SECONDS = 3600
MONTH_START = datetime(2025, 3, 1, tzinfo=UTC)
MONTH_END = datetime(2025, 4, 1, tzinfo=UTC)
DAY_SECONDS = 86400
FIRST_DAY, LAST_DAY = date(2025, 3, 1), date(2025, 3, 31)
FIRST_GRID_HOUR = datetime(2025, 3, 1, 1, tzinfo=UTC)
PUMP_TYPE = "ns=1;s=PumpType"
STALE_AS_OF = datetime(2025, 4, 1, tzinfo=UTC)
STALE_MAX_AGE_SECONDS = 6 * 3600
GAP_SECONDS = 4 * 3600
LATE_LAG_SECONDS = 3600


def ingest_readings(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = INGEST_NOW,
    out_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Type the landed readings and append them to a history table.

    Accepted samples are appended to `<out_dir>/history` and rejected readings,
    with their reason, to `<out_dir>/quarantine`, both as batch `batch_id`
    (by default the batch's `now`), so rerunning a batch replaces it instead
    of appending it twice. Returns the accepted samples of this batch.
    """
    out = store.output_folder(spark, out_dir, "ingest")
    batch = batch_id or now.strftime("%Y%m%dT%H%M%S")
    # Typed once into the shared checkpoint folder: both outputs read it, so the
    # de-duplication shuffle and the text parsing run once per batch.
    typed = cut_lineage(ingest.type_readings(ingest.distinct_readings(Tables(spark, tables_dir).landed_readings), now))
    store.append_batch(ingest.quarantined(typed), f"{out}/quarantine", batch)
    return store.append_batch(ingest.accepted_samples(typed), f"{out}/history", batch)


def ingest_quarantine(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = INGEST_NOW,
    out_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Run the ingest and return the quarantined readings of the batch, with the reason."""
    out = store.output_folder(spark, out_dir, "ingest")
    batch = batch_id or now.strftime("%Y%m%dT%H%M%S")
    ingest_readings(spark, tables_dir, now, out, batch)
    return spark.read.parquet(store.batch_folder(f"{out}/quarantine", batch))


def _current_writes(spark: SparkSession, tables_dir: str, now: datetime, out_dir: str | None) -> tuple[DataFrame, DataFrame]:
    """Write the snapshot after the current-value writes; (new snapshot, status)."""
    t = Tables(spark, tables_dir)
    snapshot, status = writes.apply_current_writes(t.current_values, t.value_writes, t.address_nodes, now)
    target = f"{store.output_folder(spark, out_dir, 'current-writes')}/current_values"
    written = store.write_snapshot(snapshot, target, reads=[table_path(tables_dir, "current_values")])
    return written, status


def apply_current_writes(
    spark: SparkSession, tables_dir: str, now: datetime = WRITE_NOW, out_dir: str | None = None
) -> DataFrame:
    """Write the new current snapshot (to `<out_dir>/current_values`) and return the status of each write."""
    return _current_writes(spark, tables_dir, now, out_dir)[1]


def current_after_writes(
    spark: SparkSession, tables_dir: str, now: datetime = WRITE_NOW, out_dir: str | None = None
) -> DataFrame:
    """The current snapshot written after the accepted current-value writes."""
    return _current_writes(spark, tables_dir, now, out_dir)[0]


def _history_replacement(spark: SparkSession, tables_dir: str, out_dir: str | None) -> tuple[DataFrame, DataFrame]:
    """Write the history after replacements; (new history, status)."""
    t = Tables(spark, tables_dir)
    new_history, status = writes.replace_history(t.tag_samples, t.value_writes)
    target = f"{store.output_folder(spark, out_dir, 'history-replace')}/tag_samples"
    written = store.write_snapshot(new_history, target, reads=[table_path(tables_dir, "tag_samples")])
    return written, status


def replace_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the new history (same row count, to `<out_dir>/tag_samples`) and return the status of each write."""
    return _history_replacement(spark, tables_dir, out_dir)[1]


def history_after_replace(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored history written after the history replacements (same row count)."""
    return _history_replacement(spark, tables_dir, out_dir)[0]


def publish_numeric_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four-column numeric history to `<out_dir>/numeric_history` and return it."""
    target = f"{store.output_folder(spark, out_dir, 'numeric-history')}/numeric_history"
    return store.write_snapshot(history.numeric_view(Tables(spark, tables_dir).tag_samples), target)


def export_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the history with text and epoch-second times to `<out_dir>/history_export` and return it."""
    target = f"{store.output_folder(spark, out_dir, 'history-export')}/history_export"
    return store.write_snapshot(history.export_view(Tables(spark, tables_dir).tag_samples), target)


def refresh_current_from_history(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, current_dir: str | None = None
) -> DataFrame:
    """Merge the newest history sample of every tag into the current snapshot.

    The snapshot is read from `current_dir` (by default the stored
    `current_values`) and the merged one written to
    `<out_dir>/current_values`; running the job again on its own output gives
    the same rows.
    """
    t = Tables(spark, tables_dir)
    source = current_dir or table_path(tables_dir, "current_values")
    merged = history.refresh_current(spark.read.parquet(source), t.tag_samples)
    target = f"{store.output_folder(spark, out_dir, 'current-refresh')}/current_values"
    return store.write_snapshot(merged, target, reads=[source])


def compact_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the compacted history by day and tag to `<out_dir>/tag_samples` and return it."""
    target = f"{store.output_folder(spark, out_dir, 'history-compact')}/tag_samples"
    samples = Tables(spark, tables_dir).tag_samples
    compacted = history.compact_history(samples)
    return store.write_history(compacted, target, [table_path(tables_dir, "tag_samples")], history.part_count(samples))


def history_day_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each tag's newest sample and first and last usable values of every day to `<out_dir>/day_summary` and return them."""
    target = f"{store.output_folder(spark, out_dir, 'day-summary')}/day_summary"
    days = day_summary.summarize_days(Tables(spark, tables_dir).tag_samples)
    return store.write_snapshot(days, target, reads=[table_path(tables_dir, "tag_samples")])


def read_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return history.read_current(t.tag_samples, t.tag_requests)


def read_history_raw(
    spark: SparkSession, tables_dir: str, start: datetime = RAW_START, end: datetime = RAW_END
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return history.read_history_raw(t.tag_samples, t.tag_requests, start, end)


def read_history_series(
    spark: SparkSession, tables_dir: str, start: datetime = RAW_START, end: datetime = RAW_END
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return history.to_series(t.tag_samples, t.tag_requests, start, end)


def series_flatten(spark: SparkSession, tables_dir: str, start: datetime = RAW_START, end: datetime = RAW_END) -> DataFrame:
    t = Tables(spark, tables_dir)
    return history.flatten_requested(t.tag_samples, t.tag_requests, start, end)


def resample_requests(
    spark: SparkSession,
    tables_dir: str,
    aggregation: str,
    start: datetime = RESAMPLE_START,
    end: datetime = RESAMPLE_END,
    seconds: float = RESAMPLE_SECONDS,
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return resample.resample(t.tag_samples, t.tag_requests, start, end, seconds, aggregation)


def resample_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resample_requests(spark, tables_dir, "average")


def resample_minimum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resample_requests(spark, tables_dir, "minimum")


def resample_maximum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resample_requests(spark, tables_dir, "maximum")


def resample_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resample_requests(spark, tables_dir, "sum")


def resample_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resample_requests(spark, tables_dir, "count")


def resample_interpolative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resample_requests(spark, tables_dir, "interpolative")


def resample_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resample_requests(spark, tables_dir, "total")


def resample_all_tags_daily(
    spark: SparkSession,
    tables_dir: str,
    start: datetime = MONTH_START,
    end: datetime = MONTH_END,
    out_dir: str | None = None,
) -> DataFrame:
    """Daily average of every tag in the historian, written as a table partitioned by day.

    The table lands in `<out_dir>/daily_average` with one `day=` folder per
    UTC day; the written rows are returned.
    """
    samples = Tables(spark, tables_dir).tag_samples
    daily = resample.resample_ids(
        samples, resample.all_tags(samples), start, end, DAY_SECONDS, "average", ids_cover_samples=True
    )
    target = f"{store.output_folder(spark, out_dir, 'daily-average')}/daily_average"
    daily.withColumn("day", utc_day("bucket_start")).repartition("day", F.pmod(F.xxhash64("node_id"), F.lit(8))).write.mode("overwrite").partitionBy("day").parquet(target)
    return spark.read.parquet(target).select(*daily.columns)


def tag_daily_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resample.daily_profile(Tables(spark, tables_dir).tag_samples)


def stale_tags(
    spark: SparkSession, tables_dir: str, as_of: datetime = STALE_AS_OF, max_age_seconds: float = STALE_MAX_AGE_SECONDS
) -> DataFrame:
    return quality.stale_tags(Tables(spark, tables_dir).current_values, as_of, max_age_seconds)


def history_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.history_coverage(Tables(spark, tables_dir).tag_samples)


def orphan_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.orphan_samples(t.tag_samples, t.address_nodes)


def sample_gaps(spark: SparkSession, tables_dir: str, gap_seconds: float = GAP_SECONDS) -> DataFrame:
    return quality.sample_gaps(Tables(spark, tables_dir).tag_samples, gap_seconds)


def conflicting_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.conflicting_samples(Tables(spark, tables_dir).tag_samples)


def late_arrivals(spark: SparkSession, tables_dir: str, lag_seconds: float = LATE_LAG_SECONDS) -> DataFrame:
    return quality.late_arrivals(Tables(spark, tables_dir).tag_samples, lag_seconds)


def quality_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a tag's quality severity in its stored history."""
    return quality.quality_transitions(Tables(spark, tables_dir).tag_samples)


def approx_active_tags_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_active_tags_daily(Tables(spark, tables_dir).tag_samples)


def approx_value_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_value_percentiles(Tables(spark, tables_dir).tag_samples)


def equipment_daily_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return assets.equipment_daily_average(t.tag_samples, t.address_refs)


def high_alarm_exceedances(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return assets.high_alarm_exceedances(t.tag_samples, t.address_refs, t.address_nodes)


def writable_tag_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return assets.writable_tag_snapshot(t.address_nodes, t.current_values)


def dangling_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return assets.dangling_references(t.address_refs, t.address_nodes)


def machine_runtime_daily(spark: SparkSession, tables_dir: str, until: datetime = MONTH_END) -> DataFrame:
    """Running, stopped and unknown time and starts of every machine per day."""
    return equipment_state.machine_runtime_daily(Tables(spark, tables_dir).tag_samples, until)


def pump_hourly_state(
    spark: SparkSession, tables_dir: str, first_hour: datetime = FIRST_GRID_HOUR, last_hour: datetime = MONTH_END
) -> DataFrame:
    """Last known tag values of every pump on an hourly grid."""
    t = Tables(spark, tables_dir)
    pumps = equipment_state.equipment_of_type(t.address_refs, PUMP_TYPE)
    return equipment_state.pump_hourly_state(t.tag_samples, pumps, first_hour, last_hour)


def totalizer_consumption_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every flow totalizer added per day, for material and energy accounts."""
    return counters.daily_consumption(Tables(spark, tables_dir).tag_samples)


def data_availability_daily(spark: SparkSession, tables_dir: str, first_day: date = FIRST_DAY, last_day: date = LAST_DAY) -> DataFrame:
    """How many of the tags below each site, area and line recorded, and how many samples were good."""
    t = Tables(spark, tables_dir)
    return availability.daily_availability(t.tag_samples, t.address_refs, t.address_nodes, first_day, last_day)


def archive_history(spark: SparkSession, tables_dir: str, deadband: float = archive.DEADBAND, out_dir: str | None = None) -> DataFrame:
    """Write the history thinned by a deadband to `<out_dir>/tag_archive` and return it."""
    target = f"{store.output_folder(spark, out_dir, 'history-archive')}/tag_archive"
    thinned = archive.archive_samples(Tables(spark, tables_dir).tag_samples, deadband)
    return store.write_history(thinned, target, reads=[table_path(tables_dir, "tag_samples")])
