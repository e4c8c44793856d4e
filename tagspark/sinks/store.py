"""Writing result tables as Parquet folders.

Every table a job produces goes to a folder of its own: a new snapshot is
written next to the one it was computed from, never over it, because Spark
may read its input again while the write is running (a retried task, an
adaptive re-plan). Appends are made idempotent by giving each batch a folder
of its own (`batch=<id>`) that a rerun of the same batch overwrites, so a
replayed batch never lands twice. A table that every batch updates as a whole
is kept in two slots that take turns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tagspark.functions.values import utc_day
from tagspark.session import run_folder

# Places of a table's versions; the older one is replaced next.
SLOTS = ("a", "b")


def output_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """`out_dir` when given, else a new folder below the shared checkpoint folder."""
    return out_dir.rstrip("/") if out_dir else run_folder(spark, name)


def _overlaps(a: str, b: str) -> bool:
    """True when one folder is the other or lies inside it."""
    a, b = a.rstrip("/") + "/", b.rstrip("/") + "/"
    return a.startswith(b) or b.startswith(a)


def refuse_overwrite(path: str, reads: Sequence[str]) -> None:
    """Raise an error if `path` is, holds or lies inside one of the folders that are read."""
    for source in reads:
        if _overlaps(source, path):
            raise ValueError(f"refusing to overwrite {path}, which this result is computed from")


def write_snapshot(df: DataFrame, path: str, reads: Sequence[str] = (), partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` as the table at `path` (replacing an older copy) and return it read back.

    `reads` names the folders the result was computed from; writing over one
    of them is refused.
    """
    refuse_overwrite(path, reads)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def write_history(samples: DataFrame, path: str, reads: Sequence[str] = (), parts: int | None = None) -> DataFrame:
    """Write a history table for requests of single tags, and return it read back.

    Rows lie in one `day=` folder per UTC day, in order of tag and time, with
    Bloom filters on the tag: a request opens the days of its range and skips
    the parts of a day that lack the tag. A tag with very many samples is spread
    over several files. `parts` tells into how many parts a long history is
    sorted (by default as many as the session's shuffle partitions).
    """
    refuse_overwrite(path, reads)
    order = ["day", "node_id", "timestamp"]
    ranges = [parts, *order] if parts else order
    ordered = samples.withColumn("day", utc_day("timestamp")).repartitionByRange(*ranges).sortWithinPartitions(*order)
    writer = ordered.write.mode("overwrite").option("parquet.bloom.filter.enabled#node_id", "true")
    writer.partitionBy("day").parquet(path)
    return samples.sparkSession.read.parquet(path).select(*samples.columns)


def batch_folder(table_dir: str, batch_id: str) -> str:
    return f"{table_dir.rstrip('/')}/batch={batch_id}"


def append_batch(df: DataFrame, table_dir: str, batch_id: str) -> DataFrame:
    """Append `df` to the table at `table_dir` as batch `batch_id` and return the batch read back.

    The batch lives in its own folder, replaced when the same batch is written
    again, so a rerun appends nothing twice.
    """
    path = batch_folder(table_dir, batch_id)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def read_batches(spark: SparkSession, table_dir: str, columns: Sequence[str]) -> DataFrame:
    """All batches appended to a table, without the batch column."""
    return spark.read.parquet(table_dir).select(*columns)


def _slot_versions(spark: SparkSession, table_dir: str) -> dict[str, int]:
    """The version that each written slot of a versioned table holds."""
    held = {}
    for slot in SLOTS:
        try:
            row = spark.read.schema("version long").parquet(f"{table_dir.rstrip('/')}/version-{slot}").first()
        except AnalysisException:  # not written yet
            continue
        if row is not None:
            held[slot] = row["version"]
    return held


def _latest_slot(spark: SparkSession, table_dir: str, before: int | None) -> str | None:
    held = {slot: v for slot, v in _slot_versions(spark, table_dir).items() if before is None or v < before}
    return max(held, key=held.get) if held else None


def read_version(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """The latest finished version of a table written by `write_version` (older than `before`, if given); None without one."""
    slot = _latest_slot(spark, table_dir, before)
    return None if slot is None else spark.read.parquet(f"{table_dir.rstrip('/')}/rows-{slot}")


def write_version(df: DataFrame, table_dir: str, version: int) -> None:
    """Write `df` as the given version of a table, which may be computed from the version before.

    Two slots take turns: the version before stays readable until this one is
    finished, and writing a version again after a failure replaces it. So the
    table takes the room of two versions, however many are written. A reader
    that is still at work two versions later has to start again.
    """
    base, spark = table_dir.rstrip("/"), df.sparkSession
    target = SLOTS[1] if _latest_slot(spark, table_dir, version) == SLOTS[0] else SLOTS[0]
    df.write.mode("overwrite").parquet(f"{base}/rows-{target}")
    spark.range(1).select(F.lit(version).cast("long").alias("version")).write.mode("overwrite").parquet(f"{base}/version-{target}")
