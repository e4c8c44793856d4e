"""Staged tables and row numbers for corpus jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagspark.session import run_folder

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def map_batches(rows: DataFrame, function: Callable, schema: StructType | str) -> DataFrame:
    """`mapInArrow` for rows that hold texts, in batches of about two megabytes.

    By default a batch holds thousands of rows whatever their length. The
    session's limit in bytes is lowered for that, and stays so, as Spark reads
    it only when the result is computed.
    """
    conf = rows.sparkSession.conf
    if int(conf.get(BATCH_LIMIT).rstrip("b")) > BATCH_BYTES:
        conf.set(BATCH_LIMIT, str(BATCH_BYTES))
    return rows.mapInArrow(function, schema)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write `df` below the shared checkpoint folder and read it back.

    Later steps read the finished table instead of computing it again, also
    when executors are lost meanwhile.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def number_rows(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each `group` value without gaps from 0, in a new column.

    A group may hold most of the table: its rows are dealt into buckets by a
    hash of the `order` columns, numbered within each bucket, and shifted by
    the sizes of the buckets before. `df` is read twice, so stage it first.
    Rows that agree in all `order` columns get neighbouring numbers.
    """
    buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(group, "_bucket").count()
    shifts = sizes.select(group, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order))
    numbered = rows.withColumn("_within", within).join(shifts, [group, "_bucket"])
    return numbered.select(*df.columns, (F.col("_before") + F.col("_within") - 1).alias(name))
