"""Named SQL jobs: the tag table functions and queries over a stored catalog."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tagspark.plans.history_jobs import RAW_END, RAW_START
from tagspark.sql.table_functions import register_tag_functions, request_list_sql
from tagspark.sources.tables import Tables


def _register(spark: SparkSession, tables_dir: str) -> None:
    t = Tables(spark, tables_dir)
    t.tag_samples.createOrReplaceTempView("tag_samples")
    t.tag_requests.createOrReplaceTempView("tag_requests")
    register_tag_functions(spark, "tag_samples")


def _ts(value: datetime) -> str:
    return f"TIMESTAMP'{value.strftime('%Y-%m-%d %H:%M:%S')}+00:00'"


def sql_tag_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`tag_read` over the stored request list."""
    _register(spark, tables_dir)
    return spark.sql(f"SELECT * FROM tag_read({request_list_sql()})")


def sql_tag_read_history(
    spark: SparkSession,
    tables_dir: str,
    start: datetime = RAW_START,
    end: datetime = RAW_END,
    resample: float = 3600,
    aggregation: str = "AVERAGE",
) -> DataFrame:
    """`tag_read_history` over the well-formed stored requests."""
    _register(spark, tables_dir)
    return spark.sql(
        f"SELECT * FROM tag_read_history({request_list_sql()}, {_ts(start)}, {_ts(end)}, "
        f"resample => {float(resample)}, aggregation => '{aggregation}')"
    )


def sql_tag_read_history_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`tag_read_history` without resampling: the stored samples in range."""
    return sql_tag_read_history(spark, tables_dir, resample=0)
