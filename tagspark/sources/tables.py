"""Readers for the stored tables and for request lists.

Tables are Parquet datasets named `<folder>/<name>.parquet`. Request lists can
be a DataFrame with `pos` and `requested` columns, a Python list or a
comma-separated string, as a user would type ids into a query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagspark.functions.nodeid import valid_node_id

TABLE_NAMES = (
    "tag_samples",
    "current_values",
    "landed_readings",
    "value_writes",
    "tag_requests",
    "address_nodes",
    "address_refs",
    "revised_address_nodes",
    "revised_address_refs",
    "model_files",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the stored tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


def request_frame(spark: SparkSession, requests) -> DataFrame:
    """Normalise a request list to `pos long, requested string`.

    A comma-separated string is split and each piece trimmed, with no
    de-duplication; a list keeps its order.
    """
    if isinstance(requests, DataFrame):
        return requests.select(F.col("pos").cast("long"), F.col("requested").cast("string"))
    if isinstance(requests, str):
        pieces = [p.strip() for p in requests.split(",")]
    elif isinstance(requests, Sequence):
        pieces = list(requests)
    else:
        raise TypeError(f"unsupported request list: {type(requests).__name__}")
    schema = T.StructType([T.StructField("pos", T.LongType()), T.StructField("requested", T.StringType())])
    return spark.createDataFrame([(i, p) for i, p in enumerate(pieces)], schema)


def resolve_requests(requests: DataFrame) -> DataFrame:
    """`pos, node_id`: node_id is the canonical id, NULL when missing or malformed."""
    return requests.select("pos", valid_node_id(F.col("requested")).alias("node_id"))


def requested_ids(requests: DataFrame) -> DataFrame:
    """Distinct well-formed canonical ids of a request list."""
    return resolve_requests(requests).where(F.col("node_id").isNotNull()).select("node_id").distinct()
