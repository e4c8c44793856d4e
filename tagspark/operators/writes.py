"""Write requests applied to tables, with one status row per write.

Writes are pure DataFrame functions returning the new table and the status
rows; the job layer writes the new table to a fresh folder, never over the
table being read, since Spark may read its input more than once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagspark.functions.nodeid import trimmed_node_id
from tagspark.model import (
    ACCESS_WRITE_BIT,
    DATATYPE_VALUE_TYPES,
    NODECLASS_VARIABLE,
    NULL_TYPE,
    SAMPLE_COLUMNS,
    SLOT_COLUMNS,
    STATUS_NO_ENTRY_EXISTS,
    STATUS_NODE_ID_UNKNOWN,
    STATUS_NOT_WRITABLE,
    STATUS_OK,
    STATUS_TYPE_MISMATCH,
)
from tagspark.operators.history import latest_by
from tagspark.operators.joins import WIDE_BROADCAST_ROW_LIMIT, fits


def _datatype_value_type(datatype):
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for node_id, name in DATATYPE_VALUE_TYPES.items():
        expr = expr.when(datatype == node_id, F.lit(name))
    return expr


def current_write_status(writes: DataFrame, nodes: DataFrame, now: datetime) -> DataFrame:
    """Validate current-value writes against the variables of the address space.

    Returns the writes with `key` (trimmed id), `ts` (time or `now`) and
    `status`: unknown id, not writable (access level bit 2), type mismatch
    against the variable's data type, or OK.
    """
    variables = nodes.where(F.col("nodeclass") == NODECLASS_VARIABLE).select(
        F.col("nodeid").alias("key"),
        F.lit(True).alias("_known"),
        F.col("accesslevel").alias("_access"),
        _datatype_value_type(F.col("datatype")).alias("_expected"),
    )
    keyed = writes.withColumn("key", trimmed_node_id("node_id"))
    joined = keyed.join(variables, "key", "left")
    writable = F.col("_access").isNotNull() & (F.col("_access").bitwiseAND(ACCESS_WRITE_BIT) != 0)
    type_ok = (F.col("value_type") == NULL_TYPE) | F.col("value_type").eqNullSafe(F.col("_expected"))
    status = (
        F.when(F.col("node_id").isNull() | F.col("_known").isNull(), F.lit(STATUS_NODE_ID_UNKNOWN))
        .when(~writable, F.lit(STATUS_NOT_WRITABLE))
        .when(~type_ok, F.lit(STATUS_TYPE_MISMATCH))
        .otherwise(F.lit(STATUS_OK))
    )
    return (
        joined.withColumn("ts", F.coalesce(F.col("timestamp"), F.lit(now)))
        .withColumn("status", status)
        .drop("_known", "_access", "_expected")
    )


def apply_current_writes(current: DataFrame, writes: DataFrame, nodes: DataFrame, now: datetime) -> tuple[DataFrame, DataFrame]:
    """Apply writes with target 'current'; returns (new snapshot, status rows).

    Among accepted writes to one node the highest write_id wins; it replaces or
    adds that node's snapshot row (value, quality, time; seq = write_id).
    Other rows are unchanged.
    """
    batch = writes.where(F.col("target") == "current")
    checked = current_write_status(batch, nodes, now)
    status = checked.select("write_id", "node_id", F.col("ts").alias("timestamp"), "status")
    accepted = checked.where(F.col("status") == STATUS_OK).select(
        F.col("key").alias("node_id"),
        F.col("ts").alias("timestamp"),
        F.col("quality").cast("long").alias("quality"),
        "value_type",
        *SLOT_COLUMNS,
        F.col("write_id").alias("seq"),
    )
    winners = latest_by(accepted, ["node_id"], ["seq"]).select(*SAMPLE_COLUMNS)
    kept = current.select(*SAMPLE_COLUMNS).join(winners.select("node_id"), "node_id", "left_anti")
    return kept.unionByName(winners), status


def replace_history(samples: DataFrame, writes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace stored samples at existing (node_id, timestamp) keys; never inserts.

    Returns (new history, status rows). A write matches when its id (exactly,
    spaces and case significant) and time equal a stored row's. Every stored
    row at a matched key takes the winning write's (highest write_id) type,
    slots and quality; node_id, timestamp and seq stay, and the row count is
    unchanged. Writing a Null value is legal, so matches are tracked with a
    flag rather than by NULL slots.
    """
    batch = writes.where(F.col("target") == "history")
    keyed = batch.where(F.col("node_id").isNotNull() & F.col("timestamp").isNotNull())
    winners = latest_by(
        keyed.select("node_id", "timestamp", "write_id", "quality", "value_type", *SLOT_COLUMNS),
        ["node_id", "timestamp"],
        ["write_id"],
    ).withColumn("_hit", F.lit(True))
    w = {c: f"_w_{c}" for c in ["quality", "value_type", *SLOT_COLUMNS, "write_id"]}
    winners = winners.select("node_id", "timestamp", "_hit", *[F.col(c).alias(a) for c, a in w.items()])

    # A write batch is small next to the history: when it fits, both joins
    # broadcast it and the history is never shuffled.
    broadcast_ok = fits(winners, WIDE_BROADCAST_ROW_LIMIT)
    write_keys = winners.select("node_id", "timestamp")
    stored_keys = samples.select("node_id", "timestamp").join(
        F.broadcast(write_keys) if broadcast_ok else write_keys, ["node_id", "timestamp"], "left_semi"
    ).distinct()
    status = batch.join(stored_keys.withColumn("_stored", F.lit(True)), ["node_id", "timestamp"], "left").select(
        "write_id",
        "node_id",
        "timestamp",
        F.when(F.col("_stored"), F.lit(STATUS_OK)).otherwise(F.lit(STATUS_NO_ENTRY_EXISTS)).alias("status"),
    )

    merged = samples.select(*SAMPLE_COLUMNS).join(
        F.broadcast(winners) if broadcast_ok else winners, ["node_id", "timestamp"], "left"
    )
    hit = F.col("_hit").eqNullSafe(True)
    replaced = [
        F.when(hit, F.col(w[c])).otherwise(F.col(c)).alias(c) if c in w else F.col(c)
        for c in SAMPLE_COLUMNS
    ]
    return merged.select(*replaced), status
