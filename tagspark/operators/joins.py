"""Joins of a large table with a side that is usually small.

History is joined with request lists, write batches and per-tag limits; the
graph with a handful of reference types. Those sides are broadcast only after
counting them against a bound in rows and in bytes, so the large table is joined where it lies
without a shuffle. Above the bound the join shuffles as usual, and adaptive
execution splits a hot key's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

# Rows of a narrow side (ids, positions, limits) that may be broadcast.
BROADCAST_ROW_LIMIT = 1_000_000
# Rows of a wide side (write requests carrying values) that may be broadcast.
WIDE_BROADCAST_ROW_LIMIT = 50_000
# Bytes that a broadcast side may hold, whatever its number of rows.
BROADCAST_BYTES = 64 << 20


def fits(small: DataFrame, limit: int, most_bytes: int = BROADCAST_BYTES) -> bool:
    """True when `small` has at most `limit` rows that hold at most about `most_bytes`.

    Reads no more than limit + 1 rows. Text counts in full, a list by eight
    bytes an item.
    """
    held = F.lit(8 * len(small.columns))
    for field in small.schema.fields:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (StringType, BinaryType)):
            held += F.coalesce(F.octet_length(column), F.lit(0))
        elif isinstance(field.dataType, ArrayType):
            held += F.greatest(F.size(column), F.lit(0)) * 8
    rows, size = small.limit(limit + 1).agg(F.count("*"), F.sum(held.cast("long"))).first()
    return rows <= limit and (size or 0) <= most_bytes


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join with `small` broadcast when it fits (at most `limit` rows), else shuffle."""
    if fits(small, limit):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
