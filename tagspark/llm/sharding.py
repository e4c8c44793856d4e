"""Stable assignment of records to weighted shards by rendezvous hashing.

Every shard draws a pseudo-random number for the record's key, scaled by the
shard's weight, and the highest draw wins. The draw depends on nothing but the
key and the shard, so a new shard only takes the records for which it draws
highest, and no record moves between the others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagspark.llm.tables import number_rows, stage


def shard_of(key: str, weights: list[float]) -> Column:
    """The shard of a record's key; a shard of twice the weight gets twice the records, one of weight 0 none."""
    if not weights or any(not math.isfinite(w) or w < 0 for w in weights) or not any(weights):
        raise ValueError("weights must be finite, not negative and not all 0")
    draws = []
    for shard, weight in enumerate(weights):
        if weight:
            uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), F.col(key)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
            draws.append(F.struct((F.lit(-weight) / F.log(uniform)).alias("draw"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*draws))["shard"]


def shard_documents(docs: DataFrame, weights: list[float]) -> DataFrame:
    """Assign every document to a shard by its doc_id.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law
    ('key'), shard, slot (the place in its shard, from 0 without gaps) and
    grown_shard, the shard if one more of average weight is added. A null text
    counts as empty. Rows with a null doc_id all share one shard; repeated
    rows share a shard and have slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of("doc_id", weights).alias("shard"),
        shard_of("doc_id", [*weights, sum(weights) / len(weights)]).alias("grown_shard"),
    )
    numbered = number_rows(stage(rows, "sharded-keys"), "shard", ["doc_id", "text_crc32", "size"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard")


def write_shards(docs: DataFrame, weights: list[float], folder: str) -> None:
    """Write the documents with all their columns to one subfolder shard=N for each shard."""
    taken = {c.lower() for c in docs.columns}
    if "shard" in taken:
        raise ValueError("the documents already have a column named shard")
    docs.withColumn("shard", shard_of("doc_id", weights)).write.partitionBy("shard").parquet(folder)
