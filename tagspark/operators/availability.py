"""Data availability of the folders of an address space: sites, areas and lines.

History is reduced to one row per tag and day before it meets the folders,
so a folder that holds most tags adds up small rows only.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagspark.functions.values import is_good, utc_day
from tagspark.model import HAS_TYPE_DEFINITION, HIERARCHICAL_REFERENCES, NODECLASS_VARIABLE
from tagspark.operators import graph
from tagspark.operators.joins import join_small
from tagspark.operators.stored_catalog import FOLDER_TYPE
from tagspark.session import stored


def recorded_tags_below(refs: DataFrame, nodes: DataFrame) -> DataFrame:
    """`folder, node_id`: each folder with every tag below it that is to be recorded, once.

    Only nodes that lead further take part in the search; the tags, which are
    most of the nodes, are attached by one last hop.
    """
    hierarchical = join_small(refs, graph.subtype_set(refs, HIERARCHICAL_REFERENCES), "reftype", "left_semi")
    edges = stored(hierarchical.select(F.col("source").alias("parentid"), F.col("target").alias("childid")).distinct())
    inner = edges.join(edges.select(F.col("parentid").alias("childid")).distinct(), "childid", "left_semi")
    typed = refs.where((F.col("reftype") == HAS_TYPE_DEFINITION) & (F.col("target") == FOLDER_TYPE))
    folders = typed.select(F.col("source").alias("folder")).distinct()
    below = graph.reachable_pairs(inner).select(F.col("parentid").alias("folder"), F.col("childid").alias("parentid"))
    holders = below.join(folders, "folder", "left_semi").unionByName(folders.withColumn("parentid", F.col("folder")))
    tags = nodes.where((F.col("nodeclass") == NODECLASS_VARIABLE) & F.col("historizing")).select(F.col("nodeid").alias("childid"))
    tagged = edges.join(tags, "childid", "left_semi")
    return holders.join(tagged, "parentid").select("folder", F.col("childid").alias("node_id")).distinct()


def daily_availability(samples: DataFrame, refs: DataFrame, nodes: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Expected and reporting tags, samples and good samples of every folder and UTC day.

    Folders without tags give no row; days without samples do. Superseded
    versions of a sample do not count.
    """
    members = stored(recorded_tags_below(refs, nodes))
    day = utc_day("timestamp")
    versions = samples.where((day >= F.lit(first_day)) & (day <= F.lit(last_day))).groupBy("node_id", "timestamp").agg(
        F.max_by("quality", "seq").alias("quality")
    )
    by_tag = versions.groupBy("node_id", utc_day("timestamp").alias("day")).agg(
        F.count("*").alias("samples"), F.count_if(is_good()).alias("good_samples")
    )
    by_folder = members.join(by_tag, "node_id").groupBy("folder", "day").agg(
        F.count("*").alias("reporting_tags"), F.sum("samples").alias("samples"), F.sum("good_samples").alias("good_samples")
    )
    days = F.sequence(F.lit(first_day), F.lit(last_day))
    grid = members.groupBy("folder").agg(F.count("*").alias("expected_tags")).select("folder", F.explode(days).alias("day"), "expected_tags")
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("reporting_tags", "samples", "good_samples")]
    return grid.join(by_folder, ["folder", "day"], "left").select("folder", "day", "expected_tags", *counts)
