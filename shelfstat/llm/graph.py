"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstat.sources.sinks import write_intermediate


def connected_components(links: DataFrame, job: str) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has the columns ``a`` and ``b`` of any one orderable type. The
    result has one row (node, component) per node that occurs in a link to
    another node. Each step ties all neighbours of a node to their smallest
    one, first for the larger neighbours and then for the smaller ones, so
    long chains collapse in a logarithmic number of steps and a hot node never
    needs its neighbours in one place. Every step is written to the shared
    checkpoint folder, which cuts the lineage and survives lost executors.
    """
    stars = write_intermediate(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), job, "links"
    )
    before = None
    while (state := _state(stars)) != before:
        before = state
        both = stars.union(stars.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        tied = larger.join(smallest, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        stars = write_intermediate(tied.distinct(), job, "links")
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(stars.select("v", "v").distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
