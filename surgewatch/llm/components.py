"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable vertex (`label`) of every vertex (`vertex`) that has a
    link but isn't that smallest one itself. `links` has the columns a and b.

    Alternates large-star and small-star steps: neighbours are hung onto the
    smallest one until every component is a star. Each step is a grouped
    minimum and a join, written to the shared folder, and the number of steps
    grows with the logarithm of the longest chain."""
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("vertex"), F.least("a", "b").alias("label")).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("vertex", "label"))).first()
        if mark == before:
            return edges
        before = mark
        both = edges.unionByName(edges.select(F.col("label").alias("vertex"), F.col("vertex").alias("label")))
        lowest = both.groupBy("vertex").agg(F.least(F.min("label"), F.col("vertex")).alias("lowest"))
        large = both.join(lowest, "vertex").filter("label > vertex").select(F.col("label").alias("vertex"), F.col("lowest").alias("label"))
        large = stored(large.distinct(), "large-star")
        lowest = large.groupBy("vertex").agg(F.min("label").alias("lowest"))
        hung = large.join(lowest, "vertex").filter("label != lowest").select(F.col("label").alias("vertex"), F.col("lowest").alias("label"))
        edges = stored(hung.unionByName(lowest.withColumnRenamed("lowest", "label")).distinct(), "small-star")


def with_further_links(labels: DataFrame, links: DataFrame) -> DataFrame:
    """`labels`, a result of `components`, once `links` (a, b) are added.

    Only the labels that these links join are followed, so a few late links
    don't cost another pass over all earlier ones."""
    for end in ("a", "b"):
        links = links.join(labels.toDF(end, "label"), end, "left").withColumn(end, F.coalesce("label", end)).drop("label")
    moved = components(links).toDF("label", "lowest")
    every = labels.unionByName(moved.select(F.col("label").alias("vertex"), "label"))
    return every.join(moved, "label", "left").select("vertex", F.coalesce("lowest", "label").alias("label"))
