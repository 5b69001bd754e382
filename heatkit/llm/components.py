"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatkit.session import materialize


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) of every node of ``edges`` that isn't
    its own root. ``edges`` has two columns of whole numbers; direction, repeats and loops don't
    matter, rows with a null are skipped.

    Alternates two steps that keep components and shorten paths: link larger neighbours, then
    smaller ones, to the smallest neighbour. The edges never become more than they were, and
    all are stars after about as many rounds as the logarithm of the longest path."""
    a, b = edges.columns
    edges = materialize(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node > root").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("m")).select("node", F.least("m", "node").alias("m"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("m").alias("root"))
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("m"))
        smaller = larger.join(least, "node").where("root > m").select(F.col("root").alias("node"), F.col("m").alias("root"))
        edges = materialize(smaller.unionByName(least.withColumnRenamed("m", "root")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.hash("node", "root").cast("long"))).first()
        if now == before:
            return edges
        before = now
