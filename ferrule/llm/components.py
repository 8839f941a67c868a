"""Connected components of an undirected graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b; longs) to the smallest node of its component: node, root.

    Alternates two steps until nothing changes: each node hands its least neighbour to its
    larger neighbours, then to its smaller ones. Groups are only aggregated and joined, never collected,
    and each round is written to the checkpoint folder.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    edges, before = cut_lineage(edges), None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct())
        before = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = cut_lineage(edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                            .union(least).distinct())
