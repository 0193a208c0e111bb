"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: id, component.

    ``links`` has the id columns ``a`` and ``b``.  In every round each id hands its
    smallest neighbour to the larger ones, then to the smaller ones, until
    all links lead straight to the smallest id of their component; the
    number of rounds grows with the logarithm of the longest path.
    """
    edges = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        edges = cut_lineage(smaller.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                            .unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
