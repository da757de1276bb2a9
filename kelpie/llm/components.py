"""Connected components of a graph given by its links, for graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelpie.workspace import cut_lineage


def _towards_least(links: DataFrame) -> DataFrame:
    """Link all neighbours of a node, and the node itself, with the least of them.

    Minima are pre-aggregated and joined back, so that a node with very many links is not
    gathered in one task.
    """
    least = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = links.join(least, "a")
    return joined.select(F.explode(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("e")).select(
        F.col("e.b").alias("a"), F.col("e.m").alias("b")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node`` and ``root``, the least node it reaches.

    ``links`` has two columns of one comparable type; direction, repeats and links of a node
    with itself don't matter. Nodes without a link to another are left out. Alternates two
    steps until nothing changes: every node links its larger neighbours to the least one, then
    its smaller neighbours. Both keep components as they are, and their number of rounds grows
    with the logarithm of the longest chain.
    """
    first, second = links.columns
    down = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    down = cut_lineage(down.where(F.col("a") != F.col("b")).distinct())
    state = None
    while True:
        now = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return down.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                down.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = now
        both = down.union(down.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _towards_least(large)
        down = cut_lineage(small.where(F.col("a") != F.col("b")).distinct())
