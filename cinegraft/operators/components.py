"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinegraft.session import kept


def _towards_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links every neighbour of a node to the least node among them and itself.

    With ``larger_only`` the neighbours greater than the node move, else those less than it, with
    the node.  The least neighbour is an aggregate that is joined back, so that a node with very
    many neighbours is spread over tasks.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    sides = both if larger_only else both.filter("b < a")
    least = sides.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = sides.filter("b > a") if larger_only else sides
    out = moved.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger_only:
        out = out.union(least.select("a", F.col("m").alias("b")))
    return out.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` of every node in ``links`` (``a, b``): ``root`` is the least node it can reach.

    Alternates two steps that link neighbours to the least one, until the links are stars and
    stay as they are; the number of rounds grows with the logarithm of the graph's size.  Nodes
    can be of any type that sorts.  Links with a null end and links of a node to itself are left
    out, and so are nodes without other links.
    """
    now = kept(links.filter("a <> b").select("a", "b").distinct(), "links")
    state = None
    while True:
        now = kept(_towards_least(_towards_least(now, larger_only=True), larger_only=False), "links")
        # the sum of hashes stands for the set of links
        seen = now.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if seen == state:
            break
        state = seen
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
