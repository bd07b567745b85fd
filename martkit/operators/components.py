"""Connected components of a link table by repeated contraction.

In each round every node takes the name of its first neighbour in that round's random order
(or keeps its own, if that comes first), and the links are renamed.  Linked nodes stay linked
or fall together, so components never change, while the number of names shrinks by a constant
factor; a component ends as a single name after a logarithmic number of rounds.  All work is
joins and aggregations with partial steps, so neither a large component nor a node with very
many links meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.sources.tables import saved


def _ranked(node: str, turn: int) -> Column:
    """A node with its place in the random order of round ``turn``."""
    return F.struct(F.xxhash64(F.lit(turn), F.col(node)).alias("place"), F.col(node).alias("name"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links(a, b)``; ``component`` is its smallest node.

    Both columns are ``bigint``.  Links are undirected and may repeat; a link from a node to
    itself only lists the node.  Links with a null end are ignored.
    """
    links = saved(links.select("a", "b").where("a is not null and b is not null"), "links")
    names = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    names = saved(names.withColumn("name", F.col("node")), "names")
    links = saved(links.where("a <> b").distinct(), "links")
    turn = 0
    while not links.isEmpty():
        turn += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        chosen = both.groupBy("a").agg(F.min(_ranked("b", turn)).alias("near"))
        renamed = saved(chosen.select(F.col("a").alias("old"),
                                      F.least("near", _ranked("a", turn))["name"].alias("new"))
                        .where("old <> new"), "renamed")
        first, second = renamed.toDF("a", "new_a"), renamed.toDF("b", "new_b")
        links = saved(links.join(first, "a", "left").join(second, "b", "left")
                      .select(F.coalesce("new_a", "a").alias("a"), F.coalesce("new_b", "b").alias("b"))
                      .where("a <> b")
                      .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
        names = saved(names.join(renamed.toDF("name", "new"), "name", "left")
                      .select("node", F.coalesce("new", "name").alias("name")), "names")
    smallest = saved(names.groupBy("name").agg(F.min("node").alias("component")), "components")
    return names.join(smallest, "name").select("node", "component")
