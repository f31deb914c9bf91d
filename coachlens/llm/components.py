"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlens.llm.texts import written


def connected_components(links: DataFrame) -> DataFrame:
    """node and class (the smallest node it is connected with) for every node of the links (a, b).

    Each round puts the nodes into a new random order, and every node merges
    into the first one around it. Links within a merged node vanish, and equal
    ones become one, so each round has far fewer links than the one before,
    whether they form stars or long chains. Each round is written as a table,
    since a checkpoint would keep size estimates that multiply with every join.
    """
    links = written(links.select("a", "b").distinct(), "links")
    classes = written(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("class", F.col("node")), "classes")
    turn = 0
    links = links.where("a != b")
    while not links.isEmpty():
        place = lambda node: F.struct(F.xxhash64(node, F.lit(turn)).alias("order"), F.col(node).alias("node"))
        both = links.union(links.select("b", "a"))
        first = both.groupBy("a").agg(F.min(place("b")).alias("first"))
        merged = written(first.select("a", F.least("first", place("a"))["node"].alias("into")), "merged")
        side = lambda name: merged.select(F.col("a").alias(name), F.col("into").alias(f"{name}_into"))
        links = written(links.join(side("a"), "a").join(side("b"), "b").where("a_into != b_into")
                        .select(F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b")).distinct(), "links")
        classes = written(classes.join(merged, F.col("class") == F.col("a"), "left").select("node", F.coalesce("into", "class").alias("class")), "classes")
        turn += 1
    smallest = classes.groupBy("class").agg(F.min("node").alias("smallest"))
    return classes.join(smallest, "class").select("node", F.col("smallest").alias("class"))
