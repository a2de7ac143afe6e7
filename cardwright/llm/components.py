"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwright.llm.saved import new_folder, saved
from cardwright.sources import storage


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) of longs -> one row (node, root) per linked node, root being its component's smallest node.

    Every node is linked to the smallest node known to it, first from its larger neighbours, then from its smaller
    ones, until no link changes; each round about halves the distances. A node's neighbours are never gathered: each
    step is a minimum per node joined back to the links. Rounds are cut with written files, so a lost executor never
    repeats earlier rounds.
    """
    spark = links.sparkSession
    folder = new_folder(links, "components")
    pairs, before = saved(links.where("a <> b").selectExpr("greatest(a, b) as hi", "least(a, b) as lo")
                             .distinct(), f"{folder}/0"), None
    for step in range(1, 1000):
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = pairs.select(F.col("hi").alias("node"), F.col("lo").alias("other")) \
            .union(pairs.select(F.col("lo").alias("node"), F.col("hi").alias("other")))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        larger = both.where("other > node").join(least, "node").selectExpr("other as hi", "root as lo").distinct()
        smallest = larger.groupBy("hi").agg(F.min("lo").alias("root"))
        pairs = saved(larger.join(smallest, "hi").selectExpr("explode(array(struct(hi, root as lo), "
                         "struct(lo as hi, root as lo))) as link").select("link.*").where("hi <> lo").distinct(),
                      f"{folder}/{step}")
        storage.remove_own(spark, f"{folder}/{step - 1}")
    roots = pairs.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
    return roots.union(roots.select("root", "root").distinct())

