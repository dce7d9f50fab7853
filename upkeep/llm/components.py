"""Connected components of an edge table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upkeep.llm.shared import stored


def components(edges: DataFrame, job: str) -> DataFrame:
    """(id, root) of every node of the edges (a, b); the root is a component's smallest id.

    Every node's larger neighbours move to its smallest one, then the smallest of a node's own
    links takes the others over, until only links to roots are left. Each round starts from a
    stored table.
    """
    larger = F.greatest("a", "b").alias("id")
    links = stored(edges.where("a != b").select(larger, F.least("a", "b").alias("root")).distinct(), job)
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links
        before = state
        both = links.unionByName(links.select(F.col("root").alias("id"), F.col("id").alias("root")))
        smallest = both.groupBy("id").agg(F.min("root").alias("least")).withColumn("least", F.least("id", "least"))
        moved = (both.where("root > id").join(smallest, "id").select(F.col("root").alias("id"), F.col("least").alias("root"))
                 .distinct())
        first = moved.groupBy("id").agg(F.min("root").alias("least"))
        taken = moved.join(first, "id").where("root != least").select(F.col("root").alias("id"), F.col("least").alias("root"))
        links = stored(first.select("id", F.col("least").alias("root")).unionByName(taken).distinct(), job)
