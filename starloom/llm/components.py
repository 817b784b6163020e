"""Connected components of a graph given by its links, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; the component is the smallest node that it reaches.

    ``links`` has two columns of ids; direction, repeats and links to oneself don't matter. Each
    round ties every node's greater neighbours, then its smaller ones, to the smallest around it,
    until nothing changes. The number of rounds grows with the logarithm of the longest path.
    Rounds are written to the checkpoint folder; the driver sees a count and a sum from each.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    ties = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
            .filter("node > to").distinct().checkpoint())
    before = None
    while True:
        both = ties.unionByName(ties.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        greater = both.filter("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        least = greater.groupBy("node").agg(F.min("to").alias("least"))
        smaller = greater.join(least, "node")
        ties = (smaller.select(F.when(F.col("to") == F.col("least"), F.col("node")).otherwise(F.col("to")).alias("node"), F.col("least").alias("to"))
                .unionByName(least.select("node", F.col("least").alias("to"))).distinct().checkpoint())
        now = tuple(ties.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(20,0)"))).first())
        if now == before:
            break
        before = now
    roots = ties.select(F.col("to").alias("node")).distinct()
    return ties.select("node", F.col("to").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
