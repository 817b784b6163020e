"""Look-alike names by a set-similarity join with prefix filtering.

A name stands for the set of its three-character runs. Two sets with a Jaccard similarity of at least s
must share a run among the rarest few of each, so only names that meet there are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3


def _grams(name: Column) -> Column:
    """Distinct runs of three characters of a lower-cased name; a shorter name is its own only one."""
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.length(name) - GRAM + 1, F.lit(1))), lambda i: F.substring(name, i, GRAM))
    return F.array_distinct(runs)


def similar_names(names: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs of different names that share at least ``least`` of their runs.

    ``names`` has a column ``name``, null or repeated. Returns name_1, name_2 (the lesser first),
    similarity, members_1 and members_2 (rows with each name).
    """
    counted = names.filter(F.col("name").isNotNull()).groupBy("name").agg(F.count("*").alias("members"))
    sets = counted.withColumn("grams", _grams(F.lower("name")))
    runs = sets.select("name", F.size("grams").alias("size"), F.explode("grams").alias("gram"))
    frequency = runs.groupBy("gram").agg(F.count("*").alias("n"))
    rarest_first = (runs.join(frequency, "gram").groupBy("name", "size")
                    .agg(F.sort_array(F.collect_list(F.struct("n", "gram"))).alias("ordered")))
    # A tolerance keeps products such as 0.8 * 15 from being rounded up to the next whole number.
    must_share = F.ceil(F.col("size") * least - 1e-9)
    prefixes = rarest_first.select("name", "size", F.explode(F.slice("ordered", F.lit(1), (F.col("size") - must_share + 1).cast("int"))).alias("first"))
    left, right = (prefixes.select(F.col("name").alias(f"name_{i}"), F.col("size").alias(f"size_{i}"), "first.gram") for i in (1, 2))
    alike_in_size = F.least("size_1", "size_2") >= F.greatest("size_1", "size_2") * least - 1e-9
    met = (left.join(right, "gram").filter((F.col("name_1") < F.col("name_2")) & alike_in_size)
           .select("name_1", "name_2").distinct())
    for i in (1, 2):
        met = met.join(sets.select(F.col("name").alias(f"name_{i}"), F.col("grams").alias(f"grams_{i}"), F.col("members").alias(f"members_{i}")), f"name_{i}")
    both = F.size(F.array_intersect("grams_1", "grams_2"))
    similarity = both / (F.size("grams_1") + F.size("grams_2") - both)
    return met.withColumn("similarity", similarity).filter(F.col("similarity") >= least).select("name_1", "name_2", "similarity", "members_1", "members_2")
