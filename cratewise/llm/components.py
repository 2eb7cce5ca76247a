"""Connected components of a link table, with every step a Spark join or aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.llm.storage import materialise


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every linked node; the component is its smallest node.

    Alternating star contraction: each node hands its larger neighbours to its smallest
    neighbour, then each node joins its smaller neighbours to the smallest of them. Trees become
    stars after a number of rounds that grows with the logarithm of their size. Self-links, null
    ends and repeated links are ignored.
    """
    pairs = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v"))).distinct())
    state = None
    while True:
        pairs = materialise(pairs, "links")
        seen = pairs.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
        if seen == state or not seen["n"]:
            return (pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .union(pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
        state = seen
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.filter("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        pairs = (large.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v").filter("u > v").distinct())
