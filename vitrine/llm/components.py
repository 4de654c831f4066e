"""Connected components of a link table, by alternating large-star and small-star steps.

Both steps reduce neighbours to a minimum with map-side combining and join it
back. The links of one node meet in one join key; Spark's adaptive execution
splits such a key once its partition is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of each node of ``links`` (``a``, ``b``).

    The smallest node of a component is listed too. A link of a node with itself is ignored.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("low")).distinct()
    stars, mark = scratch.save(f"{name}-0", stars), None
    for step in range(1, 200):
        ends = stars.unionByName(stars.select(F.col("low").alias("id"), F.col("id").alias("low")))
        least = ends.groupBy("id").agg(F.least("id", F.min("low")).alias("least"))
        large = ends.join(least, "id").where("low > id").select(F.col("low").alias("id"), F.col("least").alias("low"))
        large = large.distinct()
        least = large.groupBy("id").agg(F.min("low").alias("least"))
        small = large.join(least, "id").select(F.explode(F.array(
            F.struct("id", F.col("least").alias("low")), F.struct(F.col("low").alias("id"), F.col("least").alias("low"))
        )).alias("s")).select("s.*").where("id <> low").distinct()
        stars = scratch.save(f"{name}-{step}", small)
        scratch.drop(f"{name}-{step - 1}")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("id", "low").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    else:
        raise RuntimeError("the components of the links were not complete after 199 steps")
    found = stars.select("id", F.col("low").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("id"), "component").distinct())
