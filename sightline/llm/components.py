"""Connected components of link tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.store import saved


def components(links: DataFrame) -> DataFrame:
    """(id, root) for every id in links (a, b); root is the smallest id it is linked with,
    directly or through others.

    Each round points every id to its smallest neighbour, follows that pointer once
    more, and keeps only links between different roots, so the table shrinks fast.
    """
    links = saved(links.where(F.col("a") != F.col("b")).select("a", "b"), "links")
    rounds = []
    while not links.isEmpty():
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near")).select("id", F.least("id", "near").alias("parent"))
        above = parents.select(F.col("id").alias("parent"), F.col("parent").alias("root"))
        roots = saved(parents.join(above, "parent").select("id", "root"), "roots")
        rounds.append(roots)
        for side in ("a", "b"):
            links = links.join(roots.withColumnRenamed("id", side), side).drop(side).withColumnRenamed("root", side)
        links = saved(links.where(F.col("a") != F.col("b")).select("a", "b").distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
    result = rounds[0]
    for later in rounds[1:]:
        later = later.select(F.col("id").alias("root"), F.col("root").alias("top"))
        result = result.join(later, "root", "left").select("id", F.coalesce("top", "root").alias("root"))
    return result
