"""Comparing all members of groups of any size in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparison_tasks(members: DataFrame, group: str, weight: Column, limit: int, spread: Column) -> DataFrame:
    """members with ``task``, ``left``, ``right`` and ``block``: every two members of a
    group meet in exactly one task.

    A group whose weights sum to at most limit stays whole, and small groups share
    tasks.  A larger one is cut into blocks by spread; a task then compares two of
    its blocks (left < right, only members of different blocks) or one with itself.
    """
    sizes = members.groupBy(group).agg(F.sum(weight).alias("total"), F.count("*").alias("n")).where(F.col("n") > 1)
    row = sizes.agg(F.sum("total")).first()
    packs = max(1, -(-(row[0] or 0) // limit))
    sizes = sizes.select(group, F.ceil(F.col("total") / limit).cast("int").alias("blocks"))
    block = F.pmod(spread, F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = members.join(sizes, group).withColumn("block", block).withColumn("other", other)
    rows = rows.withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other"))
    single = F.pmod(F.xxhash64(group), F.lit(packs))
    task = F.when(F.col("blocks") == 1, single).otherwise(F.xxhash64(group, "left", "right"))
    return rows.withColumn("task", task).drop("other", "blocks")
