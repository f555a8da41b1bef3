"""Places of rows in an order, found without gathering them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.store import saved


def numbered(rows: DataFrame, order: Sequence[str | Column], group: str | None = None) -> DataFrame:
    """rows with ``place``, counted from 0 in each group (a column without nulls), and
    ``size``, the rows of the group.

    Rows are sorted into ranges of like size; a row's place is that in its range plus
    the rows of its group in the ranges before.  rows should be a stored table, as
    Spark reads it once more to choose the ranges.
    """
    keys = [*([group] if group else []), *order]
    ranked = saved(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()), "places")
    ranked = ranked.withColumn("range", F.shiftright("at", 33)).withColumn("owner", F.col(group) if group else F.lit(""))
    # One row for each range and group in it.
    counts = ranked.groupBy("owner", "range").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("owner")
    before = F.sum("rows").over(whole.orderBy("range")) - F.col("rows")
    counts = counts.select("owner", "range", (before - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("size"))
    return ranked.join(counts, ["owner", "range"]).withColumn("place", F.col("at") + F.col("shift")).drop("owner", "range", "at", "shift")
