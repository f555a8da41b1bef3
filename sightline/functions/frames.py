"""Combining one-row summary frames without a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*frames: DataFrame, first_required: bool = False) -> DataFrame:
    """Put the columns of several frames of at most one row each into one row.

    Each frame becomes a struct in its own column of a union, and one global
    aggregate picks the non-NULL struct per column; no join (and so no
    cartesian product) is planned.  A frame with no row contributes NULLs.
    With ``first_required`` the result is empty when the first frame is.
    """
    n = len(frames)
    types = [f.schema for f in frames]
    parts = []
    for i, f in enumerate(frames):
        cols = [F.struct(*[F.col(c) for c in f.columns]).alias(f"_f{j}") if j == i
                else F.lit(None).cast(types[j]).alias(f"_f{j}") for j in range(n)]
        parts.append(f.select(*cols))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    row = union.agg(*[F.first(f"_f{i}", ignorenulls=True).alias(f"_f{i}") for i in range(n)])
    if first_required:
        row = row.where(F.col("_f0").isNotNull())
    return row.select(*[F.col(f"_f{i}.{c}").alias(c) for i, f in enumerate(frames) for c in f.columns])


def with_optional_row(frame: DataFrame, maybe_row: DataFrame) -> DataFrame:
    """A frame of at most one row with the columns of another such frame (NULLs when empty)."""
    return side_by_side(frame, maybe_row, first_required=True)
