"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sightline.session import scratch_path


def fresh(df: DataFrame, name: str) -> str:
    """name, or a variation of it that is no column of df."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def saved(df: DataFrame, label: str = "step") -> DataFrame:
    """Write df as Parquet into the shared folder and read it back.

    Later steps start from files that every executor can read, so a lost executor
    costs no more than its own running tasks.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
