"""Make the tables, rollups and the import health view queryable by name.

After ``register_views`` every stored table, every rollup of the live version
and ``import_health`` are temporary views, so users can write their own
(parameterised) SQL: ``spark.sql("SELECT ... WHERE quality_grade = :g",
args={"g": "research"})``.  Views are lazy: nothing is read until a query runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import schemas
from sightline.operators.quality import REPORT_AS_OF, import_health
from sightline.plans.rollups import ROLLUPS, build_rollups
from sightline.sources import fs, versions
from sightline.sources import tables as tb
from sightline.sources.runs import RunLog

VIEW_TABLES = ("sightings", "photos", "taxa", "observers", "import_log", "import_stats")


def rollups_of(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The rollups of the stored tables of ``path``, computed when they are read."""
    return build_rollups(*(tb.read_table(spark, path, t) for t in ("sightings", "photos", "taxa", "observers")))[1]


def read_named(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A stored table or a rollup by name."""
    return rollups_of(spark, path)[name] if name in ROLLUPS else tb.read_table(spark, path, name)


def register_views(spark: SparkSession, path: str, warehouse: str | None = None, as_of=REPORT_AS_OF) -> list[str]:
    """Register the tables of ``path`` (or the live version and run history of ``warehouse``)
    as views; returns the view names."""
    names = []
    runs = RunLog(spark, warehouse).read() if warehouse else None
    live = versions.current_locations(spark, warehouse) if warehouse else {}
    for t in VIEW_TABLES:
        if t == "import_log" and runs is not None and not runs.isEmpty():
            df = runs
        elif t in live:
            df = tb.read_location(spark, live[t], t)
        elif fs.exists(spark, tb.table_path(path, t)):
            df = tb.read_table(spark, path, t)
        else:
            continue
        df.createOrReplaceTempView(t)
        names.append(t)
    for name, loc in live.items():
        if name not in schemas.TABLES and not name.startswith("state_"):
            spark.read.parquet(loc).createOrReplaceTempView(name)
            names.append(name)
    if not live and {"sightings", "photos", "taxa", "observers"} <= set(names):
        for name, df in rollups_of(spark, path).items():
            df.createOrReplaceTempView(name)
            names.append(name)
    if "import_log" in names:
        import_health(spark.table("import_log"), as_of).createOrReplaceTempView("import_health")
        names.append("import_health")
    return names


def register_views_job(spark: SparkSession, path: str, warehouse: str | None = None) -> DataFrame:
    """Register the views of ``path`` and query each through SQL: (view_name, row_count)."""
    names = register_views(spark, path, warehouse)
    parts = [spark.sql(f"SELECT :name AS view_name, count(*) AS row_count FROM {n}", args={"name": n}) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("view_name", F.col("row_count").cast("bigint"))
