"""Audit of what the stored tables don't enforce: references and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.taxonomy import parent_id
from sightline.session import scratch_path
from sightline.sources import tables as tb

# Columns, and the column that each should be found in; None for a key, which shouldn't repeat.
CHECKS = {
    "sightings.observer_id": "observers.observer_id",
    "sightings.taxon_id": "taxa.taxon_id",
    "photos.sighting_uuid": "sightings.sighting_uuid",
    "photos.observer_id": "observers.observer_id",
    "taxa.parent_id": "taxa.taxon_id",
    "import_stats.import_id": "import_log.id",
    "sightings.sighting_uuid": None,
    "photos.photo_id": None,
    "taxa.taxon_id": None,
    "observers.observer_id": None,
    "import_log.id": None,
    "import_stats.id": None,
}


def faults(tables: dict[str, DataFrame], check: str) -> DataFrame:
    """(column_name, value, n) of the values that fail a check, and of NULL.

    Rows are counted per value, together with those of the target, so neither side is sorted
    for a join and a frequent value is combined before the shuffle.
    """
    table, column = check.split(".")
    values = tables[table].select(F.col(column).alias("value"), F.lit(1).alias("n"), F.lit(0).alias("known"))
    if CHECKS[check]:
        other, key = CHECKS[check].split(".")
        values = values.unionAll(tables[other].select(F.col(key), F.lit(0), F.lit(1)))
    counts = values.groupBy("value").agg(F.sum("n").alias("n"), F.max("known").alias("known"))
    wrong = F.col("known") == 0 if CHECKS[check] else F.col("n") > 1
    bad = counts.where((F.col("n") > 0) & (wrong | F.col("value").isNull()))
    return bad.select(F.lit(check).alias("column_name"), F.col("value").cast("string").alias("value"), "n")


def offending_rows(tables: dict[str, DataFrame], found: DataFrame, check: str) -> DataFrame:
    """(column_name, row as JSON) of the rows that fail a check."""
    table, column = check.split(".")
    rows = tables[table]
    bad = found.where((F.col("column_name") == check) & F.col("value").isNotNull())
    rows = rows.join(bad.select(F.col("value").cast(rows.schema[column].dataType).alias(column)), column, "left_semi")
    # Rows become text after the join, which would otherwise sort several times as many bytes.
    return rows.select(F.lit(check).alias("column_name"), F.to_json(F.struct(*tables[table].columns), {"ignoreNullFields": "false"}).alias("row"))


def integrity_audit(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Per check: rows without a value, rows that fail and their distinct values.

    The rows that fail are written to ``folder``/rows, split by the check.
    """
    spark = tables["sightings"].sparkSession
    tables = tables | {"taxa": tables["taxa"].withColumn("parent_id", parent_id(F.col("ancestry")))}

    def all_checks(part) -> DataFrame:
        out = None
        for check in CHECKS:
            out = part(check) if out is None else out.unionAll(part(check))
        return out

    all_checks(lambda check: faults(tables, check)).write.partitionBy("column_name").parquet(f"{folder}/values")
    found = spark.read.schema("column_name string, value string, n bigint").parquet(f"{folder}/values")
    all_checks(lambda check: offending_rows(tables, found, check)).write.partitionBy("column_name").parquet(f"{folder}/rows")
    names = spark.createDataFrame(list(CHECKS.items()), "column_name string, target string")
    given = F.col("value").isNotNull()
    zero = F.lit(0).cast("bigint")
    return names.join(found, "column_name", "left").groupBy("column_name", "target").agg(
        F.coalesce(F.sum(F.when(~given, F.col("n"))), zero).alias("null_rows"),
        F.coalesce(F.sum(F.when(given, F.col("n"))), zero).alias("bad_rows"), F.count("value").alias("bad_values"))


def integrity_audit_job(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Audit the stored tables of ``path``; offending rows go to a new folder by default."""
    names = ("sightings", "photos", "taxa", "observers", "import_log", "import_stats")
    return integrity_audit({t: tb.read_table(spark, path, t) for t in names}, folder or scratch_path(spark, "audit"))
