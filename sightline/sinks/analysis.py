"""The flat table for analysts: every sighting with its lineage, observer and photos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.taxonomy import path_elements
from sightline.operators.photos import dedup_photos
from sightline.session import scratch_path
from sightline.sources import tables as tb

# Ranks of the lineage and their columns.
RANKS = {"kingdom": "kingdom", "phylum": "phylum", "class": "class_name", "order": "order_name", "family": "family", "genus": "genus",
         "species": "species"}


def lineages(taxa: DataFrame) -> DataFrame:
    """taxon_id, taxon_name, taxon_rank and the name at each rank, the taxon's own included."""
    above = F.transform(path_elements(F.col("ancestry")), lambda part: part.try_cast("bigint"))
    chain = F.concat(above, F.array("taxon_id"))
    steps = taxa.select("taxon_id", F.posexplode(chain).alias("depth", "at"))
    named = steps.join(taxa.select(F.col("taxon_id").alias("at"), "name", "rank"), "at")
    # Of several taxa with the same rank the deepest counts.
    names = [F.max_by("name", F.when(F.col("rank") == rank, F.col("depth"))).alias(column) for rank, column in RANKS.items()]
    return named.groupBy("taxon_id").agg(F.max_by("name", "depth").alias("taxon_name"), F.max_by("rank", "depth").alias("taxon_rank"), *names)


def analysis_table(sightings: DataFrame, taxa: DataFrame, observers: DataFrame, photos: DataFrame) -> DataFrame:
    """One row per sightings row, repeats and unidentified ones included."""
    counts = dedup_photos(photos).groupBy("sighting_uuid").agg(F.count("*").alias("photos"))
    rows = sightings.join(lineages(taxa), "taxon_id", "left").join(observers.select("observer_id", "login"), "observer_id", "left") \
        .join(counts, "sighting_uuid", "left")
    return rows.select("sighting_uuid", "observed_on", "latitude", "longitude", "positional_accuracy", "quality_grade", "taxon_id", "taxon_name",
                       "taxon_rank", *RANKS.values(), "login", F.coalesce("photos", F.lit(0).cast("bigint")).alias("photo_count"))


def write_analysis_table(table: DataFrame, folder: str) -> DataFrame:
    """Write the table split by year, undated rows in a part of their own, and read it back.

    Rows are dealt out by year first, with large years split, so that a year is a few
    files of good size and not one from every task.
    """
    table.withColumn("year", F.year("observed_on")).hint("rebalance", "year").write.partitionBy("year").parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder).select(*table.columns)


def analysis_table_job(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """The analysis table of the stored tables of ``path``, written to a new folder by default."""
    table = analysis_table(*(tb.read_table(spark, path, t) for t in ("sightings", "taxa", "observers", "photos")))
    return write_analysis_table(table, folder or scratch_path(spark, "analysis"))
