"""Survey sites: what to expect from visiting more of them, and how their species change.

A site is a grid cell with enough records of species; its species are the distinct taxa
of rank species recorded there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions.geo import cell_index
from sightline.session import scratch_path
from sightline.sources import tables as tb

SMALL_FACTORIALS = 16


def site_species(sightings: DataFrame, taxa: DataFrame, resolution: float = 1.0, min_obs: int = 5) -> DataFrame:
    """(x, y, taxon_id) of every site and species, written to the shared folder once.

    Records are counted per cell and taxon before anything else, so a cell with a large
    part of all records comes to a site as no more rows than it has species.
    """
    located = sightings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    cells = located.groupBy(cell_index(F.col("longitude"), resolution).alias("x"), cell_index(F.col("latitude"), resolution).alias("y"), "taxon_id") \
        .agg(F.count("*").alias("n")).join(taxa.where(F.col("rank") == "species").select("taxon_id"), "taxon_id")
    total = F.sum("n").over(Window.partitionBy("x", "y"))
    path = scratch_path(sightings.sparkSession, "sites")
    cells.withColumn("total", total).where(F.col("total") >= min_obs).select("x", "y", "taxon_id").write.parquet(path)
    return sightings.sparkSession.read.schema("x bigint, y bigint, taxon_id bigint").parquet(path)


def log_factorial(n: Column) -> Column:
    """ln(n!), by Stirling's series from SMALL_FACTORIALS on."""
    exact = F.array(*[F.lit(math.lgamma(k + 1)) for k in range(SMALL_FACTORIALS)])
    x = n.cast("double")
    series = x * F.log(x) - x + F.log(F.lit(2 * math.pi) * x) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * F.pow(x, F.lit(5.0)))
    return F.when(n < SMALL_FACTORIALS, F.get(exact, n.cast("int"))).otherwise(series)


def site_accumulation_curve(sightings: DataFrame, taxa: DataFrame, resolution: float = 1.0, min_obs: int = 5) -> DataFrame:
    """Per number of sites n: the mean number of species over all choices of n sites.

    A species at f of N sites is missed by C(N - f, n) of the C(N, n) choices.  Species at
    equally many sites count together, so the work is that of distinct frequencies.
    """
    spark = sightings.sparkSession
    sites = site_species(sightings, taxa, resolution, min_obs)
    number = sites.select("x", "y").distinct().count()
    found = sites.groupBy("taxon_id").agg(F.count("*").alias("f")).groupBy("f").agg(F.count("*").alias("species"))
    # Every partition of the curve's points gets the frequencies, few as they are.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = found.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<bigint>")))
    points = spark.range(1, number + 1).select(F.col("id").alias("n"), (F.col("id") % parts).alias("part"))
    left = F.lit(number) - F.col("f")
    missed = F.exp(log_factorial(left) - log_factorial(left - F.col("n")) - log_factorial(F.lit(number)) + log_factorial(F.lit(number) - F.col("n")))
    seen = F.col("species") * (1 - F.when(F.col("n") <= left, missed).otherwise(0.0))
    return points.join(found, "part").groupBy("n").agg(F.sum(seen).alias("expected_species"))


def site_turnover(sightings: DataFrame, taxa: DataFrame, resolution: float = 1.0, min_obs: int = 5) -> DataFrame:
    """Per two sites that touch: their shared and total species, and the share that differs."""
    sites = site_species(sightings, taxa, resolution, min_obs)
    # Each site looks up, right and diagonally right, so every pair is met once.
    steps = F.explode(F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in ((0, 1), (1, -1), (1, 0), (1, 1))])).alias("step")

    def with_neighbours(rows: DataFrame, *more: str) -> DataFrame:
        return rows.select(F.col("x").alias("x1"), F.col("y").alias("y1"), *more, steps) \
            .select("x1", "y1", (F.col("x1") + F.col("step.x")).alias("x2"), (F.col("y1") + F.col("step.y")).alias("y2"), *more)

    corner = ["x2", "y2"]
    sizes = sites.groupBy("x", "y").agg(F.count("*").alias("one"))
    pairs = with_neighbours(sizes, "one").join(sizes.toDF(*corner, "other"), corner)
    shared = with_neighbours(sites, "taxon_id").join(sites.toDF(*corner, "taxon_id"), [*corner, "taxon_id"]) \
        .groupBy("x1", "y1", *corner).agg(F.count("*").alias("shared"))
    rows = pairs.join(shared, ["x1", "y1", *corner], "left").withColumn("shared_species", F.coalesce("shared", F.lit(0)).cast("bigint"))
    rows = rows.withColumn("total_species", F.col("one") + F.col("other") - F.col("shared_species"))
    return rows.select("x1", "y1", *corner, "shared_species", "total_species", (1 - F.col("shared_species") / F.col("total_species")).alias("turnover"))


def site_accumulation_curve_job(spark: SparkSession, path: str, resolution: float = 1.0, min_obs: int = 5) -> DataFrame:
    return site_accumulation_curve(tb.sightings(spark, path), tb.taxa(spark, path), resolution, min_obs)


def site_turnover_job(spark: SparkSession, path: str, resolution: float = 1.0, min_obs: int = 5) -> DataFrame:
    return site_turnover(tb.sightings(spark, path), tb.taxa(spark, path), resolution, min_obs)
