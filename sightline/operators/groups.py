"""Reports on the herp groups: Amphibia and Reptilia and four of their orders.

Group membership is decided once per taxon on the taxonomy (one boolean per
group), never per sighting.  Sightings are first reduced to one row per taxon
and report key (month, cell, ...), then joined to the flagged herp taxa and
summed, so the join and the conditional sums work on aggregated rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions.geo import cell_index
from sightline.functions.taxonomy import DEFAULT_GROUPS, HERP_CLASSES, herp_flags
from sightline.operators.counts import month_label
from sightline.operators.scope import Scope, apply_scope
from sightline.sources import tables as tb

GROUP_COLUMNS = tuple(label.lower() for label, _ in DEFAULT_GROUPS)


def _flag(label: str):
    return F.col("in_" + label.lower())


def _group_sums(count_col: str, groups: Sequence[tuple[str, int]]) -> list:
    return [F.sum(F.when(_flag(label), F.col(count_col)).otherwise(F.lit(0))).cast("bigint").alias(label.lower())
            for label, _ in groups]


def _flags_sql() -> str:
    cols = ",\n  ".join(f"taxon_id = {gid} OR list_contains(p, '{gid}') AS in_{label.lower()}"
                        for label, gid in DEFAULT_GROUPS)
    return ("hf AS (SELECT * FROM (SELECT taxon_id, rank, name,\n  " + cols
            + "\n  FROM (SELECT *, string_split(coalesce(ancestry, ''), '/') AS p FROM taxa)) WHERE in_amphibia OR in_reptilia)")


HERP_FLAGS_CTE = _flags_sql()


def group_totals(sightings: DataFrame, taxa: DataFrame, scope: Scope | None = None,
                 groups: Sequence[tuple[str, int]] = DEFAULT_GROUPS) -> DataFrame:
    """Herp rows in scope: all herps, each group, and distinct herp species."""
    per_taxon = apply_scope(sightings, taxa, scope).where(F.col("taxon_id").isNotNull()) \
        .groupBy("taxon_id").agg(F.count(F.lit(1)).alias("n"))
    joined = per_taxon.join(herp_flags(taxa, groups), "taxon_id")
    return joined.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"), *_group_sums("n", groups),
                      F.count_if(F.col("rank") == "species").alias("species")) \
        .select("total", *[F.coalesce(F.col(g), F.lit(0)).cast("bigint").alias(g)
                           for g in (label.lower() for label, _ in groups)], "species")


GROUP_TOTALS_SQL = "WITH " + HERP_FLAGS_CTE + """
SELECT count(*) AS total, """ + ", ".join(f"count(*) FILTER (WHERE in_{g}) AS {g}" for g in GROUP_COLUMNS) + """,
  count(DISTINCT CASE WHEN hf.rank = 'species' THEN s.taxon_id END) AS species
FROM sightings s JOIN hf ON hf.taxon_id = s.taxon_id WHERE {scope}"""


def group_totals_job(spark: SparkSession, path: str, scope: Scope | None = None) -> DataFrame:
    return group_totals(tb.sightings(spark, path), tb.taxa(spark, path), scope)


def group_monthly(sightings: DataFrame, taxa: DataFrame, scope: Scope | None = None,
                  groups: Sequence[tuple[str, int]] = DEFAULT_GROUPS) -> DataFrame:
    """Per month with herp rows: one count per group."""
    per = apply_scope(sightings, taxa, scope).where(F.col("observed_on").isNotNull() & F.col("taxon_id").isNotNull()) \
        .groupBy(F.trunc("observed_on", "month").alias("month"), "taxon_id").agg(F.count(F.lit(1)).alias("n"))
    return per.join(herp_flags(taxa, groups), "taxon_id").groupBy("month").agg(*_group_sums("n", groups))


GROUP_MONTHLY_SQL = "WITH " + HERP_FLAGS_CTE + """
SELECT CAST(date_trunc('month', s.observed_on) AS DATE) AS month, """ + ", ".join(
    f"count(*) FILTER (WHERE in_{g}) AS {g}" for g in GROUP_COLUMNS) + """
FROM sightings s JOIN hf ON hf.taxon_id = s.taxon_id WHERE s.observed_on IS NOT NULL AND {scope} GROUP BY 1"""


def group_monthly_job(spark: SparkSession, path: str, scope: Scope | None = None) -> DataFrame:
    return group_monthly(tb.sightings(spark, path), tb.taxa(spark, path), scope)


def group_seasonality(sightings: DataFrame, taxa: DataFrame, grades: Sequence[str] | None = None,
                      groups: Sequence[tuple[str, int]] = DEFAULT_GROUPS) -> DataFrame:
    """Per month of the year ('01 Jan' ...) with herp rows: one count per group, all years."""
    rows = apply_scope(sightings, taxa, Scope(grades=tuple(grades) if grades is not None else None))
    per = rows.where(F.col("observed_on").isNotNull() & F.col("taxon_id").isNotNull()) \
        .groupBy(F.month("observed_on").alias("m"), "taxon_id").agg(F.count(F.lit(1)).alias("n"))
    out = per.join(herp_flags(taxa, groups), "taxon_id").groupBy("m").agg(*_group_sums("n", groups))
    label = F.concat(F.lpad(F.col("m").cast("string"), 2, "0"), F.lit(" "), month_label(F.col("m")))
    return out.select(label.alias("month"), *[label_.lower() for label_, _ in groups])


GROUP_SEASONALITY_SQL = "WITH " + HERP_FLAGS_CTE + """
SELECT strftime(min(s.observed_on), '%m %b') AS month, """ + ", ".join(
    f"count(*) FILTER (WHERE in_{g}) AS {g}" for g in GROUP_COLUMNS) + """
FROM sightings s JOIN hf ON hf.taxon_id = s.taxon_id WHERE s.observed_on IS NOT NULL GROUP BY month(s.observed_on)"""


def group_seasonality_job(spark: SparkSession, path: str, grades: Sequence[str] | None = None) -> DataFrame:
    return group_seasonality(tb.sightings(spark, path), tb.taxa(spark, path), grades)


def _site_text(col: str):
    return F.coalesce(F.round(F.col(col), 1).cast("decimal(15,1)").cast("string"), F.lit(""))


def species_richness(sightings: DataFrame, taxa: DataFrame, scope: Scope | None = None,
                     groups: Sequence[tuple[str, int]] = DEFAULT_GROUPS) -> DataFrame:
    """Per herp species name and class: rows, first and last date, distinct rounded sites."""
    site = F.concat(_site_text("latitude"), F.lit(","), _site_text("longitude"))
    per = apply_scope(sightings, taxa, scope).where(F.col("taxon_id").isNotNull()) \
        .groupBy("taxon_id", site.alias("site")).agg(
            F.count(F.lit(1)).alias("n"), F.min("observed_on").alias("first"), F.max("observed_on").alias("last"))
    flags = herp_flags(taxa, groups).where(F.col("rank") == "species")
    cls = F.when(_flag(HERP_CLASSES[0]), F.lit(HERP_CLASSES[0])).otherwise(F.lit(HERP_CLASSES[1]))
    joined = per.join(flags.select("taxon_id", "name", cls.alias("class")), "taxon_id")
    return joined.groupBy(F.col("name").alias("species"), "class").agg(
        F.sum("n").cast("bigint").alias("obs_count"), F.min("first").alias("first_observed"),
        F.max("last").alias("last_observed"), F.count_distinct("site").alias("sites"))


SPECIES_RICHNESS_SQL = "WITH " + HERP_FLAGS_CTE + """
SELECT hf.name AS species, CASE WHEN in_amphibia THEN 'Amphibia' ELSE 'Reptilia' END AS class, count(*) AS obs_count,
  min(s.observed_on) AS first_observed, max(s.observed_on) AS last_observed,
  count(DISTINCT coalesce(CAST(CAST(round(s.latitude, 1) AS DECIMAL(15,1)) AS VARCHAR), '') || ',' ||
                 coalesce(CAST(CAST(round(s.longitude, 1) AS DECIMAL(15,1)) AS VARCHAR), '')) AS sites
FROM sightings s JOIN hf ON hf.taxon_id = s.taxon_id WHERE hf.rank = 'species' AND {scope} GROUP BY 1, 2"""


def species_richness_job(spark: SparkSession, path: str, scope: Scope | None = None) -> DataFrame:
    return species_richness(tb.sightings(spark, path), tb.taxa(spark, path), scope)


def cumulative_species_by_group(sightings: DataFrame, taxa: DataFrame, start, end,
                                grades: Sequence[str] | None = None,
                                groups: Sequence[tuple[str, int]] = DEFAULT_GROUPS) -> DataFrame:
    """Running count of distinct herp species per class by month of first record in the period."""
    rows = apply_scope(sightings, taxa, Scope(start=start, end=end,
                                              grades=tuple(grades) if grades is not None else None))
    firsts = rows.where(F.col("taxon_id").isNotNull()).groupBy("taxon_id").agg(
        F.trunc(F.min("observed_on"), "month").alias("month"))
    flags = herp_flags(taxa, groups).where(F.col("rank") == "species")
    per_month = firsts.join(flags, "taxon_id").groupBy("month").agg(
        *[F.count_if(_flag(c)).alias("new_" + c.lower()) for c in HERP_CLASSES])
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.select("month", *[F.sum("new_" + c.lower()).over(w).cast("bigint").alias(c.lower())
                                       for c in HERP_CLASSES])


EXAMPLE_PERIOD = {"start": dt.date(2015, 1, 1), "end": dt.date(2026, 12, 31)}

CUMULATIVE_SPECIES_BY_GROUP_SQL = "WITH " + HERP_FLAGS_CTE + """,
f AS (SELECT s.taxon_id, CAST(date_trunc('month', min(s.observed_on)) AS DATE) AS month FROM sightings s
      WHERE s.observed_on BETWEEN DATE '{start}' AND DATE '{end}' AND s.taxon_id IS NOT NULL GROUP BY 1),
m AS (SELECT month, count(*) FILTER (WHERE in_amphibia) AS a, count(*) FILTER (WHERE in_reptilia) AS r
      FROM f JOIN hf ON hf.taxon_id = f.taxon_id WHERE hf.rank = 'species' GROUP BY 1)
SELECT month, CAST(sum(a) OVER (ORDER BY month) AS BIGINT) AS amphibia, CAST(sum(r) OVER (ORDER BY month) AS BIGINT) AS reptilia
FROM m ORDER BY month"""


def cumulative_species_by_group_job(spark: SparkSession, path: str, start=EXAMPLE_PERIOD["start"],
                                    end=EXAMPLE_PERIOD["end"], grades: Sequence[str] | None = None) -> DataFrame:
    return cumulative_species_by_group(tb.sightings(spark, path), tb.taxa(spark, path), start, end, grades)


def _herp_ids(taxa: DataFrame, groups=DEFAULT_GROUPS, species_only: bool = False) -> DataFrame:
    flags = herp_flags(taxa, groups)
    if species_only:
        flags = flags.where(F.col("rank") == "species")
    return flags


def group_density_grid(sightings: DataFrame, taxa: DataFrame, resolution: float = 0.5,
                       groups: Sequence[tuple[str, int]] = DEFAULT_GROUPS) -> DataFrame:
    """Herp rows (any rank) per cell and grade, with the cell centre."""
    r = float(resolution)
    located = sightings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                              & F.col("taxon_id").isNotNull())
    per = located.groupBy(cell_index(F.col("longitude"), r).alias("cell_x"), cell_index(F.col("latitude"), r).alias("cell_y"),
                          "quality_grade", "taxon_id").agg(F.count(F.lit(1)).alias("n"))
    herps = per.join(_herp_ids(taxa, groups).select("taxon_id"), "taxon_id", "left_semi")
    out = herps.groupBy("cell_x", "cell_y", "quality_grade").agg(F.sum("n").cast("bigint").alias("sighting_count"))
    return out.select("cell_x", "cell_y", (F.col("cell_y") * F.lit(r)).alias("latitude"),
                      (F.col("cell_x") * F.lit(r)).alias("longitude"), "quality_grade", "sighting_count")


def _cell_sql(col: str, r) -> str:
    return f"CAST(round_even(CAST({col} AS DOUBLE) / {r}, 0) AS BIGINT)"


GROUP_DENSITY_GRID_SQL = "WITH " + HERP_FLAGS_CTE + """,
c AS (SELECT """ + _cell_sql("s.longitude", "{r}") + " AS cell_x, " + _cell_sql("s.latitude", "{r}") + """ AS cell_y, s.quality_grade
      FROM sightings s JOIN hf ON hf.taxon_id = s.taxon_id WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL)
SELECT cell_x, cell_y, CAST(cell_y AS DOUBLE) * {r} AS latitude, CAST(cell_x AS DOUBLE) * {r} AS longitude, quality_grade,
  count(*) AS sighting_count FROM c GROUP BY cell_x, cell_y, quality_grade"""


def group_density_grid_job(spark: SparkSession, path: str, resolution: float = 0.5) -> DataFrame:
    return group_density_grid(tb.sightings(spark, path), tb.taxa(spark, path), resolution)


def herp_species_cells(sightings: DataFrame, taxa: DataFrame, resolution: float = 0.1,
                       grades: Sequence[str] | None = None,
                       groups: Sequence[tuple[str, int]] = DEFAULT_GROUPS) -> DataFrame:
    """(cell_x, cell_y, quality_grade, taxon_id, n, in_* flags): located herp species rows per cell,
    grade and taxon.  The shared base of the site matrix and the species-area tables."""
    r = float(resolution)
    rows = sightings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                           & F.col("taxon_id").isNotNull())
    if grades is not None:
        rows = rows.where(F.col("quality_grade").isin(list(grades)))
    per = rows.groupBy(cell_index(F.col("longitude"), r).alias("cell_x"), cell_index(F.col("latitude"), r).alias("cell_y"),
                       "quality_grade", "taxon_id").agg(F.count(F.lit(1)).alias("n"))
    flags = _herp_ids(taxa, groups, species_only=True).drop("rank", "name")
    return per.join(flags, "taxon_id")


def site_species_matrix(sightings: DataFrame, taxa: DataFrame, grades: Sequence[str] | None = None,
                        resolution: float = 0.1, min_obs: int = 5,
                        groups: Sequence[tuple[str, int]] = DEFAULT_GROUPS) -> DataFrame:
    """Per cell with at least ``min_obs`` herp species rows: richness, rows, richness per class."""
    r = float(resolution)
    base = herp_species_cells(sightings, taxa, r, grades, groups)
    per_taxon = base.groupBy("cell_x", "cell_y", "taxon_id").agg(
        F.sum("n").alias("n"), *[F.max(_flag(c)).alias("in_" + c.lower()) for c in HERP_CLASSES])
    out = per_taxon.groupBy("cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("species_richness"), F.sum("n").cast("bigint").alias("total_sightings"),
        *[F.count_if(_flag(c)).alias(c.lower() + "_species") for c in HERP_CLASSES])
    return out.where(F.col("total_sightings") >= int(min_obs)).select(
        "cell_x", "cell_y", (F.col("cell_y") * F.lit(r)).alias("grid_lat"), (F.col("cell_x") * F.lit(r)).alias("grid_lon"),
        "species_richness", "total_sightings", "amphibia_species", "reptilia_species")


SITE_SPECIES_MATRIX_SQL = "WITH " + HERP_FLAGS_CTE + """,
c AS (SELECT """ + _cell_sql("s.longitude", "{r}") + " AS cell_x, " + _cell_sql("s.latitude", "{r}") + """ AS cell_y, s.taxon_id, in_amphibia, in_reptilia
      FROM sightings s JOIN hf ON hf.taxon_id = s.taxon_id
      WHERE hf.rank = 'species' AND s.latitude IS NOT NULL AND s.longitude IS NOT NULL)
SELECT cell_x, cell_y, CAST(cell_y AS DOUBLE) * {r} AS grid_lat, CAST(cell_x AS DOUBLE) * {r} AS grid_lon,
  count(DISTINCT taxon_id) AS species_richness, count(*) AS total_sightings,
  count(DISTINCT CASE WHEN in_amphibia THEN taxon_id END) AS amphibia_species,
  count(DISTINCT CASE WHEN in_reptilia THEN taxon_id END) AS reptilia_species
FROM c GROUP BY cell_x, cell_y HAVING count(*) >= {min_obs}"""


def site_species_matrix_job(spark: SparkSession, path: str, grades: Sequence[str] | None = None,
                            resolution: float = 0.1, min_obs: int = 5) -> DataFrame:
    return site_species_matrix(tb.sightings(spark, path), tb.taxa(spark, path), grades, resolution, min_obs)
