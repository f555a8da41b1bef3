"""Headline counts: per table, month, grade, taxon, observer, rank and month of year.

Counts are taken on the fact table first and joined to a dimension afterwards
(aggregate before join), so the join sees one row per key instead of one per
sighting.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.numeric import pct_half_up
from sightline.operators.scope import NO_SCOPE, Scope, apply_scope, subtree_taxa
from sightline.sources import tables as tb

# English three-letter month abbreviations, January first.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def month_label(month_num) -> F.Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), month_num)


def table_counts(sightings: DataFrame, photos: DataFrame, taxa: DataFrame, observers: DataFrame) -> DataFrame:
    """Stored rows of each core table, repeats included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in (("sightings", sightings), ("photos", photos), ("taxa", taxa), ("observers", observers))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_COUNTS_SQL = """SELECT 'sightings' AS table_name, count(*) AS row_count FROM sightings
UNION ALL SELECT 'photos', count(*) FROM photos
UNION ALL SELECT 'taxa', count(*) FROM taxa
UNION ALL SELECT 'observers', count(*) FROM observers"""


def table_counts_job(spark: SparkSession, path: str) -> DataFrame:
    return table_counts(tb.sightings(spark, path), tb.photos(spark, path), tb.taxa(spark, path),
                        tb.observers(spark, path))


def monthly_counts(sightings: DataFrame, taxa: DataFrame | None = None, scope: Scope | None = None) -> DataFrame:
    """Sightings per month (first day of the month); NULL dates dropped."""
    df = apply_scope(sightings, taxa, scope).where(F.col("observed_on").isNotNull())
    return df.groupBy(F.trunc("observed_on", "month").alias("month")).agg(F.count(F.lit(1)).alias("sighting_count"))


MONTHLY_COUNTS_SQL = """SELECT CAST(date_trunc('month', s.observed_on) AS DATE) AS month, count(*) AS sighting_count
FROM sightings s WHERE s.observed_on IS NOT NULL AND {scope} GROUP BY 1"""


def monthly_counts_job(spark: SparkSession, path: str, scope: Scope | None = None) -> DataFrame:
    return monthly_counts(tb.sightings(spark, path), tb.taxa(spark, path), scope)


def quality_grade_counts(sightings: DataFrame, taxa: DataFrame | None = None, scope: Scope | None = None) -> DataFrame:
    """Sightings per non-NULL quality grade."""
    df = apply_scope(sightings, taxa, scope).where(F.col("quality_grade").isNotNull())
    return df.groupBy("quality_grade").agg(F.count(F.lit(1)).alias("total"))


QUALITY_GRADE_COUNTS_SQL = """SELECT s.quality_grade, count(*) AS total FROM sightings s
WHERE s.quality_grade IS NOT NULL AND {scope} GROUP BY 1"""


def quality_grade_counts_job(spark: SparkSession, path: str, scope: Scope | None = None) -> DataFrame:
    return quality_grade_counts(tb.sightings(spark, path), tb.taxa(spark, path), scope)


def counts_per_taxon(sightings: DataFrame) -> DataFrame:
    """(taxon_id, sighting_count) over identified rows; the shared first step of taxon reports."""
    return (sightings.where(F.col("taxon_id").isNotNull())
            .groupBy("taxon_id").agg(F.count(F.lit(1)).alias("sighting_count")))


def scoped_counts_per_taxon(sightings: DataFrame, taxa: DataFrame, scope: Scope | None = None) -> DataFrame:
    """counts_per_taxon of the sightings in scope.

    A subtree keeps or drops whole taxa, so it is chosen among the counts: the rows
    of a frequent taxon are summed where they are read, not shuffled for a join.
    """
    scope = scope or NO_SCOPE
    counts = counts_per_taxon(apply_scope(sightings, taxa, replace(scope, roots=())))
    if not scope.taxon_roots:
        return counts
    return counts.join(subtree_taxa(taxa, scope.taxon_roots), "taxon_id", "left_semi")


def taxon_counts(sightings: DataFrame, taxa: DataFrame) -> DataFrame:
    """Sighting count, name and rank of every observed taxon present in taxa."""
    return counts_per_taxon(sightings).join(taxa.select("taxon_id", "name", "rank"), "taxon_id") \
        .select("taxon_id", "name", "rank", "sighting_count")


TAXON_COUNTS_SQL = """SELECT t.taxon_id, t.name, t.rank, count(*) AS sighting_count
FROM sightings s JOIN taxa t ON t.taxon_id = s.taxon_id GROUP BY 1, 2, 3"""


def taxon_counts_job(spark: SparkSession, path: str) -> DataFrame:
    return taxon_counts(tb.sightings(spark, path), tb.taxa(spark, path))


def counts_per_observer(sightings: DataFrame) -> DataFrame:
    return (sightings.where(F.col("observer_id").isNotNull())
            .groupBy("observer_id").agg(F.count(F.lit(1)).alias("sighting_count")))


def observer_counts(sightings: DataFrame, observers: DataFrame) -> DataFrame:
    """Sighting count, login and name of every observer with sightings."""
    return counts_per_observer(sightings).join(observers.select("observer_id", "login", "name"), "observer_id") \
        .select("observer_id", "login", "name", "sighting_count")


OBSERVER_COUNTS_SQL = """SELECT o.observer_id, o.login, o.name, count(*) AS sighting_count
FROM sightings s JOIN observers o ON o.observer_id = s.observer_id GROUP BY 1, 2, 3"""


def observer_counts_job(spark: SparkSession, path: str) -> DataFrame:
    return observer_counts(tb.sightings(spark, path), tb.observers(spark, path))


def rank_counts(sightings: DataFrame, taxa: DataFrame, scope: Scope | None = None) -> DataFrame:
    """Sightings per non-NULL taxon rank."""
    per_taxon = scoped_counts_per_taxon(sightings, taxa, scope)
    ranked = per_taxon.join(taxa.where(F.col("rank").isNotNull()).select("taxon_id", "rank"), "taxon_id")
    return ranked.groupBy("rank").agg(F.sum("sighting_count").cast("bigint").alias("sighting_count"))


RANK_COUNTS_SQL = """SELECT t.rank, count(*) AS sighting_count FROM sightings s JOIN taxa t ON t.taxon_id = s.taxon_id
WHERE t.rank IS NOT NULL AND {scope} GROUP BY 1"""


def rank_counts_job(spark: SparkSession, path: str, scope: Scope | None = None) -> DataFrame:
    return rank_counts(tb.sightings(spark, path), tb.taxa(spark, path), scope)


def research_grade_pct(sightings: DataFrame, taxa: DataFrame | None = None, scope: Scope | None = None,
                       denominator: str = "all") -> DataFrame:
    """100 * research rows / rows (``'all'``) or / graded rows (``'graded'``), 1 decimal."""
    if denominator not in ("all", "graded"):
        raise ValueError("denominator must be 'all' or 'graded'")
    df = apply_scope(sightings, taxa, scope)
    den = F.count(F.lit(1)) if denominator == "all" else F.count("quality_grade")
    agg = df.agg(F.count_if(F.col("quality_grade") == "research").alias("n"), den.alias("d"))
    return agg.select(pct_half_up(F.col("n"), F.col("d"), 1, 4).alias("value"))


RESEARCH_GRADE_PCT_SQL = """SELECT CASE WHEN d > 0 THEN CAST(((2000 * n + d) // (2 * d)) / 10.0 AS DECIMAL(4,1)) END AS value
FROM (SELECT count(*) FILTER (WHERE s.quality_grade = 'research') AS n, count(*) AS d FROM sightings s WHERE {scope})"""


def research_grade_pct_job(spark: SparkSession, path: str, scope: Scope | None = None,
                           denominator: str = "all") -> DataFrame:
    return research_grade_pct(tb.sightings(spark, path), tb.taxa(spark, path), scope, denominator)


def seasonality(sightings: DataFrame, taxa: DataFrame | None = None, scope: Scope | None = None) -> DataFrame:
    """Sightings per month of the year (1-12) with its English abbreviation."""
    df = apply_scope(sightings, taxa, scope).where(F.col("observed_on").isNotNull())
    per_month = df.groupBy(F.month("observed_on").alias("month_num")).agg(F.count(F.lit(1)).alias("sighting_count"))
    return per_month.select(F.col("month_num").cast("int"), month_label(F.col("month_num")).alias("label"),
                            "sighting_count")


SEASONALITY_SQL = """SELECT CAST(month(s.observed_on) AS INTEGER) AS month_num, strftime(min(s.observed_on), '%b') AS label,
count(*) AS sighting_count FROM sightings s WHERE s.observed_on IS NOT NULL AND {scope} GROUP BY 1"""


def seasonality_job(spark: SparkSession, path: str, scope: Scope | None = None) -> DataFrame:
    return seasonality(tb.sightings(spark, path), tb.taxa(spark, path), scope)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Sorted distinct non-NULL values of one column, as text."""
    return (df.select(F.col(column).cast("string").alias("value")).where(F.col("value").isNotNull())
            .distinct().orderBy("value"))


DISTINCT_VALUES_SQL = """SELECT DISTINCT CAST({column} AS VARCHAR) AS value FROM {table}
WHERE {column} IS NOT NULL ORDER BY 1"""


def distinct_values_job(spark: SparkSession, path: str, table: str = "sightings",
                        column: str = "quality_grade") -> DataFrame:
    return distinct_values(tb.read_table(spark, path, table), column)
