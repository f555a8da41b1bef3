"""Species lists and sighting listings joined to names, logins and photo counts.

``top_species`` is the headline regional query: which species names are most
observed in a box, time window, grade set and taxon subtree.  The plan is
scope filter (pushed into the scan) -> count per taxon_id (partial aggregate,
so a popular taxon is combined map-side) -> join to the species-rank slice of
the taxonomy -> sum per name -> top-k (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators.counts import counts_per_taxon, scoped_counts_per_taxon
from sightline.operators.photos import DEDUP_PHOTOS_CTE, photo_counts
from sightline.operators.scope import Scope, apply_scope
from sightline.sources import tables as tb

SPECIES_RANK = "species"


def species_taxa(taxa: DataFrame) -> DataFrame:
    """(taxon_id, name) of taxa whose rank is exactly 'species'."""
    return taxa.where(F.col("rank") == SPECIES_RANK).select("taxon_id", "name")


def top_species(sightings: DataFrame, taxa: DataFrame, scope: Scope | None = None, k: int | None = 20) -> DataFrame:
    """Most observed species names in scope; namesakes merge; ties broken by name."""
    per_taxon = scoped_counts_per_taxon(sightings, taxa, scope)
    named = per_taxon.join(species_taxa(taxa), "taxon_id")
    per_name = named.groupBy(F.col("name").alias("species")).agg(
        F.sum("sighting_count").cast("bigint").alias("sighting_count"))
    out = per_name.orderBy(F.col("sighting_count").desc(), F.col("species").asc_nulls_last())
    return out.limit(k) if k is not None else out


TOP_SPECIES_SQL = """SELECT t.name AS species, count(*) AS sighting_count
FROM sightings s JOIN taxa t ON t.taxon_id = s.taxon_id
WHERE t.rank = 'species' AND {scope}
GROUP BY t.name ORDER BY sighting_count DESC, species ASC NULLS LAST LIMIT {k}"""


def top_species_job(spark: SparkSession, path: str, scope: Scope | None = None, k: int | None = 20) -> DataFrame:
    return top_species(tb.sightings(spark, path), tb.taxa(spark, path), scope, k)


def top_taxa(sightings: DataFrame, taxa: DataFrame, rank: str | None = None, k: int = 20) -> DataFrame:
    """Most observed taxa, optionally of one rank; ties broken by taxon_id."""
    t = taxa.select("taxon_id", "name", "rank")
    if rank is not None:
        t = t.where(F.col("rank") == rank)
    joined = counts_per_taxon(sightings).join(t, "taxon_id").select("taxon_id", "name", "rank", "sighting_count")
    return joined.orderBy(F.col("sighting_count").desc(), F.col("taxon_id")).limit(k)


TOP_TAXA_SQL = """SELECT t.taxon_id, t.name, t.rank, count(*) AS sighting_count
FROM sightings s JOIN taxa t ON t.taxon_id = s.taxon_id GROUP BY 1, 2, 3
ORDER BY sighting_count DESC, taxon_id LIMIT 20"""


def top_taxa_job(spark: SparkSession, path: str, rank: str | None = None, k: int = 20) -> DataFrame:
    return top_taxa(tb.sightings(spark, path), tb.taxa(spark, path), rank, k)


def species_checklist(sightings: DataFrame, taxa: DataFrame, photos: DataFrame, scope: Scope | None = None,
                      k: int | None = 50) -> DataFrame:
    """Per species name: distinct sightings and distinct photos attached to them.

    After de-duplication every photo_id belongs to exactly one sighting_uuid,
    so distinct photos per name is the sum of per-uuid photo counts over the
    name's distinct uuids -- no distinct count over a photo-exploded join.
    """
    scoped = apply_scope(sightings, taxa, scope).select("sighting_uuid", "taxon_id")
    pairs = scoped.join(species_taxa(taxa), "taxon_id").select("name", "sighting_uuid").distinct()
    with_photos = pairs.join(photo_counts(photos), "sighting_uuid", "left")
    out = with_photos.groupBy("name").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.coalesce(F.sum("photo_count"), F.lit(0)).cast("bigint").alias("photos"))
    out = out.orderBy(F.col("sightings").desc(), F.col("name").asc_nulls_last())
    return out.limit(k) if k is not None else out


SPECIES_CHECKLIST_SQL = "WITH " + DEDUP_PHOTOS_CTE + """,
pairs AS (SELECT DISTINCT t.name, s.sighting_uuid FROM sightings s JOIN taxa t ON t.taxon_id = s.taxon_id
          WHERE t.rank = 'species' AND {scope})
SELECT p.name, count(DISTINCT p.sighting_uuid) AS sightings, count(DISTINCT d.photo_id) AS photos
FROM pairs p LEFT JOIN dedup d ON d.sighting_uuid = p.sighting_uuid
GROUP BY p.name ORDER BY sightings DESC, name ASC NULLS LAST LIMIT {k}"""


def species_checklist_job(spark: SparkSession, path: str, scope: Scope | None = None,
                          k: int | None = 50) -> DataFrame:
    return species_checklist(tb.sightings(spark, path), tb.taxa(spark, path), tb.photos(spark, path), scope, k)


def sightings_with_taxa(sightings: DataFrame, taxa: DataFrame, scope: Scope | None = None,
                        rank: str | None = SPECIES_RANK) -> DataFrame:
    """Sightings in scope with their taxon's name and rank; unidentified rows drop out."""
    t = taxa.select("taxon_id", "name", "rank")
    if rank is not None:
        t = t.where(F.col("rank") == rank)
    return apply_scope(sightings, taxa, scope).join(t, "taxon_id").select(
        "sighting_uuid", "taxon_id", "name", "rank", "quality_grade", "observed_on", "observer_id")


SIGHTINGS_WITH_TAXA_SQL = """SELECT s.sighting_uuid, s.taxon_id, t.name, t.rank, s.quality_grade, s.observed_on, s.observer_id
FROM sightings s JOIN taxa t ON t.taxon_id = s.taxon_id WHERE t.rank = 'species' AND {scope}"""


def sightings_with_taxa_job(spark: SparkSession, path: str, scope: Scope | None = None,
                            rank: str | None = SPECIES_RANK) -> DataFrame:
    return sightings_with_taxa(tb.sightings(spark, path), tb.taxa(spark, path), scope, rank)


def sighting_points(sightings: DataFrame, taxa: DataFrame, observers: DataFrame, scope: Scope | None = None,
                    limit: int | None = 5000) -> DataFrame:
    """Located sightings in scope with taxon name, grade and login (NULL when unmatched).

    The limit is applied before the two lookups, so at most ``limit`` rows are
    joined; which rows are kept under the limit is unspecified.
    """
    located = apply_scope(sightings, taxa, scope).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    if limit is not None:
        located = located.limit(limit)
    out = (located.join(taxa.select("taxon_id", "name"), "taxon_id", "left")
           .join(observers.select("observer_id", "login"), "observer_id", "left"))
    return out.select("sighting_uuid", "latitude", "longitude", "name", "quality_grade", "login", "observed_on")


SIGHTING_POINTS_ALL_SQL = """SELECT s.sighting_uuid, s.latitude, s.longitude, t.name, s.quality_grade, o.login, s.observed_on
FROM sightings s LEFT JOIN taxa t ON t.taxon_id = s.taxon_id LEFT JOIN observers o ON o.observer_id = s.observer_id
WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL AND {scope}"""


def sighting_points_job(spark: SparkSession, path: str, scope: Scope | None = None,
                        limit: int | None = 5000) -> DataFrame:
    return sighting_points(tb.sightings(spark, path), tb.taxa(spark, path), tb.observers(spark, path), scope, limit)


def sighting_photo_counts(sightings: DataFrame, observers: DataFrame, photos: DataFrame,
                          taxa: DataFrame | None = None, scope: Scope | None = None) -> DataFrame:
    """Per sighting row with a known observer: date, coordinates, login and photo count."""
    scoped = apply_scope(sightings, taxa, scope).select(
        "sighting_uuid", "observed_on", "latitude", "longitude", "observer_id")
    with_login = scoped.join(observers.select("observer_id", "login"), "observer_id")
    out = with_login.join(photo_counts(photos), "sighting_uuid", "left")
    return out.select("sighting_uuid", "observed_on", "latitude", "longitude", "login",
                      F.coalesce(F.col("photo_count"), F.lit(0)).cast("bigint").alias("photo_count"))


SIGHTING_PHOTO_COUNTS_SQL = "WITH " + DEDUP_PHOTOS_CTE + """,
pc AS (SELECT sighting_uuid, count(DISTINCT photo_id) AS photo_count FROM dedup GROUP BY 1)
SELECT s.sighting_uuid, s.observed_on, s.latitude, s.longitude, o.login, coalesce(pc.photo_count, 0) AS photo_count
FROM sightings s JOIN observers o ON o.observer_id = s.observer_id LEFT JOIN pc ON pc.sighting_uuid = s.sighting_uuid
WHERE {scope}"""


def sighting_photo_counts_job(spark: SparkSession, path: str, scope: Scope | None = None) -> DataFrame:
    return sighting_photo_counts(tb.sightings(spark, path), tb.observers(spark, path), tb.photos(spark, path),
                                 tb.taxa(spark, path), scope)
