"""Photo reports: de-duplication, public URLs, licences and coverage.

Photo metadata arrives with repeated ``photo_id`` values (a photo attached to a
second sighting, or exact repeats).  ``dedup_photos`` keeps one row per id as an
aggregation, not a window: the partial aggregate runs map-side, so an id that
is repeated millions of times is combined before the shuffle instead of
landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.frames import side_by_side
from sightline.functions.numeric import pct_half_up
from sightline.sources import tables as tb

PHOTO_COLUMNS = ("photo_uuid", "photo_id", "sighting_uuid", "observer_id", "extension",
                 "license", "width", "height", "position")
# Tie-break order after the smallest sighting_uuid; NULLs sort last.
_TIE_BREAK = ("photo_uuid", "observer_id", "extension", "license", "width", "height", "position")

PHOTO_SIZES = ("square", "small", "medium", "large", "original")


def dedup_photos(photos: DataFrame) -> DataFrame:
    """One row per photo_id: the row with the smallest sighting_uuid, then the least
    photo_uuid, observer_id, extension, license, width, height, position (NULLs last)."""
    fields = [F.col("sighting_uuid").alias("k0")]
    for i, name in enumerate(_TIE_BREAK, start=1):
        fields.append(F.col(name).isNull().alias(f"n{i}"))
        fields.append(F.col(name).alias(f"k{i}"))
    best = photos.groupBy("photo_id").agg(F.min(F.struct(*fields)).alias("best"))
    return best.select(
        F.col("best.k1").alias("photo_uuid"),
        F.col("photo_id"),
        F.col("best.k0").alias("sighting_uuid"),
        *[F.col(f"best.k{i}").alias(name) for i, name in enumerate(_TIE_BREAK, start=1) if name != "photo_uuid"],
    ).select(*PHOTO_COLUMNS)


def kept_licenses(photos: DataFrame) -> DataFrame:
    """license of each row that ``dedup_photos`` keeps.

    The rows of a photo mostly agree in their license, so only those that don't are compared whole.
    """
    ids = photos.groupBy("photo_id").agg(F.min("license").alias("license"), F.max("license").alias("other"),
                                         F.count("license").alias("given"), F.count(F.lit(1)).alias("n"))
    agreed = (F.col("given") == 0) | ((F.col("given") == F.col("n")) & (F.col("license") == F.col("other")))
    agreed = F.coalesce(agreed, F.lit(False))
    disputed = ids.where(~agreed).select(F.col("photo_id").alias("disputed"))
    rows = photos.join(disputed, F.col("photo_id").eqNullSafe(F.col("disputed")), "left_semi")
    return ids.where(agreed).select("license").unionAll(dedup_photos(rows).select("license"))


def photo_counts(photos: DataFrame) -> DataFrame:
    """(sighting_uuid, photo_count): distinct photo ids attached to each sighting after dedup."""
    kept = photos.groupBy("photo_id").agg(F.min("sighting_uuid").alias("sighting_uuid"))
    return kept.groupBy("sighting_uuid").agg(F.count(F.lit(1)).alias("photo_count"))


DEDUP_PHOTOS_CTE = """dedup AS (
  SELECT photo_uuid, photo_id, sighting_uuid, observer_id, extension, license, width, height, position
  FROM (SELECT *, row_number() OVER (PARTITION BY photo_id ORDER BY sighting_uuid, photo_uuid,
          observer_id NULLS LAST, extension NULLS LAST, license NULLS LAST, width NULLS LAST,
          height NULLS LAST, position NULLS LAST) AS rn FROM photos) WHERE rn = 1)"""

DEDUP_PHOTOS_SQL = "WITH " + DEDUP_PHOTOS_CTE + " SELECT * FROM dedup"


def dedup_photos_job(spark: SparkSession, path: str) -> DataFrame:
    return dedup_photos(tb.photos(spark, path))


def photo_urls(photos: DataFrame, base: str = "", size: str = "medium") -> DataFrame:
    """URL of every photo: base/photos/<photo_id>/<size>.<extension> (NULL without extension)."""
    if size not in PHOTO_SIZES:
        raise ValueError(f"size must be one of {', '.join(PHOTO_SIZES)}")
    d = dedup_photos(photos)
    url = F.concat(F.lit(base.rstrip("/") + "/photos/"), F.col("photo_id").cast("string"),
                   F.lit(f"/{size}."), F.col("extension"))
    return d.select("photo_id", "sighting_uuid", url.alias("url"))


PHOTO_URLS_SQL = ("WITH " + DEDUP_PHOTOS_CTE + " SELECT photo_id, sighting_uuid, "
                  "'/photos/' || CAST(photo_id AS VARCHAR) || '/medium.' || extension AS url FROM dedup")


def photo_urls_job(spark: SparkSession, path: str, base: str = "", size: str = "medium") -> DataFrame:
    return photo_urls(tb.photos(spark, path), base, size)


def photo_license_counts(photos: DataFrame) -> DataFrame:
    """Photos per non-NULL license, after dedup."""
    return (dedup_photos(photos).where(F.col("license").isNotNull())
            .groupBy("license").agg(F.count(F.lit(1)).alias("total")))


PHOTO_LICENSE_COUNTS_SQL = ("WITH " + DEDUP_PHOTOS_CTE + " SELECT license, count(*) AS total FROM dedup "
                            "WHERE license IS NOT NULL GROUP BY license")


def photo_license_counts_job(spark: SparkSession, path: str) -> DataFrame:
    return photo_license_counts(tb.photos(spark, path))


def photo_coverage(sightings: DataFrame, photos: DataFrame) -> DataFrame:
    """100 * distinct photographed sighting_uuid / sighting rows, 1 decimal; orphans count."""
    photographed = photos.agg(F.count_distinct("sighting_uuid").alias("n"))
    rows = sightings.agg(F.count(F.lit(1)).alias("d"))
    return side_by_side(photographed, rows).select(pct_half_up(F.col("n"), F.col("d"), 1, 10).alias("value"))


PHOTO_COVERAGE_SQL = """SELECT CASE WHEN d > 0 THEN CAST(((2000 * n + d) // (2 * d)) / 10.0 AS DECIMAL(10,1)) END AS value
FROM (SELECT count(DISTINCT sighting_uuid) AS n FROM photos), (SELECT count(*) AS d FROM sightings)"""


def photo_coverage_job(spark: SparkSession, path: str) -> DataFrame:
    return photo_coverage(tb.sightings(spark, path), tb.photos(spark, path))


# Longest side in pixels up to which a photo belongs to a size class.
SIZE_CLASSES = {"square": 75, "small": 240, "medium": 500, "large": 1024}


def photo_dimension_stats(photos: DataFrame) -> DataFrame:
    """Photos per size class and file extension, each photo id once."""
    side = F.greatest("width", "height")
    size = F.when(F.col("width").isNull() | F.col("height").isNull() | (F.least("width", "height") <= 0), "unknown")
    for name, most in SIZE_CLASSES.items():
        size = size.when(side <= most, name)
    return dedup_photos(photos).groupBy(size.otherwise("original").alias("size_class"), "extension").agg(F.count("*").alias("photos"))


PHOTO_DIMENSION_STATS_SQL = "WITH " + DEDUP_PHOTOS_CTE + """ SELECT CASE WHEN least(width, height) > 0 AND width IS NOT NULL AND height IS NOT NULL
  THEN CASE WHEN width <= 75 AND height <= 75 THEN 'square' WHEN width <= 240 AND height <= 240 THEN 'small'
    WHEN width <= 500 AND height <= 500 THEN 'medium' WHEN width <= 1024 AND height <= 1024 THEN 'large' ELSE 'original' END
  ELSE 'unknown' END AS size_class, extension, count(*) AS photos FROM dedup GROUP BY ALL"""


def photo_dimension_stats_job(spark: SparkSession, path: str) -> DataFrame:
    return photo_dimension_stats(tb.photos(spark, path))
