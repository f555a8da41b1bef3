"""Declared schemas of the stored tables and of the raw snapshot files.

Nothing is inferred: each table has a fixed column order, which is also the
column order of its tab-separated snapshot file.
"""

from __future__ import annotations

from pyspark.sql import types as T

SIGHTINGS = T.StructType([
    T.StructField("sighting_uuid", T.StringType(), False),
    T.StructField("observer_id", T.LongType()),
    T.StructField("latitude", T.DecimalType(15, 10)),
    T.StructField("longitude", T.DecimalType(15, 10)),
    T.StructField("positional_accuracy", T.IntegerType()),
    T.StructField("taxon_id", T.LongType()),
    T.StructField("quality_grade", T.StringType()),
    T.StructField("observed_on", T.DateType()),
    T.StructField("anomaly_score", T.DoubleType()),
])

PHOTOS = T.StructType([
    T.StructField("photo_uuid", T.StringType(), False),
    T.StructField("photo_id", T.LongType(), False),
    T.StructField("sighting_uuid", T.StringType(), False),
    T.StructField("observer_id", T.LongType()),
    T.StructField("extension", T.StringType()),
    T.StructField("license", T.StringType()),
    T.StructField("width", T.ShortType()),
    T.StructField("height", T.ShortType()),
    T.StructField("position", T.ShortType()),
])

TAXA = T.StructType([
    T.StructField("taxon_id", T.LongType(), False),
    T.StructField("ancestry", T.StringType()),
    T.StructField("rank_level", T.DoubleType()),
    T.StructField("rank", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("active", T.BooleanType()),
])

OBSERVERS = T.StructType([
    T.StructField("observer_id", T.LongType(), False),
    T.StructField("login", T.StringType()),
    T.StructField("name", T.StringType()),
])

IMPORT_LOG = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("started_at", T.TimestampType(), False),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("status", T.StringType(), False),
    T.StructField("sightings_count", T.LongType()),
    T.StructField("photos_count", T.LongType()),
    T.StructField("taxa_count", T.LongType()),
    T.StructField("observers_count", T.LongType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("duration_seconds", T.IntegerType()),
])

IMPORT_STATS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("import_id", T.LongType(), False),
    T.StructField("null_taxon_pct", T.DecimalType(5, 2)),
    T.StructField("null_location_pct", T.DecimalType(5, 2)),
    T.StructField("null_observed_on_pct", T.DecimalType(5, 2)),
    T.StructField("min_observed_on", T.DateType()),
    T.StructField("max_observed_on", T.DateType()),
    T.StructField("quality_research", T.LongType()),
    T.StructField("quality_needs_id", T.LongType()),
    T.StructField("quality_casual", T.LongType()),
    T.StructField("bbox_min_lat", T.DecimalType(15, 10)),
    T.StructField("bbox_max_lat", T.DecimalType(15, 10)),
    T.StructField("bbox_min_lon", T.DecimalType(15, 10)),
    T.StructField("bbox_max_lon", T.DecimalType(15, 10)),
    T.StructField("created_at", T.TimestampType(), False),
])

SNAPSHOT_FILES = T.StructType([
    T.StructField("import_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("etag", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("last_modified", T.TimestampType()),
])

SNAPSHOT_LINES = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

TABLES = {
    "sightings": SIGHTINGS,
    "photos": PHOTOS,
    "taxa": TAXA,
    "observers": OBSERVERS,
    "import_log": IMPORT_LOG,
    "import_stats": IMPORT_STATS,
    "snapshot_files": SNAPSHOT_FILES,
    "snapshot_lines": SNAPSHOT_LINES,
}

# The four tables a snapshot carries, with their key columns.
CORE_TABLES = ("sightings", "photos", "taxa", "observers")
KEYS = {
    "sightings": ("sighting_uuid",),
    "photos": ("photo_id",),
    "taxa": ("taxon_id",),
    "observers": ("observer_id",),
}
# Columns that may not be empty in a snapshot line.
NOT_NULL = {
    "sightings": ("sighting_uuid",),
    "photos": ("photo_uuid", "photo_id", "sighting_uuid"),
    "taxa": ("taxon_id",),
    "observers": ("observer_id",),
}
# Longest text a snapshot may carry in a column (validated at ingest).
MAX_LENGTH = {("photos", "extension"): 5}


def nullable(schema: T.StructType) -> T.StructType:
    """The same schema with every field nullable (results of outer joins)."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
