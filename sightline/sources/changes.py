"""Deciding whether an import should run: changed upstream files and the row-drop guard.

Upstream publishes full copies of four files.  A file counts as changed
unless its fingerprint (ETag) is known for both the current and the previous
listing and equal.  An import may be skipped only when nothing changed and
the last run that completed or failed had completed -- a failed run is
always retried.  The guard refuses a snapshot whose sighting count falls
below a share of the last completed run's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions.frames import side_by_side
from sightline.sources import snapshot
from sightline.sources import tables as tb


def detect_changes(files: DataFrame, runs: DataFrame, run_id: int | None = None) -> DataFrame:
    """Per file listed for ``run_id`` (default: the latest listing): current and previous
    ETag, whether it changed, and whether the whole import may be skipped.

    The run id and the status of the last completed-or-failed run before it are
    control values taken to the driver (two one-row aggregates); the per-file
    comparison stays a Spark plan.
    """
    listing = files.select("import_id", "file_name", "etag").distinct()
    if run_id is None:
        run_id = listing.agg(F.max("import_id").alias("m")).first()["m"]
    if run_id is None:
        return files.sparkSession.createDataFrame(
            [], "file_name string, current_etag string, previous_etag string, changed boolean, skip boolean")
    last_status = runs.where(F.col("status").isin("completed", "failed") & (F.col("id") < int(run_id))) \
        .agg(F.max_by("status", "id").alias("s")).first()["s"]
    # Previous listing of the same file: a window per file name over its listings
    # (one row per run, so each partition is the length of the run history).
    w = Window.partitionBy("file_name").orderBy("import_id")
    current = listing.where(F.col("import_id") <= int(run_id)).withColumn("previous_etag", F.lag("etag").over(w)) \
        .where(F.col("import_id") == int(run_id))
    changed = ~F.coalesce(F.col("etag").isNotNull() & F.col("previous_etag").isNotNull()
                          & (F.col("etag") == F.col("previous_etag")), F.lit(False))
    current = current.select("file_name", F.col("etag").alias("current_etag"), "previous_etag", changed.alias("changed"))
    # The files of one listing are the upstream's handful of files, so this window is tiny.
    any_changed = F.max(F.col("changed").cast("int")).over(Window.partitionBy(F.lit(1)))
    skip = F.lit(last_status == "completed") & (any_changed == 0)
    return current.select("file_name", "current_etag", "previous_etag", "changed", skip.alias("skip"))


DETECT_CHANGES_SQL = """WITH l AS (SELECT DISTINCT import_id, file_name, etag FROM snapshot_files),
t AS (SELECT max(import_id) AS run_id FROM l),
c AS (SELECT l.file_name, l.etag AS current_etag,
        (SELECT p.etag FROM l p WHERE p.file_name = l.file_name AND p.import_id < t.run_id ORDER BY p.import_id DESC LIMIT 1) AS previous_etag
      FROM l, t WHERE l.import_id = t.run_id),
c2 AS (SELECT *, NOT coalesce(current_etag IS NOT NULL AND previous_etag IS NOT NULL AND current_etag = previous_etag, false) AS changed FROM c),
s AS (SELECT coalesce((SELECT first(status ORDER BY id DESC) FROM import_log, t WHERE status IN ('completed', 'failed') AND id < t.run_id) = 'completed', false)
             AND NOT coalesce((SELECT bool_or(changed) FROM c2), false) AS skip)
SELECT c2.file_name, c2.current_etag, c2.previous_etag, c2.changed, s.skip FROM c2, s"""


def detect_changes_job(spark: SparkSession, path: str, run_id: int | None = None) -> DataFrame:
    return detect_changes(tb.snapshot_files(spark, path), tb.import_log(spark, path), run_id)


def sighting_line_count(lines: DataFrame) -> DataFrame:
    """(new_count): non-empty data lines in sighting segments."""
    data = snapshot.data_lines(lines.where(F.col("file_name").startswith("sightings-")))
    return data.agg(F.count(F.lit(1)).alias("new_count"))


def row_drop_guard(lines: DataFrame, runs: DataFrame, pct: int = 50) -> DataFrame:
    """new_count, previous completed count, the minimum allowed and whether the snapshot passes."""
    prev = runs.where(F.col("status") == "completed").agg(F.max_by("sightings_count", "id").alias("previous_count"))
    both = side_by_side(sighting_line_count(lines), prev)
    min_allowed = F.floor(F.col("previous_count") * F.lit(100 - int(pct)) / F.lit(100)).cast("bigint")
    return both.select(F.col("new_count").cast("bigint"), F.col("previous_count").cast("bigint"),
                       min_allowed.alias("min_allowed"),
                       (F.col("previous_count").isNull() | (F.col("new_count") >= min_allowed)).alias("passed"))


ROW_DROP_GUARD_SQL = """WITH n AS (SELECT count(*) AS new_count FROM snapshot_lines
  WHERE file_name LIKE 'sightings-%' AND line_no > 1 AND regexp_replace(line, '\\r$', '') <> ''),
p AS (SELECT first(sightings_count ORDER BY id DESC) AS previous_count FROM import_log WHERE status = 'completed')
SELECT new_count, previous_count, previous_count * (100 - {pct}) // 100 AS min_allowed,
  previous_count IS NULL OR new_count >= previous_count * (100 - {pct}) // 100 AS passed FROM n, p"""


def row_drop_guard_job(spark: SparkSession, path: str, pct: int = 50) -> DataFrame:
    return row_drop_guard(tb.snapshot_lines(spark, path), tb.import_log(spark, path), pct)


def snapshot_file_history(files: DataFrame) -> DataFrame:
    """Per upstream file: listings, fingerprint changes, the last run that saw a change,
    the latest fingerprint and modification time.  A listing counts as a change
    unless its ETag is known and equal to the previous listing's (the first listing
    of a file is a change)."""
    listing = files.select("import_id", "file_name", "etag", "last_modified").distinct()
    w = Window.partitionBy("file_name").orderBy("import_id")
    flagged = listing.withColumn("prev", F.lag("etag").over(w)).withColumn(
        "changed", ~F.coalesce(F.col("etag").isNotNull() & F.col("prev").isNotNull() & (F.col("etag") == F.col("prev")),
                               F.lit(False)))
    return flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if("changed").alias("changes"),
        F.max(F.when(F.col("changed"), F.col("import_id"))).alias("last_changed_run"),
        F.max_by("etag", "import_id").alias("latest_etag"), F.max("last_modified").alias("latest_modified"))


SNAPSHOT_FILE_HISTORY_SQL = """WITH l AS (SELECT DISTINCT import_id, file_name, etag, last_modified FROM snapshot_files),
f AS (SELECT *, NOT coalesce(etag IS NOT NULL AND lag(etag) OVER (PARTITION BY file_name ORDER BY import_id) IS NOT NULL
        AND etag = lag(etag) OVER (PARTITION BY file_name ORDER BY import_id), false) AS changed FROM l)
SELECT file_name, count(*) AS listings, count(*) FILTER (WHERE changed) AS changes,
  max(CASE WHEN changed THEN import_id END) AS last_changed_run, first(etag ORDER BY import_id DESC) AS latest_etag,
  max(last_modified) AS latest_modified FROM f GROUP BY file_name"""


def snapshot_file_history_job(spark: SparkSession, path: str) -> DataFrame:
    return snapshot_file_history(tb.snapshot_files(spark, path))
