"""The daily import as one Spark application.

Order of work: take the warehouse lock, log the run as ``running``, decide
from the upstream file fingerprints whether to skip, validate the raw text,
apply the row-drop guard, write the new version with all rollups and the
profile of its sightings, publish it with one commit, and log the final state.
Every failure -- including validation and the guard -- is logged as ``failed``
with a message, and the previous version stays live.

Decisions (skip, violations, guard) are single scalars brought to the driver;
all data work stays in Spark.  A stop mid-run leaves a ``running`` row in the
append-only run log and, at most, an uncommitted version folder that readers
never see; the next run marks the dead one as ``failed`` and starts afresh.

Run log and profiles are one stored history: reports and alerts over a warehouse read
what the imports wrote (``history``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import schemas
from sightline.operators.quality import PROFILE_COLUMNS, REPORT_AS_OF, alert_evaluation, profile_record, profile_sightings
from sightline.plans import rollups as rp
from sightline.plans.snapshot_load import write_snapshot
from sightline.session import scratch_path
from sightline.sources import changes, snapshot, versions
from sightline.sources import tables as tb
from sightline.sources.lock import exclusive
from sightline.sources.runs import RunLog, RunState


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def stored_profiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """The data profiles of the live version, as an import_stats table."""
    live = versions.current_locations(spark, warehouse)
    if "import_stats" not in live:
        return spark.createDataFrame([], schemas.IMPORT_STATS)
    return tb.read_location(spark, live["import_stats"], "import_stats")


def history(spark: SparkSession, warehouse: str) -> tuple[DataFrame, DataFrame]:
    """The import runs and data profiles of a warehouse, for run reports and alerts."""
    return RunLog(spark, warehouse).read(), stored_profiles(spark, warehouse)


def with_profile(stats: DataFrame, sightings: DataFrame, run_id: int) -> DataFrame:
    """stats and, under the next id, the profile of the sightings that a run loaded."""
    stats = tb.typed(stats, "import_stats")
    next_id = int(stats.agg(F.max("id")).first()[0] or 0) + 1
    return stats.unionByName(profile_record(profile_sightings(sightings), next_id, run_id))


def nightly_import(spark: SparkSession, warehouse: str, lines: DataFrame, files: DataFrame, pct: int = 50,
                   clock: Callable[[], dt.datetime] = _now) -> DataFrame:
    """Run one import into ``warehouse``; returns the run's final import_log row."""
    warehouse = warehouse.rstrip("/")
    with exclusive(spark, warehouse) as confirm:
        log = RunLog(spark, warehouse)
        log.close_dead(clock(), adopted=False)
        prior = log.read()
        run_id, started = log.next_id(), clock()
        log.append(RunState(id=run_id, status="running", started_at=started))
        log.append(_run(spark, warehouse, lines, files, prior, pct, run_id, started, clock, confirm))
        return log.read().where(F.col("id") == run_id)


def _run(spark, warehouse, lines, files, prior, pct, run_id, started, clock, confirm) -> RunState:
    def finished(status, error=None, counts=None, skipped=False) -> RunState:
        end = started if skipped else clock()
        c = counts or {}
        return RunState(id=run_id, status=status, started_at=started, finished_at=end,
                        sightings_count=c.get("sightings"), photos_count=c.get("photos"),
                        taxa_count=c.get("taxa"), observers_count=c.get("observers"), error_message=error,
                        duration_seconds=0 if skipped else int((end - started).total_seconds()))

    try:
        decision = changes.detect_changes(files, prior).agg(F.max(F.col("skip").cast("int")).alias("s")).first()
        if decision is not None and decision["s"] == 1:
            return finished("skipped", skipped=True)
        bad = snapshot.validate_snapshot(lines).agg(
            F.coalesce(F.sum("violations"), F.lit(0)).alias("v"), F.count_distinct("file_name").alias("f")).first()
        if bad["v"] > 0:
            return finished("failed", f"validation failed: {bad['v']} violations in {bad['f']} segments")
        guard = changes.row_drop_guard(lines, prior, pct).first()
        if not guard["passed"]:
            return finished("failed", f"row-drop guard: {guard['new_count']} sightings below the minimum "
                                      f"{guard['min_allowed']} (previous {guard['previous_count']})")
        live = versions.current_locations(spark, warehouse)
        stats = stored_profiles(spark, warehouse)
        locations = write_snapshot(spark, warehouse, lines, incremental_from=live if rp.has_state(live) else None, confirm=confirm,
                                   import_stats=lambda sightings: with_profile(stats, sightings, run_id))
        counts = {r["table_name"]: int(r["rows_loaded"])
                  for r in spark.read.parquet(locations["load_summary"]).collect()}
        return finished("completed", counts=counts)
    except Exception as exc:  # every failure is logged, the live version stays as it was
        return finished("failed", f"{type(exc).__name__}: {exc}".strip())


def monitored_import(spark: SparkSession, warehouse: str, lines: DataFrame, files: DataFrame, pct: int = 50,
                     as_of: dt.datetime | None = None) -> DataFrame:
    """Run one import, then evaluate every alert over the history that now includes it.

    With as_of the run starts and finishes at that time, and alerts are judged then.
    """
    nightly_import(spark, warehouse, lines, files, pct, (lambda: as_of) if as_of else _now)
    return alert_evaluation(*history(spark, warehouse), as_of or _now())


def profile_live(spark: SparkSession, warehouse: str) -> DataFrame:
    """Profile the live sightings, store the profile under the latest run, and read it back."""
    with exclusive(spark, warehouse) as confirm:
        live = versions.current_locations(spark, warehouse)
        sightings = tb.read_location(spark, live["sightings"], "sightings")
        run_id = RunLog(spark, warehouse).next_id() - 1
        stats = with_profile(stored_profiles(spark, warehouse), sightings, run_id)
        versions.publish(spark, warehouse, {"import_stats": stats.coalesce(1)}, keep=live, confirm=confirm)
    return stored_profiles(spark, warehouse).orderBy(F.col("id").desc()).limit(1).select(*PROFILE_COLUMNS)


def recover_imports(spark: SparkSession, warehouse: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Clean up after imports that died; returns the run log afterwards.

    Takes over an expired lock, which keeps a run that only paused from publishing, and
    marks every run that never ended as failed.  A living run's lock stops it before any
    change.  ``versions.unpublished`` lists the folders that dead runs left behind.
    """
    with exclusive(spark, warehouse):
        log = RunLog(spark, warehouse)
        log.close_dead(as_of or _now())
        return log.read()


def adopted(spark: SparkSession, path: str) -> str:
    """A new scratch warehouse over the stored tables and the run history of ``path``."""
    warehouse = scratch_path(spark, "warehouse")
    rp.adopt_tables(spark, warehouse, path)
    return warehouse


def nightly_import_job(spark: SparkSession, path: str, warehouse: str | None = None) -> DataFrame:
    """Import the raw snapshot of ``path`` on top of its stored tables and run history
    (adopted in place into a scratch warehouse by default)."""
    return nightly_import(spark, warehouse or adopted(spark, path), tb.snapshot_lines(spark, path), tb.snapshot_files(spark, path))


def monitored_import_job(spark: SparkSession, path: str, warehouse: str | None = None, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """The alerts after importing the raw snapshot of ``path`` at as_of."""
    return monitored_import(spark, warehouse or adopted(spark, path), tb.snapshot_lines(spark, path), tb.snapshot_files(spark, path), as_of=as_of)


def profile_sightings_job(spark: SparkSession, path: str, warehouse: str | None = None) -> DataFrame:
    return profile_live(spark, warehouse or adopted(spark, path))


def recover_imports_job(spark: SparkSession, path: str, warehouse: str | None = None, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return recover_imports(spark, warehouse or adopted(spark, path), as_of)
