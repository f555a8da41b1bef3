"""The ten precomputed summaries that dashboards read, built fully or incrementally.

Every published rollup is derived from *additive state*: counts keyed by
month, grade, taxon, observer, license, or (cell, grade, taxon) at 1°, 0.5°
and 0.1°.  The seven sighting sets are one ``GROUPING SETS`` aggregate (one
scan, one shuffle; ``gid`` tells the sets apart), stored as one table that is
partitioned by ``gid``, so that a rollup reads its own set only.
Counts add and subtract, so:

* a full refresh aggregates the tables once into state, writes it, then
  derives the ten rollups from the written state plus the (small) taxonomy
  and observer tables;
* an incremental refresh (``rollup_updates``) aggregates only the rows of
  changed keys, adds them to the saved state, and derives again only what they
  touch.

State and rollups are written into one new version folder and committed in
one step, so readers never see a mix of old and new rollups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import schemas
from sightline.functions.geo import cell_index
from sightline.functions.taxonomy import DEFAULT_GROUPS, herp_flags
from sightline.operators.photos import kept_licenses
from sightline.operators.species_area import BASE_RESOLUTION, species_area_from_cells
from sightline.sources import fs, versions
from sightline.sources import tables as tb
from sightline.sources.lock import exclusive
from sightline.sources.runs import RunLog
from sightline.session import scratch_path

ROLLUPS = ("monthly_counts", "quality_grade_counts", "taxon_counts", "observer_counts", "photo_license_counts",
           "rank_counts", "density_grid", "group_density_grid", "cell_species_sets", "species_area")
# State as stored: all sighting sets in one grouping-sets table, plus licenses.
STORED_STATE = ("state_sightings", "state_license")
STATE_SCHEMA = ("month date, quality_grade string, taxon_id bigint, observer_id bigint, c1x bigint, c1y bigint, c05x bigint, "
                "c05y bigint, c01x bigint, c01y bigint, gid bigint, n bigint")
GROUP_RESOLUTION = 0.5
GROUP_NAMES = tuple(label.lower() for label, _ in DEFAULT_GROUPS)


def _weighted(df: DataFrame, keys, weight: str | None) -> DataFrame:
    w = F.col(weight) if weight else F.lit(1)
    return df.groupBy(*keys).agg(F.sum(w).cast("bigint").alias("n"))


# The sighting state tables as grouping sets of one aggregation: (name, key columns,
# columns that must be non-NULL for a row to count).
SIGHTING_SETS = (
    ("state_month", ("month",), ("month",)),
    ("state_grade", ("quality_grade",), ("quality_grade",)),
    ("state_taxon", ("taxon_id",), ("taxon_id",)),
    ("state_observer", ("observer_id",), ("observer_id",)),
    ("state_cell1", ("c1x", "c1y"), ("c1x",)),
    ("state_cell05", ("c05x", "c05y", "quality_grade", "taxon_id"), ("c05x", "taxon_id")),
    ("state_cell01", ("c01x", "c01y", "quality_grade", "taxon_id"), ("c01x", "taxon_id")),
)
# What each rollup is derived from.
SOURCES = {
    "monthly_counts": {"state_month"}, "quality_grade_counts": {"state_grade"}, "taxon_counts": {"state_taxon", "taxa"},
    "observer_counts": {"state_observer", "observers"}, "photo_license_counts": {"state_license"},
    "rank_counts": {"state_taxon", "taxa"}, "density_grid": {"state_cell1"}, "group_density_grid": {"state_cell05", "taxa"},
    "cell_species_sets": {"state_cell01", "taxa"}, "species_area": {"state_cell01", "taxa"},
}
_SET_COLUMNS = ("month", "quality_grade", "taxon_id", "observer_id", "c1x", "c1y", "c05x", "c05y", "c01x", "c01y")
_RENAME = {"c1x": "cell_x", "c1y": "cell_y", "c05x": "cell_x", "c05y": "cell_y", "c01x": "cell_x", "c01y": "cell_y"}


def grouping_id(keys) -> int:
    """Spark's grouping_id for a set: one bit per grouping column, set when it is aggregated away."""
    gid = 0
    for col in _SET_COLUMNS:
        gid = (gid << 1) | (0 if col in keys else 1)
    return gid


def combined_sighting_state(sightings: DataFrame, weight: str | None = None) -> DataFrame:
    """All sighting state tables from one scan and one shuffle: a grouping-sets
    aggregate whose rows carry ``gid`` (which set) and ``n`` (weighted count)."""
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()

    def cell(coord: str, r: float):
        return F.when(located, cell_index(F.col(coord), r))

    base = sightings.select(
        F.trunc("observed_on", "month").alias("month"), "quality_grade", "taxon_id", "observer_id",
        cell("longitude", 1.0).alias("c1x"), cell("latitude", 1.0).alias("c1y"),
        cell("longitude", 0.5).alias("c05x"), cell("latitude", 0.5).alias("c05y"),
        cell("longitude", 0.1).alias("c01x"), cell("latitude", 0.1).alias("c01y"),
        (F.col(weight) if weight else F.lit(1)).cast("bigint").alias("_w"))
    sets = [[F.col(c) for c in keys] for _, keys, _ in SIGHTING_SETS]
    return base.groupingSets(sets, *[F.col(c) for c in _SET_COLUMNS]).agg(
        F.grouping_id().alias("gid"), F.sum("_w").cast("bigint").alias("n"))


def split_sighting_state(combined: DataFrame) -> dict[str, DataFrame]:
    """The state tables of a combined grouping-sets aggregate."""
    out = {}
    for name, keys, required in SIGHTING_SETS:
        cond = F.col("gid") == F.lit(grouping_id(keys))
        for c in required:
            cond = cond & F.col(c).isNotNull()
        out[name] = combined.where(cond).select(*[F.col(k).alias(_RENAME.get(k, k)) for k in keys], "n")
    return out


def state_from_licenses(licenses: DataFrame, weight: str | None = None) -> DataFrame:
    """Photos per license (each row weighted by ``weight``, default 1)."""
    return _weighted(licenses.where(F.col("license").isNotNull()), ["license"], weight)


def build_state(sightings: DataFrame, photos: DataFrame) -> dict[str, DataFrame]:
    """The stored state of full tables: one grouping-sets aggregate of sightings, one of photos."""
    return {"state_sightings": combined_sighting_state(sightings),
            "state_license": state_from_licenses(kept_licenses(photos))}


def split_state(stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The individual state tables of stored state (filters of the combined table)."""
    out = split_sighting_state(stored["state_sightings"])
    out["state_license"] = stored["state_license"].select("license", "n")
    return out


def has_state(locations: dict[str, str]) -> bool:
    """Whether a version's rollups were built, and with them the state to update them from."""
    return all(name in locations for name in STORED_STATE)


def read_sighting_state(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(STATE_SCHEMA).parquet(location)


def read_state(spark: SparkSession, locations: dict[str, str]) -> dict[str, DataFrame]:
    return {"state_sightings": read_sighting_state(spark, locations["state_sightings"]),
            "state_license": spark.read.parquet(locations["state_license"])}


def write_state(state: dict[str, DataFrame], folder: str) -> dict[str, str]:
    return versions.write_version(state, folder, partitioned={"state_sightings": "gid"})


def in_cells(rows: DataFrame, cells: DataFrame | None, scale: float, how: str = "left_semi") -> DataFrame:
    """rows (cell_x, cell_y, ...) in the given cells (scale_deg, cell_x, cell_y), or in
    none of them with how="left_anti"; all rows without cells."""
    if cells is None:
        return rows
    return rows.join(cells.where(F.col("scale_deg") == scale).select("cell_x", "cell_y"), ["cell_x", "cell_y"], how)


def publish_from_state(stored: dict[str, DataFrame], taxa: DataFrame, observers: DataFrame,
                       cells: DataFrame | None = None) -> dict[str, DataFrame]:
    """The ten rollups, each with exactly the columns of its report (from stored state).

    With cells (scale_deg, cell_x, cell_y), the rollups of species and groups by cell
    cover these only.
    """
    state = split_state(stored)
    t = taxa.select("taxon_id", "name", "rank")
    herps = herp_flags(taxa)
    taxon_counts = state["state_taxon"].join(t, "taxon_id").select(
        "taxon_id", "name", "rank", F.col("n").alias("sighting_count"))
    species_base = state["state_cell01"].join(herps.where(F.col("rank") == "species").drop("rank", "name"), "taxon_id")
    names = [g for g in GROUP_NAMES]
    cell_sets = in_cells(species_base, cells, BASE_RESOLUTION).groupBy("cell_x", "cell_y", "quality_grade").agg(
        F.sort_array(F.collect_list("taxon_id")).alias("taxon_ids"),
        *[F.sort_array(F.collect_list(F.when(F.col("in_" + n), F.col("taxon_id")))).alias(f"{n}_taxa") for n in names],
        F.sum("n").cast("bigint").alias("sighting_count"))
    g05 = in_cells(state["state_cell05"], cells, GROUP_RESOLUTION).join(herps.select("taxon_id"), "taxon_id", "left_semi") \
        .groupBy("cell_x", "cell_y", "quality_grade").agg(F.sum("n").cast("bigint").alias("sighting_count"))
    return {
        "monthly_counts": state["state_month"].select("month", F.col("n").alias("sighting_count")),
        "quality_grade_counts": state["state_grade"].select("quality_grade", F.col("n").alias("total")),
        "taxon_counts": taxon_counts,
        "observer_counts": state["state_observer"].join(observers.select("observer_id", "login", "name"), "observer_id")
        .select("observer_id", "login", "name", F.col("n").alias("sighting_count")),
        "photo_license_counts": state["state_license"].select("license", F.col("n").alias("total")),
        "rank_counts": state["state_taxon"].join(taxa.where(F.col("rank").isNotNull()).select("taxon_id", "rank"), "taxon_id")
        .groupBy("rank").agg(F.sum("n").cast("bigint").alias("sighting_count")),
        "density_grid": state["state_cell1"].select(
            "cell_x", "cell_y", (F.col("cell_y") * F.lit(1.0)).alias("latitude"),
            (F.col("cell_x") * F.lit(1.0)).alias("longitude"), F.col("n").alias("sighting_count")),
        "group_density_grid": g05.select("cell_x", "cell_y", (F.col("cell_y") * F.lit(0.5)).alias("latitude"),
                                         (F.col("cell_x") * F.lit(0.5)).alias("longitude"), "quality_grade",
                                         "sighting_count"),
        "cell_species_sets": cell_sets,
        "species_area": species_area_from_cells(species_base, cells=cells),
    }


def build_rollups(sightings: DataFrame, photos: DataFrame, taxa: DataFrame, observers: DataFrame):
    """(state, rollups) computed from full tables."""
    state = build_state(sightings, photos)
    return state, publish_from_state(state, taxa, observers)


def empty_rollups(spark: SparkSession, with_state: bool = False) -> dict[str, DataFrame]:
    """Every rollup empty but typed (what readers see before the first build)."""
    empty = {t: spark.createDataFrame([], schemas.TABLES[t]) for t in schemas.CORE_TABLES}
    state, rollups = build_rollups(empty["sightings"], empty["photos"], empty["taxa"], empty["observers"])
    return {**state, **rollups} if with_state else rollups


def rollup_row_counts(spark: SparkSession, locations: dict[str, str], names=ROLLUPS) -> DataFrame:
    """(rollup, row_count) of written rollups, in one job."""
    parts = [spark.read.parquet(locations[n]).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("rollup"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_state_and_rollups(spark: SparkSession, folder: str, state: dict[str, DataFrame], taxa: DataFrame,
                            observers: DataFrame) -> dict[str, str]:
    """Write stored state, then derive and write the rollups from the written state
    (the expensive aggregate runs once; lineage restarts at the written files)."""
    locations = write_state(state, folder)
    locations.update(versions.write_version(publish_from_state(read_state(spark, locations), taxa, observers), folder))
    return locations


def refresh_rollups(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rebuild state and rollups from the live tables of ``warehouse`` and commit them
    as a new version that keeps everything else of the live one."""
    with exclusive(spark, warehouse) as confirm:
        live = versions.current_locations(spark, warehouse)
        tables = {t: tb.read_location(spark, live[t], t) for t in schemas.CORE_TABLES}
        token = versions.new_token()
        folder = versions.version_path(warehouse, token)
        locations = live | write_state_and_rollups(spark, folder, build_state(tables["sightings"], tables["photos"]),
                                                   tables["taxa"], tables["observers"])
        confirm()
        versions.commit(spark, warehouse, token, locations)
    return rollup_row_counts(spark, locations)


def adopt_tables(spark: SparkSession, warehouse: str, path: str) -> None:
    """Start a warehouse from stored tables in place (no copy), with their run history.
    The first version carries every rollup empty but typed, until the first build
    replaces them."""
    tables = {t: tb.table_path(path, t) for t in schemas.CORE_TABLES}
    if fs.exists(spark, tb.table_path(path, "import_stats")):
        tables["import_stats"] = tb.table_path(path, "import_stats")
    if fs.exists(spark, tb.table_path(path, "import_log")):
        RunLog(spark, warehouse).adopt(tb.import_log(spark, path))
    empty = {name: df for name, df in empty_rollups(spark).items()}
    versions.publish(spark, warehouse, empty, keep=tables)


def refresh_rollups_job(spark: SparkSession, path: str, warehouse: str | None = None) -> DataFrame:
    """Rollups of the snapshot at ``path``, saved into ``warehouse`` (a new scratch one by default)."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    if not versions.current_locations(spark, warehouse):
        adopt_tables(spark, warehouse, path)
    return refresh_rollups(spark, warehouse)
