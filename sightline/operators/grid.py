"""Density grids: sightings per cell at a chosen resolution, and reports on them.

A point's cell is the nearest multiple of the resolution,
``rint(coordinate / r)`` on doubles (ties to even), kept as an integer pair so
grouping never sees a ``-0.0``.  The grid is one partial + final hash
aggregate; a very dense cell is combined map-side before the shuffle.
Reports on a grid (summary, histogram, top cells) read the small aggregated
grid, so the grid can be computed once and reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions.geo import box_area_km2, box_area_sql, cell_index
from sightline.functions.frames import side_by_side
from sightline.functions.numeric import exact_median
from sightline.sources import tables as tb

RESOLUTIONS = (0.1, 0.5, 1.0, 2.0, 5.0)
# Cell-count buckets (order, label, upper bound exclusive).
GRID_BUCKETS = ((1, "1-9", 10), (2, "10-99", 100), (3, "100-999", 1000), (4, "1K-9.9K", 10000),
                (5, "10K-99K", 100000), (6, "100K+", None))


def located(sightings: DataFrame) -> DataFrame:
    return sightings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def grid_counts(sightings: DataFrame, resolution: float = 1.0) -> DataFrame:
    """(cell_x, cell_y, sighting_count) over located rows, repeats included."""
    cells = located(sightings).select(cell_index(F.col("longitude"), resolution).alias("cell_x"),
                                      cell_index(F.col("latitude"), resolution).alias("cell_y"))
    return cells.groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("sighting_count"))


def _cell_sql(col: str, r: float) -> str:
    return f"CAST(round_even(CAST({col} AS DOUBLE) / {r}, 0) AS BIGINT)"


GRID_CTE = ("g AS (SELECT " + _cell_sql("longitude", "{r}") + " AS cell_x, " + _cell_sql("latitude", "{r}")
            + " AS cell_y, count(*) AS c FROM sightings WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2)")


def density_grid(sightings: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Located sightings per cell with the cell centre."""
    r = float(resolution)
    return grid_counts(sightings, r).select(
        "cell_x", "cell_y", (F.col("cell_y") * F.lit(r)).alias("latitude"), (F.col("cell_x") * F.lit(r)).alias("longitude"),
        "sighting_count")


DENSITY_GRID_SQL = "WITH " + GRID_CTE + """ SELECT cell_x, cell_y, CAST(cell_y AS DOUBLE) * {r} AS latitude,
CAST(cell_x AS DOUBLE) * {r} AS longitude, c AS sighting_count FROM g"""


def density_grid_job(spark: SparkSession, path: str, resolution: float = 1.0) -> DataFrame:
    return density_grid(tb.sightings(spark, path), resolution)


def grid_summary(sightings: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Occupied cells, the busiest cell's count and centre label, median cell count."""
    r = float(resolution)
    grid = grid_counts(sightings, r)
    totals = grid.agg(F.count(F.lit(1)).alias("cells"), F.max("sighting_count").alias("max_count"))
    top = grid.orderBy(F.col("sighting_count").desc(), "cell_y", "cell_x").limit(1).select(
        F.concat(F.round(F.col("cell_y") * F.lit(r), 2).cast("decimal(8,2)").cast("string"), F.lit(", "),
                 F.round(F.col("cell_x") * F.lit(r), 2).cast("decimal(8,2)").cast("string")).alias("busiest"))
    med = exact_median(grid, "sighting_count").select(F.rint("median").cast("bigint").alias("median"))
    return side_by_side(totals, med, top).select("cells", "max_count", "busiest", "median")


GRID_SUMMARY_SQL = "WITH " + GRID_CTE + """,
top AS (SELECT CAST(CAST(round(CAST(cell_y AS DOUBLE) * {r}, 2) AS DECIMAL(8,2)) AS VARCHAR) || ', ' ||
               CAST(CAST(round(CAST(cell_x AS DOUBLE) * {r}, 2) AS DECIMAL(8,2)) AS VARCHAR) AS busiest
        FROM g ORDER BY c DESC, cell_y, cell_x LIMIT 1)
SELECT (SELECT count(*) FROM g) AS cells, (SELECT max(c) FROM g) AS max_count, (SELECT busiest FROM top) AS busiest,
  (SELECT CAST(round_even(median(c), 0) AS BIGINT) FROM g) AS median"""


def grid_summary_job(spark: SparkSession, path: str, resolution: float = 1.0) -> DataFrame:
    return grid_summary(tb.sightings(spark, path), resolution)


def grid_histogram(sightings: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Cells per order-of-magnitude bucket of sighting count."""
    c = F.col("sighting_count")
    order = label = None
    for o, lab, upper in reversed(GRID_BUCKETS):
        if upper is None:
            order, label = F.lit(o), F.lit(lab)
        else:
            order = F.when(c < upper, F.lit(o)).otherwise(order)
            label = F.when(c < upper, F.lit(lab)).otherwise(label)
    return grid_counts(sightings, resolution).groupBy(order.cast("int").alias("bucket_order"), label.alias("bucket")) \
        .agg(F.count(F.lit(1)).alias("cells"))


def grid_histogram_job(spark: SparkSession, path: str, resolution: float = 1.0) -> DataFrame:
    return grid_histogram(tb.sightings(spark, path), resolution)


def cell_areas(sightings: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Geodesic area in km² of every occupied cell."""
    r = float(resolution)
    return grid_counts(sightings, r).select(
        "cell_x", "cell_y",
        box_area_km2(F.col("cell_y") * F.lit(r), F.col("cell_x") * F.lit(r), r).alias("cell_area_km2"))


CELL_AREAS_SQL = "WITH " + GRID_CTE + " SELECT cell_x, cell_y, " + box_area_sql(
    "CAST(cell_y AS DOUBLE) * {r}", "CAST(cell_x AS DOUBLE) * {r}", "{r}") + " AS cell_area_km2 FROM g"


def cell_areas_job(spark: SparkSession, path: str, resolution: float = 1.0) -> DataFrame:
    return cell_areas(tb.sightings(spark, path), resolution)


def ranked_hotspots(sightings: DataFrame, resolution: float = 1.0, k: int = 50) -> DataFrame:
    """The k busiest cells with rank and centre rounded to 2 decimals."""
    r = float(resolution)
    top = grid_counts(sightings, r).orderBy(F.col("sighting_count").desc(), "cell_y", "cell_x").limit(k)
    # The window runs on at most k rows.
    w = Window.orderBy(F.col("sighting_count").desc(), "cell_y", "cell_x")
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      F.round(F.col("cell_y") * F.lit(r), 2).cast("decimal(8,2)").alias("latitude"),
                      F.round(F.col("cell_x") * F.lit(r), 2).cast("decimal(8,2)").alias("longitude"),
                      F.col("sighting_count").alias("sightings")).orderBy("rank")


RANKED_HOTSPOTS_SQL = "WITH " + GRID_CTE + """
SELECT CAST(row_number() OVER (ORDER BY c DESC, cell_y, cell_x) AS INTEGER) AS rank,
  CAST(round(CAST(cell_y AS DOUBLE) * {r}, 2) AS DECIMAL(8,2)) AS latitude,
  CAST(round(CAST(cell_x AS DOUBLE) * {r}, 2) AS DECIMAL(8,2)) AS longitude, c AS sightings
FROM g ORDER BY rank LIMIT {k}"""


def ranked_hotspots_job(spark: SparkSession, path: str, resolution: float = 1.0, k: int = 50) -> DataFrame:
    return ranked_hotspots(tb.sightings(spark, path), resolution, k)


def top_cells(sightings: DataFrame, resolution: float = 1.0, k: int = 100) -> DataFrame:
    """The k densest cells as unrounded centres with counts."""
    r = float(resolution)
    return grid_counts(sightings, r).orderBy(F.col("sighting_count").desc(), "cell_y", "cell_x").limit(k).select(
        (F.col("cell_y") * F.lit(r)).alias("latitude"), (F.col("cell_x") * F.lit(r)).alias("longitude"),
        F.col("sighting_count").alias("metric"))


TOP_CELLS_SQL = "WITH " + GRID_CTE + """
SELECT CAST(cell_y AS DOUBLE) * {r} AS latitude, CAST(cell_x AS DOUBLE) * {r} AS longitude, c AS metric
FROM g ORDER BY c DESC, cell_y, cell_x LIMIT {k}"""


def top_cells_job(spark: SparkSession, path: str, resolution: float = 1.0, k: int = 100) -> DataFrame:
    return top_cells(tb.sightings(spark, path), resolution, k)
