"""Grids, herp group reports and species-area tables against DuckDB and hand cases."""

from __future__ import annotations

import datetime as dt

import pytest

from sightline.functions.geo import box_area_km2, cell_index
from sightline.operators import grid, groups
from sightline.operators.scope import Scope, render
from tests.compare import assert_matches_sql, rows_of, duck_rows


@pytest.mark.parametrize("r", [1.0, 0.1, 5.0])
def test_grid_reports(spark, sf001, duck, r):
    assert_matches_sql(grid.density_grid_job(spark, sf001, r), duck, grid.DENSITY_GRID_SQL.format(r=r))
    assert_matches_sql(grid.grid_summary_job(spark, sf001, r), duck, grid.GRID_SUMMARY_SQL.format(r=r))
    assert_matches_sql(grid.cell_areas_job(spark, sf001, r), duck, grid.CELL_AREAS_SQL.format(r=r))
    assert_matches_sql(grid.ranked_hotspots_job(spark, sf001, r), duck, grid.RANKED_HOTSPOTS_SQL.format(r=r, k=50),
                       ordered=True)
    assert_matches_sql(grid.top_cells_job(spark, sf001, r), duck, grid.TOP_CELLS_SQL.format(r=r, k=100), ordered=True)


def test_grid_counts_sum_to_located_rows(spark, sf001, duck):
    total = sum(r[4] for r in rows_of(grid.density_grid_job(spark, sf001, 0.5)))
    want = duck_rows(duck, "SELECT count(*) FROM sightings WHERE latitude IS NOT NULL AND longitude IS NOT NULL")[0][0]
    assert total == want


def test_histogram_edges(spark):
    """One cell for each count, at the edges of the buckets."""
    counts = (1, 9, 10, 99, 100, 999, 1000, 9999, 10_000, 99_999, 100_000)
    sightings = spark.createDataFrame([(float(i), n) for i, n in enumerate(counts)], "latitude double, n int") \
        .selectExpr("latitude", "0D longitude", "explode(sequence(1, n)) one")
    assert sorted(rows_of(grid.grid_histogram(sightings))) == [
        (1, "1-9", 2), (2, "10-99", 2), (3, "100-999", 2), (4, "1K-9.9K", 2), (5, "10K-99K", 2), (6, "100K+", 1)]


def test_snapping_ties_to_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-0.4,), (35.55,)], "v double")
    got = [r[0] for r in rows_of(df.select(cell_index(df.v, 1.0)))]
    assert got == [0, 2, 2, 0, 36]
    assert rows_of(spark.createDataFrame([(35.55,)], "v double").selectExpr("cast(rint(v / 0.1) as bigint)"))[0][0] == 355


def test_cell_area_known_value(spark):
    df = spark.createDataFrame([(36.0, 10.0), (89.6, 0.0), (0.0, 179.9)], "lat double, lon double")
    got = [r[0] for r in rows_of(df.select(box_area_km2(df.lat, df.lon, 0.1)))]
    assert got[0] == pytest.approx(100.04, abs=0.005)
    assert got[1] < got[0]
    clipped = rows_of(df.select(box_area_km2(df.lat, df.lon, 1.6)))
    assert clipped[1][0] > 0 and clipped[2][0] > 0


def test_empty_grid_summary(spark, sf001):
    empty = spark.read.parquet(f"{sf001}/sightings.parquet").where("false")
    assert rows_of(grid.grid_summary(empty)) == [(0, None, None, None)]


SCOPES = [None, Scope(grades=("research",)), Scope(box=(-40.0, 40.0, -100.0, 100.0), start="2012-01-01")]


@pytest.mark.parametrize("scope", SCOPES)
def test_group_reports(spark, sf001, duck, scope):
    assert_matches_sql(groups.group_totals_job(spark, sf001, scope), duck, render(groups.GROUP_TOTALS_SQL, scope))
    assert_matches_sql(groups.group_monthly_job(spark, sf001, scope), duck, render(groups.GROUP_MONTHLY_SQL, scope))
    assert_matches_sql(groups.species_richness_job(spark, sf001, scope), duck,
                       render(groups.SPECIES_RICHNESS_SQL, scope))


def test_group_fixed_reports(spark, sf001, duck):
    assert_matches_sql(groups.group_seasonality_job(spark, sf001), duck, groups.GROUP_SEASONALITY_SQL)
    assert_matches_sql(groups.cumulative_species_by_group_job(spark, sf001), duck,
                       groups.CUMULATIVE_SPECIES_BY_GROUP_SQL.format(**groups.EXAMPLE_PERIOD), ordered=True)
    assert_matches_sql(groups.group_density_grid_job(spark, sf001), duck, groups.GROUP_DENSITY_GRID_SQL.format(r=0.5))
    assert_matches_sql(groups.site_species_matrix_job(spark, sf001), duck,
                       groups.SITE_SPECIES_MATRIX_SQL.format(r=0.1, min_obs=5))


def test_richness_counts_unlocated_site(spark):
    taxa = spark.createDataFrame([(20978, None, "class", "Amphibia"), (5, "1/20978", "species", "Frog")],
                                 "taxon_id bigint, ancestry string, rank string, name string")
    s = spark.createDataFrame([("a", 5, 1.23, 4.56, dt.date(2020, 1, 1)), ("b", 5, None, None, None)],
                              "sighting_uuid string, taxon_id bigint, latitude double, longitude double, observed_on date") \
        .selectExpr("sighting_uuid", "taxon_id", "cast(latitude as decimal(15,10)) latitude",
                    "cast(longitude as decimal(15,10)) longitude", "observed_on")
    got = rows_of(groups.species_richness(s, taxa))
    assert got == [("Frog", "Amphibia", 2, dt.date(2020, 1, 1), dt.date(2020, 1, 1), 2)]
