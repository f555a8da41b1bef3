"""Counts, species lists and photo reports against DuckDB over the same tables."""

from __future__ import annotations

import pytest

from sightline.operators import counts, photos, species
from sightline.operators.scope import Scope, render, scoped_sightings_job, SCOPED_SIGHTINGS_SQL
from tests.compare import assert_matches_sql, rows_of

SCOPES = [
    None,
    Scope(box=(-30.0, 30.0, -60.0, 60.0), grades=("research", "needs_id")),
    Scope(start="2015-01-01", end="2020-12-31", roots=(20978,)),
    Scope(roots=(20979, 85553), grades=("research",)),
    Scope(observer_id=1),
    Scope(roots=(0,)),
]


@pytest.mark.parametrize("scope", SCOPES)
def test_scoped_sightings(spark, sf001, duck, scope):
    assert_matches_sql(scoped_sightings_job(spark, sf001, scope), duck, render(SCOPED_SIGHTINGS_SQL, scope))


@pytest.mark.parametrize("scope", SCOPES)
def test_monthly_and_grades(spark, sf001, duck, scope):
    assert_matches_sql(counts.monthly_counts_job(spark, sf001, scope), duck, render(counts.MONTHLY_COUNTS_SQL, scope))
    assert_matches_sql(counts.quality_grade_counts_job(spark, sf001, scope), duck,
                       render(counts.QUALITY_GRADE_COUNTS_SQL, scope))
    assert_matches_sql(counts.rank_counts_job(spark, sf001, scope), duck, render(counts.RANK_COUNTS_SQL, scope))
    assert_matches_sql(counts.research_grade_pct_job(spark, sf001, scope), duck,
                       render(counts.RESEARCH_GRADE_PCT_SQL, scope))
    assert_matches_sql(counts.seasonality_job(spark, sf001, scope), duck, render(counts.SEASONALITY_SQL, scope))


def test_plain_counts(spark, sf001, duck):
    assert_matches_sql(counts.table_counts_job(spark, sf001), duck, counts.TABLE_COUNTS_SQL)
    assert_matches_sql(counts.taxon_counts_job(spark, sf001), duck, counts.TAXON_COUNTS_SQL)
    assert_matches_sql(counts.observer_counts_job(spark, sf001), duck, counts.OBSERVER_COUNTS_SQL)
    assert_matches_sql(counts.distinct_values_job(spark, sf001), duck,
                       counts.DISTINCT_VALUES_SQL.format(table="sightings", column="quality_grade"), ordered=True)
    assert_matches_sql(counts.distinct_values_job(spark, sf001, "taxa", "rank"), duck,
                       counts.DISTINCT_VALUES_SQL.format(table="taxa", column="rank"), ordered=True)


def test_research_share_denominators(spark):
    rows = [("a", "research"), ("b", "casual"), ("c", None)]
    df = spark.createDataFrame(rows, "sighting_uuid string, quality_grade string")
    assert float(rows_of(counts.research_grade_pct(df))[0][0]) == 33.3
    assert float(rows_of(counts.research_grade_pct(df, denominator="graded"))[0][0]) == 50.0
    empty = df.where("false")
    assert rows_of(counts.research_grade_pct(empty)) == [(None,)]


def test_photo_reports(spark, sf001, duck):
    assert_matches_sql(photos.dedup_photos_job(spark, sf001), duck, photos.DEDUP_PHOTOS_SQL)
    assert_matches_sql(photos.photo_urls_job(spark, sf001), duck, photos.PHOTO_URLS_SQL)
    assert_matches_sql(photos.photo_license_counts_job(spark, sf001), duck, photos.PHOTO_LICENSE_COUNTS_SQL)
    assert_matches_sql(photos.photo_coverage_job(spark, sf001), duck, photos.PHOTO_COVERAGE_SQL)
    with pytest.raises(ValueError):
        photos.photo_urls_job(spark, sf001, size="huge")


def test_dedup_ties_null_last(spark):
    rows = [("p2", 1, "u1", None, "jpg", None, 1, 1, 0),
            ("p1", 1, "u1", 7, "png", None, 1, 1, 0),
            ("p0", 1, "u2", 7, "png", None, 1, 1, 0),
            ("p5", 2, "u9", None, None, None, None, None, None),
            ("p5", 2, "u9", None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "photo_uuid string, photo_id bigint, sighting_uuid string, observer_id bigint, "
                                     "extension string, license string, width smallint, height smallint, position smallint")
    got = sorted(rows_of(photos.dedup_photos(df)), key=lambda r: r[1])
    assert got == [("p1", 1, "u1", 7, "png", None, 1, 1, 0), ("p5", 2, "u9", None, None, None, None, None, None)]


@pytest.mark.parametrize("scope", SCOPES[:4])
def test_species_lists(spark, sf001, duck, scope):
    assert_matches_sql(species.top_species_job(spark, sf001, scope), duck,
                       render(species.TOP_SPECIES_SQL, scope, k=20), ordered=True)
    assert_matches_sql(species.species_checklist_job(spark, sf001, scope), duck,
                       render(species.SPECIES_CHECKLIST_SQL, scope, k=50), ordered=True)
    assert_matches_sql(species.sightings_with_taxa_job(spark, sf001, scope), duck,
                       render(species.SIGHTINGS_WITH_TAXA_SQL, scope))
    assert_matches_sql(species.sighting_photo_counts_job(spark, sf001, scope), duck,
                       render(species.SIGHTING_PHOTO_COUNTS_SQL, scope))


def test_top_taxa(spark, sf001, duck):
    assert_matches_sql(species.top_taxa_job(spark, sf001), duck, species.TOP_TAXA_SQL, ordered=True)


def test_sighting_points_limit(spark, sf001, duck):
    full = rows_of(species.sighting_points_job(spark, sf001, limit=None))
    want = rows_of_sql = duck.execute(render(species.SIGHTING_POINTS_ALL_SQL)).fetchall()
    assert len(full) == len(rows_of_sql)
    limited = rows_of(species.sighting_points_job(spark, sf001, limit=100))
    assert len(limited) == 100
    assert set(limited) <= set(full)
    assert len(want) > 100
