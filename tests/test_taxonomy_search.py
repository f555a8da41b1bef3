"""Taxonomy, search and anomaly reports: DuckDB oracles, brute force and hand cases."""

from __future__ import annotations

import math

import pytest

from sightline.functions import geo
from sightline.operators import search, taxonomy
from sightline.operators.scope import Scope, render
from tests.compare import assert_matches_sql, assert_rows_equal, duck_rows, rows_of


def test_taxon_parents_cases(spark):
    rows = [(1, None), (2, ""), (3, "48460"), (4, "48460/1/3"), (5, "48460/x/3")]
    df = spark.createDataFrame(rows, "taxon_id bigint, ancestry string")
    got = {r[0]: r[1:] for r in rows_of(taxonomy.taxon_parents(df))}
    assert got[1] == (None, (), 0)
    assert got[2] == (None, (), 0)
    assert got[3] == (48460, (48460,), 1)
    assert got[4] == (3, (48460, 1, 3), 3)
    assert got[5] == (None, None, None)


def test_taxonomy_reports(spark, sf001, duck):
    assert_matches_sql(taxonomy.taxon_group_labels_job(spark, sf001), duck, taxonomy.TAXON_GROUP_LABELS_SQL)
    assert_matches_sql(taxonomy.find_taxa_job(spark, sf001), duck,
                       taxonomy.FIND_TAXA_SQL.format(pattern=taxonomy.EXAMPLE_NAME_TEXT))
    assert_matches_sql(taxonomy.taxon_lineage_job(spark, sf001), duck,
                       taxonomy.TAXON_LINEAGE_SQL.format(target=taxonomy.EXAMPLE_TAXON), ordered=True)
    assert_matches_sql(taxonomy.taxon_children_job(spark, sf001), duck,
                       taxonomy.TAXON_CHILDREN_SQL.format(parent=taxonomy.EXAMPLE_TAXON), ordered=True)
    assert_matches_sql(taxonomy.subtree_sighting_counts_job(spark, sf001), duck, taxonomy.SUBTREE_SIGHTING_COUNTS_SQL)


@pytest.mark.parametrize("scope", [None, Scope(grades=("research",), roots=(20978,))])
@pytest.mark.parametrize("rank", ["family", "order", "genus"])
def test_ancestor_rollup(spark, sf001, duck, scope, rank):
    assert_matches_sql(taxonomy.ancestor_rollup_job(spark, sf001, scope, rank), duck,
                       render(taxonomy.ANCESTOR_ROLLUP_SQL, scope, rank=rank, k=15), ordered=True)


def test_lineage_stops_at_missing_parent(spark):
    rows = [(10, "1/2/3", "a", "species", 10.0), (3, "1/2", "b", "genus", 20.0)]
    df = spark.createDataFrame(rows, "taxon_id bigint, ancestry string, name string, rank string, rank_level double")
    got = rows_of(taxonomy.taxon_lineage(df, 10))
    assert [(r[0], r[4]) for r in got] == [(3, 1), (10, 0)]
    assert rows_of(taxonomy.taxon_lineage(df, 999)) == []


def test_children_only_of_requested_parent(spark):
    taxa = spark.createDataFrame([(5, "1/2"), (6, "1/2"), (7, "1/3"), (2, "1")], "taxon_id bigint, ancestry string") \
        .selectExpr("taxon_id", "ancestry", "'n' as name", "'species' as rank", "10.0 as rank_level")
    sightings = spark.createDataFrame([(5,), (5,), (7,)], "taxon_id bigint")
    got = rows_of(taxonomy.taxon_children(taxa, sightings, 2))
    assert [(r[0], r[4]) for r in got] == [(5, 2), (6, 0)]


def _vincenty(lat1, lon1, lat2, lon2):
    a, f = 6378137.0, 1 / 298.257223563
    b = (1 - f) * a
    L = math.radians(lon2 - lon1)
    U1, U2 = math.atan((1 - f) * math.tan(math.radians(lat1))), math.atan((1 - f) * math.tan(math.radians(lat2)))
    sU1, cU1, sU2, cU2 = math.sin(U1), math.cos(U1), math.sin(U2), math.cos(U2)
    lam = L
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(cU2 * sl, cU1 * sU2 - sU1 * cU2 * cl)
        if ss == 0:
            return 0.0
        cs = sU1 * sU2 + cU1 * cU2 * cl
        sig = math.atan2(ss, cs)
        sa = cU1 * cU2 * sl / ss
        c2a = 1 - sa * sa
        c2m = cs - 2 * sU1 * sU2 / c2a if c2a else 0.0
        C = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        prev = lam
        lam = L + (1 - C) * f * sa * (sig + C * ss * (c2m + C * cs * (-1 + 2 * c2m * c2m)))
        if abs(lam - prev) < 1e-13:
            break
    u2 = c2a * (a * a - b * b) / (b * b)
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = B * ss * (c2m + B / 4 * (cs * (-1 + 2 * c2m * c2m) - B / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))
    return b * A * (sig - ds)


def test_geodesic_known_values(spark):
    pts = [("e", 0.0, 1.0), ("w", 0.0, 179.5), ("x", 0.0, -179.5), ("same", 0.0, 0.0), ("n", 60.0, 25.0)]
    df = spark.createDataFrame(pts, "id string, latitude double, longitude double")
    got = {r[0]: r[3] for r in rows_of(geo.with_geodesic_distance(df, 0.0, 0.0))}
    assert got["e"] == pytest.approx(111319.49, abs=0.01)
    assert got["same"] == 0.0
    assert got["n"] == pytest.approx(_vincenty(0.0, 0.0, 60.0, 25.0), rel=1e-9)
    across = {r[0]: r[3] for r in rows_of(geo.with_geodesic_distance(df, 0.0, 179.5))}
    assert across["x"] == pytest.approx(111319.49, abs=0.01)


def test_sightings_near_matches_brute_force(spark, sf001, duck):
    p = search.EXAMPLE_POINT
    got = rows_of(search.sightings_near_job(spark, sf001, lim=100000))
    located = duck_rows(duck, "SELECT sighting_uuid, taxon_id, quality_grade, observed_on, "
                              "CAST(latitude AS DOUBLE), CAST(longitude AS DOUBLE) FROM sightings "
                              "WHERE latitude IS NOT NULL AND longitude IS NOT NULL")
    want = []
    for u, t, g, d, la, lo in located:
        dist = _vincenty(p["lat"], p["lon"], la, lo)
        if dist <= p["radius_km"] * 1000:
            want.append((u, t, g, d, dist))
    want.sort(key=lambda r: (r[4], r[0]))
    assert len(want) > 10
    assert_rows_equal(got, want, ordered=True, rel=1e-9, abs_tol=1e-3)
    top = rows_of(search.sightings_near_job(spark, sf001))
    assert len(top) == min(100, len(want))


def test_near_pole_and_antimeridian(spark):
    pts = [("a", 89.9, 10.0), ("b", 89.9, -170.0), ("c", -10.0, 179.99), ("d", -10.0, -179.99)]
    df = spark.createDataFrame(pts, "sighting_uuid string, latitude double, longitude double") \
        .selectExpr("sighting_uuid", "cast(latitude as decimal(15,10)) latitude",
                    "cast(longitude as decimal(15,10)) longitude", "1L taxon_id", "'r' quality_grade",
                    "current_date() observed_on")
    near_pole = {r[0] for r in rows_of(search.sightings_near(df, 89.95, 100.0, 50))}
    assert near_pole == {"a", "b"}
    across = {r[0] for r in rows_of(search.sightings_near(df, -10.0, 179.995, 5))}
    assert across == {"c", "d"}


def test_within_degrees(spark, sf001, duck):
    assert_matches_sql(search.sightings_within_degrees_job(spark, sf001), duck,
                       search.SIGHTINGS_WITHIN_DEGREES_SQL.format(**search.EXAMPLE_DEGREES))


@pytest.mark.parametrize("query", [search.EXAMPLE_SEARCH, "anura", "Goixa"])
def test_taxa_search(spark, sf001, duck, query):
    assert_matches_sql(search.taxa_search_job(spark, sf001, query), duck,
                       search.TAXA_SEARCH_SQL.format(query=query, lim=20), ordered=True)


def test_trigram_examples(spark):
    df = spark.createDataFrame([(1, "Turdus migratorius"), (2, "Turdidae"), (3, "---")], "taxon_id bigint, name string") \
        .selectExpr("*", "'species' rank", "10.0 rank_level", "true active")
    got = {r[0]: r[5] for r in rows_of(search.taxa_search(df, "turdus"))}
    assert got[1] == pytest.approx(7 / 18, rel=1e-6)
    assert got[2] == pytest.approx(4 / 12, rel=1e-6)
    assert 3 not in got
    assert rows_of(search.taxa_search(df, "!!")) == []


@pytest.fixture
def scored(spark):
    """Six made-up sightings: score, uuid, taxon, day, place."""
    rows = [(0.9, "a", 1, "2024-01-05", 10.12345, 20.0), (0.5, "b", 1, "2024-01-06", 1.0, 2.0), (0.1, "c", 2, "2024-02-01", None, 2.0),
            (None, "d", 2, "2024-02-01", 1.0, 2.0), (0.7, "e", 3, None, 3.0, 4.0), (0.9, "f", None, "2024-02-02", 5.0, 6.0)]
    return spark.createDataFrame(rows, "anomaly_score double, sighting_uuid string, taxon_id bigint, day string, lat double, lon double").selectExpr(
        "sighting_uuid", "0L observer_id", "cast(lat as decimal(15,10)) latitude", "cast(lon as decimal(15,10)) longitude", "taxon_id",
        "'research' quality_grade", "cast(day as date) observed_on", "anomaly_score")


@pytest.fixture
def few_taxa(spark):
    return spark.createDataFrame([(1, "Bufo bufo", "species"), (2, "Bufo", "genus"), (3, "Rana", "species")], "taxon_id bigint, name string, rank string") \
        .selectExpr("*", "'' ancestry", "10.0D rank_level", "true active")


def plain(df):
    return [tuple(str(v) if v is not None else None for v in r) for r in df.collect()]


def test_taxon_parents_matches_sql(spark, sf001, duck, odd, duck_odd):
    assert_matches_sql(taxonomy.taxon_parents_job(spark, sf001), duck, taxonomy.TAXON_PARENTS_SQL)
    assert_matches_sql(taxonomy.taxon_parents_job(spark, odd), duck_odd, taxonomy.TAXON_PARENTS_SQL)


def test_sightings_near_matches_sql(spark, sf001, duck, odd, duck_odd):
    assert_matches_sql(search.sightings_near_job(spark, sf001), duck, search.SIGHTINGS_NEAR_SQL, ordered=True,
                       rel=1e-9, abs_tol=1e-4)
    sql = search.sightings_near_sql(10.0, 179.9, 500.0, 1000)
    assert_matches_sql(search.sightings_near_job(spark, odd, 10.0, 179.9, 500.0, 1000), duck_odd, sql, ordered=True,
                       rel=1e-9, abs_tol=1e-4)


def test_long_and_circular_lineages(spark):
    rows = [(i, str(i - 1) if i > 1 else None) for i in range(1, 131)] + [(900, "901"), (901, "900")]
    taxa = spark.createDataFrame(rows, "taxon_id bigint, ancestry string").selectExpr("*", "'x' name", "'genus' rank", "20.0D rank_level")
    assert taxonomy.taxon_lineage(taxa, 130).count() == 130
    assert taxonomy.taxon_lineage(taxa, 900).count() == 2


def test_children_and_rollup_of_odd_paths(spark):
    taxa = spark.createDataFrame([(5, None, "A", "family"), (6, "x/5", "B", "family"), (7, "5/6", "C", "species")],
                                 "taxon_id bigint, ancestry string, name string, rank string").selectExpr("*", "10.0D rank_level")
    seen = spark.createDataFrame([(6,), (7,)], "taxon_id bigint")
    assert [r.taxon_id for r in taxonomy.taxon_children(taxa, seen, 5).collect()] == [6]
    # The sighting of family B itself adds nothing to family A.
    assert {r.name: r.sighting_count for r in taxonomy.ancestor_rollup(seen, taxa).collect()} == {"A": 1, "B": 1}
