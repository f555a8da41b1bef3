"""Physical plans: pushed filters, pruned columns, no cartesian products, no Python in reports."""

from __future__ import annotations

import pytest

from sightline.operators import (counts, observers, photos, search, species,
                                 )
from sightline.operators.scope import Scope


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_scope_filters_reach_the_scan(spark, sf0001, capsys):
    scope = Scope(box=(-30.0, 30.0, -60.0, 60.0), start="2015-01-01", end="2020-12-31", grades=("research",))
    plan = plan_of(species.top_species_job(spark, sf0001, scope), capsys)
    scan = [l for l in plan.splitlines() if l.startswith("PushedFilters") and "latitude" in l][0]
    for needle in ("GreaterThanOrEqual(latitude,-30", "LessThanOrEqual(longitude,60", "observed_on",
                   "EqualTo(quality_grade,research)"):
        assert needle in scan, needle
    schema = [l for l in plan.splitlines() if l.startswith("ReadSchema") and "sighting" in l or "latitude" in l]
    assert not any("anomaly_score" in l for l in schema if l.startswith("ReadSchema"))


def test_subtree_reports_count_before_they_join(spark, sf0001, capsys):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(species.top_species_job(spark, sf0001, Scope(roots=(1,))), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Read from the scan upwards: the rows are aggregated before the first exchange.
    tree = plan.split("\n\n(1)")[0].splitlines()
    scan = next(i for i, line in enumerate(tree) if "Scan parquet" in line)
    above = [line for line in tree[:scan] if "Exchange" in line or "HashAggregate" in line]
    assert "HashAggregate" in above[-1]


def test_top_k_is_bounded(spark, sf0001, capsys):
    plan = plan_of(species.top_species_job(spark, sf0001), capsys)
    assert "TakeOrderedAndProject" in plan


def test_rollup_state_scans_sightings_once(spark, sf0001, capsys):
    from sightline.plans import rollups
    from sightline.sources import tables as tb
    state = rollups.build_state(tb.sightings(spark, sf0001), tb.photos(spark, sf0001))["state_sightings"]
    plan = plan_of(state, capsys)
    scans = [l for l in plan.splitlines() if l.startswith("Location:") and "sightings.parquet" in l]
    assert len(scans) == 1
    assert "Expand" in plan


def test_radius_search_evaluates_distance_once(spark, sf0001, capsys):
    plan = plan_of(search.sightings_near_job(spark, sf0001), capsys)
    assert plan.count("Generate") >= 1
    body = plan.split("\n\n(1)")[0]
    assert body.count("Generate") == 1
    pushed = [l for l in plan.splitlines() if l.startswith("PushedFilters")][0]
    assert "GreaterThanOrEqual(latitude" in pushed and "LessThanOrEqual(longitude" in pushed
