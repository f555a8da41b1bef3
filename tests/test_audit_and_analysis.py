"""The integrity audit and the flat analysis table against plain Python over the odd tables."""

from __future__ import annotations

import collections
import json

from sightline.operators import integrity
from sightline.sinks import analysis
from sightline.sources import tables as tb


def parent(ancestry):
    return int(ancestry.split("/")[-1]) if ancestry else None


def test_audit_matches_brute_force(spark, odd, scratch):
    rows = {t: [r.asDict() for r in tb.read_table(spark, odd, t).collect()] for t in ("sightings", "photos", "taxa", "observers", "import_log", "import_stats")}
    for taxon in rows["taxa"]:
        taxon["parent_id"] = parent(taxon["ancestry"])
    expected, offending = set(), collections.Counter()
    for check, target in integrity.CHECKS.items():
        table, column = check.split(".")
        values = [r[column] for r in rows[table]]
        if target:
            other, key = target.split(".")
            known = {r[key] for r in rows[other]}
            bad = [v for v in values if v is not None and v not in known]
        else:
            seen = collections.Counter(values)
            bad = [v for v in values if v is not None and seen[v] > 1]
        expected.add((check, target, values.count(None), len(bad), len(set(bad))))
        offending[check] = len(bad)
    assert {tuple(r) for r in integrity.integrity_audit_job(spark, odd, f"{scratch}/audit").collect()} == expected
    written = spark.read.parquet(f"{scratch}/audit/rows").collect()
    assert collections.Counter(r.column_name for r in written) == +offending
    assert all(r.column_name.split(".")[1] in json.loads(r.row) for r in written)


def test_audit_finds_values_without_sorting_tables(spark, capsys):
    tables = {t: spark.createDataFrame([(v,) for v in values], "sighting_uuid string")
              for t, values in {"sightings": ["a", "b", None], "photos": ["a", "c", "c", None]}.items()}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = integrity.faults(tables, "photos.sighting_uuid")
        found.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan
    assert {(r.value, r.n) for r in found.collect()} == {("c", 2), (None, 1)}


def test_analysis_table_matches_brute_force(spark, odd, scratch):
    taxa = {t.taxon_id: t for t in tb.taxa(spark, odd).collect()}
    logins = {o.observer_id: o.login for o in tb.observers(spark, odd).collect()}
    owner = {}
    for p in tb.photos(spark, odd).collect():
        owner[p.photo_id] = min(owner.get(p.photo_id, p.sighting_uuid), p.sighting_uuid)
    photos = collections.Counter(owner.values())
    expected = collections.Counter()
    for s in tb.sightings(spark, odd).collect():
        taxon = taxa.get(s.taxon_id)
        names = {}
        if taxon:
            for i in [int(a) for a in (taxon.ancestry or "").split("/") if a] + [s.taxon_id]:
                if i in taxa:
                    names[taxa[i].rank] = taxa[i].name
        expected[(s.sighting_uuid, s.observed_on, s.latitude, s.longitude, s.positional_accuracy, s.quality_grade, s.taxon_id, taxon and taxon.name,
                  taxon and taxon.rank, *[names.get(r) for r in analysis.RANKS], logins.get(s.observer_id), photos[s.sighting_uuid])] += 1
    got = analysis.analysis_table_job(spark, odd, f"{scratch}/analysis")
    assert collections.Counter(map(tuple, got.collect())) == expected
    years = {r.year for r in spark.read.parquet(f"{scratch}/analysis").select("year").distinct().collect()}
    assert None in years and len(years) > 5
