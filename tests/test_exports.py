"""Exports read back exactly; every part file is a complete document."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import xml.etree.ElementTree as ET
from decimal import Decimal

import pytest

from sightline import schemas
from sightline.sinks import export
from sightline.sources import tables as tb
from tests.compare import assert_rows_equal, duck_rows, rows_of

ORDER_SQL = """SELECT s.sighting_uuid, s.taxon_id, s.quality_grade, s.observed_on, CAST(s.longitude AS DOUBLE), CAST(s.latitude AS DOUBLE),
  t.name, s.longitude, s.latitude
FROM sightings s LEFT JOIN taxa t ON t.taxon_id = s.taxon_id WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
ORDER BY s.observed_on DESC NULLS FIRST, s.sighting_uuid, s.taxon_id NULLS LAST, s.quality_grade NULLS LAST,
  s.observer_id NULLS LAST, s.latitude, s.longitude, s.positional_accuracy NULLS LAST, s.anomaly_score NULLS LAST"""


def _odd_rows(spark):
    # Made-up rows for the test: separators, quotes, line breaks, blanks and NULLs in text.
    rows = [("u1", 1, Decimal("0E-10"), Decimal("-12.5"), 5, 7, ' a, "b"', dt.date(2020, 1, 2), 1e-10),
            ("u2", None, None, None, None, None, "", None, None),
            ("u3", 3, Decimal("1.0000000001"), Decimal("179.9999999999"), 1, 2, "line\nbreak\ttab", dt.date(1901, 1, 1), 0.5),
            ("u3", 3, Decimal("1.0000000001"), Decimal("179.9999999999"), 1, 2, "line\nbreak\ttab", dt.date(1901, 1, 1), 0.5)]
    return spark.createDataFrame(rows, schemas.nullable(schemas.SIGHTINGS))


@pytest.mark.parametrize("sep", [",", "\t"])
def test_csv_round_trip(spark, scratch, sep):
    df = _odd_rows(spark)
    out = os.path.join(scratch, "csv" + str(ord(sep)))
    export.export_csv(df, out, sep)
    back = export.read_csv(spark, out, schemas.nullable(schemas.SIGHTINGS), sep)
    assert_rows_equal(rows_of(back), rows_of(df))
    text = "".join(open(f).read() for f in glob.glob(out + "/*.csv"))
    assert "0.0000000000" in text and "179.9999999999" in text


def test_csv_and_json_jobs_read_back(spark, sf001):
    want = rows_of(tb.sightings(spark, sf001))
    assert_rows_equal(rows_of(export.export_csv_job(spark, sf001)), want)
    assert_rows_equal(rows_of(export.export_json_job(spark, sf001)), want)


def test_json_keeps_nulls(spark, scratch):
    out = os.path.join(scratch, "json")
    export.export_json(_odd_rows(spark), out)
    first = [json.loads(l) for f in glob.glob(out + "/*.json") for l in open(f) if l.strip()]
    assert all(len(obj) == 9 for obj in first)
    assert any(obj["observer_id"] is None for obj in first)


@pytest.mark.parametrize("limit", [10000, 25, None])
def test_geojson(spark, sf001, duck, scratch, limit):
    out = os.path.join(scratch, f"geo{limit}")
    export.export_geojson(tb.sightings(spark, sf001), out, limit)
    files = sorted(glob.glob(out + "/part-*"))
    total = 0
    for f in files:
        doc = json.load(open(f))
        assert doc["type"] == "FeatureCollection"
        total += len(doc["features"])
    want = duck_rows(duck, ORDER_SQL)
    want = want if limit is None else want[:limit]
    got = rows_of(export.read_geojson(spark, out))
    assert total == len(want) == len(got)
    assert_rows_equal(got, [w[:6] for w in want], ordered=True)


def test_geojson_empty(spark, sf001, scratch):
    out = os.path.join(scratch, "geo-empty")
    export.export_geojson(tb.sightings(spark, sf001).where("false"), out)
    docs = [json.load(open(f)) for f in glob.glob(out + "/part-*")]
    assert docs == [{"type": "FeatureCollection", "features": []}]


def _fmt(d):
    return "" if d is None else d.isoformat()


@pytest.mark.parametrize("limit", [10000, None])
def test_kml(spark, sf001, duck, scratch, limit):
    out = os.path.join(scratch, f"kml{limit}")
    export.export_kml(tb.sightings(spark, sf001), tb.taxa(spark, sf001), out, limit)
    for f in glob.glob(out + "/part-*"):
        ET.parse(f)
    want = [(w[6] if w[6] is not None else "Unknown", f"UUID: {w[0]}, Quality: {w[2] or ''}, Date: {_fmt(w[3])}",
             f"{w[7]:.10f},{w[8]:.10f}") for w in duck_rows(duck, ORDER_SQL)]
    got = rows_of(export.read_kml(spark, out))
    assert got == want[:limit] if limit else got == want


def test_kml_escapes(spark, scratch):
    # Made-up taxon name with markup characters.
    s = spark.createDataFrame([("u&1", 1, Decimal("1"), Decimal("2"), None, 9, "a<b>", None, None)],
                              schemas.nullable(schemas.SIGHTINGS))
    t = spark.createDataFrame([(9, None, 10.0, "species", 'A&B "<x>"', True)], schemas.TAXA)
    out = os.path.join(scratch, "kml-esc")
    export.export_kml(s, t, out)
    files = glob.glob(out + "/part-*")
    root = ET.parse(files[0]).getroot()
    ns = {"k": "http://www.opengis.net/kml/2.2"}
    pm = root.find(".//k:Placemark", ns)
    assert pm.find("k:name", ns).text == 'A&B "<x>"'
    assert pm.find("k:description", ns).text == "UUID: u&1, Quality: a<b>, Date: "
    assert rows_of(export.read_kml(spark, out)) == [('A&B "<x>"', "UUID: u&1, Quality: a<b>, Date: ",
                                                      "2.0000000000,1.0000000000")]


def test_dwca(spark, sf001, duck, scratch):
    out = os.path.join(scratch, "dwca")
    files = export.export_dwca(tb.sightings(spark, sf001), tb.taxa(spark, sf001), tb.observers(spark, sf001), out,
                               limit=None)
    meta = ET.parse(os.path.join(out, "meta.xml")).getroot()
    ns = {"d": "http://rs.tdwg.org/dwc/text/"}
    assert [l.text for l in meta.findall(".//d:location", ns)] == files
    terms = [f.get("term").rsplit("/", 1)[1] for f in meta.findall(".//d:field", ns)]
    assert terms == list(export.DWC_TERMS)
    got = rows_of(export.read_csv(spark, out + "/occurrence", export.DWC_SCHEMA))
    want = duck_rows(duck, """SELECT s.sighting_uuid, 'HumanObservation', s.observed_on, s.latitude, s.longitude,
        s.positional_accuracy, t.name, t.rank, 'present', o.login, s.quality_grade FROM sightings s
        LEFT JOIN taxa t ON t.taxon_id = s.taxon_id LEFT JOIN observers o ON o.observer_id = s.observer_id""")
    assert_rows_equal(got, want)
    capped = rows_of(export.export_dwca_job(spark, sf001, limit=100))
    assert len(capped) == 100


def test_export_sql_statements(spark, sf001, duck):
    from tests.compare import assert_matches_sql
    assert_matches_sql(export.export_geojson_job(spark, sf001), duck, export.EXPORT_GEOJSON_SQL.format(limit=10000),
                       ordered=True)
    assert_matches_sql(export.export_kml_job(spark, sf001), duck, export.EXPORT_KML_SQL.format(limit=10000),
                       ordered=True)
    assert_matches_sql(export.export_dwca_job(spark, sf001, limit=None), duck, export.EXPORT_DWCA_ALL_SQL)
