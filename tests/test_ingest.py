"""Snapshot validation and loading, change detection, the row guard, versions and the run log."""

from __future__ import annotations

import collections
import datetime as dt
import gzip
import re
from decimal import Decimal, InvalidOperation

import pytest

from sightline import schemas
from sightline.sources import changes
from tests.compare import assert_matches_sql, assert_rows_equal, duck_rows, rows_of

FIRST = {t: schemas.TABLES[t].fields[0].name for t in schemas.CORE_TABLES}
KIND = {"LongType": "int", "IntegerType": "int", "ShortType": "int", "DecimalType": "dec", "DoubleType": "float",
        "DateType": "date", "BooleanType": "bool", "StringType": "str"}
LIMITS = {"LongType": 2 ** 63, "IntegerType": 2 ** 31, "ShortType": 2 ** 15}


def _ok(field, v: str) -> bool:
    kind = KIND[type(field.dataType).__name__]
    s = v.strip()
    if kind == "int":
        if not re.fullmatch(r"[+-]?\d+", s):
            return False
        lim = LIMITS[type(field.dataType).__name__]
        return -lim <= int(s) < lim
    if kind == "dec":
        try:
            d = Decimal(s)
        except InvalidOperation:
            return False
        return d.is_finite() and abs(d.quantize(Decimal("1e-10"))) < Decimal(10) ** 5
    if kind == "float":
        try:
            float(s)
            return True
        except ValueError:
            return False
    if kind == "date":
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
            return False
        try:
            dt.date.fromisoformat(v)
            return True
        except ValueError:
            return False
    if kind == "bool":
        return v in ("t", "f")
    return True


def brute_force(rows):
    """Validation by hand: per (file, column) violation counts and per-table load counts."""
    segments = collections.defaultdict(list)
    for f, n, line in rows:
        segments[f].append((n, line))
    violations = collections.Counter()
    summary = {t: collections.Counter() for t in schemas.CORE_TABLES}
    loaded = collections.defaultdict(list)
    for f, lines in segments.items():
        t = f.split("-")[0]
        if t not in schemas.CORE_TABLES:
            continue
        header = [l for n, l in lines if n == 1]
        if not header or not header[0].rstrip("\r").startswith(FIRST[t]) and not re.sub("\r$", "", header[0]).startswith(FIRST[t]):
            violations[(f, "#header")] = 1
            summary[t]["segments_rejected"] += 1
            continue
        fields_def = schemas.TABLES[t].fields
        for n, l in lines:
            text = re.sub("\r$", "", l)
            if n <= 1 or text == "":
                continue
            summary[t]["lines_read"] += 1
            parts = text.split("\t")
            if len(parts) != len(fields_def):
                violations[(f, "#fields")] += 1
                summary[t]["lines_rejected"] += 1
                continue
            bad = False
            for fld, v in zip(fields_def, parts):
                wrong = (v != "" and not _ok(fld, v)) or (v == "" and fld.name in schemas.NOT_NULL[t]) \
                    or (v != "" and (t, fld.name) in schemas.MAX_LENGTH and len(v) > schemas.MAX_LENGTH[(t, fld.name)])
                if wrong:
                    violations[(f, fld.name)] += 1
                    bad = True
            if bad:
                summary[t]["lines_rejected"] += 1
            else:
                loaded[t].append(parts)
    for t in schemas.CORE_TABLES:
        rows_t = loaded[t]
        if t == "photos":
            best = {}
            for p in rows_t:
                key = int(p[1])
                if key not in best or p[2] < best[key][2]:
                    best[key] = p
            rows_t = list(best.values())
        keyidx = 1 if t == "photos" else 0
        c = collections.Counter(p[keyidx] if t == "sightings" else int(p[keyidx]) for p in rows_t)
        summary[t]["rows_loaded"] = len(rows_t)
        summary[t]["duplicate_key_rows"] = sum(v for v in c.values() if v > 1)
    return violations, summary


def test_row_drop_guard(spark, sf001, duck):
    assert_matches_sql(changes.row_drop_guard_job(spark, sf001), duck, changes.ROW_DROP_GUARD_SQL.format(pct=50))
    lines = spark.createDataFrame([(i, "sightings-1.csv.gz", i, "x") for i in range(1, 51)], schemas.SNAPSHOT_LINES)
    log = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), None, "completed", 101, None, None, None, None, 1)],
                                schemas.IMPORT_LOG)
    got = rows_of(changes.row_drop_guard(lines, log))[0]
    assert got == (49, 101, 50, False)
    lines50 = spark.createDataFrame([(i, "sightings-1.csv.gz", i, "x") for i in range(1, 52)], schemas.SNAPSHOT_LINES)
    assert rows_of(changes.row_drop_guard(lines50, log))[0] == (50, 101, 50, True)


def test_detect_changes(spark, sf001, duck, odd, duck_odd):
    assert_matches_sql(changes.detect_changes_job(spark, sf001), duck, changes.DETECT_CHANGES_SQL)
    assert_matches_sql(changes.detect_changes_job(spark, odd), duck_odd, changes.DETECT_CHANGES_SQL)


def _files(spark, etags):
    rows = []
    for run, tags in enumerate(etags, start=1):
        for name, tag in tags.items():
            rows.append((run, name, tag, 1, None))
    return spark.createDataFrame(rows, schemas.SNAPSHOT_FILES)


def _log(spark, statuses):
    return spark.createDataFrame([(i, dt.datetime(2024, 1, i), None, s, None, None, None, None, None, None)
                                  for i, s in enumerate(statuses, start=1)], schemas.IMPORT_LOG)


@pytest.mark.parametrize("statuses,skip", [(["completed", "skipped"], True), (["completed", "failed"], False),
                                           ([], False)])
def test_skip_rule(spark, statuses, skip):
    files = _files(spark, [{"a": '"1"', "b": '"2"'}] * 3)
    got = rows_of(changes.detect_changes(files, _log(spark, statuses)))
    assert {r[0]: r[3] for r in got} == {"a": False, "b": False}
    assert all(r[4] is skip for r in got)


def test_null_etag_counts_as_changed(spark):
    files = _files(spark, [{"a": '"1"'}, {"a": None}])
    got = rows_of(changes.detect_changes(files, _log(spark, ["completed"])))
    assert got == [("a", None, '"1"', True, False)]


def test_snapshot_file_history(spark, sf001, duck, odd, duck_odd):
    assert_matches_sql(changes.snapshot_file_history_job(spark, sf001), duck, changes.SNAPSHOT_FILE_HISTORY_SQL)
    assert_matches_sql(changes.snapshot_file_history_job(spark, odd), duck_odd, changes.SNAPSHOT_FILE_HISTORY_SQL)
