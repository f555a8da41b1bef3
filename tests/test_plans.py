"""Rollup refresh (full and incremental), snapshot merge, load and the nightly import."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from sightline import schemas
from sightline.operators import counts, photos
from sightline.plans import nightly_import, rollups
from sightline.session import scratch_path
from sightline.sources import tables as tb
from tests.compare import rows_of


def _tables(spark, path):
    return {t: tb.read_table(spark, path, t) for t in schemas.CORE_TABLES}


def test_nightly_import_logs_every_outcome(spark, sf001):
    warehouse = scratch_path(spark, "wh")
    rollups.adopt_tables(spark, warehouse, sf001)
    first = rows_of(nightly_import.nightly_import_job(spark, sf001, warehouse))
    assert len(first) == 1
    history_max = tb.import_log(spark, sf001).agg({"id": "max"}).first()[0]
    run = first[0]
    assert run[0] == history_max + 1
    assert run[3] in ("completed", "failed", "skipped")
    if run[3] == "failed":
        assert run[8] and run[4] is None
    # The lock is released and a second run gets the next id.
    second = rows_of(nightly_import.nightly_import_job(spark, sf001, warehouse))
    assert second[0][0] == run[0] + 1
