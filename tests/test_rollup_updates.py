"""Rollups brought up to date from changed keys equal rollups built anew."""

from __future__ import annotations

from sightline import schemas
from sightline.operators.photos import dedup_photos, kept_licenses
from sightline.plans import rollups


def test_licenses_of_repeated_photos(spark):
    """Made-up photos: single ones, and repeats that agree or disagree in their license."""
    repeats = [("cc0",), (None,), ("cc0", "cc0"), (None, None), ("by", None), (None, "by"), ("cc0", "by"), ("by", "cc0", "cc0")]
    rows = [(f"p{i}", i, f"s{k}", 1, "jpg", license, 1, 1, 0) for i, licenses in enumerate(repeats) for k, license in enumerate(licenses)]
    photos = spark.createDataFrame(rows, schemas.PHOTOS)
    expected = sorted(str(licenses[0]) for licenses in repeats)
    assert sorted(str(r.license) for r in kept_licenses(photos).collect()) == expected
    assert sorted(str(r.license) for r in dedup_photos(photos).collect()) == expected
