"""Site reports against brute force over the stored tables."""

from __future__ import annotations

import collections
from fractions import Fraction
from math import comb

import pytest

from sightline.operators import sites
from sightline.sources import tables as tb


def plain_sites(spark, path, r, least):
    """Species and records per cell, counted in Python."""
    species = {t.taxon_id for t in tb.taxa(spark, path).where("rank = 'species'").collect()}
    cells = collections.defaultdict(list)
    for s in tb.sightings(spark, path).where("latitude is not null and longitude is not null").collect():
        if s.taxon_id in species:
            cells[round(float(s.longitude) / r), round(float(s.latitude) / r)].append(s.taxon_id)
    return {c: set(t) for c, t in cells.items() if len(t) >= least}


@pytest.mark.parametrize("r, least", [(1.0, 5), (5.0, 2)])
def test_sites_match_brute_force(spark, odd, r, least):
    found = plain_sites(spark, odd, r, least)
    number = len(found)
    per_species = collections.Counter(collections.Counter(t for species in found.values() for t in species).values())
    curve = {row.n: row.expected_species for row in sites.site_accumulation_curve_job(spark, odd, r, least).collect()}
    assert curve.keys() == set(range(1, number + 1)) and number > 20
    for n, got in curve.items():
        exact = sum(k * (1 - Fraction(comb(number - f, n), comb(number, n))) for f, k in per_species.items())
        assert got == pytest.approx(float(exact), rel=1e-9)
    assert curve[1] == pytest.approx(sum(map(len, found.values())) / number)

    expected = {}
    for (x, y), one in found.items():
        for step in ((0, 1), (1, -1), (1, 0), (1, 1)):
            if other := found.get((x + step[0], y + step[1])):
                expected[x, y, x + step[0], y + step[1]] = (len(one & other), len(one | other))
    rows = sites.site_turnover_job(spark, odd, r, least).collect()
    assert {tuple(row[:4]): tuple(row[4:6]) for row in rows} == expected and len(rows) == len(expected)
    assert all(row.turnover == pytest.approx(1 - row.shared_species / row.total_species) for row in rows)
    assert any(row.shared_species == 0 for row in rows)


def test_without_sites(spark, odd):
    nothing = tb.sightings(spark, odd).where("false")
    assert sites.site_accumulation_curve(nothing, tb.taxa(spark, odd)).count() == 0
    assert sites.site_turnover(nothing, tb.taxa(spark, odd)).count() == 0
