"""Small hand-computed cases for the trickier rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from sightline import schemas
from sightline.operators import activity, species
from sightline.operators.scope import Scope, apply_scope
from tests.compare import rows_of


def _taxa(spark, rows):
    return spark.createDataFrame([(tid, anc, 10.0, rank, name, True) for tid, anc, rank, name in rows], schemas.TAXA)


def _sightings(spark, rows):
    full = [(u, 1, Decimal(str(lat)) if lat is not None else None, Decimal(str(lon)) if lon is not None else None, None,
             tid, grade, day, None) for u, tid, lat, lon, grade, day in rows]
    return spark.createDataFrame(full, schemas.nullable(schemas.SIGHTINGS))


def test_subtree_root_is_a_whole_path_element(spark):
    taxa = _taxa(spark, [(10, "48460/1/3", "species", "a"), (11, "48460/1/33/7", "species", "b"), (3, "48460/1", "class", "c")])
    s = _sightings(spark, [("u1", 10, 1, 1, "research", None), ("u2", 11, 1, 1, "research", None),
                           ("u3", 3, 1, 1, "research", None), ("u4", None, 1, 1, "research", None)])
    got = sorted(r[0] for r in rows_of(apply_scope(s, taxa, Scope(roots=(3,)))))
    assert got == ["u1", "u3"]
    everything = sorted(r[0] for r in rows_of(apply_scope(s, taxa, Scope(roots=(0,)))))
    assert everything == ["u1", "u2", "u3", "u4"]


def test_namesakes_merge_and_ties_break_by_name(spark):
    taxa = _taxa(spark, [(1, "20978", "species", "Bufo"), (2, "20978", "species", "Bufo"),
                         (3, "20978", "species", "Anax"), (4, "20978", "species", "Zeta"), (5, "20978", "subspecies", "Sub")])
    s = _sightings(spark, [("a", 1, 0, 0, "research", None), ("b", 2, 0, 0, "research", None),
                           ("c", 3, 0, 0, "research", None), ("d", 4, 0, 0, "research", None),
                           ("e", 5, 0, 0, "research", None)])
    got = rows_of(species.top_species(s, taxa))
    assert got == [("Bufo", 2), ("Anax", 1), ("Zeta", 1)]


def test_species_seen_before_event_still_counts_in_event(spark):
    taxa = _taxa(spark, [(1, "20978", "species", "a")])
    s = _sightings(spark, [("a", 1, 1.0, 1.0, "research", dt.date(2019, 5, 1)),
                           ("b", 1, 1.0, 1.0, "research", dt.date(2020, 3, 2))])
    box = (0.0, 2.0, 0.0, 2.0)
    got = rows_of(activity.species_accumulation(s, taxa, "2020-01-01", "2020-12-31", box))
    assert got == [(dt.date(2020, 3, 2), 1, 1)]
    curve = rows_of(activity.cumulative_taxa(s, "2020-01-01", "2020-12-31"))
    assert curve == []
