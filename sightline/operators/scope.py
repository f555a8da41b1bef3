"""The scope filter that every regional, event and group report shares.

A scope is any combination of an inclusive latitude/longitude box, an
inclusive date range, a list of quality grades, one observer and a list of
subtree roots.  Unset parts are omitted from the plan entirely, so Catalyst
only sees predicates that matter; the box and dates are compared with
literals of the stored types so Parquet can skip row groups.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions import geo
from sightline.functions.taxonomy import in_subtree
from sightline.sources import tables as tb


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class Scope:
    """Which sightings a report looks at.  Every part is optional.

    box: (min_lat, max_lat, min_lon, max_lon), inclusive, no wrap at 180°;
      rows lacking either coordinate drop out.
    start, end: inclusive observed_on range; NULL dates drop out.
    grades: quality grades to keep; a NULL grade never matches.
    observer_id: one observer; 0 means all.
    roots: subtree roots; rows whose taxon is a root or under one.  A root
      of 0 means no taxon filter (unidentified rows stay).
    """

    box: tuple[float, float, float, float] | None = None
    start: dt.date | str | None = None
    end: dt.date | str | None = None
    grades: tuple[str, ...] | None = None
    observer_id: int = 0
    roots: tuple[int, ...] = field(default_factory=tuple)

    @property
    def taxon_roots(self) -> tuple[int, ...]:
        if not self.roots or any(int(r) == 0 for r in self.roots):
            return ()
        return tuple(int(r) for r in self.roots)

    @property
    def needs_taxa(self) -> bool:
        return bool(self.taxon_roots)


NO_SCOPE = Scope()


def subtree_taxa(taxa: DataFrame, roots) -> DataFrame:
    """Ids of taxa rows that are one of ``roots`` or lie under one."""
    return taxa.where(in_subtree(F.col("taxon_id"), F.col("ancestry"), roots)).select("taxon_id")


def apply_scope(sightings: DataFrame, taxa: DataFrame | None, scope: Scope | None) -> DataFrame:
    """Sightings rows within the scope, unchanged, repeats kept."""
    scope = scope or NO_SCOPE
    df = sightings
    if scope.box is not None:
        min_lat, max_lat, min_lon, max_lon = scope.box
        df = df.where(F.col("latitude").between(geo.coord_literal(min_lat), geo.coord_literal(max_lat))
                      & F.col("longitude").between(geo.coord_literal(min_lon), geo.coord_literal(max_lon)))
    start, end = _as_date(scope.start), _as_date(scope.end)
    if start is not None:
        df = df.where(F.col("observed_on") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("observed_on") <= F.lit(end))
    if scope.grades is not None:
        df = df.where(F.col("quality_grade").isin(list(scope.grades)))
    if scope.observer_id:
        df = df.where(F.col("observer_id") == F.lit(int(scope.observer_id)))
    if scope.taxon_roots:
        if taxa is None:
            raise ValueError("a subtree scope needs the taxa table")
        # Semi join against the (small, pruned) set of subtree ids; AQE turns
        # it into a broadcast when the runtime size allows, else sort-merge.
        columns = df.columns
        df = df.join(subtree_taxa(taxa, scope.taxon_roots), "taxon_id", "left_semi").select(*columns)
    return df


def scope_sql(scope: Scope | None, alias: str = "s") -> str:
    """The same scope as a SQL predicate over ``alias`` (for oracle tests)."""
    scope = scope or NO_SCOPE
    parts = ["TRUE"]
    if scope.box is not None:
        a, b, c, d = scope.box
        parts.append(f"{alias}.latitude BETWEEN {a} AND {b} AND {alias}.longitude BETWEEN {c} AND {d}")
    if scope.start is not None:
        parts.append(f"{alias}.observed_on >= DATE '{_as_date(scope.start)}'")
    if scope.end is not None:
        parts.append(f"{alias}.observed_on <= DATE '{_as_date(scope.end)}'")
    if scope.grades is not None:
        grades = ", ".join("'" + g.replace("'", "''") + "'" for g in scope.grades) or "NULL"
        parts.append(f"{alias}.quality_grade IN ({grades})")
    if scope.observer_id:
        parts.append(f"{alias}.observer_id = {int(scope.observer_id)}")
    if scope.taxon_roots:
        ids = ", ".join(str(r) for r in scope.taxon_roots)
        strs = ", ".join(f"'{r}'" for r in scope.taxon_roots)
        parts.append(f"{alias}.taxon_id IN (SELECT taxon_id FROM taxa WHERE taxon_id IN ({ids}) "
                     f"OR list_has_any(string_split(coalesce(ancestry, ''), '/'), [{strs}]))")
    return " AND ".join(parts)


def render(sql: str, scope: Scope | None = None, **params) -> str:
    """Fill a SQL template's ``{scope}`` and other placeholders."""
    return sql.format(scope=scope_sql(scope), **params)


SCOPED_SIGHTINGS_SQL = "SELECT s.* FROM sightings s WHERE {scope}"


def scoped_sightings(sightings: DataFrame, taxa: DataFrame, scope: Scope | None = None) -> DataFrame:
    """The scope filter itself, as a report: matching sighting rows."""
    return apply_scope(sightings, taxa, scope)


def scoped_sightings_job(spark: SparkSession, path: str, scope: Scope | None = None) -> DataFrame:
    return scoped_sightings(tb.sightings(spark, path), tb.taxa(spark, path), scope)
