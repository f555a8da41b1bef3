"""Generic selection over any table or rollup: columns, AND-ed conditions, order, offset, limit.

Conditions are ``(column, op, value)`` tuples, never URL text, so nothing is
parsed: each maps to one Column predicate that Catalyst can push into the scan.

ops: eq, neq, gt, gte, lt, lte, like, ilike (``*`` is the wildcard), in,
is (value None / 'null' for IS NULL, 'not null' for IS NOT NULL).
Order entries are ``(column, 'asc' | 'desc')``; NULLs sort last ascending and
first descending.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.plans.views import read_named

Condition = tuple[str, str, object]


def _pattern(value: str) -> str:
    return str(value).replace("*", "%")


def exact_literal(value: object, kind: T.DataType | None) -> object:
    """A float compared with a DECIMAL column as a literal of the column's own type, when
    it fits exactly: the column is then not cast, and the comparison reaches the scan."""
    if isinstance(kind, T.DecimalType) and isinstance(value, float):
        exact = Decimal(repr(value))
        if -exact.as_tuple().exponent <= kind.scale and abs(exact) < 10 ** (kind.precision - kind.scale):
            return F.lit(exact).cast(kind)
    return value


def condition(cond: Condition, kind: T.DataType | None = None) -> Column:
    column, op, value = cond
    c, value = F.col(column), exact_literal(value, kind)
    if op == "eq":
        return c == F.lit(value)
    if op == "neq":
        return c != F.lit(value)
    if op == "gt":
        return c > F.lit(value)
    if op == "gte":
        return c >= F.lit(value)
    if op == "lt":
        return c < F.lit(value)
    if op == "lte":
        return c <= F.lit(value)
    if op == "like":
        return c.like(_pattern(value))
    if op == "ilike":
        return c.ilike(_pattern(value))
    if op == "in":
        return c.isin(list(value))
    if op == "is":
        if value is None or str(value).lower() == "null":
            return c.isNull()
        if str(value).lower() == "not null":
            return c.isNotNull()
        raise ValueError("'is' takes null or not null")
    raise ValueError(f"unknown operator {op}")


def table_query(df: DataFrame, columns: Sequence[str] | None = None, conditions: Sequence[Condition] = (),
                order: Sequence[tuple[str, str]] = (), offset: int = 0, limit: int | None = None) -> DataFrame:
    """Filter, then order, offset and limit, then project (a column may repeat)."""
    kinds = {f.name: f.dataType for f in df.schema.fields}
    for cond in conditions:
        df = df.where(condition(cond, kinds.get(cond[0])))
    if order:
        keys = [F.col(c).desc_nulls_first() if d.lower() == "desc" else F.col(c).asc_nulls_last() for c, d in order]
        df = df.orderBy(*keys)
    if offset:
        df = df.offset(int(offset))
    if limit is not None:
        df = df.limit(int(limit))
    if columns:
        df = df.select(*[F.col(c) for c in columns])
    return df


# The packaged example: precise research or needs-id sightings, most precise first.
EXAMPLE_QUERY = {
    "table": "sightings",
    "columns": ("sighting_uuid", "positional_accuracy", "quality_grade"),
    "conditions": (("positional_accuracy", "lt", 100), ("quality_grade", "in", ("research", "needs_id")),
                   ("sighting_uuid", "like", "*a*")),
    "order": (("positional_accuracy", "asc"), ("sighting_uuid", "asc")),
    "offset": 10,
    "limit": 100,
}

TABLE_QUERY_SQL = """SELECT sighting_uuid, positional_accuracy, quality_grade FROM sightings
WHERE positional_accuracy < 100 AND quality_grade IN ('research', 'needs_id') AND sighting_uuid LIKE '%a%'
ORDER BY positional_accuracy ASC NULLS LAST, sighting_uuid ASC NULLS LAST OFFSET 10 LIMIT 100"""


def table_query_job(spark: SparkSession, path: str, query: dict | None = None) -> DataFrame:
    """Query a stored table or a rollup of the tables of ``path`` by name."""
    q = query or EXAMPLE_QUERY
    return table_query(read_named(spark, path, q["table"]), q.get("columns"), q.get("conditions", ()),
                       q.get("order", ()), q.get("offset", 0), q.get("limit"))
