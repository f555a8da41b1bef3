"""Generic table queries and SQL views."""

from __future__ import annotations

import pytest

from sightline.operators import query
from sightline.plans import rollups, views
from tests.compare import assert_matches_sql, rows_of


def test_example_query(spark, sf001, duck):
    assert_matches_sql(query.table_query_job(spark, sf001), duck, query.TABLE_QUERY_SQL, ordered=True)


@pytest.mark.parametrize("cond,sql", [
    (("quality_grade", "is", None), "quality_grade IS NULL"),
    (("quality_grade", "is", "not null"), "quality_grade IS NOT NULL"),
    (("quality_grade", "neq", "casual"), "quality_grade <> 'casual'"),
    (("sighting_uuid", "ilike", "A*F"), "sighting_uuid ILIKE 'A%F'"),
    (("observer_id", "gte", 5), "observer_id >= 5"),
    (("observer_id", "lte", 5), "observer_id <= 5"),
    (("observer_id", "gt", 5), "observer_id > 5"),
    (("observer_id", "eq", 1), "observer_id = 1"),
])
def test_operators(spark, sf001, duck, cond, sql):
    df = query.table_query_job(spark, sf001, {"table": "sightings", "columns": ["sighting_uuid"], "conditions": [cond]})
    assert_matches_sql(df, duck, f"SELECT sighting_uuid FROM sightings WHERE {sql}")


def test_rollups_by_name(spark, sf0001):
    for name in rollups.ROLLUPS:
        assert query.table_query_job(spark, sf0001, {"table": name, "limit": 1}).count() == 1


def test_float_bound_reaches_the_scan(spark, sf0001):
    df = query.table_query_job(spark, sf0001, {"table": "sightings", "conditions": [("latitude", "gte", 12.5)]})
    assert "GreaterThanOrEqual(latitude,12.5" in df._jdf.queryExecution().executedPlan().toString()
