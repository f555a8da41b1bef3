"""Activity and observer reports against DuckDB, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from sightline.functions.numeric import exact_median
from sightline.operators import activity, observers
from sightline.operators.scope import Scope, render
from tests.compare import assert_matches_sql, rows_of, duck_rows

SCOPES = [None, Scope(box=(-30.0, 30.0, -60.0, 60.0), grades=("research",)), Scope(roots=(26036,), start="2010-01-01")]


@pytest.mark.parametrize("scope", SCOPES)
def test_scoped_activity(spark, sf001, duck, scope):
    assert_matches_sql(activity.scope_summary_job(spark, sf001, scope), duck, render(activity.SCOPE_SUMMARY_SQL, scope))
    assert_matches_sql(activity.daily_activity_job(spark, sf001, scope), duck, render(activity.DAILY_ACTIVITY_SQL, scope))
    assert_matches_sql(activity.monthly_active_observers_job(spark, sf001, scope), duck,
                       render(activity.MONTHLY_ACTIVE_OBSERVERS_SQL, scope))
    assert_matches_sql(observers.observer_leaderboard_job(spark, sf001, scope), duck,
                       render(observers.OBSERVER_LEADERBOARD_SQL, scope, k=20), ordered=True)


def test_approx_monthly_active_observers(spark, sf001, duck):
    got = dict(rows_of(activity.approx_monthly_active_observers_job(spark, sf001)))
    want = dict(duck_rows(duck, render(activity.MONTHLY_ACTIVE_OBSERVERS_SQL)))
    assert got.keys() == want.keys()
    for month, exact in want.items():
        if exact < 100:
            assert got[month] == exact
        else:
            assert abs(got[month] - exact) <= 0.05 * exact


def test_approx_is_exact_for_small_and_close_for_large(spark):
    rows = [(dt.date(2024, 1, 5), i) for i in range(5000)] + [(dt.date(2024, 2, 1), i % 37) for i in range(900)] \
        + [(dt.date(2024, 3, 1), None)]
    df = spark.createDataFrame(rows, "observed_on date, observer_id bigint")
    got = dict(rows_of(activity.approx_monthly_active_observers(df)))
    assert got[dt.date(2024, 2, 1)] == 37
    assert got[dt.date(2024, 3, 1)] == 0
    assert abs(got[dt.date(2024, 1, 1)] - 5000) <= 250


def test_event_curves(spark, sf001, duck):
    ev = activity.EXAMPLE_EVENT
    assert_matches_sql(activity.event_report_job(spark, sf001), duck,
                       activity.event_sql(activity.EVENT_REPORT_SQL, ev["start"], ev["end"], ev["box"]), ordered=True)
    assert_matches_sql(activity.species_accumulation_job(spark, sf001), duck,
                       activity.event_sql(activity.SPECIES_ACCUMULATION_SQL, ev["start"], ev["end"], ev["box"]),
                       ordered=True)
    p = activity.EXAMPLE_PERIOD
    assert_matches_sql(activity.cumulative_taxa_job(spark, sf001), duck,
                       activity.CUMULATIVE_TAXA_SQL.format(**p), ordered=True)
    assert_matches_sql(activity.observer_growth_job(spark, sf001), duck,
                       activity.OBSERVER_GROWTH_SQL.format(**p), ordered=True)


def test_first_seen_before_range_is_excluded(spark):
    rows = [("a", 1, 10, dt.date(2019, 5, 1)), ("b", 1, 10, dt.date(2020, 3, 1)), ("c", 2, 11, dt.date(2020, 3, 9))]
    df = spark.createDataFrame(rows, "sighting_uuid string, observer_id bigint, taxon_id bigint, observed_on date")
    got = rows_of(activity.cumulative_taxa(df, "2020-01-01", "2020-12-31"))
    assert got == [(dt.date(2020, 3, 1), 1, 1)]


def test_observer_reports(spark, sf001, duck):
    assert_matches_sql(observers.observer_summary_job(spark, sf001), duck, observers.OBSERVER_SUMMARY_SQL)
    assert_matches_sql(observers.observer_activity_histogram_job(spark, sf001), duck,
                       observers.OBSERVER_ACTIVITY_HISTOGRAM_SQL)
    assert_matches_sql(observers.top_observers_job(spark, sf001), duck, observers.TOP_OBSERVERS_SQL, ordered=True)
    assert_matches_sql(observers.observer_detail_job(spark, sf001), duck, observers.OBSERVER_DETAIL_SQL, ordered=True)
    assert_matches_sql(observers.observer_diversity_job(spark, sf001), duck, observers.OBSERVER_DIVERSITY_SQL,
                       ordered=True)


@pytest.mark.parametrize("values,median", [([2, 3], 2), ([3, 4], 4), ([5], 5), ([1, 1, 9], 1), ([], None)])
def test_exact_median(spark, values, median):
    df = spark.createDataFrame([(v,) for v in values], "c bigint")
    n, m = rows_of(exact_median(df, "c"))[0]
    assert n == len(values)
    if median is None:
        assert m is None
    else:
        assert round(m) == median or (m == 2.5 and median == 2) or (m == 3.5 and median == 4)
