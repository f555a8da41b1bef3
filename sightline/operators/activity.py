"""Activity over time: headline scope numbers, daily and monthly activity,
event reports and accumulation curves.

Running totals are windows over rows that are already aggregated to one row
per day or month, so an unpartitioned window only ever sees a calendar's
worth of rows.  First-seen dates are a ``min`` per taxon or observer, a
partial aggregate that absorbs popular keys map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions.frames import side_by_side
from sightline.operators.scope import Scope, apply_scope
from sightline.operators.species import species_taxa
from sightline.sources import tables as tb

SKETCH_BITS = 14


def _running(df: DataFrame, order_col: str, value_col: str, out: str) -> DataFrame:
    w = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(value_col).over(w).cast("bigint"))


def scope_summary(sightings: DataFrame, taxa: DataFrame, scope: Scope | None = None) -> DataFrame:
    """One row: sightings in scope, distinct species-rank taxa, distinct observers."""
    scoped = apply_scope(sightings, taxa, scope)
    totals = scoped.agg(F.count(F.lit(1)).alias("sightings"), F.count_distinct("observer_id").alias("observers"))
    species = (scoped.select("taxon_id").where(F.col("taxon_id").isNotNull()).distinct()
               .join(species_taxa(taxa).select("taxon_id"), "taxon_id")
               .agg(F.count(F.lit(1)).alias("species")))
    return side_by_side(totals, species).select("sightings", "species", "observers")


SCOPE_SUMMARY_SQL = """SELECT count(*) AS sightings,
  count(DISTINCT CASE WHEN t.rank = 'species' THEN s.taxon_id END) AS species,
  count(DISTINCT s.observer_id) AS observers
FROM sightings s LEFT JOIN taxa t ON t.taxon_id = s.taxon_id WHERE {scope}"""


def scope_summary_job(spark: SparkSession, path: str, scope: Scope | None = None) -> DataFrame:
    return scope_summary(tb.sightings(spark, path), tb.taxa(spark, path), scope)


def daily_activity(sightings: DataFrame, taxa: DataFrame | None = None, scope: Scope | None = None) -> DataFrame:
    """Per day ('yyyy-MM-dd'): sightings and distinct participants."""
    df = apply_scope(sightings, taxa, scope).where(F.col("observed_on").isNotNull())
    return df.groupBy(F.date_format("observed_on", "yyyy-MM-dd").alias("day")).agg(
        F.count(F.lit(1)).alias("sightings"), F.count_distinct("observer_id").alias("participants"))


DAILY_ACTIVITY_SQL = """SELECT strftime(s.observed_on, '%Y-%m-%d') AS day, count(*) AS sightings,
count(DISTINCT s.observer_id) AS participants FROM sightings s
WHERE s.observed_on IS NOT NULL AND {scope} GROUP BY 1"""


def daily_activity_job(spark: SparkSession, path: str, scope: Scope | None = None) -> DataFrame:
    return daily_activity(tb.sightings(spark, path), tb.taxa(spark, path), scope)


def monthly_active_observers(sightings: DataFrame, taxa: DataFrame | None = None,
                             scope: Scope | None = None) -> DataFrame:
    """Distinct non-NULL observers per month with dated rows."""
    df = apply_scope(sightings, taxa, scope).where(F.col("observed_on").isNotNull())
    return df.groupBy(F.trunc("observed_on", "month").alias("month")).agg(
        F.count_distinct("observer_id").alias("active_observers"))


MONTHLY_ACTIVE_OBSERVERS_SQL = """SELECT CAST(date_trunc('month', s.observed_on) AS DATE) AS month,
count(DISTINCT s.observer_id) AS active_observers FROM sightings s
WHERE s.observed_on IS NOT NULL AND {scope} GROUP BY 1"""


def monthly_active_observers_job(spark: SparkSession, path: str, scope: Scope | None = None) -> DataFrame:
    return monthly_active_observers(tb.sightings(spark, path), tb.taxa(spark, path), scope)


def approx_monthly_active_observers(sightings: DataFrame, taxa: DataFrame | None = None,
                                    scope: Scope | None = None) -> DataFrame:
    """Estimated distinct observers per month from one theta sketch each.

    Sketches have a fixed size and merge, so no observer ids are shuffled.  They are
    exact up to 2^SKETCH_BITS observers a month and within about 1% beyond.
    """
    df = apply_scope(sightings, taxa, scope).where(F.col("observed_on").isNotNull())
    sketch = F.theta_sketch_agg("observer_id", SKETCH_BITS)
    return df.groupBy(F.trunc("observed_on", "month").alias("month")).agg(
        F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("active_observers"))


def approx_monthly_active_observers_job(spark: SparkSession, path: str, scope: Scope | None = None) -> DataFrame:
    return approx_monthly_active_observers(tb.sightings(spark, path), tb.taxa(spark, path), scope)


def _event_rows(sightings: DataFrame, start, end, box, grades) -> DataFrame:
    if start is None or end is None or box is None:
        raise ValueError("an event needs start, end and box")
    return apply_scope(sightings, None, Scope(box=box, start=start, end=end, grades=grades))


def _first_species_days(rows: DataFrame, taxa: DataFrame) -> DataFrame:
    """(day, new_species): species-rank taxa by the day of their first row."""
    firsts = rows.groupBy("taxon_id").agg(F.min("observed_on").alias("day")) \
        .join(species_taxa(taxa).select("taxon_id"), "taxon_id")
    return firsts.groupBy("day").agg(F.count(F.lit(1)).alias("new_species"))


def event_report(sightings: DataFrame, taxa: DataFrame, start, end, box, grades=None) -> DataFrame:
    """Per day of a bounded event: sightings, participants, new and cumulative species."""
    rows = _event_rows(sightings, start, end, box, grades)
    daily = rows.groupBy(F.col("observed_on").alias("day")).agg(
        F.count(F.lit(1)).alias("sightings"), F.count_distinct("observer_id").alias("participants"))
    joined = daily.join(_first_species_days(rows, taxa), "day", "left").select(
        "day", "sightings", "participants", F.coalesce(F.col("new_species"), F.lit(0)).cast("bigint").alias("new_species"))
    return _running(joined, "day", "new_species", "cumulative_species")


# Example event used by the packaged job: the year 2024 over the tropics.
EXAMPLE_EVENT = {"start": dt.date(2024, 1, 1), "end": dt.date(2024, 12, 31), "box": (-23.5, 23.5, -180.0, 180.0)}

_EVENT_WHERE = ("s.observed_on BETWEEN DATE '{start}' AND DATE '{end}' AND s.latitude BETWEEN {b0} AND {b1} "
                "AND s.longitude BETWEEN {b2} AND {b3}")

EVENT_REPORT_SQL = """WITH ev AS (SELECT * FROM sightings s WHERE """ + _EVENT_WHERE + """),
daily AS (SELECT observed_on AS day, count(*) AS sightings, count(DISTINCT observer_id) AS participants FROM ev GROUP BY 1),
firsts AS (SELECT min(ev.observed_on) AS day FROM ev JOIN taxa t ON t.taxon_id = ev.taxon_id WHERE t.rank = 'species' GROUP BY ev.taxon_id),
nd AS (SELECT day, count(*) AS new_species FROM firsts GROUP BY 1)
SELECT d.day, d.sightings, d.participants, coalesce(nd.new_species, 0) AS new_species,
  CAST(sum(coalesce(nd.new_species, 0)) OVER (ORDER BY d.day) AS BIGINT) AS cumulative_species
FROM daily d LEFT JOIN nd ON nd.day = d.day ORDER BY d.day"""


def event_sql(sql: str, start, end, box) -> str:
    return sql.format(start=start, end=end, b0=box[0], b1=box[1], b2=box[2], b3=box[3])


def event_report_job(spark: SparkSession, path: str, start=EXAMPLE_EVENT["start"], end=EXAMPLE_EVENT["end"],
                     box=EXAMPLE_EVENT["box"], grades=None) -> DataFrame:
    return event_report(tb.sightings(spark, path), tb.taxa(spark, path), start, end, box, grades)


def species_accumulation(sightings: DataFrame, taxa: DataFrame, start, end, box, grades=None) -> DataFrame:
    """Per day with a first record in the event: new and cumulative species."""
    rows = _event_rows(sightings, start, end, box, grades)
    return _running(_first_species_days(rows, taxa), "day", "new_species", "cumulative_species") \
        .select("day", F.col("new_species").cast("bigint"), "cumulative_species")


SPECIES_ACCUMULATION_SQL = """WITH ev AS (SELECT * FROM sightings s WHERE """ + _EVENT_WHERE + """),
firsts AS (SELECT min(ev.observed_on) AS day FROM ev JOIN taxa t ON t.taxon_id = ev.taxon_id WHERE t.rank = 'species' GROUP BY ev.taxon_id),
nd AS (SELECT day, count(*) AS new_species FROM firsts GROUP BY 1)
SELECT day, new_species, CAST(sum(new_species) OVER (ORDER BY day) AS BIGINT) AS cumulative_species FROM nd ORDER BY day"""


def species_accumulation_job(spark: SparkSession, path: str, start=EXAMPLE_EVENT["start"],
                             end=EXAMPLE_EVENT["end"], box=EXAMPLE_EVENT["box"], grades=None) -> DataFrame:
    return species_accumulation(tb.sightings(spark, path), tb.taxa(spark, path), start, end, box, grades)


def _first_month_curve(firsts: DataFrame, start, end, new_col: str, cum_col: str) -> DataFrame:
    kept = firsts.where(F.col("month").between(F.lit(start), F.lit(end)))
    per_month = kept.groupBy("month").agg(F.count(F.lit(1)).alias(new_col))
    return _running(per_month, "month", new_col, cum_col).select("month", F.col(new_col).cast("bigint"), cum_col)


def cumulative_taxa(sightings: DataFrame, start, end) -> DataFrame:
    """Taxa (any rank) by the month they were first ever observed, months in [start, end]."""
    firsts = (sightings.where(F.col("taxon_id").isNotNull() & F.col("observed_on").isNotNull())
              .groupBy("taxon_id").agg(F.trunc(F.min("observed_on"), "month").alias("month")))
    return _first_month_curve(firsts, _date(start), _date(end), "new_taxa", "cumulative_taxa")


# Example period used by the packaged curve jobs.
EXAMPLE_PERIOD = {"start": dt.date(2015, 1, 1), "end": dt.date(2026, 12, 31)}

CUMULATIVE_TAXA_SQL = """WITH f AS (SELECT taxon_id, CAST(date_trunc('month', min(observed_on)) AS DATE) AS month
  FROM sightings WHERE taxon_id IS NOT NULL AND observed_on IS NOT NULL GROUP BY 1),
m AS (SELECT month, count(*) AS new_taxa FROM f WHERE month BETWEEN DATE '{start}' AND DATE '{end}' GROUP BY 1)
SELECT month, new_taxa, CAST(sum(new_taxa) OVER (ORDER BY month) AS BIGINT) AS cumulative_taxa FROM m ORDER BY month"""


def _date(v):
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v))


def cumulative_taxa_job(spark: SparkSession, path: str, start=EXAMPLE_PERIOD["start"],
                        end=EXAMPLE_PERIOD["end"]) -> DataFrame:
    return cumulative_taxa(tb.sightings(spark, path), start, end)


def observer_growth(sightings: DataFrame, start, end, observer_id: int = 0) -> DataFrame:
    """Observers (NULL counted as one) by the month of their first ever dated sighting."""
    df = sightings.where(F.col("observed_on").isNotNull())
    if observer_id:
        df = df.where(F.col("observer_id") == int(observer_id))
    firsts = df.groupBy("observer_id").agg(F.trunc(F.min("observed_on"), "month").alias("month"))
    return _first_month_curve(firsts, _date(start), _date(end), "new_observers", "cumulative_observers")


OBSERVER_GROWTH_SQL = """WITH f AS (SELECT observer_id, CAST(date_trunc('month', min(observed_on)) AS DATE) AS month
  FROM sightings WHERE observed_on IS NOT NULL GROUP BY 1),
m AS (SELECT month, count(*) AS new_observers FROM f WHERE month BETWEEN DATE '{start}' AND DATE '{end}' GROUP BY 1)
SELECT month, new_observers, CAST(sum(new_observers) OVER (ORDER BY month) AS BIGINT) AS cumulative_observers
FROM m ORDER BY month"""


def observer_growth_job(spark: SparkSession, path: str, start=EXAMPLE_PERIOD["start"], end=EXAMPLE_PERIOD["end"],
                        observer_id: int = 0) -> DataFrame:
    return observer_growth(tb.sightings(spark, path), start, end, observer_id)
