"""Observer reports: headline statistics, activity buckets, leaderboards.

Observer reports pre-aggregate sightings to one row per (observer, taxon) or
per observer before touching the observers table, so the join and the
distinct counts work on aggregated rows.  The heavy accounts (one observer can
hold a tenth or more of all rows) are absorbed by map-side partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.frames import side_by_side
from sightline.functions.numeric import exact_median, ratio_half_up
from sightline.operators.counts import observer_counts
from sightline.operators.photos import DEDUP_PHOTOS_CTE, photo_counts
from sightline.operators.scope import Scope, apply_scope
from sightline.sources import tables as tb

# Activity buckets by sighting count, upper bounds inclusive: (order, label, upper bound).
ACTIVITY_BUCKETS = ((1, "1", 1), (2, "2-10", 10), (3, "11-100", 100), (4, "101-1K", 1000),
                    (5, "1K-10K", 10000), (6, "10K+", None))


def observer_label(observer_id, login):
    return F.coalesce(login, F.concat(F.lit("observer_"), observer_id.cast("string")))


def observer_summary(sightings: DataFrame, observers: DataFrame) -> DataFrame:
    """Active observers, total sightings, mean (half up, 1 decimal) and median (half even)."""
    oc = observer_counts(sightings, observers).select("sighting_count")
    totals = oc.agg(F.count(F.lit(1)).alias("active_observers"),
                    F.sum("sighting_count").cast("bigint").alias("total_sightings"))
    med = exact_median(oc, "sighting_count")
    return side_by_side(totals, med).select(
        "active_observers", "total_sightings",
        ratio_half_up(F.col("total_sightings"), F.col("active_observers"), 1, 20).alias("mean"),
        F.rint(F.col("median")).cast("bigint").alias("median"))


OBSERVER_SUMMARY_SQL = """WITH oc AS (SELECT s.observer_id, count(*) AS c FROM sightings s JOIN observers o ON o.observer_id = s.observer_id GROUP BY 1)
SELECT count(*) AS active_observers, CAST(sum(c) AS BIGINT) AS total_sightings,
  CASE WHEN count(*) > 0 THEN CAST(((20 * sum(c) + count(*)) // (2 * count(*))) / 10.0 AS DECIMAL(20,1)) END AS mean,
  CAST(round_even(median(c), 0) AS BIGINT) AS median FROM oc"""


def observer_summary_job(spark: SparkSession, path: str) -> DataFrame:
    return observer_summary(tb.sightings(spark, path), tb.observers(spark, path))


def _bucket_columns(count_col):
    order = label = None
    for o, lab, upper in reversed(ACTIVITY_BUCKETS):
        if upper is None:
            order, label = F.lit(o), F.lit(lab)
        else:
            order = F.when(count_col <= upper, F.lit(o)).otherwise(order)
            label = F.when(count_col <= upper, F.lit(lab)).otherwise(label)
    return order.cast("int"), label


def observer_activity_histogram(sightings: DataFrame, observers: DataFrame) -> DataFrame:
    """Observers per activity bucket of their sighting count."""
    oc = observer_counts(sightings, observers)
    order, label = _bucket_columns(F.col("sighting_count"))
    return oc.groupBy(order.alias("bucket_order"), label.alias("bucket")).agg(F.count(F.lit(1)).alias("observers"))


OBSERVER_ACTIVITY_HISTOGRAM_SQL = """WITH oc AS (SELECT s.observer_id, count(*) AS c FROM sightings s JOIN observers o ON o.observer_id = s.observer_id GROUP BY 1)
SELECT CAST(CASE WHEN c <= 1 THEN 1 WHEN c <= 10 THEN 2 WHEN c <= 100 THEN 3 WHEN c <= 1000 THEN 4 WHEN c <= 10000 THEN 5 ELSE 6 END AS INTEGER) AS bucket_order,
  CASE WHEN c <= 1 THEN '1' WHEN c <= 10 THEN '2-10' WHEN c <= 100 THEN '11-100' WHEN c <= 1000 THEN '101-1K' WHEN c <= 10000 THEN '1K-10K' ELSE '10K+' END AS bucket,
  count(*) AS observers FROM oc GROUP BY 1, 2"""


def observer_activity_histogram_job(spark: SparkSession, path: str) -> DataFrame:
    return observer_activity_histogram(tb.sightings(spark, path), tb.observers(spark, path))


def top_observers(sightings: DataFrame, observers: DataFrame, k: int = 20) -> DataFrame:
    """Most active observers, labelled by login or 'observer_<id>'."""
    oc = observer_counts(sightings, observers)
    return oc.select("observer_id", observer_label(F.col("observer_id"), F.col("login")).alias("observer"),
                     F.col("sighting_count").alias("sightings")) \
        .orderBy(F.col("sightings").desc(), F.col("observer_id")).limit(k)


TOP_OBSERVERS_SQL = """SELECT o.observer_id, coalesce(o.login, 'observer_' || CAST(o.observer_id AS VARCHAR)) AS observer, count(*) AS sightings
FROM sightings s JOIN observers o ON o.observer_id = s.observer_id GROUP BY 1, 2 ORDER BY sightings DESC, observer_id LIMIT 20"""


def top_observers_job(spark: SparkSession, path: str, k: int = 20) -> DataFrame:
    return top_observers(tb.sightings(spark, path), tb.observers(spark, path), k)


def observer_leaderboard(sightings: DataFrame, observers: DataFrame, taxa: DataFrame | None = None,
                         scope: Scope | None = None, k: int | None = 20) -> DataFrame:
    """Top (login, name) groups in scope by sightings, with distinct taxa of any rank."""
    scoped = apply_scope(sightings, taxa, scope).where(F.col("observer_id").isNotNull())
    pairs = scoped.groupBy("observer_id", "taxon_id").agg(F.count(F.lit(1)).alias("n"))
    named = pairs.join(observers.select("observer_id", "login", "name"), "observer_id")
    out = named.groupBy("login", "name").agg(F.sum("n").cast("bigint").alias("sightings"),
                                             F.count_distinct("taxon_id").alias("taxa"))
    out = out.orderBy(F.col("sightings").desc(), F.col("login").asc_nulls_last(), F.col("name").asc_nulls_last())
    return out.limit(k) if k is not None else out


OBSERVER_LEADERBOARD_SQL = """SELECT o.login, o.name, count(*) AS sightings, count(DISTINCT s.taxon_id) AS taxa
FROM sightings s JOIN observers o ON o.observer_id = s.observer_id WHERE {scope}
GROUP BY 1, 2 ORDER BY sightings DESC, login ASC NULLS LAST, name ASC NULLS LAST LIMIT {k}"""


def observer_leaderboard_job(spark: SparkSession, path: str, scope: Scope | None = None,
                             k: int | None = 20) -> DataFrame:
    return observer_leaderboard(tb.sightings(spark, path), tb.observers(spark, path), tb.taxa(spark, path), scope, k)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    r = right.select(*[F.col(k).alias("_r_" + k) for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r["_r_" + k])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*["_r_" + k for k in keys])


def observer_detail(sightings: DataFrame, observers: DataFrame, photos: DataFrame, observer_id: int = 0,
                    k: int | None = 50) -> DataFrame:
    """Per (login, name): distinct sightings, taxa and photos, first and latest date."""
    s = sightings
    if observer_id:
        s = s.where(F.col("observer_id") == int(observer_id))
    base = s.select("observer_id", "sighting_uuid", "taxon_id", "observed_on") \
        .join(observers.select("observer_id", "login", "name"), "observer_id")
    per_uuid = base.groupBy("login", "name", "sighting_uuid").agg(
        F.min("observed_on").alias("first"), F.max("observed_on").alias("latest"))
    per_uuid = per_uuid.join(photo_counts(photos), "sighting_uuid", "left")
    g1 = per_uuid.groupBy("login", "name").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.coalesce(F.sum("photo_count"), F.lit(0)).cast("bigint").alias("photos"),
        F.min("first").alias("first_sighting"), F.max("latest").alias("latest_sighting"))
    g2 = base.groupBy("login", "name").agg(F.count_distinct("taxon_id").alias("taxa"))
    out = _null_safe_join(g1, g2, ["login", "name"], "left").select(
        "login", "name", "sightings", F.coalesce(F.col("taxa"), F.lit(0)).cast("bigint").alias("taxa"),
        "photos", "first_sighting", "latest_sighting")
    out = out.orderBy(F.col("sightings").desc(), F.col("login").asc_nulls_last(), F.col("name").asc_nulls_last())
    return out.limit(k) if k is not None else out


OBSERVER_DETAIL_SQL = "WITH " + DEDUP_PHOTOS_CTE + """
SELECT o.login, o.name, count(DISTINCT s.sighting_uuid) AS sightings, count(DISTINCT s.taxon_id) AS taxa,
  count(DISTINCT d.photo_id) AS photos, min(s.observed_on) AS first_sighting, max(s.observed_on) AS latest_sighting
FROM sightings s JOIN observers o ON o.observer_id = s.observer_id LEFT JOIN dedup d ON d.sighting_uuid = s.sighting_uuid
GROUP BY 1, 2 ORDER BY sightings DESC, login ASC NULLS LAST, name ASC NULLS LAST LIMIT 50"""


def observer_detail_job(spark: SparkSession, path: str, observer_id: int = 0, k: int | None = 50) -> DataFrame:
    return observer_detail(tb.sightings(spark, path), tb.observers(spark, path), tb.photos(spark, path),
                           observer_id, k)


def observer_diversity(sightings: DataFrame, observers: DataFrame, observer_id: int = 0, k: int = 20) -> DataFrame:
    """Observers by distinct taxa recorded, labelled as in top_observers."""
    s = sightings.where(F.col("observer_id").isNotNull())
    if observer_id:
        s = s.where(F.col("observer_id") == int(observer_id))
    per = s.groupBy("observer_id").agg(F.count_distinct("taxon_id").alias("taxa"))
    named = per.join(observers.select("observer_id", "login"), "observer_id")
    return named.select("observer_id", observer_label(F.col("observer_id"), F.col("login")).alias("observer"), "taxa") \
        .orderBy(F.col("taxa").desc(), F.col("observer_id")).limit(k)


OBSERVER_DIVERSITY_SQL = """SELECT o.observer_id, coalesce(o.login, 'observer_' || CAST(o.observer_id AS VARCHAR)) AS observer,
count(DISTINCT s.taxon_id) AS taxa FROM sightings s JOIN observers o ON o.observer_id = s.observer_id
GROUP BY 1, 2 ORDER BY taxa DESC, observer_id LIMIT 20"""


def observer_diversity_job(spark: SparkSession, path: str, observer_id: int = 0, k: int = 20) -> DataFrame:
    return observer_diversity(tb.sightings(spark, path), tb.observers(spark, path), observer_id, k)
