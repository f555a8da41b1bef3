"""Searches: fuzzy taxon names and sightings around a point.

``taxa_search`` scores every name against the search text's trigram set with
array expressions; there is no join and no index, so the cost is one pass
over the taxonomy.  ``sightings_near`` first applies a padded box that the
Parquet scan can use to skip row groups, then computes the exact WGS84
geodesic distance only for the rows inside it, then keeps the nearest
``lim`` (a bounded top-k, ``TakeOrderedAndProject``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions import geo, text
from sightline.sources import tables as tb


def taxa_search(taxa: DataFrame, query: str, lim: int = 20, threshold: float = text.DEFAULT_THRESHOLD) -> DataFrame:
    """Taxa whose name has trigram similarity >= threshold with ``query``, best first."""
    q = text.trigrams_of(query)
    # The statistics are materialised by a one-element explode, so the filter
    # below cannot re-inline (and re-evaluate) the trigram extraction.
    named = taxa.where(F.col("name").isNotNull()).select(
        "taxon_id", "name", "rank", "rank_level", "active",
        F.explode(F.array(text.match_stats(text.trigrams(F.col("name")), q))).alias("_st"))
    shared, union = F.col("_st.shared"), F.col("_st.union")
    tenths = int(round(threshold * 10))
    enough = (shared * 10 >= union * tenths) if abs(threshold * 10 - tenths) < 1e-9 else (shared / union >= threshold)
    matched = named.where(enough & (shared > 0))
    out = matched.select("taxon_id", "name", "rank", "rank_level", "active",
                         (shared / union).cast("float").alias("similarity"))
    return out.orderBy(F.col("similarity").desc(), F.col("name"), F.col("taxon_id")).limit(lim)


EXAMPLE_SEARCH = "minoela nodroela"

TAXA_SEARCH_SQL = r"""WITH q AS (SELECT list_distinct(flatten(list_transform(regexp_extract_all(lower('{query}'), '[\p{{L}}\p{{N}}]+'),
      lambda w: list_transform(range(1, length(w) + 2), lambda i: substr('  ' || w || ' ', i, 3))))) AS g),
n AS (SELECT taxon_id, name, rank, rank_level, active,
      list_distinct(flatten(list_transform(regexp_extract_all(lower(name), '[\p{{L}}\p{{N}}]+'),
      lambda w: list_transform(range(1, length(w) + 2), lambda i: substr('  ' || w || ' ', i, 3))))) AS g FROM taxa WHERE name IS NOT NULL),
s AS (SELECT n.*, len(list_intersect(n.g, q.g)) AS shared, len(list_distinct(list_concat(n.g, q.g))) AS uni FROM n, q)
SELECT taxon_id, name, rank, rank_level, active, CAST(CAST(shared AS DOUBLE) / uni AS FLOAT) AS similarity
FROM s WHERE shared > 0 AND 10 * shared >= 3 * uni ORDER BY similarity DESC, name, taxon_id LIMIT {lim}"""


def taxa_search_job(spark: SparkSession, path: str, query: str = EXAMPLE_SEARCH, lim: int = 20) -> DataFrame:
    return taxa_search(tb.taxa(spark, path), query, lim)


def sightings_near(sightings: DataFrame, lat: float, lon: float, radius_km: float = 10.0, lim: int = 100) -> DataFrame:
    """Nearest sightings within ``radius_km`` by WGS84 geodesic distance, nearest first."""
    radius_m = float(radius_km) * 1000.0
    cand = sightings.where(geo.radius_prefilter(lat, lon, radius_m)).select(
        "sighting_uuid", "taxon_id", "quality_grade", "observed_on", "latitude", "longitude")
    dist = geo.with_geodesic_distance(cand, lat, lon)
    return dist.where(F.col("distance_m") <= F.lit(radius_m)) \
        .select("sighting_uuid", "taxon_id", "quality_grade", "observed_on", "distance_m") \
        .orderBy(F.col("distance_m"), F.col("sighting_uuid"), F.col("taxon_id").asc_nulls_last(),
                 F.col("quality_grade").asc_nulls_last(), F.col("observed_on").asc_nulls_last()).limit(lim)


# Example search point used by the packaged job (a dense site in the tables).
EXAMPLE_POINT = {"lat": -1.0, "lon": -8.0, "radius_km": 50.0}


def sightings_near_job(spark: SparkSession, path: str, lat: float = EXAMPLE_POINT["lat"],
                       lon: float = EXAMPLE_POINT["lon"], radius_km: float = EXAMPLE_POINT["radius_km"],
                       lim: int = 100) -> DataFrame:
    return sightings_near(tb.sightings(spark, path), lat, lon, radius_km, lim)


def sightings_within_degrees(sightings: DataFrame, lat: float, lon: float, degrees: float) -> DataFrame:
    """Sightings whose planar distance in degrees from (lat, lon) is at most ``degrees``."""
    pad = float(degrees)
    box = (F.col("latitude").between(geo.coord_literal(lat - pad), geo.coord_literal(lat + pad))
           & F.col("longitude").between(geo.coord_literal(lon - pad), geo.coord_literal(lon + pad)))
    dist = F.sqrt((F.col("longitude").cast("double") - F.lit(float(lon))) ** 2
                  + (F.col("latitude").cast("double") - F.lit(float(lat))) ** 2)
    return sightings.where(box).select("sighting_uuid", "taxon_id", "quality_grade", "observed_on",
                                       dist.alias("distance_deg")).where(F.col("distance_deg") <= F.lit(pad))


EXAMPLE_DEGREES = {"lat": -1.0, "lon": -8.0, "degrees": 2.0}

SIGHTINGS_WITHIN_DEGREES_SQL = """SELECT sighting_uuid, taxon_id, quality_grade, observed_on,
  sqrt(power(CAST(longitude AS DOUBLE) - ({lon}), 2) + power(CAST(latitude AS DOUBLE) - ({lat}), 2)) AS distance_deg
FROM sightings WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND sqrt(power(CAST(longitude AS DOUBLE) - ({lon}), 2) + power(CAST(latitude AS DOUBLE) - ({lat}), 2)) <= {degrees}"""


def sightings_within_degrees_job(spark: SparkSession, path: str, lat: float = EXAMPLE_DEGREES["lat"],
                                 lon: float = EXAMPLE_DEGREES["lon"],
                                 degrees: float = EXAMPLE_DEGREES["degrees"]) -> DataFrame:
    return sightings_within_degrees(tb.sightings(spark, path), lat, lon, degrees)


def sightings_near_sql(lat: float, lon: float, radius_km: float = 10.0, lim: int = 100,
                       iterations: int = geo.VINCENTY_ITERATIONS) -> str:
    """The same search as plain SQL (Vincenty unrolled, one CTE per step) for oracle tests."""
    import math
    f = geo.WGS84_F
    u1 = math.atan((1 - f) * math.tan(math.radians(lat)))
    su1, cu1 = math.sin(u1), math.cos(u1)
    ctes = [f"""p AS (SELECT sighting_uuid, taxon_id, quality_grade, observed_on, CAST(latitude AS DOUBLE) AS la,
  CAST(longitude AS DOUBLE) AS lo, atan({1 - f!r} * tan(radians(CAST(latitude AS DOUBLE)))) AS u2,
  radians(CAST(longitude AS DOUBLE)) - {math.radians(lon)!r} AS l0 FROM sightings
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL)""",
            "q AS (SELECT *, sin(u2) AS su2, cos(u2) AS cu2, atan2(sin(l0), cos(l0)) AS ll FROM p)",
            "s0 AS (SELECT *, ll AS lam, 1e9 AS prev, 0.0 AS ss, 0.0 AS cs, 0.0 AS sig, 0.0 AS c2a, 0.0 AS c2m FROM q)"]
    for i in range(1, iterations + 1):
        prev = f"s{i - 1}"
        ctes.append(f"""a{i} AS (SELECT * EXCLUDE (prev, ss, cs), lam AS prev,
  sqrt(power(cu2 * sin(lam), 2) + power({cu1!r} * su2 - {su1!r} * cu2 * cos(lam), 2)) AS ss,
  {su1!r} * su2 + {cu1!r} * cu2 * cos(lam) AS cs, sin(lam) AS sl FROM {prev})""")
        ctes.append(f"""b{i} AS (SELECT * EXCLUDE (sig), atan2(ss, cs) AS sig,
  CASE WHEN ss = 0 THEN 0.0 ELSE {cu1!r} * cu2 * sl / ss END AS sa FROM a{i})""")
        ctes.append(f"c{i} AS (SELECT * EXCLUDE (c2a), 1.0 - sa * sa AS c2a FROM b{i})")
        ctes.append(f"""d{i} AS (SELECT * EXCLUDE (c2m), CASE WHEN c2a = 0 THEN 0.0 ELSE cs - {2 * su1!r} * su2 / c2a END AS c2m,
  {f / 16!r} * c2a * (4.0 + {f!r} * (4.0 - 3.0 * c2a)) AS cc FROM c{i})""")
        ctes.append(f"""s{i} AS (SELECT * EXCLUDE (lam, sl, sa, cc), ll + (1.0 - cc) * {f!r} * sa *
  (sig + cc * ss * (c2m + cc * cs * (-1.0 + 2.0 * c2m * c2m))) AS lam FROM d{i})""")
    usq = f"c2a * {(geo.WGS84_A ** 2 - geo.WGS84_B ** 2) / geo.WGS84_B ** 2!r}"
    ctes.append(f"""v AS (SELECT *, 1.0 + u / 16384.0 * (4096.0 + u * (-768.0 + u * (320.0 - 175.0 * u))) AS aa,
  u / 1024.0 * (256.0 + u * (-128.0 + u * (74.0 - 47.0 * u))) AS bb FROM (SELECT *, {usq} AS u FROM s{iterations}))""")
    hav = (f"{2 * geo.MEAN_RADIUS!r} * asin(least(1.0, sqrt(power(sin((radians(la) - {math.radians(lat)!r}) / 2), 2) + "
           f"{math.cos(math.radians(lat))!r} * cos(radians(la)) * power(sin((radians(lo) - {math.radians(lon)!r}) / 2), 2))))")
    ctes.append(f"""w AS (SELECT sighting_uuid, taxon_id, quality_grade, observed_on,
  CASE WHEN ss = 0 THEN 0.0
       WHEN abs(lam - prev) < 1e-12 THEN {geo.WGS84_B!r} * aa * (sig - bb * ss * (c2m + bb / 4.0 * (cs * (-1.0 + 2.0 * c2m * c2m)
            - bb / 6.0 * c2m * (-3.0 + 4.0 * ss * ss) * (-3.0 + 4.0 * c2m * c2m))))
       ELSE {hav} END AS distance_m FROM v)""")
    return ("WITH " + ",\n".join(ctes) + f"\nSELECT * FROM w WHERE distance_m <= {float(radius_km) * 1000.0!r} "
            f"ORDER BY distance_m, sighting_uuid, taxon_id NULLS LAST, quality_grade NULLS LAST, "
            f"observed_on NULLS LAST LIMIT {int(lim)}")


SIGHTINGS_NEAR_SQL = sightings_near_sql(EXAMPLE_POINT["lat"], EXAMPLE_POINT["lon"], EXAMPLE_POINT["radius_km"], 100)
