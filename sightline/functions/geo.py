"""Geodesy on the WGS84 ellipsoid as Column expressions.

* Grid snapping: a point belongs to the cell whose centre is the nearest
  multiple of the resolution, ``rint(coordinate / r)`` (ties to even).
* Geodesic distance: Vincenty's inverse formula (1975) with a fixed number of
  iterations, written as one ``aggregate`` expression so its size does not
  grow with the iteration count.
  Pairs that do not converge (nearly antipodal) fall back to a spherical
  great-circle distance, accurate to about 0.5 %.
* Cell area: area of the box ``centre ± half a cell`` whose edges are
  geodesics, computed on the authalic sphere (same area as the ellipsoid).
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# WGS84 ellipsoid.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)
WGS84_E2 = WGS84_F * (2 - WGS84_F)
MEAN_RADIUS = 6371008.8
# Smallest radius of curvature of the ellipsoid (meridional, at the equator):
# no geodesic of length s moves more than s / this radius in latitude.
MIN_RADIUS = WGS84_A * (1 - WGS84_E2)

COORD_TYPE = T.DecimalType(15, 10)
VINCENTY_ITERATIONS = 20
# Iterations of the first, short pass; rows not converged by then take the full pass.
FAST_ITERATIONS = 6


def cell_index(coordinate: Column, resolution: float) -> Column:
    """Grid index of a coordinate: round-half-even(coordinate / resolution) as BIGINT."""
    return F.rint(coordinate.cast("double") / F.lit(float(resolution))).cast("bigint")


def coord_literal(value: float | Decimal) -> Column:
    """A coordinate bound typed like the stored column, so Parquet can push it down."""
    dec = Decimal(str(value)).quantize(Decimal("1e-10"))
    return F.lit(dec).cast(COORD_TYPE)


# ---------------------------------------------------------------- distance

def _q(phi: float) -> float:
    e = math.sqrt(WGS84_E2)
    s = math.sin(phi)
    return (1 - WGS84_E2) * (s / (1 - WGS84_E2 * s * s) - (1 / (2 * e)) * math.log((1 - e * s) / (1 + e * s)))


def with_geodesic_distance(df: DataFrame, lat: float, lon: float, out: str = "distance_m",
                           lat_col: str = "latitude", lon_col: str = "longitude") -> DataFrame:
    """Add the WGS84 geodesic distance in metres from (lat, lon) to each row's point.

    The Vincenty iteration is one ``aggregate`` expression over a fixed
    sequence: the accumulator carries lambda and the terms derived from it,
    and the finishing lambda turns the last state into a distance.  The
    expression's size does not grow with the number of iterations.
    """
    f = WGS84_F
    u1 = math.atan((1 - f) * math.tan(math.radians(lat)))
    sin_u1, cos_u1 = math.sin(u1), math.cos(u1)
    u2 = F.atan(F.lit(1 - f) * F.tan(F.radians(F.col(lat_col).cast("double"))))
    l0 = F.radians(F.col(lon_col).cast("double")) - F.lit(math.radians(lon))
    df = df.withColumn("_vg_su2", F.sin(u2)).withColumn("_vg_cu2", F.cos(u2)) \
        .withColumn("_vg_L", F.atan2(F.sin(l0), F.cos(l0)))
    su2, cu2, L = F.col("_vg_su2"), F.col("_vg_cu2"), F.col("_vg_L")

    def let(value: Column, body) -> Column:
        """Evaluate ``value`` once and pass it to ``body`` (a one-element transform)."""
        return F.element_at(F.transform(F.array(value), body), 1)

    def merge(acc: Column, _: Column) -> Column:
        def with_sincos(x: Column) -> Column:
            ss = F.sqrt((cu2 * x["s"]) ** 2 + (F.lit(cos_u1) * su2 - F.lit(sin_u1) * cu2 * x["c"]) ** 2)
            cs = F.lit(sin_u1) * su2 + F.lit(cos_u1) * cu2 * x["c"]
            return let(F.struct(ss.alias("ss"), cs.alias("cs"), x["s"].alias("sl")), with_sigma)

        def with_sigma(y: Column) -> Column:
            sa = F.when(y["ss"] == 0, F.lit(0.0)).otherwise(F.lit(cos_u1) * cu2 * y["sl"] / y["ss"])
            return let(F.struct(y["ss"].alias("ss"), y["cs"].alias("cs"), F.atan2(y["ss"], y["cs"]).alias("sig"),
                                sa.alias("sa")), with_alpha)

        def with_alpha(z: Column) -> Column:
            return let(F.struct(z["ss"].alias("ss"), z["cs"].alias("cs"), z["sig"].alias("sig"), z["sa"].alias("sa"),
                                (F.lit(1.0) - z["sa"] * z["sa"]).alias("c2a")), with_c2m)

        def with_c2m(w: Column) -> Column:
            c2m = F.when(w["c2a"] == 0, F.lit(0.0)).otherwise(w["cs"] - F.lit(2 * sin_u1) * su2 / w["c2a"])
            C = F.lit(f / 16) * w["c2a"] * (F.lit(4.0) + F.lit(f) * (F.lit(4.0) - F.lit(3.0) * w["c2a"]))
            return let(F.struct(w["ss"].alias("ss"), w["cs"].alias("cs"), w["sig"].alias("sig"), w["sa"].alias("sa"),
                                w["c2a"].alias("c2a"), c2m.alias("c2m"), C.alias("C")), step)

        def step(v: Column) -> Column:
            new_lam = L + (F.lit(1.0) - v["C"]) * F.lit(f) * v["sa"] * (
                v["sig"] + v["C"] * v["ss"] * (v["c2m"] + v["C"] * v["cs"] * (F.lit(-1.0) + F.lit(2.0) * v["c2m"] * v["c2m"])))
            return F.struct(new_lam.alias("lam"), acc["lam"].alias("prev"), v["ss"].alias("ss"), v["cs"].alias("cs"),
                            v["sig"].alias("sig"), v["c2a"].alias("c2a"), v["c2m"].alias("c2m"))

        return let(F.struct(F.sin(acc["lam"]).alias("s"), F.cos(acc["lam"]).alias("c")), with_sincos)

    def finish(acc: Column) -> Column:
        def body(a: Column) -> Column:
            u_sq = a["c2a"] * F.lit((WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2)
            return let(F.struct(a["ss"].alias("ss"), a["cs"].alias("cs"), a["c2m"].alias("c2m"), a["sig"].alias("sig"),
                                a["lam"].alias("lam"), a["prev"].alias("prev"), u_sq.alias("u")), body2)

        def body2(a: Column) -> Column:
            u = a["u"]
            A = F.lit(1.0) + u / 16384 * (F.lit(4096.0) + u * (F.lit(-768.0) + u * (F.lit(320.0) - F.lit(175.0) * u)))
            B = u / 1024 * (F.lit(256.0) + u * (F.lit(-128.0) + u * (F.lit(74.0) - F.lit(47.0) * u)))
            return let(F.struct(a["ss"].alias("ss"), a["cs"].alias("cs"), a["c2m"].alias("c2m"), a["sig"].alias("sig"),
                                a["lam"].alias("lam"), a["prev"].alias("prev"), A.alias("A"), B.alias("B")), body3)

        def body3(a: Column) -> Column:
            ss, cs, c2m, A, B = a["ss"], a["cs"], a["c2m"], a["A"], a["B"]
            d_sigma = B * ss * (c2m + B / 4 * (cs * (F.lit(-1.0) + F.lit(2.0) * c2m * c2m)
                                               - B / 6 * c2m * (F.lit(-3.0) + F.lit(4.0) * ss * ss)
                                               * (F.lit(-3.0) + F.lit(4.0) * c2m * c2m)))
            vincenty = F.lit(WGS84_B) * A * (a["sig"] - d_sigma)
            converged = F.abs(a["lam"] - a["prev"]) < F.lit(1e-12)
            return F.when(ss == 0, F.lit(0.0)).when(converged, vincenty).otherwise(F.lit(None).cast("double"))

        return let(acc, body)

    init = F.struct(L.alias("lam"), F.lit(1e9).alias("prev"), F.lit(0.0).alias("ss"), F.lit(0.0).alias("cs"),
                    F.lit(0.0).alias("sig"), F.lit(0.0).alias("c2a"), F.lit(0.0).alias("c2m"))
    def iterated(n: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(n)), init, merge, finish)
    # Spherical fallback (haversine on the mean radius) for pairs that did not converge.
    lat1, lon1 = math.radians(lat), math.radians(lon)
    lat2 = F.radians(F.col(lat_col).cast("double"))
    lon2 = F.radians(F.col(lon_col).cast("double"))
    h = F.sin((lat2 - F.lit(lat1)) / 2) ** 2 + F.lit(math.cos(lat1)) * F.cos(lat2) * F.sin((lon2 - F.lit(lon1)) / 2) ** 2
    sphere = F.lit(2 * MEAN_RADIUS) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))
    # explode of a one-element array materialises the distance once: a later
    # filter on it cannot be pushed below and re-evaluate the expression.
    keep = [c for c in df.columns if c not in ("_vg_su2", "_vg_cu2", "_vg_L")]
    # Most pairs converge within a few steps; coalesce runs the full iteration count,
    # and then the spherical fallback, only for rows the short pass left undecided.
    distance = F.coalesce(iterated(FAST_ITERATIONS), iterated(VINCENTY_ITERATIONS), sphere)
    return df.select(*keep, F.explode(F.array(distance)).alias(out))


def radius_prefilter(lat: float, lon: float, radius_m: float,
                     lat_col: str = "latitude", lon_col: str = "longitude") -> Column:
    """A padded box that contains every point within ``radius_m`` of (lat, lon).

    Bounds are stored-type decimals so the scan can skip row groups.  The
    longitude bound wraps at ±180 and is dropped when the box reaches a pole.
    """
    dlat = math.degrees(radius_m / MIN_RADIUS) * 1.01 + 1e-6
    south, north = lat - dlat, lat + dlat
    pred = (F.col(lat_col) >= coord_literal(max(south, -90.0))) & (F.col(lat_col) <= coord_literal(min(north, 90.0)))
    if south <= -90 or north >= 90:
        return pred
    cos_max = min(math.cos(math.radians(south)), math.cos(math.radians(north)))
    dlon = dlat / max(cos_max, 1e-12) * 1.01 + 1e-6
    if dlon >= 180:
        return pred
    west, east = lon - dlon, lon + dlon
    lon_c = F.col(lon_col)
    if west < -180:
        lon_pred = (lon_c >= coord_literal(west + 360)) | (lon_c <= coord_literal(east))
    elif east > 180:
        lon_pred = (lon_c >= coord_literal(west)) | (lon_c <= coord_literal(east - 360))
    else:
        lon_pred = (lon_c >= coord_literal(west)) & (lon_c <= coord_literal(east))
    return pred & lon_pred


# ---------------------------------------------------------------- area

_E = math.sqrt(WGS84_E2)
_QP = _q(math.pi / 2)
AUTHALIC_RADIUS = WGS84_A * math.sqrt(_QP / 2)


def _authalic_latitude(phi_deg: Column) -> Column:
    s = F.sin(F.radians(phi_deg))
    q = F.lit(1 - WGS84_E2) * (s / (F.lit(1.0) - F.lit(WGS84_E2) * s * s)
                                - F.lit(1 / (2 * _E)) * F.log((F.lit(1.0) - F.lit(_E) * s) / (F.lit(1.0) + F.lit(_E) * s)))
    return F.asin(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), q / F.lit(_QP))))


def box_area_km2(center_lat: Column, center_lon: Column, size_deg: float | None) -> Column:
    """Area in km² of the box centre ± size/2 (clamped to ±90, ±180), edges along geodesics.

    ``size_deg`` is a number, or None to read the size from a ``scale_deg`` column.
    """
    half = F.lit(float(size_deg) / 2) if size_deg is not None else F.col("scale_deg") / 2
    center_lat = F.abs(center_lat)  # both hemispheres alike, to the last digit
    south = F.greatest(center_lat - half, F.lit(-90.0))
    north = F.least(center_lat + half, F.lit(90.0))
    west = F.greatest(center_lon - half, F.lit(-180.0))
    east = F.least(center_lon + half, F.lit(180.0))
    # Subtracting longitudes would add rounding noise that differs from cell to cell.
    clipped = (center_lon - half < -180.0) | (center_lon + half > 180.0)
    half_width = F.when(clipped, F.radians(east - west) / 2).otherwise(F.radians(half))
    t = F.tan(half_width)

    def edge(beta: Column) -> Column:
        return F.lit(2.0) * F.atan(t * F.sin(beta))

    area_m2 = F.lit(AUTHALIC_RADIUS ** 2) * (edge(_authalic_latitude(north)) - edge(_authalic_latitude(south)))
    return area_m2 / F.lit(1e6)


def box_area_sql(center_lat: str, center_lon: str, size: str) -> str:
    """The same box area as a SQL expression (for oracle tests)."""
    def q(phi: str) -> str:
        s = f"sin(radians({phi}))"
        return (f"({1 - WGS84_E2!r} * ({s} / (1.0 - {WGS84_E2!r} * {s} * {s}) - {1 / (2 * _E)!r} * "
                f"ln((1.0 - {_E!r} * {s}) / (1.0 + {_E!r} * {s}))))")

    half = f"(({size}) / 2.0)"
    south = f"greatest(({center_lat}) - {half}, -90.0)"
    north = f"least(({center_lat}) + {half}, 90.0)"
    west = f"greatest(({center_lon}) - {half}, -180.0)"
    east = f"least(({center_lon}) + {half}, 180.0)"
    t = f"tan(radians({east} - {west}) / 2.0)"

    def edge(phi: str) -> str:
        beta = f"asin(greatest(-1.0, least(1.0, {q(phi)} / {_QP!r})))"
        return f"(2.0 * atan({t} * sin({beta})))"

    return f"({AUTHALIC_RADIUS ** 2!r} * ({edge(north)} - {edge(south)}) / 1e6)"
