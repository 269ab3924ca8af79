"""Geodesy and planar geometry as Spark column expressions.

* Web Mercator (EPSG:3857) forward and inverse on the WGS84 sphere radius.
* Universal Transverse Mercator (EPSG:326zz, northern zones) forward, by the
  Krueger series to fourth order in the third flattening (Karney, 2011), which
  is accurate to well under a millimetre inside a zone.
* Ring tests used by the scene join: segment against box (Liang-Barsky) and
  point in ring (even-odd rule).

The inverse Mercator and forward UTM formulas also take NumPy arrays when called
with ``fn=numpy``; both libraries name their functions alike.

Points are ``struct<lon double, lat double>``; rings are arrays of such points
with the closing point repeated.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6378137.0  # WGS84 semi-major axis, the Web Mercator sphere

# WGS84 ellipsoid and UTM constants.
_F = 1 / 298.257223563
_N = _F / (2 - _F)
_E = 2 * math.sqrt(_N) / (1 + _N)  # first eccentricity
_A = EARTH_RADIUS_M / (1 + _N) * (1 + _N ** 2 / 4 + _N ** 4 / 64)
_ALPHA = (
    _N / 2 - 2 * _N ** 2 / 3 + 5 * _N ** 3 / 16 + 41 * _N ** 4 / 180,
    13 * _N ** 2 / 48 - 3 * _N ** 3 / 5 + 557 * _N ** 4 / 1440,
    61 * _N ** 3 / 240 - 103 * _N ** 4 / 140,
    49561 * _N ** 4 / 161280,
)
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0


def mercator_x(lon: Column) -> Column:
    return F.lit(EARTH_RADIUS_M) * F.radians(lon)


def mercator_y(lat: Column) -> Column:
    return F.lit(EARTH_RADIUS_M) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))


def mercator_lon(x, fn=F):
    return fn.degrees(x / EARTH_RADIUS_M)


def mercator_lat(y, fn=F):
    return fn.degrees(2.0 * fn.atan(fn.exp(y / EARTH_RADIUS_M)) - math.pi / 2)


def utm_zone_meridian(epsg):
    """Central meridian in degrees of UTM zone ``epsg % 100``."""
    return (epsg % 100) * 6 - 183


def utm_forward(lon, lat, epsg, fn=F):
    """(easting, northing) in metres of WGS84 lon/lat in a northern UTM zone."""
    lam = fn.radians(lon - utm_zone_meridian(epsg))
    sin_phi = fn.sin(fn.radians(lat))
    t = fn.sinh(fn.atanh(sin_phi) - _E * fn.atanh(_E * sin_phi))
    xi = fn.atan2(t, fn.cos(lam))
    eta = fn.atanh(fn.sin(lam) / fn.sqrt(1.0 + t * t))
    east = eta
    north = xi
    for j, a in enumerate(_ALPHA, start=1):
        east = east + a * fn.cos(2.0 * j * xi) * fn.sinh(2.0 * j * eta)
        north = north + a * fn.sin(2.0 * j * xi) * fn.cosh(2.0 * j * eta)
    return UTM_FALSE_EASTING + UTM_K0 * _A * east, UTM_K0 * _A * north


def ring_edges(ring: Column) -> Column:
    """Array of struct<a, b> for consecutive points of a closed ring."""
    n = F.size(ring)
    return F.arrays_zip(F.slice(ring, 1, n - 1).alias("a"),
                        F.slice(ring, 2, n - 1).alias("b"))


def segment_meets_box(ax, ay, bx, by, xmin, ymin, xmax, ymax) -> Column:
    """True when the closed segment a-b shares a point with the closed box."""
    dx = bx - ax
    dy = by - ay
    tx1 = F.try_divide(xmin - ax, dx)
    tx2 = F.try_divide(xmax - ax, dx)
    ty1 = F.try_divide(ymin - ay, dy)
    ty2 = F.try_divide(ymax - ay, dy)
    lo_x = F.when(dx == 0, F.lit(0.0)).otherwise(F.least(tx1, tx2))
    hi_x = F.when(dx == 0, F.lit(1.0)).otherwise(F.greatest(tx1, tx2))
    lo_y = F.when(dy == 0, F.lit(0.0)).otherwise(F.least(ty1, ty2))
    hi_y = F.when(dy == 0, F.lit(1.0)).otherwise(F.greatest(ty1, ty2))
    inside_x = F.when(dx == 0, (ax >= xmin) & (ax <= xmax)).otherwise(F.lit(True))
    inside_y = F.when(dy == 0, (ay >= ymin) & (ay <= ymax)).otherwise(F.lit(True))
    lo = F.greatest(F.lit(0.0), lo_x, lo_y)
    hi = F.least(F.lit(1.0), hi_x, hi_y)
    return inside_x & inside_y & (lo <= hi)


def point_in_ring(ring: Column, px: Column, py: Column) -> Column:
    """Even-odd test of a point against a closed ring (boundary not decided)."""
    crossings = F.size(F.filter(
        ring_edges(ring),
        lambda e: ((e["a"]["lat"] > py) != (e["b"]["lat"] > py))
        & (px < F.try_divide((e["b"]["lon"] - e["a"]["lon"]) * (py - e["a"]["lat"]),
                             e["b"]["lat"] - e["a"]["lat"]) + e["a"]["lon"])))
    return (crossings % 2) == 1


def ring_meets_box(ring: Column, xmin, ymin, xmax, ymax) -> Column:
    """True when a closed ring (as a filled polygon) shares a point with a box.

    Either some edge of the ring touches the box, or the box lies wholly
    inside the ring, which its centre then decides.
    """
    edge_hits = F.exists(
        ring_edges(ring),
        lambda e: segment_meets_box(e["a"]["lon"], e["a"]["lat"], e["b"]["lon"], e["b"]["lat"],
                                    xmin, ymin, xmax, ymax))
    return (F.size(ring) >= 4) & (
        edge_hits | point_in_ring(ring, (xmin + xmax) / 2, (ymin + ymax) / 2))


def point(lon: Column, lat: Column) -> Column:
    return F.struct(lon.cast("double").alias("lon"), lat.cast("double").alias("lat"))
