"""Geodesy as Column expressions: great-circle distance, bearing and the
inverse transverse Mercator projection for UTM coordinates.

All of it stays inside whole-stage code generation; no Python per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
# Road distance is estimated from the great-circle distance by this factor.
ROAD_FACTOR = 1.35
# Average truck speed for duration estimates (m/s = 30 km/h).
SPEED_M_PER_S = 30_000.0 / 3600.0


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres (asin argument clamped to 1)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def road_distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    return haversine_m(lat1, lon1, lat2, lon2) * ROAD_FACTOR


def drive_seconds(distance_m: Column) -> Column:
    return distance_m / F.lit(SPEED_M_PER_S)


def bearing_deg(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Initial great-circle bearing in [0, 360); 0 for identical points."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dl = F.radians(lon2) - F.radians(lon1)
    y = F.sin(dl) * F.cos(p2)
    x = F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dl)
    deg = F.pmod(F.degrees(F.atan2(y, x)), F.lit(360.0))
    same = (lat1 == lat2) & (lon1 == lon2)
    return F.when(same, F.lit(0.0)).otherwise(F.when(deg >= 360.0, F.lit(0.0)).otherwise(deg))


# WGS84 ellipsoid and UTM constants.
_A = 6378137.0
_F = 1 / 298.257223563
_K0 = 0.9996
_FALSE_EASTING = 500000.0
_FALSE_NORTHING_SOUTH = 10000000.0


def _kruger_inverse_coefficients():
    n = _F / (2 - _F)
    big_a = _A / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64)
    beta = (n / 2 - 2 * n ** 2 / 3 + 37 * n ** 3 / 96,
            n ** 2 / 48 + n ** 3 / 15,
            17 * n ** 3 / 480)
    delta = (2 * n - 2 * n ** 2 / 3 - 2 * n ** 3,
             7 * n ** 2 / 3 - 8 * n ** 3 / 5,
             56 * n ** 3 / 15)
    return n, big_a, beta, delta


def utm_to_wgs84(x: Column, y: Column, zone: int = 21, south: bool = True):
    """(latitude, longitude) of UTM easting/northing, Krüger series (published
    closed form, sub-millimetre within a zone). Returns two Columns."""
    n, big_a, beta, delta = _kruger_inverse_coefficients()
    lon0 = math.radians(zone * 6 - 183)
    northing = (y - F.lit(_FALSE_NORTHING_SOUTH)) if south else y
    xi = northing / F.lit(_K0 * big_a)
    eta = (x - F.lit(_FALSE_EASTING)) / F.lit(_K0 * big_a)
    xi_p = xi
    eta_p = eta
    for j, b in enumerate(beta, start=1):
        xi_p = xi_p - F.lit(b) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
        eta_p = eta_p - F.lit(b) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    lat = chi
    for j, d in enumerate(delta, start=1):
        lat = lat + F.lit(d) * F.sin(F.lit(2.0 * j) * chi)
    lon = F.lit(lon0) + F.atan2(F.sinh(eta_p), F.cos(xi_p))
    return F.degrees(lat), F.degrees(lon)


def wgs84_to_utm_py(lat: float, lon: float, zone: int = 21, south: bool = True):
    """Forward projection in plain Python (Krüger series); used to check the
    inverse by round trip."""
    n = _F / (2 - _F)
    big_a = _A / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64)
    alpha = (n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16,
             13 * n ** 2 / 48 - 3 * n ** 3 / 5,
             61 * n ** 3 / 240)
    phi = math.radians(lat)
    lam = math.radians(lon) - math.radians(zone * 6 - 183)
    e = math.sqrt(_F * (2 - _F))
    t = math.sinh(math.atanh(math.sin(phi)) - e * math.atanh(e * math.sin(phi)))
    xi_p = math.atan2(t, math.cos(lam))
    eta_p = math.atanh(math.sin(lam) / math.sqrt(1 + t * t))
    xi, eta = xi_p, eta_p
    for j, a in enumerate(alpha, start=1):
        xi += a * math.sin(2 * j * xi_p) * math.cosh(2 * j * eta_p)
        eta += a * math.cos(2 * j * xi_p) * math.sinh(2 * j * eta_p)
    x = _FALSE_EASTING + _K0 * big_a * eta
    y = _K0 * big_a * xi + (_FALSE_NORTHING_SOUTH if south else 0.0)
    return x, y
