"""Geometry on the sphere: box containment and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_box(lat, lon, sw_lat, sw_lon, ne_lat, ne_lon) -> Column:
    """Closed-rectangle containment; a box with sw_lon > ne_lon wraps the date line."""
    lat, lon = _c(lat), _c(lon)
    sw_lat, sw_lon, ne_lat, ne_lon = _c(sw_lat), _c(sw_lon), _c(ne_lat), _c(ne_lon)
    lat_ok = (lat >= sw_lat) & (lat <= ne_lat)
    plain = (sw_lon <= ne_lon) & (lon >= sw_lon) & (lon <= ne_lon)
    wrapped = (sw_lon > ne_lon) & ((lon >= sw_lon) | (lon <= ne_lon))
    return lat_ok & (plain | wrapped)


def great_circle_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in kilometres."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * radius_km * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
