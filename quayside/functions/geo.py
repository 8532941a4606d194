"""Geographic column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371.0 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # clamp rounding overshoot above 1; unlike least(), when() keeps a null input null
    root = F.sqrt(F.when(a > 1.0, F.lit(1.0)).otherwise(a))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(root)


def in_box(
    lat: Column, lon: Column, min_lat: Column, max_lat: Column, min_lon: Column, max_lon: Column
) -> Column:
    """Inclusive box test; a box with min_lon > max_lon crosses the antimeridian.

    Any null bound makes the test false (never null), so it can be used directly in filters.
    """
    known = min_lat.isNotNull() & max_lat.isNotNull() & min_lon.isNotNull() & max_lon.isNotNull()
    lat_ok = known & (min_lat <= lat) & (lat <= max_lat)
    lon_ok = F.when(min_lon <= max_lon, (min_lon <= lon) & (lon <= max_lon)).otherwise(
        (lon >= min_lon) | (lon <= max_lon)
    )
    return F.coalesce(lat_ok & lon_ok, F.lit(False))
