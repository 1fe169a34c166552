"""Great-circle distance and box tests as Spark SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolens.functions.numeric import round_half_away_sql


def great_circle_km_sql(lat: str, lon: str, lat0: float | str, lon0: float | str,
                        radius_km: float = 6371.0088) -> str:
    """Haversine distance in km from each point to a fixed point, or to one in columns without NULLs.

    NULL when either coordinate is NULL (``least`` would otherwise skip the
    NULL and return 1).
    """
    lat0, lon0 = (v if isinstance(v, str) else f"{v!r}D" for v in (lat0, lon0))
    h = (f"pow(sin(radians({lat} - ({lat0})) / 2.0D), 2) + "
         f"cos(radians({lat})) * cos(radians({lat0})) * "
         f"pow(sin(radians({lon} - ({lon0})) / 2.0D), 2)")
    return (f"(CASE WHEN {lat} IS NOT NULL AND {lon} IS NOT NULL THEN "
            f"{2.0 * radius_km!r}D * asin(sqrt(least({h}, 1.0D))) END)")


def distance_km_sql(lat: str, lon: str, lat0: float, lon0: float,
                    radius_km: float = 6371.0088, scale: int = 2) -> str:
    """Great-circle distance rounded half away from zero to ``scale`` places."""
    return round_half_away_sql(great_circle_km_sql(lat, lon, lat0, lon0, radius_km), scale)


def distance_km(lat: str, lon: str, lat0: float, lon0: float,
                radius_km: float = 6371.0088, scale: int = 2) -> Column:
    return F.expr(distance_km_sql(lat, lon, lat0, lon0, radius_km, scale))


def in_box_sql(lat: str, lon: str, lat_min: float, lat_max: float,
               lon_min: float, lon_max: float) -> str:
    """The point lies in the box, edges included; NULL coordinates fail."""
    return (f"({lat} IS NOT NULL AND {lon} IS NOT NULL "
            f"AND {lat} BETWEEN {lat_min!r}D AND {lat_max!r}D "
            f"AND {lon} BETWEEN {lon_min!r}D AND {lon_max!r}D)")


def valid_position_sql(lat: str, lon: str) -> str:
    """Longitude in [-180, 180] and latitude in [-90, 90]; NULL fails."""
    return in_box_sql(lat, lon, -90.0, 90.0, -180.0, 180.0)
