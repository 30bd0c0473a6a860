"""Geospatial distance and grid cell expressions for latitudes and longitudes in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def distance_km(start: Column, end: Column) -> Column:
    """Compute the great-circle distance between two structs with ``lat`` and ``lon`` fields."""

    def haversine(field: str) -> Column:
        return F.sin(F.radians(end[field] - start[field]) / 2) ** 2

    half_chord_squared = haversine("lat") + F.cos(F.radians(start["lat"])) * F.cos(
        F.radians(end["lat"])
    ) * haversine("lon")
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(half_chord_squared))


def grid_cell(lat: Column, lon: Column, size_km: float, shift: float = 0.0) -> Column:
    """Return a point's cell id in a square grid with cells about ``size_km`` wide, offset by ``shift`` cells."""
    size_radians = size_km / EARTH_RADIUS_KM
    row = F.floor(F.radians(lat) / size_radians + shift)
    column = F.floor(F.radians(lon) * F.cos(row * size_radians) / size_radians + shift)
    return F.concat(row.cast("string"), F.lit("/"), column.cast("string"))
