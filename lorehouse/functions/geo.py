"""Great-circle distance calculations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lorehouse.functions.values import as_column

# The radius and conversion factor match those used for the published distances.
EARTH_RADIUS_MILES = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}


def haversine_distance(
    lat1: Column | str,
    lon1: Column | str,
    lat2: Column | str,
    lon2: Column | str,
    unit: str = "mi",
) -> Column:
    """Return the great-circle distance between two points given in degrees."""
    if unit not in UNITS_PER_MILE:
        raise ValueError(f"unit must be one of {sorted(UNITS_PER_MILE)}, not {unit!r}")

    def haversine(start: Column | str, end: Column | str) -> Column:
        return F.pow(F.sin(F.radians(as_column(end) - as_column(start)) / 2), 2)

    hav_theta = haversine(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * haversine(lon1, lon2)
    # For antipodal points, floating-point error can push the value just above 1, where arcsine is undefined.
    hav_theta = F.when(hav_theta > 1, 1.0).otherwise(F.abs(hav_theta))
    return 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(hav_theta)) * UNITS_PER_MILE[unit]
