"""Great-circle distance as a native column expression (no UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used by the station statistics.
EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coordinates_present(*cols) -> Column:
    """True when every coordinate is non-NULL and not NaN."""
    ok = F.lit(True)
    for c in cols:
        c = _col(c)
        ok = ok & c.isNotNull() & ~F.isnan(c)
    return ok


def great_circle_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in kilometres between two points given in degrees.

    ``2R * asin(sqrt(h))`` with ``h = sin^2(dphi/2) + cos(phi1) cos(phi2) sin^2(dlambda/2)``.
    ``h`` is clamped to [0, 1] so rounding can never produce NaN; identical points give
    exactly 0. Any NULL or NaN coordinate gives NULL. Coordinates are not range-checked.
    """
    lat1, lon1, lat2, lon2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlam = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2), 2)
    clamped = F.when(h > 1.0, F.lit(1.0)).when(h < 0.0, F.lit(0.0)).otherwise(h)
    return F.when(
        coordinates_present(lat1, lon1, lat2, lon2),
        F.lit(2.0 * radius) * F.asin(F.sqrt(clamped)),
    )
