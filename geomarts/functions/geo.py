"""Distances between points given in degrees, and a grid for radius joins.

All functions return Columns built from Spark's math functions, so they run inside
whole-stage code generation; nothing here is a Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for great-circle distances, in kilometres.
EARTH_RADIUS_KM = 6371.0
# Kilometres per degree used by the planar shortcut distance.
PLANAR_KM_PER_DEGREE = 111.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km by the haversine formula.

    ``2R * asin(sqrt(sin^2(dphi/2) + cos(phi1) cos(phi2) sin^2(dlambda/2)))``. The inner term is
    capped at 1 with ``when`` (not ``least``, which would turn a null into 1), so rounding can
    never push ``asin`` out of its domain. A longitude difference across the 180th meridian is
    measured the short way because ``sin^2`` is periodic.
    """
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlam = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def planar_km(lat1, lon1, lat2, lon2, km_per_degree: float = PLANAR_KM_PER_DEGREE) -> Column:
    """Planar shortcut distance: ``111 * sqrt(dlat^2 + dlon^2)`` on degrees, with no wrap."""
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    return F.lit(km_per_degree) * F.sqrt(F.pow(lat1 - lat2, 2) + F.pow(lon1 - lon2, 2))


# --- grid for radius joins -------------------------------------------------------------
#
# A pair of points within ``r`` km differs by at most ``h = r / 111`` degrees of latitude under
# both metrics (great-circle distance is never shorter than the meridian arc, and the planar
# distance is never shorter than its latitude term). Latitude is cut into bands of height
# ``h``; each band is cut into n longitude cells of width 360 / n >= 2h. A "home" point sits in exactly
# one (band, cell). A "probe" point lists every cell of its own band and of the band above it
# that its longitude tolerance reaches. Joining probe cells to home cells therefore finds
# every pair in range exactly once per orientation in which it is reachable: pairs in one band
# in both orientations, pairs in adjacent bands once, with the lower point as the probe.

_BAND_SLACK = 1.0001


def band_height_deg(radius_km: float) -> float:
    """Height of a latitude band in degrees for a join radius in km."""
    if radius_km <= 0:
        # A zero radius still needs a positive band; points must coincide to pair.
        radius_km = 1e-6
    return radius_km / PLANAR_KM_PER_DEGREE * _BAND_SLACK


def _cells_per_circle(radius_km: float) -> int:
    """Number of longitude cells: as many as fit with a width of at least two band heights.

    The width is then exactly 360 / n, so cell numbers line up across the 180th meridian.
    """
    return max(1, int(math.floor(360.0 / (2.0 * band_height_deg(radius_km)))))


def _cell_width(radius_km: float) -> float:
    return 360.0 / _cells_per_circle(radius_km)


def grid_home_cell(lat, lon, radius_km: float) -> tuple[Column, Column]:
    """(band, cell) of a point on the join grid for ``radius_km``."""
    lat, lon = _col(lat), _col(lon)
    h = band_height_deg(radius_km)
    n = _cells_per_circle(radius_km)
    band = F.floor(lat / F.lit(h)).cast("long")
    cell = F.pmod(F.floor((lon + F.lit(180.0)) / F.lit(_cell_width(radius_km))).cast("long"), F.lit(n))
    return band, cell


def grid_probe_cells(lat, lon, radius_km: float) -> Column:
    """Array of struct(band, cell) a probe point must visit to meet every home point in range.

    The longitude tolerance of a pair is bounded using the larger absolute latitude of the two
    bands visited: for haversine ``dlambda <= 2 asin(sin(r / 2R) / cos(phi_max))``; for the planar
    metric ``dlon <= r / 111``. The larger of the two is used, so one grid serves both metrics.
    Near a pole, where the bound exceeds half a circle, every cell of the band is visited.
    """
    lat, lon = _col(lat), _col(lon)
    h = band_height_deg(radius_km)
    w = _cell_width(radius_km)
    n = _cells_per_circle(radius_km)
    band = F.floor(lat / F.lit(h)).cast("long")
    # Largest |latitude| reachable in this band or the one above it.
    top = F.greatest(F.abs(band.cast("double") * F.lit(h)), F.abs((band + 2).cast("double") * F.lit(h)))
    top = F.least(top, F.lit(90.0))
    cos_top = F.cos(F.radians(top))
    s = math.sin(max(radius_km, 1e-6) / (2.0 * EARTH_RADIUS_KM))
    ratio = F.lit(s) / cos_top
    hav_tol = F.when((cos_top <= F.lit(1e-12)) | (ratio >= F.lit(1.0)), F.lit(180.0)).otherwise(
        F.degrees(F.lit(2.0) * F.asin(ratio))
    )
    tol = F.greatest(hav_tol, F.lit(max(radius_km, 1e-6) / PLANAR_KM_PER_DEGREE)) * F.lit(_BAND_SLACK)
    lo = F.floor((lon - tol + F.lit(180.0)) / F.lit(w)).cast("long")
    hi = F.floor((lon + tol + F.lit(180.0)) / F.lit(w)).cast("long")
    # Never more than one full circle of cells.
    hi = F.least(hi, lo + F.lit(n - 1))
    cells = F.transform(F.sequence(lo, hi), lambda c: F.pmod(c, F.lit(n)))
    return F.flatten(
        F.transform(
            F.array(band, band + 1),
            lambda b: F.transform(cells, lambda c: F.struct(b.alias("band"), c.alias("cell"))),
        )
    )
