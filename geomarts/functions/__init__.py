"""Column expressions: distances, parsing, time and ordering helpers."""

from geomarts.functions.geo import (
    EARTH_RADIUS_KM,
    PLANAR_KM_PER_DEGREE,
    grid_home_cell,
    grid_probe_cells,
    haversine_km,
    planar_km,
)
from geomarts.functions.parse import parse_decimal_comma, valid_decimal_text
from geomarts.functions.time import local_time, week_start
from geomarts.functions.order import canonical_pair, history_order_key, latest_order_key

__all__ = [
    "EARTH_RADIUS_KM",
    "PLANAR_KM_PER_DEGREE",
    "canonical_pair",
    "grid_home_cell",
    "grid_probe_cells",
    "haversine_km",
    "history_order_key",
    "latest_order_key",
    "local_time",
    "parse_decimal_comma",
    "planar_km",
    "valid_decimal_text",
    "week_start",
]
