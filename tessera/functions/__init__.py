"""Column expressions and small numeric helpers."""

from tessera.functions.columns import (
    EARTH_RADIUS_KM,
    SESSION_ENDING_PROCS,
    file_start_local,
    haversine_km,
    station_hex_id,
    station_id,
    uniform,
    words,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "SESSION_ENDING_PROCS",
    "file_start_local",
    "haversine_km",
    "station_hex_id",
    "station_id",
    "uniform",
    "words",
]
