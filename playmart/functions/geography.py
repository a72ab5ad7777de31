"""Column expressions for geographic coordinates, in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def valid_position(latitude: str, longitude: str) -> Column:
    """Return a coordinate struct that sorts by latitude first, or null if either value is null or out of range."""
    return expr(
        f"IF({latitude} BETWEEN -90 AND 90 AND {longitude} BETWEEN -180 AND 180,"
        f" struct({latitude} AS latitude, {longitude} AS longitude), NULL)"
    )


def floor_to_grid(degrees: str, cell_degrees: int) -> Column:
    """Round a coordinate down to the nearest multiple of ``cell_degrees``."""
    return expr(f"int(floor({degrees} / {cell_degrees}) * {cell_degrees})")
