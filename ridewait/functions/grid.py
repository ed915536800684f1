"""Map a pickup point to its cell of the service grid."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ridewait.config import SERVICE_GRID, GridSpec


def grid_zone(lng: Column | str, lat: Column | str, grid: GridSpec = SERVICE_GRID) -> Column:
    """Zone number ``row * cols + col`` of the point, or null outside the box.

    Null and NaN coordinates give null (NaN compares above every number in
    Spark, so ``s < 1`` fails).  The arithmetic runs in doubles in the order
    ``(lng - min) / (max - min)`` so edge points land where the spec says.
    """
    lng = F.col(lng) if isinstance(lng, str) else lng
    lat = F.col(lat) if isinstance(lat, str) else lat
    sx = (lng - F.lit(grid.min_lng)) / (F.lit(grid.max_lng) - F.lit(grid.min_lng))
    sy = (F.lit(grid.max_lat) - lat) / (F.lit(grid.max_lat) - F.lit(grid.min_lat))
    inside = (sx >= 0) & (sx < 1) & (sy >= 0) & (sy < 1)
    zone = F.floor(sy * grid.rows) * grid.cols + F.floor(sx * grid.cols)
    return F.when(inside, zone.cast("int"))
