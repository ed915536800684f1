"""Fixed parameters of the service: the map grid, bucket periods and codes."""

from __future__ import annotations

from dataclasses import dataclass

SECONDS_PER_DAY = 86_400

# Message type codes in their lifecycle order: request, ETA update, pickup.
MESSAGE_TYPES = ("REQ", "ETA", "PKP")
TYPE_RANK = {"REQ": 0, "ETA": 1, "PKP": 2}

# Bucket period of the typical day in seconds (one minute).
MINUTE = 60


@dataclass(frozen=True)
class GridSpec:
    """A rows x cols grid over a longitude/latitude box.

    A point is inside when ``0 <= sx < 1`` and ``0 <= sy < 1`` with
    ``sx = (lng - min_lng) / (max_lng - min_lng)`` and
    ``sy = (max_lat - lat) / (max_lat - min_lat)``: west and north edges are
    inside, east and south edges outside, zone 0 is the north-west cell.
    """

    min_lng: float = -74.05
    max_lng: float = -73.87
    min_lat: float = 40.68
    max_lat: float = 40.89
    cols: int = 20
    rows: int = 20

    @property
    def zones(self) -> int:
        return self.cols * self.rows

    def with_size(self, n: int) -> "GridSpec":
        return GridSpec(self.min_lng, self.max_lng, self.min_lat, self.max_lat, n, n)


# The service box over the city with its 20 x 20 grid (400 zones).
SERVICE_GRID = GridSpec()


def check_period(period_s: int) -> int:
    """A bucket period must divide a day so buckets tile it exactly."""
    if period_s <= 0 or SECONDS_PER_DAY % period_s:
        raise ValueError(f"bucket period {period_s}s must divide {SECONDS_PER_DAY}")
    return period_s
