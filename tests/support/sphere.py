"""Reference spherical distance calculations that use different algorithms from the library."""

from __future__ import annotations

import numpy as np

RADIUS_M = 6_371_000


def to_unit_vectors(positions) -> np.ndarray:
    """Convert (latitude, longitude) pairs to 3D unit vectors."""
    lat, lon = np.radians(np.array(positions, dtype=float)).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def great_circle_distances_m(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the great-circle distances in metres between pairs of unit vectors."""
    return (
        2
        * RADIUS_M
        * np.arcsin(np.minimum(1, np.linalg.norm(starts - ends, axis=-1) / 2))
    )


def point_to_arc_distances_m(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum distance in metres from each point to its arc, using ternary search."""

    def distance_at(fraction: np.ndarray) -> np.ndarray:
        interpolated = starts + fraction[:, None] * (ends - starts)
        return great_circle_distances_m(
            points, interpolated / np.linalg.norm(interpolated, axis=1, keepdims=True)
        )

    low = np.zeros(len(points))
    high = np.ones(len(points))
    for _ in range(60):
        mid_low = (2 * low + high) / 3
        mid_high = (low + 2 * high) / 3
        is_decreasing = distance_at(mid_low) > distance_at(mid_high)
        low = np.where(is_decreasing, mid_low, low)
        high = np.where(is_decreasing, high, mid_high)
    return distance_at(low)
