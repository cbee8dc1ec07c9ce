"""Geospatial expressions on a spherical Earth. Angles are in degrees and distances in metres."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor

EARTH_RADIUS_M = 6_371_000.0


def is_valid_position(lat: str, lon: str) -> Column:
    """Return whether the coordinates are in range and not the placeholder (0, 0)."""
    return expr(
        f"abs({lat}) <= 90 AND abs({lon}) <= 180 AND ({lat} != 0 OR {lon} != 0)"
    )


def distance_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the great-circle (haversine) distance, or null if any coordinate is null."""
    haversine = f"""
        pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b}))
            * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)
    """
    # For antipodal points, rounding error can push the haversine above 1, where asin returns NaN.
    return expr(f"{2 * EARTH_RADIUS_M}D * nanvl(asin(sqrt({haversine})), pi() / 2)")


def to_cartesian(lat: str, lon: str) -> dict[str, Column]:
    """Convert a position to Earth-centred Cartesian coordinates ``x``, ``y`` and ``z``.

    A grid on these has no discontinuity at the antimeridian and no shrinking cells at the poles.
    """
    axis_distance = f"{EARTH_RADIUS_M}D * cos(radians({lat}))"
    return {
        "x": expr(f"{axis_distance} * cos(radians({lon}))"),
        "y": expr(f"{axis_distance} * sin(radians({lon}))"),
        "z": expr(f"{EARTH_RADIUS_M}D * sin(radians({lat}))"),
    }


def wrap_longitude_delta(lon_delta: Column) -> Column:
    """Wrap a longitude difference to the range [-180, 180)."""
    return lon_delta - 360 * floor((lon_delta + 180) / 360)


def z_order(lat: str, lon: str) -> Column:
    """Return a position's Z-order (Morton) code, which mostly preserves spatial locality."""

    def spread_bits(degrees: str) -> str:
        """Insert a zero before each bit by parsing the binary digits as base 4."""
        return f"bigint(conv(bin(bigint(({degrees} + 180) * {2**20})), 4, 10))"

    return expr(f"2 * {spread_bits(lat)} + {spread_bits(lon)}")
