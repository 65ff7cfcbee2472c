"""Places on a sphere the size of the earth, given as columns with ``lat`` and ``lng`` in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between two places; NULL when one is."""
    lat_a, lat_b = F.radians(f"{a}.lat"), F.radians(f"{b}.lat")
    across = F.radians(F.col(f"{b}.lng") - F.col(f"{a}.lng"))
    h = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(across / 2), 2)
    # Rounding can lift h just over 1.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def cube(place: str, km: float) -> Column:
    """The cube of space that a place lies in; places within ``km`` lie in the same or touching ones.

    As cubes fill space around the whole sphere, the 180th meridian and the poles are no borders.
    """
    # A straight line through the earth is shorter than the way over its surface.
    edge = 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2) * (1 + 1e-9)
    lat, lng = F.radians(f"{place}.lat"), F.radians(f"{place}.lng")
    axes = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    return F.struct(*[F.floor(v / edge).alias(name) for name, v in axes.items()])


def touching_cubes(cube: Column) -> Column:
    """A cube and the 26 around it."""
    steps = [(x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]
    return F.array(*[F.struct((cube["x"] + x).alias("x"), (cube["y"] + y).alias("y"), (cube["z"] + z).alias("z")) for x, y, z in steps])
