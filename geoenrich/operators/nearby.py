"""Pairs of places within a fixed distance, without comparing all of them.

Space is cut into cubes twice as wide as the distance. One side of a join has
each row in its own cube, the other in every cube that it reaches into, at most
eight. Neither the poles nor the date line need care.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.coords import EARTH_RADIUS_KM, haversine_km
from geoenrich.operators.joins import lookup_join
from geoenrich.operators.nearest import space_axes

CELL_KEYS = ["cx", "cy", "cz"]


def _straight(km: float) -> float:
    """The distance through the sphere, in radii; a little more, as distances are rounded."""
    return 2 * math.sin(min(km / (2 * EARTH_RADIUS_KM), math.pi / 2)) * 1.000001 + 1e-12


def in_own_cell(df: DataFrame, km: float) -> DataFrame:
    """Each row with the cube of its ``lon`` and ``lat``."""
    side = 2 * _straight(km)
    return df.select("*", *[F.floor(a / side).alias(c) for a, c in zip(space_axes(F.col("lon"), F.col("lat")), CELL_KEYS)])


def in_cells_reached(df: DataFrame, km: float) -> DataFrame:
    """Each row once for every cube that may hold a point within ``km``."""
    reach = _straight(km)
    for a, c in zip(space_axes(F.col("lon"), F.col("lat")), CELL_KEYS):
        df = df.withColumn(c, F.explode(F.sequence(F.floor((a - reach) / (2 * reach)), F.floor((a + reach) / (2 * reach)))))
    return df


def places_within(points: DataFrame, places: DataFrame, place_col: str, km: float, **join_opts) -> DataFrame:
    """Every point with each place at most ``km`` away by great-circle distance.

    Both have ``lon`` and ``lat`` in degrees, never null. Points keep their
    columns and gain ``place_col``; those without a place in reach are left out.
    """
    reached = in_cells_reached(places.select(place_col, "lon", "lat"), km).withColumnsRenamed({"lon": "_lon", "lat": "_lat"})
    pairs = lookup_join(in_own_cell(points, km), reached, CELL_KEYS, salt_from=["lon", "lat"], **join_opts)
    near = haversine_km(F.col("lon"), F.col("lat"), F.col("_lon"), F.col("_lat")) <= km
    return pairs.filter(near).select(*points.columns, place_col)
