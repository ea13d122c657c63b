"""The nearest of many places to each point, by great-circle distance.

Points lie on a unit sphere in space, so that neither the poles nor the date
line need care. Cubes of doubling size cut space into cells, the largest of
which holds the whole sphere.

1. Of each cell one place is known. The places known in the cells around a
   point bound the distance to its nearest, wherever that is.
2. Cells at least as large as this bound are looked up around the point, 27
   of them, and all their places are compared.

So a point in an empty region looks at large cells, one in a town at small
ones, and no round waits for another. Places at one spot count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.coords import haversine_km

# Cell sides in units of the sphere's radius: 4 / 2**16 (about 390 m on Earth) up to 4.
LEVELS = 17
LARGEST = 4.0


def space_axes(lon: Column, lat: Column) -> list[Column]:
    """Coordinates in space, moved so that none is negative."""
    a, b = F.radians(lon), F.radians(lat)
    return [F.cos(b) * F.cos(a) + 1, F.cos(b) * F.sin(a) + 1, F.sin(b) + 1]


def _side(level: Column) -> Column:
    return F.lit(LARGEST) / F.pow(F.lit(2.0), F.lit(LEVELS - 1) - level)


def _in_cells(df: DataFrame) -> DataFrame:
    """Each row with its cell ``(level, cx, cy, cz)`` of every size."""
    out = df.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))
    return out.select("*", *[F.floor(F.col(c) / _side(F.col("level"))).alias(f"c{c}") for c in "xyz"])


def nearest_places(points: DataFrame, places: DataFrame, id_col: str, place_col: str, group_col: str) -> DataFrame:
    """For each point and each group of places that has any: ``id_col``,
    ``group_col``, the nearest place's ``place_col`` (the smallest of those
    equally near) and its distance ``km``.

    Both tables have ``lon`` and ``lat`` in degrees; rows lacking one are left
    out. ``id_col`` is unique.
    """
    located = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    spots = places.filter(located).groupBy(group_col, "lon", "lat").agg(F.min(place_col).alias(place_col))
    cells = _in_cells(spots.select("*", *[a.alias(c) for a, c in zip(space_axes(F.col("lon"), F.col("lat")), "xyz")]))
    from_ = points.filter(located).select(F.col(id_col), F.col("lon").alias("_lon"), F.col("lat").alias("_lat"),
                                          *[a.alias(c) for a, c in zip(space_axes(F.col("lon"), F.col("lat")), "xyz")])
    keys = ["level", "cx", "cy", "cz"]

    known = cells.groupBy(group_col, *keys).agg(F.min(F.struct("x", "y", "z")).alias("known"))
    apart = F.sqrt(sum((F.pow(F.col(c) - F.col(f"known.{c}"), 2) for c in "xyz"), F.lit(0.0)))
    bound = _in_cells(from_).join(known, keys).groupBy(id_col, "_lon", "_lat", "x", "y", "z", group_col).agg(F.min(apart).alias("bound"))

    # A little more than the bound, as distances are rounded; the largest cell is larger than any.
    level = F.ceil(F.log2(F.greatest(F.col("bound") * 1.000001, F.lit(1e-9)) / LARGEST)) + LEVELS - 1
    around = bound.withColumn("level", F.greatest(level, F.lit(0)).cast("int"))
    for c in "xyz":
        here = F.floor(F.col(c) / _side(F.col("level")))
        around = around.withColumn(f"c{c}", F.explode(F.sequence(here - 1, here + 1)))
    pairs = around.drop("x", "y", "z").join(cells.drop("x", "y", "z"), [group_col, *keys])
    km = haversine_km(F.col("_lon"), F.col("_lat"), F.col("lon"), F.col("lat"))
    best = pairs.groupBy(id_col, group_col).agg(F.min(F.struct(km.alias("km"), F.col(place_col))).alias("best"))
    return best.select(id_col, group_col, f"best.{place_col}", "best.km")
