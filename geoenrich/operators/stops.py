"""Places for a few stops that together come close to as many addresses as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.operators.nearby import places_within
from geoenrich.session import materialize


def choose_stops(addresses: DataFrame, places: DataFrame, place_col: str, stops: int = 20, km: float = 2.0) -> DataFrame:
    """Choose up to ``stops`` places, each time the one that reaches most
    addresses not yet reached, of several the one with the smallest ``place_col``.

    Both tables have ``lon`` and ``lat``; rows lacking one are left out. An
    address counts as often as it has rows. Returns ``stop`` (from 1),
    ``place_col``, ``newly_reached`` and ``reached_so_far``; fewer rows than
    ``stops`` where no further address is in reach of any place.

    Addresses are first counted by the set of places that reach them. Each stop
    is one pass over these counts, which grow with the places, not the addresses.
    """
    located = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    spots = addresses.filter(located).groupBy("lon", "lat").agg(F.count("*").alias("n"))
    near = places_within(spots, places.filter(located & F.col(place_col).isNotNull()), place_col, km)
    sets = near.groupBy("lon", "lat", "n").agg(F.sort_array(F.collect_set(place_col)).alias("reached_by"))
    counts = materialize(sets.groupBy("reached_by").agg(F.sum("n").alias("n")))

    chosen, total = [], 0
    while len(chosen) < stops:
        sums = counts.select(F.explode("reached_by").alias("place"), "n").groupBy("place").agg(F.sum("n").alias("n"))
        best = sums.orderBy(F.desc("n"), "place").first()
        if best is None:
            break
        total += best.n
        chosen.append((len(chosen) + 1, best.place, best.n, total))
        counts = counts.filter(~F.array_contains("reached_by", best.place))
    kind = places.schema[place_col].dataType.simpleString()
    return addresses.sparkSession.createDataFrame(
        chosen, f"stop int, `{place_col}` {kind}, newly_reached bigint, reached_so_far bigint")
