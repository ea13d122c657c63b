"""One list of facilities from directories that overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.coords import haversine_km
from geoenrich.functions.street import canonical_text
from geoenrich.operators.groups import components
from geoenrich.operators.joins import lookup_join
from geoenrich.operators.nearby import CELL_KEYS, in_cells_reached, in_own_cell
from geoenrich.operators.similar import MAX_EDITS, PART_KEYS, with_part_probes, with_parts
from geoenrich.session import materialize


def group_listings(listings: DataFrame, id_col: str = "listing_id", km: float = 0.1) -> DataFrame:
    """``listings`` with ``facility_id``, the smallest ``id_col`` of the same facility.

    Two listings are linked if they are at most ``km`` apart and their names,
    without case and punctuation, differ by at most ``MAX_EDITS`` characters;
    any chain of links makes one facility. ``listings`` has ``name``, ``lon``
    and ``lat``. A listing without a point or a name is a facility of its own.

    Listings of one name and point are compared once, however many there are.
    """
    spot = ["_key", "lon", "lat"]
    named = materialize(listings.withColumn("_key", F.nullif(canonical_text(F.col("name")), F.lit(""))))
    spots = materialize(named.dropna(subset=spot).groupBy(*spot).agg(F.min(id_col).alias("a")))
    other = spots.withColumnsRenamed({"_key": "_key2", "a": "b"})
    known = with_parts(in_cells_reached(other, km), "_key2").withColumnsRenamed({"lon": "lon2", "lat": "lat2"})
    pairs = with_part_probes(in_own_cell(spots, km), "_key").join(known, [*CELL_KEYS, *PART_KEYS]).filter("a < b")
    linked = ((haversine_km(F.col("lon"), F.col("lat"), F.col("lon2"), F.col("lat2")) <= km)
              & (F.levenshtein("_key", "_key2", MAX_EDITS) >= 0))
    groups = components(pairs.filter(linked).select("a", "b"))
    facilities = materialize(spots.join(groups.withColumnRenamed("node", "a"), "a", "left").select(
        *spot, F.coalesce("root", "a").alias("facility_id")))
    out = lookup_join(named, facilities, spot, "left", salt_from=[id_col])
    return out.select(*listings.columns, F.coalesce("facility_id", id_col).alias("facility_id"))


def merge_listings(grouped: DataFrame, id_col: str = "listing_id") -> DataFrame:
    """One row per ``facility_id``: its listings and categories in order, and
    the name and phone of the listing updated last (of several, the one with the
    largest ``id_col``)."""
    latest = F.max(F.struct("updated_at", id_col, "name", "phone")).alias("latest")
    out = grouped.groupBy("facility_id").agg(F.sort_array(F.collect_set(id_col)).alias("listing_ids"),
                                             F.sort_array(F.collect_set("category")).alias("categories"), latest)
    return out.select("facility_id", "listing_ids", "categories", "latest.name", "latest.phone")
