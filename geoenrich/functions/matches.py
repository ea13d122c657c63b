"""Single-address geocoder match objects.

A match object is JSON with ``matchType``, ``matchedAddress``, numeric
``coordinates{x, y}`` and ``geographies{"Census Tracts": [{STATE, COUNTY,
TRACT, BLOCK}]}``. Flattening it fills the result fields of a repaired row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.coords import parse_point

MATCH_SCHEMA = ("struct<matchType:string, matchedAddress:string, coordinates:struct<x:double, y:double>, "
                "geographies:struct<`Census Tracts`:array<struct<STATE:string, COUNTY:string, TRACT:string, "
                "BLOCK:string>>>>")


def one_line_address() -> Column:
    """Street, city, state and ZIP of a row as one line."""
    return F.concat_ws(", ", "street", "city", "state", "zip")


def match_object_json(df: DataFrame) -> Column:
    """Match object text of published rows (address, point and FIPS parts).

    The match type is given only where the matched address is the input
    address in upper case (``Exact``)."""
    pt = parse_point(F.col("coordinates"))
    tract = F.struct(F.col("state_fips").alias("STATE"), F.col("county_fips").alias("COUNTY"),
                     F.col("tract").alias("TRACT"), F.col("block").alias("BLOCK"))
    exact = F.upper(one_line_address()) == F.col("matched_address")
    return F.to_json(F.struct(
        F.when(exact, "Exact").alias("matchType"),
        F.col("matched_address").alias("matchedAddress"),
        F.struct(pt["lon"].alias("x"), pt["lat"].alias("y")).alias("coordinates"),
        F.struct(F.array(tract).alias("Census Tracts")).alias("geographies")))


def flatten_match(request_id: Column, address: Column, match_json: Column, status: Column) -> list[Column]:
    """The twelve result fields of a request from its match object: id, input
    address and ``status`` as given, the match type (``Non_Exact`` when
    absent), the matched address, ``x,y`` text and the FIPS parts of the first
    tract entry. Line id and side stay null."""
    m = F.from_json(match_json, MATCH_SCHEMA)
    first = F.get(m["geographies"]["Census Tracts"], 0)
    x, y = m["coordinates"]["x"], m["coordinates"]["y"]
    none = F.lit(None).cast("string")
    return [request_id.cast("string").alias("unique_id"), address.alias("input_address"),
            status.alias("match_status"),
            F.coalesce(m["matchType"], F.lit("Non_Exact")).alias("match_type"),
            m["matchedAddress"].alias("matched_address"),
            F.concat(F.coalesce(x.cast("string"), F.lit("None")), F.lit(","),
                     F.coalesce(y.cast("string"), F.lit("None"))).alias("coordinates"),
            none.alias("tiger_line_id"), none.alias("side"),
            first["STATE"].alias("state_fips"), first["COUNTY"].alias("county_fips"),
            first["TRACT"].alias("tract"), first["BLOCK"].alias("block")]
