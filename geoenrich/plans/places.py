"""Jobs on health facilities and on where care is needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.functions.coords import parse_point
from geoenrich.operators.facilities import group_listings, merge_listings
from geoenrich.operators.geocode import geocode
from geoenrich.operators.stops import choose_stops
from geoenrich.plans.geocoding import candidate_ctes, canon
from geoenrich.plans.sqlparts import lat, lon, valid_point
from geoenrich.session import read_table


def _km(a: str, b: str) -> str:
    """SQL for the great-circle distance of two rows with ``lon`` and ``lat``."""
    return (f"2 * 6371.0088 * asin(least(1, sqrt(sin(radians({b}.lat - {a}.lat) / 2) ** 2 + cos(radians({a}.lat)) "
            f"* cos(radians({b}.lat)) * sin(radians({b}.lon - {a}.lon) / 2) ** 2)))")


def merge_facility_directories(spark: SparkSession, tables: str) -> DataFrame:
    """The facility directories as one list, in which a place listed several
    times, under names that differ by a typing error, counts once."""
    listings = read_table(spark, tables, "place_listings").withColumnRenamed("street_address", "street")
    located = geocode(listings, read_table(spark, tables, "street_segments"), id_col="listing_id",
                      carry=["category", "name", "phone", "updated_at"])
    return merge_listings(group_listings(located))


MERGE_FACILITY_DIRECTORIES_SQL = "WITH RECURSIVE " + candidate_ctes(
    "SELECT listing_id AS intake_id, street_address AS ADDRESS, city AS CITY, state AS STATE, zip AS ZIP FROM place_listings"
).strip().removeprefix("WITH") + f"""
, found AS (SELECT x.intake_id AS id, c.from_lon + c.t * (c.to_lon - c.from_lon) AS lon, c.from_lat + c.t * (c.to_lat - c.from_lat) AS lat
  FROM (SELECT intake_id, any_value(cand) AS c FROM cand GROUP BY intake_id HAVING count(*) = 1) x),
named AS (SELECT f.*, {canon('p.name')} AS key FROM found f JOIN place_listings p ON p.listing_id = f.id WHERE {canon('p.name')} <> ''),
link AS (SELECT a.id AS a, b.id AS b FROM named a JOIN named b ON levenshtein(a.key, b.key) <= 2 AND {_km('a', 'b')} <= 0.1),
reached AS (SELECT listing_id AS a, listing_id AS b FROM place_listings UNION SELECT r.a, l.b FROM reached r JOIN link l ON l.a = r.b),
root AS (SELECT a AS listing_id, min(b) AS facility_id FROM reached GROUP BY a)
SELECT facility_id, list(listing_id ORDER BY listing_id) AS listing_ids, list_sort(list(DISTINCT category)) AS categories,
  arg_max(struct_pack(v := name), (updated_at, listing_id)).v AS name, arg_max(struct_pack(v := phone), (updated_at, listing_id)).v AS phone
FROM root JOIN place_listings USING (listing_id) GROUP BY facility_id
"""


def plan_mobile_unit_stops(spark: SparkSession, tables: str) -> DataFrame:
    """Twenty stops for a mobile health unit, each at the centre of a tract,
    chosen so that most published addresses lie within two kilometres of one."""
    points = read_table(spark, tables, "geocoded_archive").select(parse_point(F.col("coordinates")).alias("p")).select("p.*")
    tracts = read_table(spark, tables, "geo_centroids").filter(F.col("level") == "tract")
    return choose_stops(points, tracts, "geoid", stops=20, km=2.0)


PLAN_MOBILE_UNIT_STOPS_SQL = f"""
WITH RECURSIVE spot AS (SELECT {lon('coordinates')} AS lon, {lat('coordinates')} AS lat, count(*) AS n
  FROM geocoded_archive WHERE {valid_point('coordinates')} GROUP BY ALL),
near AS (SELECT s.lon, s.lat, any_value(s.n) AS n, list(g.geoid) AS geoids FROM spot s
  JOIN geo_centroids g ON g.level = 'tract' AND {_km('s', 'g')} <= 2 GROUP BY s.lon, s.lat),
pick AS (SELECT 0 AS stop, NULL::VARCHAR AS geoid, 0::BIGINT AS newly_reached, 0::BIGINT AS reached_so_far, []::VARCHAR[] AS chosen
  UNION ALL
  SELECT stop + 1, best.geoid, best.n, reached_so_far + best.n, list_append(chosen, best.geoid) FROM (
    SELECT stop, reached_so_far, chosen, min(struct_pack(less := -n, geoid := geoid, n := n)) AS best FROM (
      SELECT p.stop, p.reached_so_far, p.chosen, x.geoid, sum(x.n)::BIGINT AS n
      FROM pick p JOIN (SELECT *, unnest(geoids) AS geoid FROM near) x ON NOT list_has_any(x.geoids, p.chosen)
      WHERE p.stop < 20 GROUP BY ALL) GROUP BY ALL))
SELECT stop, geoid, newly_reached, reached_so_far FROM pick WHERE stop > 0
"""
