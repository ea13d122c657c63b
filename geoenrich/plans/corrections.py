"""Jobs over correction-model replies and the executor-side enrichments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.functions.replies import is_retryable
from geoenrich.operators.metrics import percent
from geoenrich.operators import enrich, prepare, publish, repair
from geoenrich.operators import geocode as gc
from geoenrich.plans.geocoding import (candidate_ctes, distinct_requests, first_landed, first_landed_sql, geocoded_corrections,
                                       intake_requests, repaired_sql, write_table)
from geoenrich.plans.intake import PREPARE_GEOCODE_REQUESTS_SQL as ALL_REQUESTS
from geoenrich.plans.sqlparts import json_text, reply_object, strip
from geoenrich.session import materialize, read_table


def parse_repair_reply(spark: SparkSession, tables: str) -> DataFrame:
    """Each correction reply with the proposed street, city, state and ZIP."""
    p = repair.parse_replies(read_table(spark, tables, "repair_replies"))
    return p.select("reply_id", "request_id", "tier", "parsed", "street", "city", "state", "zip")


_O = reply_object("reply_text")


def _field(k):
    return f"CASE WHEN o IS NOT NULL THEN coalesce({json_text('o', k)}, '') END AS {k}"


PARSE_REPAIR_REPLY_SQL = (f"SELECT reply_id, request_id, tier, o IS NOT NULL AS parsed, {_field('street')}, "
                          f"{_field('city')}, {_field('state')}, {_field('zip')} FROM "
                          f"(SELECT *, {_O} AS o FROM repair_replies)")

USABLE_CORRECTIONS_SQL = (f"SELECT request_id, tier, arg_max(reply_id, (replied_at, reply_id)) AS reply_id, "
                          f"arg_max(street, (replied_at, reply_id)) AS street, arg_max(city, (replied_at, reply_id)) AS city, "
                          f"arg_max(state, (replied_at, reply_id)) AS state, arg_max(zip, (replied_at, reply_id)) AS zip "
                          f"FROM ({PARSE_REPAIR_REPLY_SQL.replace('SELECT reply_id,', 'SELECT replied_at, reply_id,', 1)}) "
                          f"WHERE parsed AND {strip('street')} <> '' GROUP BY request_id, tier")


def usable_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Latest usable correction per request and tier."""
    u = repair.usable_corrections(read_table(spark, tables, "repair_replies"))
    return u.select("request_id", "tier", "reply_id", "street", "city", "state", "zip")


def apply_address_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Intake addresses overwritten by each request's latest parsed correction."""
    base = first_landed(read_table(spark, tables, "intake_records")).select(
        "intake_id", F.col("ADDRESS").alias("street"), F.col("CITY").alias("city"), F.col("STATE").alias("state"),
        F.col("ZIP").alias("zip"))
    return repair.apply_corrections(base, read_table(spark, tables, "repair_replies"))


def _patched(k, base):
    return f"CASE WHEN o IS NOT NULL AND {json_text('o', k)} IS NOT NULL THEN {json_text('o', k)} ELSE {base} END AS {k}"


APPLY_ADDRESS_CORRECTIONS_SQL = (
    f"SELECT b.intake_id, {_patched('street', 'b.ADDRESS')}, {_patched('city', 'b.CITY')}, {_patched('state', 'b.STATE')}, "
    f"{_patched('zip', 'b.ZIP')}, o IS NOT NULL AS patched FROM "
    f"{first_landed_sql()} b "
    f"LEFT JOIN (SELECT request_id, {reply_object('t')} AS o FROM (SELECT request_id, arg_max(reply_text, "
    f"(replied_at, reply_id)) AS t FROM repair_replies GROUP BY request_id)) p ON p.request_id = b.intake_id")

def propose_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Failed input addresses of the geocoder replies sent once each to the
    offline correction model, with the parsed proposals."""
    d = publish.decode_replies(read_table(spark, tables, "geocoder_replies"))
    failed = d.filter(is_retryable(F.col("match_status")))
    return enrich.propose_corrections(failed)


def enrich_in_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Every demographics request rendered into batch-upload lines, chunk by
    chunk; a chunk the batch format cannot carry is marked ``Error``."""
    req = intake_requests(spark, tables).withColumnRenamed("intake_id", "request_id")
    return enrich.enrich_in_batches(req)


def correction_yield_by_tier(spark: SparkSession, tables: str) -> DataFrame:
    """How much each correction tier repairs. Per tier: replies, requests
    replied to, replies that parse, requests with a usable correction (the
    latest parsed reply with a non-blank street), how many of those now
    match exactly one street range, and that yield in percent (0 without
    usable corrections)."""
    replies = repair.parse_replies(read_table(spark, tables, "repair_replies"))
    seen = replies.groupBy("tier").agg(F.count("*").alias("replies"),
                                       F.count_distinct("request_id").alias("requests"),
                                       F.count_if(F.col("parsed")).alias("parsed"))
    g = geocoded_corrections(spark, tables)
    fixed = g.groupBy(F.col("proposal.tier").alias("tier")).agg(
        F.count("*").alias("usable"), F.count_if(F.col("match_status") == "Match").alias("rematched"))
    out = seen.join(fixed, "tier", "left").fillna(0, ["usable", "rematched"])
    return out.select("tier", "replies", "requests", "parsed", "usable", "rematched",
                      percent(F.col("rematched"), F.col("usable")).alias("yield_percent"))


_USABLE_REQUESTS = (f"SELECT CAST(request_id AS VARCHAR) || '|' || tier AS intake_id, tier, street AS ADDRESS, "
                    f"city AS CITY, state AS STATE, zip AS ZIP FROM ({USABLE_CORRECTIONS_SQL})")

CORRECTION_YIELD_BY_TIER_SQL = candidate_ctes(_USABLE_REQUESTS) + f"""
, seen AS (SELECT tier, count(*) AS replies, count(DISTINCT request_id) AS requests,
    count(*) FILTER (WHERE parsed) AS parsed FROM ({PARSE_REPAIR_REPLY_SQL}) GROUP BY tier),
fixed AS (SELECT q.tier, count(*) AS usable, count(*) FILTER (WHERE n = 1) AS rematched
  FROM req q LEFT JOIN (SELECT intake_id, count(*) AS n FROM cand GROUP BY intake_id) x ON x.intake_id = q.intake_id
  GROUP BY q.tier)
SELECT s.tier, s.replies, s.requests, s.parsed, coalesce(f.usable, 0) AS usable, coalesce(f.rematched, 0) AS rematched,
  CASE WHEN coalesce(f.usable, 0) = 0 THEN 0.0 ELSE round(100.0 * f.rematched / f.usable, 2) END AS yield_percent
FROM seen s LEFT JOIN fixed f ON f.tier = s.tier
"""


def repair_through_all_tiers(spark: SparkSession, tables: str) -> DataFrame:
    """Every request after the tiers Rules, Fuzzy, Flash and Pro were tried in
    turn; the repaired table is written and read back. Requests that share an
    id but not an address are repaired separately."""
    segments = read_table(spark, tables, "street_segments")
    opts = {**gc.segment_join_options(segments), "details": ("line_id", "side", "lon", "lat", "geoid")}
    requests = distinct_requests(spark, tables)
    first = materialize(gc.locate_rows(requests, requests.columns, segments, **opts)
                        .withColumn("rid", F.monotonically_increasing_id()))
    retry = is_retryable(F.col("match_status"))
    failed = first.filter(retry)
    computed = repair.computed_proposals(failed.select("rid", *prepare.ADDRESS_FIELDS), segments, "rid")
    usable = repair.usable_corrections(read_table(spark, tables, "repair_replies"))
    stored = usable.join(failed.select("rid", "request_id"), "request_id").select("rid", "tier", *prepare.ADDRESS_FIELDS)
    # Only failures are joined with what repairs them; first-pass matches stay where they are.
    repaired = repair.repair_in_turn(failed, computed.unionByName(stored), segments, keep=requests.columns, **opts)
    final = first.filter(~retry).unionByName(repaired, allowMissingColumns=True)
    return write_table(spark, final.select(*requests.columns, "match_status", "line_id", "side", "lon", "lat", "geoid"), "repaired")


#: The distinct rows of the demographics request table, numbered.
_NUMBERED = ("SELECT row_number() OVER (ORDER BY request_id, street, city, state, zip) AS rn, * "
             f"FROM (SELECT DISTINCT * FROM ({ALL_REQUESTS}))")

REPAIR_THROUGH_ALL_TIERS_SQL = f"""
SELECT request_id, street, city, state, zip, match_status, line_id, side, lon, lat, geoid FROM ({_NUMBERED}) JOIN (
  {repaired_sql(_NUMBERED, f"SELECT r.rn, u.* FROM ({_NUMBERED}) r JOIN ({USABLE_CORRECTIONS_SQL}) u USING (request_id)")}) USING (rn)
"""
