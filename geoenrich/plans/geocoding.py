"""Geocoding jobs: first pass, best candidate, correction tiers, repair
policies and the end-to-end profile job."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.functions.coords import render_point
from geoenrich.functions.fips import split_block_geoid
from geoenrich.functions.street import canonical_street, canonical_text, with_house_and_name
from geoenrich.operators import geocode as gc
from geoenrich.operators import geography, prepare, publish, repair
from geoenrich.functions.replies import corrected_status, is_retryable
from geoenrich.operators.enrich import geocode_in_calls
from geoenrich.operators.metrics import percent
from geoenrich.operators.nearest import nearest_places
from geoenrich.operators.prepare import SourceProfile
from geoenrich.plans.sqlparts import WS, has_text, strip
from geoenrich.session import materialize, new_work_dir, read_table


# Run date stamped on rows published by the sample end-to-end jobs.
RUN_DATE = dt.date(2025, 1, 15)

# Order that picks one landed row per intake id: the first landing of it.
FIRST_LANDING = ["landed_at", "source_file", "row_in_file"]


def first_landed(intake: DataFrame) -> DataFrame:
    """One intake row per id with its address fields: the first landing,
    then the most complete copy (see ``prepare.one_row_per_key``)."""
    rows = intake.select("intake_id", *FIRST_LANDING, "ADDRESS", "CITY", "STATE", "ZIP")
    return prepare.one_row_per_key(rows, "intake_id", FIRST_LANDING)


# The same pick in SQL: a window order over the copies of one intake id.
FIRST_LANDED_ORDER = ("landed_at, source_file, row_in_file, CAST(ADDRESS IS NULL AS INT) + CAST(CITY IS NULL AS INT) "
                      "+ CAST(STATE IS NULL AS INT) + CAST(ZIP IS NULL AS INT), ADDRESS NULLS FIRST, CITY NULLS FIRST, "
                      "STATE NULLS FIRST, ZIP NULLS FIRST")


def first_landed_sql(where: str = "TRUE") -> str:
    return (f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY intake_id ORDER BY {FIRST_LANDED_ORDER}) AS _rn "
            f"FROM intake_records WHERE {where}) WHERE _rn = 1)")


def intake_requests(spark: SparkSession, tables: str) -> DataFrame:
    """One geocoding request per distinct intake id with a non-blank street.

    Whole-row replays collapse; should copies of an id differ, the first
    landing wins.
    """
    intake = read_table(spark, tables, "intake_records")
    one = first_landed(prepare.drop_blank_street(intake, "ADDRESS"))
    return one.select("intake_id", F.col("ADDRESS").alias("street"), F.col("CITY").alias("city"),
                      F.col("STATE").alias("state"), F.col("ZIP").alias("zip"))


def geocode_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """Intake addresses located on street ranges: status, line, side, point, block."""
    g = gc.geocode(intake_requests(spark, tables), read_table(spark, tables, "street_segments"))
    return g.select("intake_id", "match_status", "match_type", "line_id", "side", "lon", "lat", "geoid")


_SUFFIX = ("CASE w WHEN 'STREET' THEN 'ST' WHEN 'AVENUE' THEN 'AVE' WHEN 'ROAD' THEN 'RD' WHEN 'DRIVE' THEN 'DR' "
           "WHEN 'BOULEVARD' THEN 'BLVD' WHEN 'COURT' THEN 'CT' WHEN 'LANE' THEN 'LN' WHEN 'PLACE' THEN 'PL' "
           "WHEN 'HIGHWAY' THEN 'HWY' ELSE w END")


def canon(x):
    return f"trim(regexp_replace(upper({x}), '[^\\pL\\p{{Nd}}]+', ' ', 'g'))"


def canon_street(x):
    return f"array_to_string(list_transform(string_split({canon(x)}, ' '), lambda w: {_SUFFIX}), ' ')"


def _exact(x):
    return f"upper(trim(regexp_replace({x}, '\\s+', ' ', 'g')))"


def candidate_ctes(requests: str) -> str:
    """SQL common table expressions: ``req`` (the given query of intake_id,
    ADDRESS, CITY, STATE, ZIP) and ``cand``, each request with each matching
    segment."""
    return f"""
WITH req AS ({requests}),
rk AS (
  SELECT intake_id, ADDRESS, k, CASE WHEN regexp_full_match(split_part(k, ' ', 1), '[0-9]+')
      THEN TRY_CAST(split_part(k, ' ', 1) AS BIGINT) END AS h,
    CASE WHEN strpos(k, ' ') > 0 THEN substring(k, strpos(k, ' ') + 1) ELSE '' END AS name,
    nullif(substring({canon('ZIP')}, 1, 5), '') AS zip5, {canon('CITY')} AS city_c, {canon('STATE')} AS state_c
  FROM (SELECT *, {canon_street('ADDRESS')} AS k FROM req)),
seg AS (
  SELECT *, {canon_street('street')} AS name, {canon('city')} AS city_c, {canon('state')} AS state_c
  FROM street_segments),
cand AS (
  SELECT r.intake_id, s.range_id, s.line_id, s.side, s.geoid, coalesce(s.zip = r.zip5, false) AS zip_match,
    CASE WHEN coalesce(s.zip = r.zip5, false) AND {_exact('r.ADDRESS')} = CAST(r.h AS VARCHAR) || ' ' || {_exact('s.street')}
      THEN 'Exact' ELSE 'Non_Exact' END AS match_type,
    CASE WHEN s.to_number = s.from_number THEN 0.5 ELSE (r.h - s.from_number) / (s.to_number - s.from_number) END AS t,
    s.from_lon, s.from_lat, s.to_lon, s.to_lat
  FROM rk r JOIN seg s ON s.name = r.name AND r.h BETWEEN least(s.from_number, s.to_number)
    AND greatest(s.from_number, s.to_number) AND r.h % 2 = s.from_number % 2
    AND (s.zip = r.zip5 OR (s.city_c = r.city_c AND s.state_c = r.state_c))
  WHERE r.h IS NOT NULL)
"""


_CANDIDATE_CTES = candidate_ctes(
    f"SELECT intake_id, ADDRESS, CITY, STATE, ZIP FROM {first_landed_sql(has_text('ADDRESS'))}")

GEOCODE_ADDRESSES_SQL = _CANDIDATE_CTES + """
SELECT q.intake_id, CASE WHEN n = 1 THEN 'Match' WHEN n > 1 THEN 'Tie' ELSE 'No_Match' END AS match_status,
  CASE WHEN n = 1 THEN c.match_type END AS match_type, CASE WHEN n = 1 THEN c.line_id END AS line_id,
  CASE WHEN n = 1 THEN c.side END AS side, CASE WHEN n = 1 THEN c.from_lon + c.t * (c.to_lon - c.from_lon) END AS lon,
  CASE WHEN n = 1 THEN c.from_lat + c.t * (c.to_lat - c.from_lat) END AS lat, CASE WHEN n = 1 THEN c.geoid END AS geoid
FROM req q LEFT JOIN (SELECT intake_id, count(*) AS n, any_value(cand) AS c FROM cand GROUP BY intake_id) x
  ON x.intake_id = q.intake_id
"""


def _rewritten(x: str) -> str:
    """A street as the rule tier proposes it."""
    c = f"regexp_replace(regexp_replace({strip(x)}, '{WS}+', ' ', 'g'), '(?i)^ATTN ', '')"
    moved = f"regexp_replace({c}, '^(.*) ([0-9]+)$', '\\2 \\1')"
    return (f"regexp_replace(CASE WHEN NOT regexp_matches({c}, '^[0-9]') AND regexp_matches({c}, ' [0-9]+$') THEN {moved} ELSE {c} END, "
            "'(?i),? (?:(?:APT|UNIT) +|# *)[^ ]+$', '')")


def repaired_sql(requests: str, stored: str | None = None) -> str:
    """SQL for ``rn`` and every request's final status and location after the
    tiers Rules, Fuzzy and, with ``stored``, Flash and Pro. ``requests`` gives
    ``rn`` (unique) and the address; ``stored`` gives ``rn``, ``tier`` and an address."""
    proposals = f"""
  WITH asked AS ({requests}),
  rules AS (SELECT rn, {_rewritten('street')} AS street, city, state, zip FROM asked),
  keyed AS (SELECT *, {canon_street('street')} AS k FROM rules),
  named AS (SELECT *, split_part(k, ' ', 1) AS house, CASE WHEN strpos(k, ' ') > 0 THEN substring(k, strpos(k, ' ') + 1) ELSE '' END AS name
    FROM keyed WHERE regexp_full_match(split_part(k, ' ', 1), '[0-9]+')),
  known AS (SELECT DISTINCT trim(zip) AS zip5, {canon_street('street')} AS known FROM street_segments WHERE zip IS NOT NULL),
  near AS (SELECT rn, any_value(house) AS house, arg_min(known, (levenshtein(name, known), known)) AS best, min(levenshtein(name, known)) AS d
    FROM named JOIN known ON zip5 = substring({strip('zip')}, 1, 5) GROUP BY rn)
  SELECT rn * 5 AS intake_id, street AS ADDRESS, city AS CITY, state AS STATE, zip AS ZIP FROM asked
  UNION ALL SELECT rn * 5 + 1, street, city, state, zip FROM rules
  UNION ALL SELECT rn * 5 + 2, house || ' ' || best, city, state, zip FROM near JOIN rules USING (rn) WHERE d <= 2"""
    if stored:
        proposals += f"""
  UNION ALL SELECT rn * 5 + CASE tier WHEN 'Flash' THEN 3 ELSE 4 END, street, city, state, zip FROM ({stored}) WHERE tier IN ('Flash', 'Pro')"""
    return candidate_ctes(proposals) + """
, counted AS (SELECT q.intake_id // 5 AS rn, q.intake_id % 5 AS tier, coalesce(n, 0) AS n, c
  FROM req q LEFT JOIN (SELECT intake_id, count(*) AS n, any_value(cand) AS c FROM cand GROUP BY intake_id) x ON x.intake_id = q.intake_id),
best AS (SELECT rn, min(tier) FILTER (WHERE n = 1) AS tier, arg_min(c, tier) FILTER (WHERE n = 1) AS c, min(n) FILTER (WHERE tier = 0) AS n
  FROM counted GROUP BY rn)
SELECT rn, CASE WHEN tier = 0 THEN 'Match' WHEN tier > 0 THEN 'Match (AI Corrected - ' || ['Rules', 'Fuzzy', 'Flash', 'Pro'][tier] || ')'
    WHEN n > 1 THEN 'Tie' ELSE 'No_Match' END AS match_status,
  c.line_id AS line_id, c.side AS side, c.from_lon + c.t * (c.to_lon - c.from_lon) AS lon, c.from_lat + c.t * (c.to_lat - c.from_lat) AS lat, c.geoid AS geoid
FROM best"""


def geocode_best_candidate(spark: SparkSession, tables: str) -> DataFrame:
    """Intake addresses located on their first-ranked candidate range."""
    g = gc.geocode(intake_requests(spark, tables), read_table(spark, tables, "street_segments"), best_candidate=True)
    return g.select("intake_id", "match_status", "line_id", "side", "lon", "lat", "geoid")


GEOCODE_BEST_CANDIDATE_SQL = _CANDIDATE_CTES + """
SELECT q.intake_id, CASE WHEN c IS NOT NULL THEN 'Match' ELSE 'No_Match' END AS match_status, c.line_id, c.side,
  c.from_lon + c.t * (c.to_lon - c.from_lon) AS lon, c.from_lat + c.t * (c.to_lat - c.from_lat) AS lat, c.geoid
FROM req q LEFT JOIN (SELECT intake_id, arg_min(cand, (NOT zip_match, line_id, side)) AS c FROM cand GROUP BY intake_id) x
  ON x.intake_id = q.intake_id
"""


def canonical_street_key(spark: SparkSession, tables: str) -> DataFrame:
    """House number and canonical street name of intake rows and segments."""
    one = first_landed(read_table(spark, tables, "intake_records")).select("intake_id", "ADDRESS")
    a = with_house_and_name(one, F.col("ADDRESS")).select(F.lit("intake").alias("src"), F.col("intake_id").alias("id"),
                                                          "house", "name")
    s = read_table(spark, tables, "street_segments").select(
        F.lit("segment").alias("src"), F.col("range_id").alias("id"), F.lit(None).cast("bigint").alias("house"),
        canonical_street(F.col("street")).alias("name"))
    return a.unionByName(s)


CANONICAL_STREET_KEY_SQL = f"""
SELECT 'intake' AS src, intake_id AS id,
  CASE WHEN regexp_full_match(split_part(k, ' ', 1), '[0-9]+') THEN TRY_CAST(split_part(k, ' ', 1) AS BIGINT) END AS house,
  CASE WHEN regexp_full_match(split_part(k, ' ', 1), '[0-9]+') THEN
    (CASE WHEN strpos(k, ' ') > 0 THEN substring(k, strpos(k, ' ') + 1) ELSE '' END) ELSE k END AS name
FROM (SELECT intake_id, {canon_street('ADDRESS')} AS k FROM {first_landed_sql()})
UNION ALL
SELECT 'segment', range_id, NULL, {canon_street('street')} FROM street_segments
"""


def nearest_street_in_zip(spark: SparkSession, tables: str) -> DataFrame:
    """Fuzzy tier: closest known street name in the request's ZIP."""
    return repair.fuzzy_street_tier(intake_requests(spark, tables), read_table(spark, tables, "street_segments"))


NEAREST_STREET_IN_ZIP_SQL = f"""
WITH req AS (
  SELECT intake_id, CASE WHEN regexp_full_match(split_part(k, ' ', 1), '[0-9]+') THEN 1 END AS house,
    CASE WHEN regexp_full_match(split_part(k, ' ', 1), '[0-9]+') THEN
      (CASE WHEN strpos(k, ' ') > 0 THEN substring(k, strpos(k, ' ') + 1) ELSE '' END) ELSE k END AS name, zip5
  FROM (SELECT intake_id, {canon_street('ADDRESS')} AS k, substring({strip('ZIP')}, 1, 5) AS zip5
    FROM {first_landed_sql(has_text('ADDRESS'))})),
known AS (SELECT DISTINCT trim(zip) AS zip, {canon_street('street')} AS known FROM street_segments WHERE zip IS NOT NULL),
best AS (
  SELECT r.intake_id, arg_min(k.known, (levenshtein(r.name, k.known), k.known)) AS best_name,
    min(levenshtein(r.name, k.known)) AS d
  FROM req r JOIN known k ON k.zip = r.zip5 GROUP BY r.intake_id)
SELECT r.intake_id, r.name, CASE WHEN b.d <= 2 AND r.house IS NOT NULL THEN b.best_name END AS best_name,
  CASE WHEN b.d <= 2 AND r.house IS NOT NULL THEN CAST(b.d AS INTEGER) END AS distance
FROM req r JOIN best b ON b.intake_id = r.intake_id
"""



def geocoded_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Each usable correction (latest per request and tier) geocoded once;
    ``proposal`` holds request id, tier and reply id."""
    u = repair.usable_corrections(read_table(spark, tables, "repair_replies"))
    props = u.withColumn("proposal", F.struct("request_id", "tier", "reply_id"))
    return gc.geocode(props.select("proposal", "street", "city", "state", "zip"),
                      read_table(spark, tables, "street_segments"), id_col="proposal")


def geocode_corrected_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Second pass: usable corrections geocoded, keeping single matches."""
    g = geocoded_corrections(spark, tables)
    hit = g.filter(F.col("match_status") == "Match").select("proposal.*", "*")
    return hit.select("request_id", "tier", "reply_id", "match_type", "line_id", "side", "lon", "lat", "geoid",
                      "matched_address")


def _first_pass(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame, DataFrame, dict]:
    segments = read_table(spark, tables, "street_segments")
    opts = gc.segment_join_options(segments)
    first = gc.geocode(intake_requests(spark, tables), segments, **opts).withColumnRenamed("intake_id", "rid")
    usable = repair.usable_corrections(read_table(spark, tables, "repair_replies"))
    return first, usable, segments, opts


def repair_unusable_policy(spark: SparkSession, tables: str) -> DataFrame:
    """Final status per request under the repair-on-unusable policy."""
    first, usable, segments, opts = _first_pass(spark, tables)
    out = repair.repair_unusable(first, usable, segments, **opts)
    return out.withColumnRenamed("rid", "intake_id")


def repair_unmatched_policy(spark: SparkSession, tables: str) -> DataFrame:
    """Final status per request under the repair-on-unmatched policy."""
    first, usable, segments, opts = _first_pass(spark, tables)
    out = repair.repair_unmatched(first, usable, segments, **opts)
    return out.withColumnRenamed("rid", "intake_id")


def distinct_requests(spark: SparkSession, tables: str) -> DataFrame:
    """The distinct rows of the demographics request table."""
    profile = prepare.load_profiles(read_table(spark, tables, "source_profiles"))["demographics"]
    return prepare.build_requests(read_table(spark, tables, "intake_records"), profile, "intake_id").distinct()


def repair_with_service(requests: DataFrame, usable: DataFrame, service, answer: str,
                        tiers: tuple[str, ...] = ("Flash", "Pro")) -> DataFrame:
    """``requests`` located by a caller's batch geocoder instead of the street
    table, with ``match_status`` and the columns of ``answer``.

    ``service`` is as for ``enrich.geocode_in_calls``. Failures take the usable
    correction of the first tier that has one; the service answers these too,
    and a match replaces the first answer. ``requests`` has ``request_id`` and
    the address fields.
    """
    first = geocode_in_calls(requests, service, answer)
    found = [c for c in first.columns if c not in (*requests.columns, "call_row")]
    rank = F.array_position(F.lit(list(tiers)), F.col("tier"))
    chosen = usable.filter(rank > 0).groupBy("request_id").agg(
        F.min_by(F.struct("tier", *prepare.ADDRESS_FIELDS), rank).alias("p")).select("request_id", "p.*")
    failed = first.filter(is_retryable(F.col("match_status"))).select("request_id", F.col("call_row").alias("first_row"))
    second = geocode_in_calls(failed.join(chosen, "request_id").drop("request_id"), service, answer)
    fixed = second.filter(F.col("match_status") == "Match").select(
        F.col("first_row").alias("call_row"), F.struct(corrected_status(F.col("tier")).alias("match_status"),
                                                       *[c for c in found if c != "match_status"]).alias("fixed"))
    j = first.join(fixed, "call_row", "left")
    return j.select(*requests.columns, *[F.when(F.col("fixed").isNotNull(), F.col(f"fixed.{c}")).otherwise(F.col(c)).alias(c)
                                         for c in found])


def publish_geocoded(results: DataFrame, source: DataFrame, blocks: DataFrame, key: str, label: str | Column,
                     run_date: dt.date | None) -> DataFrame:
    """Published rows of one source: matched results joined back to every
    source row of their id, with point text, FIPS parts and both codes.

    Rows whose segment carries no usable block code get it from the block
    containing their point.
    """
    matched = results.filter(F.col("match_status").startswith("Match"))
    coded = F.coalesce(F.length("geoid") == 15, F.lit(False))
    # Only rows without a code go through the block lookup.
    missing = matched.filter(~coded)
    found = geography.locate_points(missing.select(key, "lon", "lat"), blocks, key).withColumnRenamed("geoid", "_found")
    located = missing.join(found, key, "left").withColumn("geoid", F.coalesce("geoid", "_found")).drop("_found")
    m = matched.filter(coded).unionByName(located)
    parts = split_block_geoid(F.col("geoid"))
    r = m.select(key, "match_status", "matched_address", render_point(F.col("lon"), F.col("lat")).alias("coordinates"),
                 F.col("line_id").cast("string").alias("tiger_line_id"), "side", *parts,
                 F.substring("geoid", 1, 11).alias("fips_11"), F.col("geoid").alias("fips_15"))
    j = source.drop("dataset").join(r, key, "inner")
    return publish.stamp(j, label, run_date)


def run_profile(spark: SparkSession, tables: str, source: DataFrame, profile: SourceProfile, key: str,
                run_date: dt.date | None = RUN_DATE, join_opts: dict | None = None,
                corrections: DataFrame | None = None) -> DataFrame:
    """Prepare, geocode, repair through the stored correction tiers and
    publish one source under one profile. Returns the published rows.

    Rows of one id with different addresses are different requests, so each
    row is published at its own address; rows without a street are not
    published. ``corrections`` are usable replies on this source's ids
    (``repair.usable_corrections``), and apply to all requests of an id.
    ``join_opts`` is the segment join strategy when the caller has decided
    it already (``geocode.segment_join_options``)."""
    source, req = profile_requests(source, profile, key)
    return publish_requests(spark, tables, source, req, profile.dataset_label, run_date, join_opts, corrections)


def profile_requests(source: DataFrame, profile: SourceProfile, key: str) -> tuple[DataFrame, DataFrame]:
    """A source with ``_request``, which tells apart the addresses of one id,
    and its geocoder requests under that id."""
    fields = F.xxhash64(*[F.col(f"`{c}`") for c in profile.mapped if c in source.columns])
    source = source.withColumn("_request", F.concat_ws(":", F.col(f"`{key}`"), F.hex(fields)))
    return source, prepare.build_requests(source, profile, "_request", "_request")


def publish_requests(spark: SparkSession, tables: str, source: DataFrame, requests: DataFrame, label: str | Column,
                     run_date: dt.date | None = RUN_DATE, join_opts: dict | None = None,
                     corrections: DataFrame | None = None) -> DataFrame:
    """Geocode and repair ``requests`` and publish the rows of ``source`` under
    ``label``, a text or a column of the source (see ``run_profile``)."""
    segments = read_table(spark, tables, "street_segments")
    req = prepare.one_row_per_key(requests, "_request", ["street", "city", "state", "zip"])
    # Both geocoding passes join the same segments: decide the strategy once.
    opts = join_opts if join_opts is not None else gc.segment_join_options(segments)
    final = gc.geocode(req, segments, id_col="_request", **opts)
    if corrections is not None:
        # First-pass matches go straight to publishing; only failures are repaired.
        first = materialize(final)
        failed = first.filter(is_retryable(F.col("match_status"))).withColumnRenamed("_request", "rid")
        ids = failed.select("rid", F.substring_index("rid", ":", 1).alias("_id"))
        usable = corrections.withColumn("_id", F.col("request_id").cast("string")).join(ids, "_id").drop("_id")
        usable = usable.drop("request_id").withColumnRenamed("rid", "request_id")
        repaired = repair.repair_unusable(failed, usable, segments, **opts).withColumnRenamed("rid", "_request")
        matched = first.filter(~is_retryable(F.col("match_status")))
        final = matched.unionByName(repaired, allowMissingColumns=True)
    published = publish_geocoded(final, source, read_table(spark, tables, "census_blocks"), "_request",
                                 label, run_date)
    return published.drop("_request")


def write_table(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write a result under the shared folder and read it back."""
    out = new_work_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def geocode_profile_batch(spark: SparkSession, tables: str) -> DataFrame:
    """The demographics profile end to end; the published table is written
    and read back."""
    profiles = prepare.load_profiles(read_table(spark, tables, "source_profiles"))
    intake = read_table(spark, tables, "intake_records")
    usable = repair.usable_corrections(read_table(spark, tables, "repair_replies"))
    return write_table(spark, run_profile(spark, tables, intake, profiles["demographics"], "intake_id", corrections=usable),
                  "published")


#: The profile under which each category of the health-facility directory is published.
PLACE_PROFILES = {
    "dental_place": "DentalPlaces", "medical_place": "medicalPLACES", "fqhc": "fqhc", "rhc": "rhc",
    "pharmacy": "pharmacy", "oralhealth_place": "oralhealthPLACES", "oralhealth_clinic": "oralhealthCLINICS",
    "mmhc": "mmhcTotalCounts",
}


def geocode_all_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """The landed intake rows under the demographics profile, and each
    category of the facility directory under its own, with the directory's
    address headers named as the profile has them. Corrections are on intake
    ids and apply to intake rows only."""
    profiles = prepare.load_profiles(read_table(spark, tables, "source_profiles"))
    # Every profile geocodes against the same segments: decide the strategy once.
    opts = gc.segment_join_options(read_table(spark, tables, "street_segments"))
    usable = repair.usable_corrections(read_table(spark, tables, "repair_replies"))
    out = run_profile(spark, tables, read_table(spark, tables, "intake_records"), profiles["demographics"],
                      "intake_id", join_opts=opts, corrections=usable).withColumn("source_table", F.lit("intake_records"))
    places = read_table(spark, tables, "place_listings")
    sources, requests = [], []
    for category, name in PLACE_PROFILES.items():
        profile = profiles[name]
        headers = dict(zip(("street_address", "city", "state", "zip"), profile.mapped))
        listed = places.filter(F.col("category") == category).withColumnsRenamed(headers)
        source, req = profile_requests(listed, profile, "listing_id")
        # One id may be listed in several categories, whose profiles ask differently.
        own = F.concat_ws(":", "_request", F.lit(name))
        sources.append(source.withColumnsRenamed({new: old for old, new in headers.items()})
                       .withColumns({"_request": own, "_label": F.lit(profile.dataset_label)}))
        requests.append(req.withColumn("_request", own))
    # All categories share one pass over the segments and the blocks.
    published = publish_requests(spark, tables, reduce(DataFrame.unionByName, sources), reduce(DataFrame.unionByName, requests),
                                 F.col("_label"), join_opts=opts).drop("_label")
    out = out.unionByName(published.withColumn("source_table", F.lit("place_listings")), allowMissingColumns=True)
    return write_table(spark, out, "published-all")


def unmatched_by_zip(spark: SparkSession, tables: str) -> DataFrame:
    """Where the first geocoding pass fails: per five-character canonical ZIP
    of the requests, how many requests there are, how many tie and how many
    find no segment, and the failing share in percent."""
    req = intake_requests(spark, tables).withColumn("zip5", F.substring(canonical_text(F.col("zip")), 1, 5))
    res = gc.geocode(req, read_table(spark, tables, "street_segments"), carry=["zip5"])
    g = res.groupBy("zip5").agg(F.count("*").alias("requests"),
                              F.count_if(F.col("match_status") == "Tie").alias("ties"),
                              F.count_if(F.col("match_status") == "No_Match").alias("no_match"))
    return g.withColumn("failing_percent", percent(F.col("ties") + F.col("no_match"), F.col("requests")))


UNMATCHED_BY_ZIP_SQL = _CANDIDATE_CTES + f"""
, status AS (
  SELECT q.intake_id, CASE WHEN n = 1 THEN 'Match' WHEN n > 1 THEN 'Tie' ELSE 'No_Match' END AS s,
    substring({canon('q.ZIP')}, 1, 5) AS zip5
  FROM req q LEFT JOIN (SELECT intake_id, count(*) AS n FROM cand GROUP BY intake_id) x ON x.intake_id = q.intake_id)
SELECT zip5, count(*) AS requests, count(*) FILTER (WHERE s = 'Tie') AS ties,
  count(*) FILTER (WHERE s = 'No_Match') AS no_match,
  round(100.0 * (count(*) FILTER (WHERE s <> 'Match')) / count(*), 2) AS failing_percent
FROM status GROUP BY zip5
"""


def unmatched_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """A review queue: every request the first pass does not match, with its
    address, status and why it failed, so that people fixing addresses by hand
    know where to look. ``tie`` when several ranges fit; ``no_house_number``
    when the street text does not start with a number; ``unknown_street``
    when no segment carries the street name in the request's ZIP or city and
    state; ``number_out_of_range`` when the street is known there but no
    range of the house number's side holds it."""
    req = materialize(intake_requests(spark, tables))
    segments = read_table(spark, tables, "street_segments")
    res = gc.geocode(req, segments, carry=["street"]).filter(F.col("match_status") != "Match")
    failed = req.join(res.select("intake_id"), "intake_id", "left_semi")
    known = gc.known_streets(failed, segments).withColumnRenamed("rid", "intake_id")
    j = res.join(known, "intake_id")
    reason = (F.when(F.col("match_status") == "Tie", "tie").when(F.col("h").isNull(), "no_house_number")
              .when(~F.col("street_known"), "unknown_street").otherwise("number_out_of_range"))
    return j.select("intake_id", F.col("street").alias("ADDRESS"), "match_status", reason.alias("reason"))


UNMATCHED_REASONS_SQL = _CANDIDATE_CTES + """
, status AS (
  SELECT q.intake_id, q.ADDRESS, CASE WHEN n > 1 THEN 'Tie' WHEN n = 1 THEN 'Match' ELSE 'No_Match' END AS match_status
  FROM req q LEFT JOIN (SELECT intake_id, count(*) AS n FROM cand GROUP BY intake_id) x ON x.intake_id = q.intake_id)
SELECT s.intake_id, s.ADDRESS, s.match_status,
  CASE WHEN s.match_status = 'Tie' THEN 'tie' WHEN r.h IS NULL THEN 'no_house_number'
    WHEN NOT EXISTS (SELECT 1 FROM seg g WHERE g.name = r.name
      AND (g.zip = r.zip5 OR (g.city_c = r.city_c AND g.state_c = r.state_c))) THEN 'unknown_street'
    ELSE 'number_out_of_range' END AS reason
FROM status s JOIN rk r ON r.intake_id = s.intake_id
WHERE s.match_status <> 'Match'
"""


def ambiguous_street_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Street ranges published under more than one line: the same canonical
    street, side, ZIP, city, state and number range on several line ids,
    which makes every address in the range a tie."""
    s = read_table(spark, tables, "street_segments")
    keyed = s.select("line_id", canonical_street(F.col("street")).alias("street_key"), "side", "zip",
                     canonical_text(F.col("city")).alias("city_key"), canonical_text(F.col("state")).alias("state_key"),
                     F.least("from_number", "to_number").alias("lo"), F.greatest("from_number", "to_number").alias("hi"))
    g = keyed.groupBy("street_key", "side", "zip", "city_key", "state_key", "lo", "hi").agg(
        F.count_distinct("line_id").alias("lines"), F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"))
    return g.filter(F.col("lines") > 1)


AMBIGUOUS_STREET_RANGES_SQL = f"""
SELECT street_key, side, zip, city_key, state_key, lo, hi, count(DISTINCT line_id) AS lines,
  min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM (SELECT line_id, {canon_street('street')} AS street_key, side, zip, {canon('city')} AS city_key,
  {canon('state')} AS state_key, least(from_number, to_number) AS lo, greatest(from_number, to_number) AS hi
  FROM street_segments)
GROUP BY street_key, side, zip, city_key, state_key, lo, hi HAVING count(DISTINCT line_id) > 1
"""


def nearest_facility_by_tract(spark: SparkSession, tables: str) -> DataFrame:
    """For every tract and category of the facility directory, the nearest
    facility that can be located, and its distance from the tract's centroid."""
    listings = read_table(spark, tables, "place_listings").select(
        "listing_id", "updated_at", "category", F.col("street_address").alias("street"), "city", "state", "zip")
    listings = prepare.one_row_per_key(listings, "listing_id", ["updated_at"])
    located = gc.geocode(listings, read_table(spark, tables, "street_segments"), id_col="listing_id", carry=["category"])
    tracts = read_table(spark, tables, "geo_centroids").filter(F.col("level") == "tract").dropDuplicates(["geoid"])
    return nearest_places(tracts, located.filter(F.col("match_status") == "Match"), "geoid", "listing_id", "category")


NEAREST_FACILITY_BY_TRACT_SQL = candidate_ctes(
    "SELECT listing_id AS intake_id, any_value(category) AS category, any_value(street_address) AS ADDRESS, any_value(city) AS CITY, "
    "any_value(state) AS STATE, any_value(zip) AS ZIP FROM (SELECT DISTINCT * FROM place_listings) GROUP BY listing_id") + """
, found AS (SELECT q.category, q.intake_id AS listing_id, c.from_lon + c.t * (c.to_lon - c.from_lon) AS lon,
    c.from_lat + c.t * (c.to_lat - c.from_lat) AS lat
  FROM req q JOIN (SELECT intake_id, any_value(cand) AS c FROM cand GROUP BY intake_id HAVING count(*) = 1) x ON x.intake_id = q.intake_id),
apart AS (SELECT g.geoid, f.category, f.listing_id, 2 * 6371.0088 * asin(least(1, sqrt(sin(radians(f.lat - g.lat) / 2) ** 2
    + cos(radians(f.lat)) * cos(radians(g.lat)) * sin(radians(f.lon - g.lon) / 2) ** 2))) AS km
  FROM found f, (SELECT DISTINCT * FROM geo_centroids WHERE level = 'tract') g)
SELECT geoid, category, arg_min(listing_id, (round(km, 9), listing_id)) AS listing_id, min(km) AS km FROM apart GROUP BY geoid, category
"""
