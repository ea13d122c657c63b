"""Jobs over landed intake rows: cleaning, requests, ids and stage counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.functions import text
from geoenrich.functions.replies import csv_fields
from geoenrich.operators import metrics, prepare, publish
from geoenrich.operators.prepare import SourceProfile
from geoenrich.operators.repair import parse_replies, rule_tier
from geoenrich.plans.sqlparts import CORRECTED, FIELDS, WS, clean, has_text, json_text, reply_object, strip, title
from geoenrich.session import read_table

# The demographics source as landed: its columns map one to one.
DEMOGRAPHICS = SourceProfile("demographics", "ADDRESS", "CITY", "STATE", "ZIP", "demographics", False)

# The same columns read as a source whose state is forced.
DEMOGRAPHICS_FORCED = SourceProfile("van", "ADDRESS", "CITY", "STATE", "ZIP", "van", True)

# Run date stamped by the sample stamping job.
STAMP_DATE = dt.date(2025, 1, 15)

TOKENS = "('NA', 'N/A', 'null', 'None', 'nan', 'NULL', '#N/A')"


def _intake(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "intake_records")


def clean_zip(spark: SparkSession, tables: str) -> DataFrame:
    """Five-digit ZIP of every intake row."""
    return _intake(spark, tables).select("intake_id", F.col("ZIP").alias("zip_in"), text.clean_zip(F.col("ZIP")).alias("zip5"))


_Z = clean("ZIP")
CLEAN_ZIP_SQL = (f"SELECT intake_id, ZIP AS zip_in, CASE WHEN regexp_full_match({_Z}, '[0-9]+(\\.0+)?') THEN "
                 f"lpad(regexp_replace(split_part({_Z}, '.', 1), '^0+([0-9])', '\\1'), "
                 f"CAST(greatest(length(regexp_replace(split_part({_Z}, '.', 1), '^0+([0-9])', '\\1')), 5) AS INTEGER), '0') "
                 f"ELSE regexp_extract_all({_Z}, '\\b([0-9]{{5}})\\b', 1)[-1] END AS zip5 FROM intake_records")


def normalize_state(spark: SparkSession, tables: str) -> DataFrame:
    """Two-letter state of every intake row, defaulting to MI."""
    return _intake(spark, tables).select("intake_id", F.col("STATE").alias("state_in"),
                                         text.normalize_state(F.col("STATE"), "MI").alias("state"))


_S = f"upper({clean('STATE')})"
NORMALIZE_STATE_SQL = (f"SELECT intake_id, STATE AS state_in, CASE WHEN {_S} IS NULL THEN 'MI' "
                       f"WHEN {_S} IN ('MICHIGAN', 'MI', 'MICH', 'MICH.') THEN 'MI' "
                       f"WHEN regexp_full_match({_S}, '\\pL\\pL') THEN {_S} ELSE 'MI' END AS state FROM intake_records")


def normalize_case(spark: SparkSession, tables: str) -> DataFrame:
    """City title-cased after any non-letter; state upper-cased."""
    return _intake(spark, tables).select("intake_id", text.title_case(F.col("CITY")).alias("city"),
                                         F.upper("STATE").alias("state"))


NORMALIZE_CASE_SQL = f"SELECT intake_id, {title('CITY')} AS city, upper(STATE) AS state FROM intake_records"


def flag_plausible_street(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each intake street holds both a letter and a digit."""
    return _intake(spark, tables).select("intake_id", text.looks_like_street(F.col("ADDRESS")).alias("plausible"))


FLAG_PLAUSIBLE_STREET_SQL = ("SELECT intake_id, coalesce(regexp_matches(ADDRESS, '[A-Za-z]') AND "
                             "regexp_matches(ADDRESS, '[0-9]'), false) AS plausible FROM intake_records")


def drop_blank_street(spark: SparkSession, tables: str) -> DataFrame:
    """Intake rows with a non-blank street, values untouched."""
    return prepare.drop_blank_street(_intake(spark, tables), "ADDRESS").select("intake_id", "ADDRESS", "CITY", "STATE", "ZIP")


DROP_BLANK_STREET_SQL = f"SELECT intake_id, ADDRESS, CITY, STATE, ZIP FROM intake_records WHERE {has_text('ADDRESS')}"


def force_state(spark: SparkSession, tables: str) -> DataFrame:
    """Requests of a force-state profile: state MI on every row."""
    m = prepare.map_source_columns(_intake(spark, tables), DEMOGRAPHICS_FORCED, keep=["intake_id"])
    return m.select("intake_id", "street", "city", "state", "zip")


FORCE_STATE_SQL = "SELECT intake_id, ADDRESS AS street, CITY AS city, 'MI' AS state, ZIP AS zip FROM intake_records"


def prepare_geocode_requests(spark: SparkSession, tables: str) -> DataFrame:
    """The demographics request table: id and the four address fields."""
    return prepare.build_requests(_intake(spark, tables), DEMOGRAPHICS, "intake_id")


def blank(c):
    return f"CASE WHEN {c} IS NULL OR {c} IN {TOKENS} THEN '' ELSE {c} END"


PREPARE_GEOCODE_REQUESTS_SQL = (f"SELECT * FROM (SELECT intake_id AS request_id, {blank('ADDRESS')} AS street, "
                                f"{blank('CITY')} AS city, {blank('STATE')} AS state, {blank('ZIP')} AS zip "
                                f"FROM intake_records) WHERE {has_text('street')}")


def preview_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The five requests with the smallest ids, in id order."""
    req = prepare.drop_blank_street(_intake(spark, tables), "ADDRESS")
    return req.select("intake_id", "ADDRESS", "CITY", "STATE", "ZIP").orderBy("intake_id").limit(5)


PREVIEW_ROWS_SQL = (f"SELECT intake_id, ADDRESS, CITY, STATE, ZIP FROM intake_records WHERE {has_text('ADDRESS')} "
                    f"ORDER BY intake_id LIMIT 5")


def dedupe_replayed_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct intake rows over all columns, with their number of copies."""
    df = _intake(spark, tables)
    g = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    return g.select("intake_id", "source_file", "row_in_file", "ADDRESS", "ZIP", "copies")


DEDUPE_REPLAYED_ROWS_SQL = ("SELECT intake_id, source_file, row_in_file, ADDRESS, ZIP, count(*) AS copies FROM intake_records "
                            "GROUP BY intake_id, source_file, row_in_file, ADDRESS, CITY, STATE, ZIP, dateingested, "
                            "patient_ref, dataset, phone, notes, landed_at")


def assign_row_id(spark: SparkSession, tables: str) -> DataFrame:
    """Dense 0-based ids of non-blank intake rows in file order."""
    req = prepare.drop_blank_street(_intake(spark, tables), "ADDRESS").select(
        "landed_at", "source_file", "row_in_file", "intake_id")
    ids = prepare.dense_index(req, ["landed_at", "source_file", "row_in_file", "intake_id"], "unique_id")
    return ids.select("unique_id", "intake_id")


ASSIGN_ROW_ID_SQL = (f"SELECT row_number() OVER (ORDER BY landed_at, source_file, row_in_file, intake_id) - 1 AS unique_id, "
                     f"intake_id FROM intake_records WHERE {has_text('ADDRESS')}")


def chunk_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct request id with a chunk number; chunks hold at most 6,000."""
    ids = prepare.drop_blank_street(_intake(spark, tables), "ADDRESS").select("intake_id").distinct()
    return prepare.assign_chunks(ids, "intake_id")


def stamp_dataset_and_date(spark: SparkSession, tables: str) -> DataFrame:
    """Intake rows with the dataset label first and the geocode date after the ingest date."""
    return publish.stamp(_intake(spark, tables), "demographics", STAMP_DATE)


STAMP_DATASET_AND_DATE_SQL = ("SELECT 'demographics' AS dataset, intake_id, source_file, row_in_file, ADDRESS, CITY, STATE, "
                              "ZIP, dateingested, DATE '2025-01-15' AS dategeocoded, patient_ref, phone, notes, landed_at "
                              "FROM intake_records")


def move_column_after(spark: SparkSession, tables: str) -> DataFrame:
    """Intake rows with ``landed_at`` moved right behind ``source_file``."""
    return publish.move_column_after(_intake(spark, tables), "landed_at", "source_file")


MOVE_COLUMN_AFTER_SQL = ("SELECT intake_id, source_file, landed_at, row_in_file, ADDRESS, CITY, STATE, ZIP, dateingested, "
                         "patient_ref, dataset, phone, notes FROM intake_records")


def rewrite_street_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Rule-tier proposals for every intake row with a street."""
    req = prepare.drop_blank_street(_intake(spark, tables), "ADDRESS")
    r = rule_tier(req.select("intake_id", F.col("ADDRESS").alias("street"), F.col("CITY").alias("city"),
                             F.col("STATE").alias("state"), F.col("ZIP").alias("zip")), "intake_id")
    return r.select("intake_id", F.col("street").alias("proposed"), "changed")


REWRITE_STREET_RULES_SQL = f"""
SELECT intake_id, r AS proposed, r <> c AS changed FROM (
  SELECT intake_id, c, regexp_replace(CASE WHEN NOT regexp_matches(a, '^[0-9]') AND regexp_matches(a, ' [0-9]+$')
      THEN regexp_replace(a, '^(.*) ([0-9]+)$', '\\2 \\1') ELSE a END, '(?i),? (?:(?:APT|UNIT) +|# *)[^ ]+$', '') AS r
  FROM (SELECT intake_id, c, regexp_replace(c, '(?i)^ATTN ', '') AS a FROM (
    SELECT intake_id, regexp_replace({strip('ADDRESS')}, '{WS}+', ' ', 'g') AS c
    FROM intake_records WHERE {has_text('ADDRESS')})))
"""


def stage_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows at each stage of a geocoding run, as one row."""
    intake = _intake(spark, tables)
    dropped_row = ~text.has_text(F.col("ADDRESS")) | F.coalesce(F.col("ADDRESS").isin(*text.MISSING_TOKENS), F.lit(False))
    a = intake.agg(F.count("*").alias("source_rows"), F.count_if(dropped_row).alias("dropped"))
    st = F.get(csv_fields(F.col("line")), 2)
    b = read_table(spark, tables, "geocoder_replies").agg(
        F.count_if(F.coalesce(st == "Match", F.lit(False))).alias("first_match"),
        F.count_if(F.coalesce(st.isin("No_Match", "Tie"), F.lit(False))).alias("retryable"))
    p = parse_replies(read_table(spark, tables, "repair_replies"))
    c = p.filter(F.col("parsed") & (text.strip_ws(F.col("street")) != "")).agg(
        F.count_distinct("request_id").alias("corrections"))
    arch = read_table(spark, tables, "geocoded_archive")
    d = arch.agg(F.count_if(publish.needs_backfill(F.col("match_status"), F.col("state_fips"))).alias("need_backfill"))
    names = ["source_rows", "dropped", "first_match", "retryable", "corrections", "need_backfill"]
    out = metrics.combine_counts([a, b, c, d], names)
    return out.select("source_rows", "dropped", (F.col("source_rows") - F.col("dropped")).alias("requests"),
                      "first_match", "retryable", "corrections", "need_backfill")


_OBJ = reply_object("reply_text")
STAGE_COUNTS_SQL = (
    f"SELECT a.source_rows, a.dropped, a.source_rows - a.dropped AS requests, b.first_match, b.retryable, c.corrections, "
    f"d.need_backfill FROM "
    f"(SELECT count(*) AS source_rows, count(*) FILTER (WHERE NOT {has_text('ADDRESS')} OR ADDRESS IN {TOKENS}) AS dropped "
    f"FROM intake_records) a, "
    f"(SELECT count(*) FILTER (WHERE s = 'Match') AS first_match, count(*) FILTER (WHERE s IN ('No_Match', 'Tie')) "
    f"AS retryable FROM (SELECT {FIELDS}[3] AS s FROM geocoder_replies)) b, "
    f"(SELECT count(DISTINCT request_id) AS corrections FROM (SELECT request_id, {_OBJ} AS o FROM repair_replies) "
    f"WHERE o IS NOT NULL AND {strip(json_text('o', 'street'))} <> '') c, "
    f"(SELECT count(*) FILTER (WHERE match_status IN {CORRECTED} AND (state_fips IS NULL OR trim(state_fips) = '' "
    f"OR regexp_full_match(trim(state_fips), '0+') OR NOT regexp_full_match(state_fips, '[0-9]+'))) AS need_backfill "
    f"FROM geocoded_archive) d")
