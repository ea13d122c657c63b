"""Jobs over raw geocoder replies: decoding, code padding, retries, rates.

Every job takes the SparkSession and the folder holding the tables and
returns a DataFrame. The ``*_SQL`` constants restate each job's result in
DuckDB SQL over the same tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.functions.fips import PART_WIDTHS, compose_block, compose_tract, pad_part
from geoenrich.functions.replies import csv_fields, is_retryable, render_prompt, whole_number
from geoenrich.operators import metrics, publish
from geoenrich.operators.repair import attach_tier
from geoenrich.plans.sqlparts import DECODED, FIELDS, MATCHED, pad, whole_number as sql_whole
from geoenrich.session import new_work_dir, read_table

log = logging.getLogger(__name__)

# Run date stamped on published rows by the sample publishing job.
PUBLISH_DATE = dt.date(2025, 1, 15)


def _decoded(spark: SparkSession, tables: str) -> DataFrame:
    return publish.decode_replies(read_table(spark, tables, "geocoder_replies"))


def decode_geocoder_replies(spark: SparkSession, tables: str) -> DataFrame:
    """Raw reply lines decoded into the twelve result fields."""
    return _decoded(spark, tables)


DECODE_GEOCODER_REPLIES_SQL = f"SELECT * FROM {DECODED}"


def normalize_fips(spark: SparkSession, tables: str) -> DataFrame:
    """FIPS parts of each reply padded to 2, 3, 6 and 4 characters."""
    d = _decoded(spark, tables)
    return d.select("reply_id", *[pad_part(F.col(c), w).alias(c) for c, w in PART_WIDTHS.items()])


NORMALIZE_FIPS_SQL = (f"SELECT reply_id, {pad('state_fips', 2)} AS state_fips, {pad('county_fips', 3)} AS county_fips, "
                      f"{pad('tract', 6)} AS tract, {pad('block', 4)} AS block FROM {DECODED}")


def compose_geoid(spark: SparkSession, tables: str) -> DataFrame:
    """11-digit tract and 15-digit block codes of each reply."""
    p = normalize_fips(spark, tables)
    return p.select("reply_id", compose_tract(F.col("state_fips"), F.col("county_fips"), F.col("tract")).alias("fips_11"),
                    compose_block(F.col("state_fips"), F.col("county_fips"), F.col("tract"), F.col("block")).alias("fips_15"))


COMPOSE_GEOID_SQL = (f"SELECT reply_id, {pad('state_fips', 2)} || {pad('county_fips', 3)} || {pad('tract', 6)} AS fips_11, "
                     f"{pad('state_fips', 2)} || {pad('county_fips', 3)} || {pad('tract', 6)} || {pad('block', 4)} AS fips_15 "
                     f"FROM {DECODED}")


def filter_retryable(spark: SparkSession, tables: str) -> DataFrame:
    """Replies whose status is No_Match or Tie."""
    d = _decoded(spark, tables)
    return d.filter(is_retryable(F.col("match_status"))).select("reply_id", "unique_id", "match_status")


FILTER_RETRYABLE_SQL = f"SELECT reply_id, unique_id, match_status FROM {DECODED} WHERE match_status IN ('No_Match', 'Tie')"


def drop_rename_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Results without internal id and match type, address renamed for publishing."""
    d = publish.drop_rename(_decoded(spark, tables), ["unique_id", "match_type", "no_such_column"],
                            {"input_address": "input_street_address", "no_such_name": "x"})
    return d.select("reply_id", "input_street_address", "match_status", "matched_address", "coordinates")


DROP_RENAME_COLUMNS_SQL = (f"SELECT reply_id, input_address AS input_street_address, match_status, matched_address, "
                           f"coordinates FROM {DECODED}")


def _status_or_null(spark: SparkSession, tables: str) -> DataFrame:
    r = read_table(spark, tables, "geocoder_replies")
    return r.select("reply_id", F.get(csv_fields(F.col("line")), 2).alias("match_status"))


def status_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Reply lines per status, most frequent first."""
    return metrics.status_counts(_status_or_null(spark, tables))


STATUS_COUNTS_SQL = (f"SELECT match_status, count(*) AS rows FROM (SELECT {FIELDS}[3] AS match_status "
                     f"FROM geocoder_replies) WHERE match_status IS NOT NULL GROUP BY 1 ORDER BY rows DESC, match_status")


def match_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Matched reply lines against all lines, as a percentage."""
    return metrics.match_rate(_status_or_null(spark, tables))


MATCH_RATE_SQL = (f"SELECT matched, total, CASE WHEN total = 0 THEN 0.0 ELSE round(100.0 * matched / total, 2) END "
                  f"AS percent FROM (SELECT count(*) FILTER (WHERE match_status IN {MATCHED}) AS matched, "
                  f"count(*) AS total FROM {DECODED})")


def union_result_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Reply batches as f1..fk columns of differing widths, combined by name.

    A field is null past the end of its line, and so is a column that a whole
    batch lacks; each line can be laid out by itself, without a shuffle.
    """
    r = read_table(spark, tables, "geocoder_replies").select("reply_id", "batch_id",
                                                             csv_fields(F.col("line")).alias("f"))
    return r.select("reply_id", "batch_id", *[F.get(F.col("f"), i).alias(f"f{i + 1}") for i in range(12)])


UNION_RESULT_BATCHES_SQL = (f"SELECT reply_id, batch_id, " + ", ".join(f"f[{i}] AS f{i}" for i in range(1, 13))
                            + f" FROM (SELECT reply_id, batch_id, {FIELDS} AS f FROM geocoder_replies)")


def render_repair_prompt(spark: SparkSession, tables: str) -> DataFrame:
    """One correction request per distinct failed input address."""
    d = _decoded(spark, tables).filter(is_retryable(F.col("match_status")))
    g = d.groupBy("input_address").agg(F.count("*").alias("requests"))
    return g.select("input_address", "requests", render_prompt(F.col("input_address")).alias("prompt"))


RENDER_REPAIR_PROMPT_SQL = (
    "SELECT input_address, count(*) AS requests, 'Correct this United States postal address so a geocoder can "
    "match it:' || chr(10) || '\"' || input_address || '\"' || chr(10) || 'Answer with a single JSON object with "
    "exactly the keys \"street\", \"city\", \"state\" and \"zip\". Use an empty string \"\" for any part you "
    "cannot determine, and write nothing outside the JSON object.' || chr(10) AS prompt "
    f"FROM {DECODED} WHERE match_status IN ('No_Match', 'Tie') GROUP BY input_address")


def join_results_to_source(spark: SparkSession, tables: str) -> DataFrame:
    """Reply lines paired with the intake rows they answer."""
    d = _decoded(spark, tables).select("reply_id", whole_number(F.col("unique_id")).alias("intake_id"), "match_status")
    src = read_table(spark, tables, "intake_records").select("intake_id", "row_in_file")
    return d.filter(F.col("intake_id").isNotNull()).join(src, "intake_id").select(
        "reply_id", "intake_id", "row_in_file", "match_status")


JOIN_RESULTS_TO_SOURCE_SQL = (f"SELECT d.reply_id, i.intake_id, i.row_in_file, d.match_status FROM "
                              f"(SELECT reply_id, match_status, {sql_whole('unique_id')} AS id FROM {DECODED}) d "
                              f"JOIN intake_records i ON i.intake_id = d.id")


def match_rate_by_file(spark: SparkSession, tables: str) -> DataFrame:
    """Match rate of each landed intake file from its rows' replies."""
    d = _decoded(spark, tables).select("reply_id", whole_number(F.col("unique_id")).alias("intake_id"), "match_status")
    files = read_table(spark, tables, "intake_records").select("intake_id", "source_file").distinct()
    pairs = d.filter(F.col("intake_id").isNotNull()).join(files, "intake_id")
    return metrics.match_rate_by(pairs, "source_file")


MATCH_RATE_BY_FILE_SQL = (f"SELECT source_file, matched, total, round(100.0 * matched / total, 2) AS percent FROM "
                          f"(SELECT source_file, count(*) FILTER (WHERE match_status IN {MATCHED}) AS matched, "
                          f"count(*) AS total FROM (SELECT DISTINCT d.reply_id, f.intake_id, f.source_file, d.match_status "
                          f"FROM (SELECT reply_id, match_status, {sql_whole('unique_id')} AS id FROM {DECODED}) d "
                          f"JOIN (SELECT DISTINCT intake_id, source_file FROM intake_records) f ON f.intake_id = d.id) "
                          f"GROUP BY source_file)")


def attach_repair_tier(spark: SparkSession, tables: str) -> DataFrame:
    """Retryable replies with the tier of their request's latest correction."""
    d = _decoded(spark, tables).select("reply_id", whole_number(F.col("unique_id")).alias("request_id"),
                                       "match_status")
    out = attach_tier(d, read_table(spark, tables, "repair_replies"))
    return out.select("reply_id", "request_id", "tier", "replies")


ATTACH_REPAIR_TIER_SQL = (f"SELECT d.reply_id, d.request_id, l.tier, coalesce(l.n, 0) AS replies FROM "
                          f"(SELECT reply_id, {sql_whole('unique_id')} AS request_id FROM {DECODED} "
                          f"WHERE match_status IN ('No_Match', 'Tie')) d LEFT JOIN "
                          f"(SELECT request_id, arg_max(tier, (replied_at, reply_id)) AS tier, count(*) AS n "
                          f"FROM repair_replies GROUP BY request_id) l ON l.request_id = d.request_id")


def publish_final_results(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded replies finalized into published demographics rows.

    The published table is written to a fresh folder under the shared root,
    and the written copy is returned; the match rate of the run, counted
    while the replies stream through that write, is logged.
    """
    d, seen = metrics.observe_match_rate(_decoded(spark, tables))
    src = read_table(spark, tables, "intake_records")
    final = publish.finalize(d, src, "demographics", PUBLISH_DATE)
    out = new_work_dir(spark, "published")
    final.write.mode("errorifexists").parquet(out)
    written = spark.read.parquet(out)
    rate = metrics.observed_rate(seen)
    log.info("published %s of %s replies (%s%%) to %s", rate["matched"], rate["total"], rate["percent"], out)
    return written


PUBLISH_FINAL_RESULTS_SQL = (
    f"SELECT 'demographics' AS dataset, i.intake_id, i.source_file, i.row_in_file, i.ADDRESS, i.CITY, i.STATE, i.ZIP, "
    f"i.dateingested, DATE '2025-01-15' AS dategeocoded, i.patient_ref, i.phone, i.notes, i.landed_at, "
    f"d.input_address, d.match_status, d.matched_address, d.coordinates, d.tiger_line_id, d.side, "
    f"{pad('d.state_fips', 2)} AS state_fips, {pad('d.county_fips', 3)} AS county_fips, {pad('d.tract', 6)} AS tract, "
    f"{pad('d.block', 4)} AS block, {pad('d.state_fips', 2)} || {pad('d.county_fips', 3)} || {pad('d.tract', 6)} AS fips_11, "
    f"{pad('d.state_fips', 2)} || {pad('d.county_fips', 3)} || {pad('d.tract', 6)} || {pad('d.block', 4)} AS fips_15 "
    f"FROM (SELECT *, {sql_whole('unique_id')} AS id FROM {DECODED}) d JOIN intake_records i ON i.intake_id = d.id "
    f"WHERE d.match_status IN {MATCHED}")
