"""Jobs over uploaded source files of all profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.operators import uploads
from geoenrich.operators.prepare import ADDRESS_FIELDS
from geoenrich.plans.geocoding import repaired_sql
from geoenrich.plans.intake import blank
from geoenrich.plans.sqlparts import has_text
from geoenrich.session import new_work_dir, read_table


def publish_batch(records: DataFrame, profiles: DataFrame, segments: DataFrame, root: str, batch_id: int,
                  **join_opts) -> DataFrame:
    """Geocode a batch of uploaded records and append the matches to the
    profiles' tables under ``root``. Files that can't be used are
    listed in ``root/unusable-files`` and match rates in ``root/match-rates``,
    a partition for each batch. Returns the results of all records that have a street.
    ``join_opts`` is the segment join strategy when the caller has decided it
    for all batches (``geocode.segment_join_options``)."""
    located = uploads.geocode_records(uploads.map_records(records, profiles), segments, **join_opts)
    results = located.filter(F.col("match_status").isNotNull())
    uploads.append_to_profile_tables(results, root, batch_id)
    for name, report in (("unusable-files", uploads.unusable_files(located)), ("match-rates", uploads.match_rates(results))):
        uploads.write_batch(report, f"{root}/{name}", batch_id)
    return results


def geocode_uploaded_files(spark: SparkSession, tables: str) -> DataFrame:
    """The published records of all uploaded files, each read under the
    headers of its own file; all profiles are geocoded together."""
    results = publish_batch(read_table(spark, tables, "source_uploads"), read_table(spark, tables, "source_profiles"),
                            read_table(spark, tables, "street_segments"), new_work_dir(spark, "uploads"), 0)
    return results.filter(F.col("match_status").startswith("Match")).select(
        "record_id", "dataset", "object_name", *ADDRESS_FIELDS, *uploads.PUBLISHED)


def _cell(header: str) -> str:
    return f"cells[nullif(list_position(headers, {header}), 0)]"


#: Mapped records with a street; of records with one id the first upload counts.
_REQUESTS = f"""SELECT * FROM (
  SELECT record_id AS rn, dataset_label, object_name, {blank(_cell('street_col'))} AS street, {blank(_cell('city_col'))} AS city,
    CASE WHEN force_state THEN 'MI' ELSE {blank(_cell('state_col'))} END AS state, {blank(_cell('zip_col'))} AS zip
  FROM (SELECT * FROM source_uploads QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY uploaded_at, object_name, row_in_file) = 1)
  JOIN (SELECT DISTINCT * FROM source_profiles) USING (profile)
  WHERE list_position(headers, street_col) > 0 AND list_position(headers, city_col) > 0 AND list_position(headers, zip_col) > 0
    AND (force_state OR list_position(headers, state_col) > 0)) WHERE {has_text('street')}"""

GEOCODE_UPLOADED_FILES_SQL = f"""
SELECT rn, dataset_label, object_name, street, city, state, zip, match_status, line_id, side, lon, lat, geoid
FROM ({_REQUESTS}) JOIN ({repaired_sql(_REQUESTS)}) USING (rn) WHERE starts_with(match_status, 'Match')
"""
