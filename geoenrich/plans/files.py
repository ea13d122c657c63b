"""Jobs that write and read files: text CSV round trips and the archive sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoenrich.session import new_work_dir, read_table
from geoenrich.sources import files


def csv_roundtrip_strings(spark: SparkSession, tables: str) -> DataFrame:
    """Intake rows written as a headed CSV folder and read back as text."""
    intake = read_table(spark, tables, "intake_records")
    out = new_work_dir(spark, "intake-csv")
    files.write_csv(files.as_text(intake), out)
    return files.read_csv_text(spark, out)


def csv_sink(spark: SparkSession, tables: str) -> DataFrame:
    """The published archive written as a headed CSV folder and read back."""
    archive = read_table(spark, tables, "geocoded_archive")
    out = new_work_dir(spark, "archive-csv")
    files.write_csv(files.as_text(archive), out)
    return files.read_csv_text(spark, out, tokens=())


def _text(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} IN ('NA', 'N/A', 'null', 'None', 'nan', 'NULL', '#N/A') THEN '' ELSE {c} END"


CSV_ROUNDTRIP_STRINGS_SQL = (
    "SELECT CAST(intake_id AS VARCHAR) AS intake_id, " + ", ".join(
        f"{_text(c)} AS {c}" for c in ("source_file",)) + ", CAST(row_in_file AS VARCHAR) AS row_in_file, "
    + ", ".join(f"{_text(c)} AS {c}" for c in ("ADDRESS", "CITY", "STATE", "ZIP", "dateingested", "patient_ref",
                                               "dataset", "phone", "notes"))
    + ", strftime(landed_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS landed_at FROM intake_records")

CSV_SINK_SQL = (
    "SELECT CAST(archive_id AS VARCHAR) AS archive_id, " + ", ".join(
        f"coalesce({c}, '') AS {c}" for c in ("dataset", "street", "city", "state", "zip", "dateingested",
                                               "match_status", "matched_address", "coordinates", "tiger_line_id",
                                               "side", "state_fips", "county_fips", "tract", "block", "fips_11",
                                               "fips_15"))
    + ", strftime(dategeocoded, '%Y-%m-%d') AS dategeocoded FROM geocoded_archive")
