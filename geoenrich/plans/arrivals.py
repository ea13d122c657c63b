"""Jobs over upload notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.session import read_table
from geoenrich.streaming.arrivals import route_profile


def route_by_filename(spark: SparkSession, tables: str) -> DataFrame:
    """The source profile chosen for each uploaded object, or null (skipped)."""
    e = read_table(spark, tables, "file_events")
    return e.select("event_id", "name", route_profile(F.col("name")).alias("profile"))


ROUTE_BY_FILENAME_SQL = ("SELECT event_id, name, CASE WHEN contains(lower(split_part(name, '/', -1)), 'patient') AND "
                         "contains(lower(split_part(name, '/', -1)), 'demographics') THEN 'demographics' "
                         "WHEN contains(lower(split_part(name, '/', -1)), 'van') THEN 'van' END AS profile FROM file_events")
