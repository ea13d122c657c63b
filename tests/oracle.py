"""Compare a Spark job with its DuckDB restatement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("intake_records", "file_events", "freeform_addresses", "place_listings", "street_segments",
          "census_blocks", "geo_centroids", "geocoder_replies", "repair_replies", "geocoded_archive",
          "source_profiles", "source_uploads")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def diff(spark_rows, sql_rows, limit=5):
    """Human-readable difference, or '' when equal."""
    if spark_rows == sql_rows:
        return ""
    a, b = set(spark_rows), set(sql_rows)
    only_a = [r for r in spark_rows if r not in b][:limit]
    only_b = [r for r in sql_rows if r not in a][:limit]
    return (f"spark {len(spark_rows)} rows, sql {len(sql_rows)} rows\n"
            f"only spark: {only_a}\nonly sql: {only_b}")
