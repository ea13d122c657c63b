"""Finalizing geocoder results into the published table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.coords import parse_point
from geoenrich.functions.fips import PART_WIDTHS, compose_block, compose_tract, missing_state_code, pad_part
from geoenrich.functions.replies import decode_reply_columns, is_matched, whole_number
from geoenrich.operators.geography import locate_points

CORRECTED_STATUSES = ("Match (AI Corrected - Flash)", "Match (AI Corrected - Pro)")


def decode_replies(replies: DataFrame, line_col: str = "line", keep: list[str] = ("reply_id", "batch_id")) -> DataFrame:
    """Raw reply lines to the twelve result fields (absent fields are '')."""
    return replies.select(*keep, *decode_reply_columns(F.col(line_col)))


def normalize_fips(results: DataFrame) -> DataFrame:
    """Pad the four FIPS parts and add ``fips_11`` and ``fips_15``."""
    out = results.withColumns({name: pad_part(F.col(name), width) for name, width in PART_WIDTHS.items()})
    return out.withColumns({
        "fips_11": compose_tract(F.col("state_fips"), F.col("county_fips"), F.col("tract")),
        "fips_15": compose_block(F.col("state_fips"), F.col("county_fips"), F.col("tract"), F.col("block")),
    })


def drop_rename(df: DataFrame, drop: list[str], rename: dict[str, str]) -> DataFrame:
    """Drop and rename columns; names that do not exist are ignored."""
    out = df.drop(*[c for c in drop if c in df.columns])
    return out.withColumnsRenamed({k: v for k, v in rename.items() if k in out.columns})


def move_column_after(df: DataFrame, column: str, anchor: str) -> DataFrame:
    """Move ``column`` directly behind ``anchor``; unchanged if either is absent."""
    if column not in df.columns or anchor not in df.columns or column == anchor:
        return df
    order = [c for c in df.columns if c != column]
    i = order.index(anchor)
    order.insert(i + 1, column)
    return df.select(*[F.col(f"`{c}`") for c in order])


def stamp(df: DataFrame, label: str | Column, run_date: dt.date | None = None) -> DataFrame:
    """Put ``dataset = label`` first (replacing any existing column) and
    ``dategeocoded`` right after ``dateingested`` (last if that is absent).
    Without ``run_date`` the current date is used."""
    date = F.lit(run_date).cast("date") if run_date is not None else F.current_date()
    rest = [c for c in df.columns if c not in ("dataset", "dategeocoded")]
    cols = [F.lit(label).cast("string").alias("dataset")]
    placed = False
    for c in rest:
        cols.append(F.col(f"`{c}`"))
        if c == "dateingested":
            cols.append(date.alias("dategeocoded"))
            placed = True
    if not placed:
        cols.append(date.alias("dategeocoded"))
    return df.select(*cols)


def finalize(results: DataFrame, source: DataFrame, label: str, run_date: dt.date | None,
             source_key: str = "intake_id", blocks: DataFrame | None = None) -> DataFrame:
    """Decoded results to published rows: pad codes, compose GEOIDs, join to
    the source rows on the integer id, keep matches and stamp label and date.

    With ``blocks``, corrected matches whose state code is missing first get
    their codes from the block containing their coordinates. The source's own
    ``dataset`` column is replaced by the label; the result loses its
    ``unique_id`` and ``match_type``.
    """
    r = normalize_fips(results).withColumn("_key", whole_number(F.col("unique_id")))
    r = r.filter(is_matched(F.col("match_status")) & F.col("_key").isNotNull())
    if blocks is not None:
        need = backfill_candidates(r, "_key")
        r = backfill_fips(r, locate_points(need, blocks, "_key").filter(F.col("geoid").isNotNull()), "_key")
        r = r.drop("backfilled")
    r = drop_rename(r, ["unique_id", "match_type", "reply_id", "batch_id"], {})
    src = source.drop("dataset")
    j = src.join(r.withColumnRenamed("_key", source_key), source_key, "inner")
    return stamp(j, label, run_date)


def needs_backfill(status: Column, state_fips: Column) -> Column:
    """Corrected matches whose state code is missing."""
    return status.isin(*CORRECTED_STATUSES) & missing_state_code(state_fips)


def backfill_fips(archive: DataFrame, located: DataFrame, key: str = "archive_id") -> DataFrame:
    """Fill the FIPS parts and both codes of rows needing backfill from the
    block found for their coordinates; all other rows are unchanged.

    ``located`` holds ``key`` and ``geoid`` for the rows that were looked up.
    """
    j = archive.join(located.select(key, F.col("geoid").alias("_found")), key, "left")
    hit = F.col("_found").isNotNull() & (F.length("_found") == 15)
    parts = {"state_fips": (1, 2), "county_fips": (3, 3), "tract": (6, 6), "block": (12, 4),
             "fips_11": (1, 11), "fips_15": (1, 15)}
    out = j.withColumns({c: F.when(hit, F.substring("_found", s, n)).otherwise(F.col(c))
                         for c, (s, n) in parts.items()})
    return out.withColumn("backfilled", hit).drop("_found")


def backfill_candidates(archive: DataFrame, key: str = "archive_id") -> DataFrame:
    """Rows needing backfill whose coordinates parse, as (key, lon, lat)."""
    pt = parse_point(F.col("coordinates"))
    need = archive.filter(needs_backfill(F.col("match_status"), F.col("state_fips")))
    return need.select(key, pt["lon"].alias("lon"), pt["lat"].alias("lat")).filter(F.col("lon").isNotNull())
