"""Uploaded source files, each record under the headers of its own file.

A record holds its file's headers and its cells, position by position. Which
cells are street, city, state and ZIP follows from the headers that the
record's profile names, so files of one profile may order their columns as
they like and later files may bring further ones. Records that can't be
mapped are set aside with the reason; they never stop a run.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.functions.replies import is_retryable
from geoenrich.functions.text import blank_missing_tokens, has_text
from geoenrich.operators import geocode as gc
from geoenrich.operators import metrics, repair
from geoenrich.operators.prepare import ADDRESS_FIELDS, one_row_per_key
from geoenrich.session import materialize

PUBLISHED = ("match_status", "line_id", "side", "lon", "lat", "geoid")
LOCATION = ("record_id", "object_name", "dataset", *PUBLISHED)


def cell(header: Column) -> Column:
    """The record's cell under a header (exact text; the first of equal ones),
    null if there is none."""
    return F.get("cells", F.array_position("headers", header) - 1)


def map_records(uploads: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each record once, with ``dataset``, the four address fields as its
    profile maps them, and ``problem``: why it can't be mapped, else null.

    ``profiles`` is the configuration table, a few rows. Of records that share
    a ``record_id`` the first upload counts.
    """
    records = one_row_per_key(uploads, "record_id", ["uploaded_at", "object_name", "row_in_file"])
    j = records.join(F.broadcast(profiles), "profile", "left")
    needed = F.array("street_col", "city_col", F.when(~F.col("force_state"), F.col("state_col")), "zip_col")
    missing = F.filter(needed, lambda c: c.isNotNull() & (F.array_position("headers", c) == 0))
    problem = F.when(F.col("dataset_label").isNull(), "unknown profile").when(
        F.size(missing) > 0, F.concat(F.lit("no column "), F.array_join(missing, ", ")))
    state = F.when(F.col("force_state"), "MI").otherwise(cell(F.col("state_col")))
    values = (cell(F.col("street_col")), cell(F.col("city_col")), state, cell(F.col("zip_col")))
    return j.select(*[F.col(c) for c in records.columns], F.col("dataset_label").alias("dataset"), problem.alias("problem"),
                    *[blank_missing_tokens(v).alias(name) for name, v in zip(ADDRESS_FIELDS, values)])


def unusable_files(mapped: DataFrame) -> DataFrame:
    """Files with records that can't be mapped: the reason and how many."""
    return mapped.filter(F.col("problem").isNotNull()).groupBy("object_name", "profile", "problem").agg(
        F.count("*").alias("records"))


def geocode_records(mapped: DataFrame, segments: DataFrame, **join_opts) -> DataFrame:
    """The records of ``mapped`` with status and location after geocoding and
    the tiers ``Rules`` and ``Fuzzy``; both are null for records that can't be
    mapped or have no street. Records of all profiles share each pass, and
    keep their headers and cells, so that nothing is joined to publish them.
    """
    opts = {**(join_opts or gc.segment_join_options(segments)), "details": PUBLISHED[1:]}
    usable = F.col("problem").isNull() & has_text(F.col("street"))
    rows = mapped.select("record_id", "profile", "object_name", "headers", "cells", "dataset", "problem",
                         F.when(usable, F.col("street")).alias("street"), "city", "state", "zip")
    located = gc.locate_rows(rows, ["record_id"], segments, in_order=True, **opts)
    status = F.when(F.col("street").isNotNull(), F.col("match_status"))
    first = materialize(located.withColumns({"match_status": status, "rid": F.monotonically_increasing_id()}))
    retry = F.coalesce(is_retryable(F.col("match_status")), F.lit(False))
    failed = first.filter(retry)
    proposals = repair.computed_proposals(failed.select("rid", *ADDRESS_FIELDS), segments, "rid")
    repaired = materialize(repair.repair_in_turn(failed, proposals, segments, ("Rules", "Fuzzy"), keep=rows.columns, **opts))
    return first.filter(~retry).select(*rows.columns, *PUBLISHED).unionByName(repaired.select(*rows.columns, *PUBLISHED))


def match_rates(results: DataFrame) -> DataFrame:
    """Matched records, all records and their rate in percent for each profile."""
    g = results.groupBy("profile").agg(F.count_if(F.col("match_status").startswith("Match")).alias("matched"),
                                       F.count("*").alias("total"))
    return g.withColumn("rate", metrics.percent(F.col("matched"), F.col("total")))


def column_names(headers: list[str], taken: list[str]) -> dict[str, str]:
    """A column name for each header: the header itself, numbered where
    another column has the same name but for case."""
    used, names = {t.lower() for t in taken}, {}
    for header in headers:
        name, n = header, 2
        while name.lower() in used:
            name, n = f"{header}_{n}", n + 1
        used.add(name.lower())
        names[header] = name
    return names


LOCATION_SCHEMA = ("record_id bigint, object_name string, dataset string, match_status string, line_id bigint, side string, "
                   "lon double, lat double, geoid string")


def known_columns(spark: SparkSession, root: str) -> dict[str, dict[str, str]]:
    """For each profile with a table under ``root``, its headers and the
    column that holds each. A few names for each profile, kept beside the
    tables, so that no reader has to merge the schemas of all their files."""
    columns: dict[str, dict[str, str]] = {}
    try:
        rows = spark.read.schema("profile string, header string, name string").parquet(f"{root}/columns").select("profile", "header", "name").distinct().collect()
    except AnalysisException:
        return {}
    for profile, header, name in sorted(rows):
        columns.setdefault(profile, {})[header] = name
    return columns


def append_to_profile_tables(results: DataFrame, root: str, batch_id: int) -> None:
    """Append the matched records of ``results`` (see ``geocode_records``) to
    one table for each profile, at ``root/tables/<profile>``: all columns of
    their files and the location.

    A header that a table lacks becomes a column of it, null in earlier rows.
    Each batch has a partition of its own, so a repeated batch writes the same
    rows in place, and records that earlier batches published are passed over.
    """
    spark = results.sparkSession
    rows = results.filter(F.col("match_status").startswith("Match") & F.col("record_id").isNotNull())
    headers = rows.select("profile", F.explode("headers").alias("header")).filter("header IS NOT NULL").distinct()
    found: dict[str, set[str]] = {}
    for profile, header in headers.collect():
        found.setdefault(profile, set()).add(header)
    columns = known_columns(spark, root)
    new = []
    for profile, seen in found.items():
        have = columns.setdefault(profile, {})
        names = column_names(sorted(seen - have.keys()), [*LOCATION, "batch_id", *have.values()])
        new += [(profile, header, name) for header, name in names.items()]
        have |= names
    if new:  # before the rows: a column without values does no harm
        write_batch(spark.createDataFrame(new, "profile string, header string, name string"), f"{root}/columns", batch_id)
    for profile in sorted(found):
        own = rows.filter(F.col("profile") == profile)
        table = read_profile_table(spark, root, profile, {})
        if table is not None:
            own = own.join(table.filter(F.col("batch_id") != batch_id).select("record_id"), "record_id", "left_anti")
        values = [cell(F.lit(header)).alias(name) for header, name in columns[profile].items()]
        write_batch(own.select(*LOCATION, *values), f"{root}/tables/{profile}", batch_id)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write rows as the partition of their batch, in place of those of an earlier try."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id").parquet(path))


def read_profile_table(spark: SparkSession, root: str, profile: str, columns: dict[str, str]) -> DataFrame | None:
    """The table of one profile with the location and the given source
    ``columns`` (see ``known_columns``); None before its first record."""
    schema = ", ".join([LOCATION_SCHEMA, *("`" + name.replace("`", "``") + "` string" for name in columns.values()), "batch_id int"])
    try:
        return spark.read.schema(schema).parquet(f"{root}/tables/{profile}")
    except AnalysisException:
        return None


def published_cells(spark: SparkSession, root: str) -> DataFrame:
    """All source columns of all profile tables in long form: ``profile``,
    ``record_id``, ``column_name`` (the header) and ``value``, nulls included."""
    out = spark.createDataFrame([], "profile string, record_id bigint, column_name string, value string")
    for profile, columns in known_columns(spark, root).items():
        cells = F.array(*[F.struct(F.lit(header).alias("column_name"), F.col("`" + name.replace("`", "``") + "`").alias("value"))
                          for header, name in columns.items()])
        out = out.unionAll(read_profile_table(spark, root, profile, columns).select(F.lit(profile), "record_id", F.inline(cells)))
    return out
