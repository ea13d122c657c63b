"""File sources and sinks: headed CSV as text, typed CSV, multi-line repair,
folders of mixed files, and tables that grow columns or take upserts.

CSV files written here read back value for value: leading zeros, quotes,
commas, surrounding spaces, tabs and line breaks survive, and null and empty
both come back as ''.
"""

from __future__ import annotations

import io
import itertools
import os
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoenrich.functions.text import MISSING_TOKENS
from geoenrich.session import ship_package

# Reader options: quoted fields may span lines; doubled quotes escape a quote;
# values are never trimmed.
READ_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"',
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}

# Writer options matching the reader: doubled quotes, empty fields for null
# and empty strings, no trimming.
WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "emptyValue": "", "nullValue": "",
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "lineSep": "\n"}

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_TEXT = "yyyy-MM-dd"


def _norm(path: str) -> str:
    p = urlparse(path)
    return os.path.normpath(p.path if p.scheme in ("", "file") else path).rstrip("/")


def refuse_overwriting_input(df: DataFrame, target: str) -> None:
    """Raise when ``target`` is, or holds, a file ``df`` reads from."""
    t = _norm(target)
    for f in df.inputFiles():
        src = _norm(f)
        if src == t or src.startswith(t + "/") or t == os.path.dirname(src):
            raise ValueError(f"refusing to write {target}: the job reads from it")


def as_text(df: DataFrame, timestamp_format: str = TIMESTAMP_TEXT, date_format: str = DATE_TEXT) -> DataFrame:
    """Every column rendered as text; timestamps and dates in fixed formats."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, timestamp_format)
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, date_format)
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", **options) -> None:
    """Write a headed CSV folder, refusing to write over the input."""
    refuse_overwriting_input(df, path)
    df.write.options(**{**WRITE_OPTIONS, **options}).mode(mode).csv(path)


def read_csv_text(spark: SparkSession, path: str, tokens=MISSING_TOKENS) -> DataFrame:
    """A headed CSV folder with every column as text; missing cells and the
    whole-value missing tokens become ''."""
    raw = spark.read.options(**READ_OPTIONS).csv(path)
    return raw.select(*[F.when(F.col(f"`{c}`").isNull() | F.col(f"`{c}`").isin(*tokens), F.lit(""))
                        .otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns])


_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def read_csv_typed(spark: SparkSession, path: str, text_columns: list[str] = (),
                   timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """A headed CSV folder with inferred column types.

    Columns named in ``text_columns`` stay text. Every other column gets the
    narrowest type that reads all its non-empty values: bigint, else double,
    else timestamp, else text. Inference is one aggregation over all rows;
    empty cells are null.
    """
    raw = spark.read.options(**READ_OPTIONS).option("nullValue", "").csv(path)
    guess = [c for c in raw.columns if c not in text_columns]
    checks = []
    for c in guess:
        v = F.col(f"`{c}`")
        checks += [F.bool_and(v.isNull() | (v.rlike(_INTEGER) & v.try_cast("bigint").isNotNull())).alias(f"{c}\x00i"),
                   F.bool_and(v.isNull() | v.rlike(_DECIMAL)).alias(f"{c}\x00d"),
                   F.bool_and(v.isNull() | (v.rlike(_TIMESTAMP)
                                            & F.try_to_timestamp(v, F.lit(timestamp_format)).isNotNull())).alias(f"{c}\x00t")]
    reads_as = raw.agg(*checks).first() if checks else None
    cols = []
    for c in raw.columns:
        v = F.col(f"`{c}`")
        if c in guess and reads_as[f"{c}\x00i"]:
            v = v.try_cast("bigint")
        elif c in guess and reads_as[f"{c}\x00d"]:
            v = v.try_cast("double")
        elif c in guess and reads_as[f"{c}\x00t"]:
            v = F.try_to_timestamp(v, F.lit(timestamp_format))
        cols.append(v.alias(c))
    return raw.select(*cols)


def flatten_multiline_csv(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Rewrite a CSV so each record is on one line and every field is quoted.

    Line breaks inside values are deleted with nothing put in their place;
    spaces right after a delimiter are dropped (a value holding no delimiter,
    quote or line break was written unquoted, so its leading spaces sit right
    after the delimiter). Blank lines are dropped. Returns the written file
    read back.
    """
    if _norm(input_path) == _norm(output_path):
        raise ValueError("input and output paths must differ")
    raw = spark.read.options(**READ_OPTIONS).csv(input_path)
    fixed = []
    for c in raw.columns:
        v = F.coalesce(F.col(f"`{c}`"), F.lit(""))
        unquoted = ~v.rlike('[,"\r\n]')
        v = F.when(unquoted, F.regexp_replace(v, "^ +", "")).otherwise(v)
        fixed.append(F.regexp_replace(v, "\r\n|\r|\n", "").alias(c))
    write_csv(raw.select(*fixed), output_path, quoteAll="true")
    return read_csv_text(spark, output_path, tokens=())


# Namespace of the elements of a workbook sheet, and the rows decoded at a time.
SHEET_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
WORKBOOK_ROWS = 10_000


# Cell reference letters of a spreadsheet column, e.g. "AB" in "AB12".
def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _elements(book: zipfile.ZipFile, name: str, tag: str, parent: str) -> Iterator[ET.Element]:
    """The elements ``tag`` of a workbook part, read one by one and then forgotten."""
    with book.open(name) as part:
        for event, e in ET.iterparse(part, events=("start", "end")):
            if event == "start" and e.tag == SHEET_NS + parent:
                holder = e
            elif event == "end" and e.tag == SHEET_NS + tag:
                yield e
                holder.clear()


def _text(e: ET.Element) -> str:
    return "".join(t.text or "" for t in e.iter(f"{SHEET_NS}t"))


def _sheet_rows(content: bytes, sheet) -> Iterator[list[str | None]]:
    """Rows of one sheet of an .xlsx workbook as text (shared and inline
    strings), one at a time. Cells without text are null, as in a CSV file."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [_text(si) for si in _elements(z, "xl/sharedStrings.xml", "si", "sst")]
    sheets = ET.fromstring(z.read("xl/workbook.xml")).findall(f"{SHEET_NS}sheets/{SHEET_NS}sheet")
    if isinstance(sheet, int):
        chosen = sheets[sheet]
    elif sheet is None:
        chosen = sheets[0]
    else:
        chosen = next(s for s in sheets if s.get("name") == sheet)
    rid = chosen.get("{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels if r.get("Id") == rid).lstrip("/")
    for row in _elements(z, target if target.startswith("xl/") else "xl/" + target, "row", "sheetData"):
        cells: dict[int, str | None] = {}
        for c in row.findall(f"{SHEET_NS}c"):
            value = c.findtext(f"{SHEET_NS}v")
            if c.get("t") == "s":
                value = shared[int(value)]
            elif c.get("t") == "inlineStr":
                value = _text(c)
            cells[_column_index(c.get("r", "A"))] = value or None
        yield [cells.get(i) for i in range(max(cells, default=-1) + 1)]


def load_folder(spark: SparkSession, folder: str, sheet=None) -> DataFrame:
    """Every file of a folder read as text by its lower-cased extension.

    ``.csv`` and ``.txt`` files are headed delimited text; ``.xlsx`` files are
    decoded on the executors (one task per workbook) and ``sheet`` picks a
    sheet by name or 0-based index (default: the first). Other extensions
    raise. Missing cells are null whatever the format. Files are combined by
    column name; ``source_file`` names each row's file.

    Text files with the same first line, which holds the header, are read
    together, so the plan grows with the number of layouts, not of files.
    """
    listing = spark.read.format("binaryFile").load(folder).select("path")
    paths = [r["path"] for r in listing.collect()]
    by_ext: dict[str, list[str]] = {}
    for p in paths:
        ext = os.path.splitext(p)[1].lower()
        if ext not in (".csv", ".txt", ".xlsx"):
            raise ValueError(f"unsupported input extension {ext!r}: {p}")
        by_ext.setdefault(".csv" if ext == ".txt" else ext, []).append(p)
    parts = []
    # Spark gives paths URL-encoded, save for the plus sign.
    source = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    if by_ext.get(".csv"):
        lines = spark.read.text(by_ext[".csv"]).where("_metadata.file_block_start = 0").select(
            source.alias("path"), "value", F.monotonically_increasing_id().alias("place"))
        first = lines.groupBy("path").agg(F.min_by("value", "place").alias("header"))
        for _, same in first.groupBy("header").agg(F.collect_list("path")).orderBy("header").collect():
            rows = spark.read.options(**READ_OPTIONS).csv(same)
            parts.append(rows.select(*[F.col(f"`{c}`") for c in rows.columns], source.alias("source_file")))
    books = by_ext.get(".xlsx", [])
    if books:
        ship_package(spark)
        content = spark.read.format("binaryFile").load(books).select(source.alias("path"), "content")

        def decode(batches):
            import pandas as pd
            for b in batches:
                for path, data in zip(b["path"], b["content"]):
                    rows = _sheet_rows(bytes(data), sheet)
                    header = [h if h is not None else f"_c{i}" for i, h in enumerate(next(rows, []))]
                    while some := list(itertools.islice(rows, WORKBOOK_ROWS)):
                        recs = [dict(itertools.zip_longest(header, r[:len(header)])) for r in some]
                        yield pd.DataFrame({"source_file": [path] * len(recs), "cells": recs})

        cells = content.mapInPandas(decode, "source_file string, cells map<string,string>")
        keys = [r[0] for r in cells.select(F.explode(F.map_keys("cells"))).distinct().orderBy(F.col("col")).collect()]
        parts.append(cells.select(*[F.col("cells")[k].alias(k) for k in keys], "source_file"))
    if not parts:
        raise ValueError(f"no files in {folder}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def append_evolve(spark: SparkSession, df: DataFrame, table: str, location: str | None = None) -> None:
    """Append a batch to a catalog table, adding columns the batch brings.

    Empty batches are skipped. Columns are matched by name; a table column
    the batch lacks is null in its rows. A new table is created at
    ``location`` when given (an external table), else in the warehouse.
    """
    if df.isEmpty():
        return
    if not spark.catalog.tableExists(table):
        w = df.write.format("parquet")
        if location:
            w = w.option("path", location)
        w.saveAsTable(table)
        return
    have = {f.name: f for f in spark.table(table).schema.fields}
    new = [f for f in df.schema.fields if f.name not in have]
    if new:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
    target = spark.table(table).schema
    aligned = df.select(*[(F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                          for f in target.fields])
    aligned.write.insertInto(table)


def upsert_table(spark: SparkSession, table: str, batch: DataFrame, key: str, location: str) -> DataFrame:
    """Merge ``batch`` into an external Parquet table so each key appears once,
    the batch's row winning. Identical repeated batch rows count once, so
    applying the same batch twice gives the same table.

    The merged rows are written to ``location`` (a new folder) and the table
    is pointed at it, replacing the old contents for every later reader.
    """
    current = spark.table(table)
    incoming = batch.select(*current.columns).dropDuplicates()
    kept = current.join(incoming.select(key).distinct(), key, "left_anti")
    kept.unionByName(incoming).write.mode("errorifexists").parquet(location)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)
