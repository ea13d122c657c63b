"""Removal of long passages that stand in an earlier document, word for word.

A window is ``WINDOW`` neighbouring words. The words of all texts form a de
Bruijn graph whose edges are runs of ``EDGE`` words; of each window, the run
with the smallest hash is its anchor, so equal windows have equal anchors
and only about one run in eighteen is kept.

1. Anchors are grouped by hash over all documents; those of a single
   document are dropped.
2. Neighbouring windows with one anchor form a path. Where all occurrences of
   an anchor lie in the same path, it does not branch, and the path's first
   document holds for all of its windows at once. Where paths differ, each
   distinct path is split into windows and the first document of each window
   is found by a join.
3. Paths are joined back to where they stand (document and word), and the
   windows that an earlier document has as well become spans to remove.

Windows are compared by two independent 64-bit hashes, of the anchor and of
the whole window.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from geoenrich.llm.staging import key_filter, may_have
from geoenrich.llm.textbatch import Words, map_text, mix, range_hashes, repeat_ranges, split_words, utf8, windows
from geoenrich.session import write_stage

WINDOW = 50
EDGE = 16

RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string"


def paths(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every run of windows with one anchor: first window, number of windows, anchor's and path's hash."""
    starts, _ = windows(words, WINDOW)
    if not len(starts):
        none = np.zeros(0, np.uint64)
        return starts, starts, none, none
    at = np.arange(len(words.hashes) - EDGE + 1)
    edges = range_hashes(words.hashes, at, at + EDGE)
    least, where, covered = edges, at, 1
    wanted = WINDOW - EDGE + 1
    while covered < wanted:  # the leftmost smallest edge among twice as many, up to those of a window
        step = min(covered, wanted - covered)
        later = least[step:] < least[:-step]
        least, where = np.where(later, least[step:], least[:-step]), np.where(later, where[step:], where[:-step])
        covered += step
    anchor = where[starts]
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)])
    first, counts = starts[new], np.diff(np.r_[new, len(starts)])
    anchor = anchor[new]
    path = mix(range_hashes(words.hashes, first, first + counts + WINDOW - 1) + (anchor - first).astype(np.uint64))
    return first, counts, edges[anchor], path


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Rows ``(at, first_word, windows)``: which windows from ``first_word`` on an earlier document has.

    ``docs`` has ``doc_id``, ``text`` and a row hash ``at``. Bit ``i`` of
    ``windows`` stands for the window that starts ``i`` words later.
    """
    def anchors(batch: pa.RecordBatch) -> dict:
        words = split_words(*utf8(batch.column("text")))
        first, _, anchor, path = paths(words)
        row = np.searchsorted(words.rows, first, side="right") - 1
        return {"anchor": _signed(anchor), "path": _signed(path), "doc_id": batch.column("doc_id").take(pa.array(row))}

    found = map_text(docs.select("doc_id", "text"), "text", "anchor long, path long, doc_id long", anchors)
    found = found.groupBy("anchor").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"),
                                        (F.min("path") != F.max("path")).alias("branches"))
    shared = write_stage(found.where("first_doc < last_doc").drop("last_doc"), "anchors")
    keys = docs.sparkSession.sparkContext.broadcast(key_filter(shared.select("anchor")))

    def occurrences(batch: pa.RecordBatch) -> dict:
        words = split_words(*utf8(batch.column("text")))
        found = paths(words)
        keep = may_have(keys.value, found[2])
        first, counts, anchor, path = (x[keep] for x in found)
        row = pa.array(np.searchsorted(words.rows, first, side="right") - 1)
        starts = repeat_ranges(first, counts)
        hashes = _signed(range_hashes(words.hashes, starts, starts + WINDOW))
        offsets = pa.array(np.r_[0, np.cumsum(counts)], pa.int32())
        return {"anchor": _signed(anchor), "path": _signed(path), "doc_id": batch.column("doc_id").take(row),
                "at": batch.column("at").take(row), "first_word": pa.array(first - words.rows[row.to_numpy()]),
                "hashes": pa.ListArray.from_arrays(offsets, hashes)}

    stand = map_text(docs.select("doc_id", "at", "text"), "text", "anchor long, path long, doc_id long, at long, "
                     "first_word long, hashes array<long>", occurrences)
    stand = write_stage(stand.join(shared, "anchor"), "occurrences")
    whole = stand.where("not branches and first_doc < doc_id").select(
        "at", "first_word", F.expr("shiftleft(1L, size(hashes)) - 1").alias("windows"))

    # Distinct paths through branching anchors, split into windows.
    branching = stand.where("branches").groupBy("anchor", "path").agg(
        F.min("doc_id").alias("doc_id"), F.first("hashes").alias("hashes"))
    single = write_stage(branching.select("anchor", "path", "doc_id", F.posexplode("hashes").alias("place", "hash")),
                         "windows")
    first = single.groupBy("anchor", "hash").agg(F.min("doc_id").alias("first_doc"))
    firsts = single.join(first, ["anchor", "hash"]).groupBy("anchor", "path").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "first_doc"))), lambda x: x["first_doc"]).alias("firsts"))
    firsts = write_stage(firsts, "paths")
    parts = stand.where("branches").select("anchor", "path", "doc_id", "at", "first_word").join(firsts, ["anchor", "path"])
    parts = parts.select("at", "first_word", F.expr(
        "aggregate(firsts, struct(0L as bits, 0 as i), (s, d) -> struct("
        "s.bits | if(coalesce(d < doc_id, false), shiftleft(1L, s.i), 0L) as bits, s.i + 1 as i), s -> s.bits)").alias("windows"))
    return whole.unionAll(parts.where("windows <> 0"))


def drop_repeated(text: bytes, spans: list[dict]) -> tuple[list[bytes], int]:
    """The words that stay, and how many there were."""
    words = text.split()
    stays = np.ones(len(words), bool)
    for span in spans:
        bits, at = span["windows"], span["first_word"]
        while bits:
            low = (bits & -bits).bit_length() - 1
            run = ((bits >> low) + 1 & -((bits >> low) + 1)).bit_length() - 1
            stays[at + low:at + low + run + WINDOW - 1] = False
            bits = bits >> low + run << low + run
    return [w for w, stay in zip(words, stays) if stay] if spans else words, len(words)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: its words, how many are removed, and a digest of those kept.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored. A word
    is removed where a window that covers it also starts in a document with a
    smaller id; windows are judged on the input. Words are separated by ASCII
    white space; null texts have none. Repeated rows and rows of one id do
    not count as earlier, and rows without id neither lose nor claim words.
    ``kept_sha256`` is of the kept words, joined by single spaces.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("at", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(docs).groupBy("at").agg(F.collect_set(F.struct("first_word", "windows")).alias("spans"))
    spans = write_stage(spans, "spans")
    changed = docs.sparkSession.sparkContext.broadcast(key_filter(spans.select("at")))

    def digest(batch: pa.RecordBatch) -> dict:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        spans = batch.column("spans").to_pylist() if "spans" in batch.schema.names else [None] * len(texts)
        kept = [drop_repeated(t, s or []) for t, s in zip(texts, spans)]
        return {"doc_id": batch.column("doc_id"), "n_words": pa.array([n for _, n in kept], pa.int64()),
                "n_removed": pa.array([n - len(words) for words, n in kept], pa.int64()),
                "kept_sha256": pa.array([hashlib.sha256(b" ".join(words)).hexdigest() for words, _ in kept], pa.string())}

    def select(wanted: bool):
        def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            maybe = may_have(changed.value, batch.column("at").to_numpy().view(np.uint64))
            part = batch.filter(pa.array(maybe == wanted))
            return part if wanted else digest(part)
        return rows

    # Only documents that may lose words are shuffled to meet their spans.
    whole = map_text(docs, "text", RESULT, select(False))
    cut = map_text(docs, "text", docs.schema, select(True)).join(spans, "at", "left")
    return whole.unionAll(map_text(cut, "text", RESULT, digest))
