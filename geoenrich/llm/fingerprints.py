"""Document fingerprints from locally consistent parsing.

A text is parsed into phrases level by level. Where a phrase ends depends
only on a few symbols around it: runs of one symbol become one, then
deterministic coin tossing (the lowest bit in which a symbol differs from
its left neighbour, repeated until labels are small) gives neighbours
different small labels, and local maxima of the labels end phrases. A
phrase's name is a hash of its content and is a symbol of the next level.
So equal passages are parsed alike but for their first and last few
phrases, wherever they stand, and share their names.

The fingerprint is a min-hash over the names of the upper levels: for each
of ``SLOTS`` groups of names, eight bits of the smallest. The share of
equal slots estimates how much of two texts' phrases they have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from geoenrich.llm.textbatch import code_points, prepare_workers, map_text, mix, range_hashes, slices

SLOTS = 128
#: Levels whose phrase names enter the fingerprint: about 10 and 30 characters a phrase, and longer.
FIRST_LEVEL, LEVELS = 2, 5


def _lowest_difference(labels: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Position and value of the lowest bit in which each label differs from its left neighbour."""
    differs = labels ^ left
    lowest = differs & (~differs + np.uint64(1))
    place = np.frexp(lowest.astype(np.float64))[1] - 1
    place[differs == 0] = 0
    bit = (labels >> place.astype(np.uint64)) & np.uint64(1)
    return (place.astype(np.uint64) << np.uint64(1)) | bit


def _phrases(symbols: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level: the names of the phrases and each row's range of them."""
    n = len(symbols)
    first = np.zeros(n + 1, bool)
    first[rows] = True
    new = first[:-1].copy()
    new[1:] |= symbols[1:] != symbols[:-1]
    starts = np.flatnonzero(new)
    lengths = np.diff(np.r_[starts, n]).astype(np.uint64)
    heads = symbols[starts]
    runs = np.where(lengths == 1, heads, mix(heads + lengths))
    first = first[:-1][starts]
    labels = runs
    for _ in range(4):  # 64 bits, then below 128, 14, 8 and 6
        left = np.r_[labels[:1], labels[:-1]]
        left[first] = ~labels[first]
        labels = _lowest_difference(labels, left)
    small = labels.astype(np.int8)
    before = np.r_[np.int8(-1), small[:-1]]
    after = np.r_[small[1:], np.int8(-1)]
    before[first] = -1
    after[:-1][first[1:]] = -1
    peak = (small > before) & (small >= after)
    begins = np.flatnonzero(peak | first)
    names = range_hashes(runs, begins, np.r_[begins[1:], len(runs)])
    return names, np.searchsorted(starts[begins], rows)


def fingerprint(column: pa.Array) -> np.ndarray:
    """A row of ``SLOTS`` bytes for every text; null counts as empty."""
    text, rows = code_points(column)
    n = len(column)
    lowest = np.full(n * SLOTS, ~np.uint64(0))
    names = mix(text.astype(np.uint64) + np.uint64(1))
    for level in range(1, LEVELS + 1):
        if not len(names):
            break
        names, rows = _phrases(names, rows)
        sizes = np.diff(rows)
        row = np.repeat(np.arange(n), sizes)
        # A text too short for the first level used gives the names it has.
        used = slice(None) if level >= FIRST_LEVEL else (sizes <= 12)[row]
        slot = row[used] * SLOTS + (names[used] % np.uint64(SLOTS)).astype(np.int64)
        np.minimum.at(lowest, slot, names[used])
    lowest = lowest.reshape(n, SLOTS)
    # An empty slot borrows from the nearest filled one to its right, marked by the distance.
    empty = lowest == ~np.uint64(0)
    some = np.flatnonzero(empty.any(1) & ~empty.all(1))
    if len(some):
        twice = np.concatenate([lowest[some], lowest[some]], 1)
        at = np.where(twice == ~np.uint64(0), 2 * SLOTS, np.arange(2 * SLOTS))
        at = np.minimum.accumulate(at[:, ::-1], 1)[:, ::-1][:, :SLOTS]
        far = (at - np.arange(SLOTS)).astype(np.uint64)
        lowest[some] = np.take_along_axis(twice, at, 1) + far * np.uint64(0x9E3779B97F4A7C15)
    return (mix(lowest) >> np.uint64(56)).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of both texts' phrases that they have in common, from 0 to 1.

    Equal slots, less those that agree by chance, estimate the overlap as a
    part of the union; the share of each text follows from it.
    """
    union = np.clip(((a == b).mean(1) - 1 / 256) / (1 - 1 / 256), 0, 1)
    return 2 * union / (1 + union)


def to_text(prints: np.ndarray) -> pa.Array:
    """Fingerprints as hexadecimal strings."""
    return pa.array([p.tobytes().hex() for p in prints], pa.string())


def add_fingerprint(docs: DataFrame, text: str = "text") -> DataFrame:
    """Append ``fingerprint`` to every row, replacing a column of this name."""
    rows = docs.drop("fingerprint").withColumn("fingerprint", F.lit("").cast("string"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("fingerprint", T.StringType())])

    def add(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], to_text(fingerprint(batch.column(text)))],
                                          names=batch.schema.names)

    return map_text(rows, text, schema, add)


def _in_order(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Rows ``(id, text, bucket, guest)``, each partition holding whole ranges of ids in order.

    A range is followed by a guest, the first row of the next range (after
    the last range: of the first), so every row meets its successor without
    one task holding all rows. Range bounds are quantiles of the ids, as
    many as there are shuffle partitions.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    quantiles = rows.approxQuantile("id", [i / buckets for i in range(buckets)], 0.2 / buckets)
    bounds = F.array(*[F.lit(int(b)) for b in sorted(set(quantiles))]).cast("array<long>")
    place = F.size(F.filter(bounds, lambda b: b <= F.col("id")))
    rows = rows.withColumn("bucket", F.when(F.col("id").isNull(), -1).otherwise(place))
    firsts = sorted((r["bucket"], r["id"]) for r in rows.groupBy("bucket").agg(
        F.coalesce(F.min("id"), F.lit(0)).alias("id")).collect())
    host = F.lit(None).cast("int")
    for (_, before), (bucket, first) in zip([(0, b) for b, _ in firsts[-1:] + firsts[:-1]], firsts):
        host = F.when((F.col("bucket") == bucket) & (F.coalesce("id", F.lit(0)) == first), before).otherwise(host)
    places = F.array(F.struct(F.col("bucket"), F.lit(False).alias("guest")),
                     F.struct(host.alias("bucket"), F.lit(True).alias("guest")))
    dealt = rows.select("id", "text", F.inline(F.filter(places, lambda p: p["bucket"].isNotNull())))
    return dealt.repartition(buckets, "bucket").sortWithinPartitions("bucket", "guest", "id", F.xxhash64("text"))


def compare_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How well fingerprints hold when half of a text changes, for every row.

    Each text is compared with an edited version, whose last half is
    replaced by the start of the next document's text, and with the next
    document, in ascending order of the id (null ids first, rows of one id
    in the order of a hash of the text, the first document after the last).
    Null texts count as empty; two empty texts have likeness 1.
    """
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    rows = _in_order(docs, doc_id, text)
    prepare_workers(docs.sparkSession)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            for part in slices(batch, "text"):
                part = pa.Table.from_batches([part] if waiting is None else [waiting, part]).combine_chunks()
                part = part.to_batches()[0]
                waiting = part.slice(part.num_rows - 1)
                ids, own = part.column("id").to_pylist(), part.column("text").to_pylist()
                use = [i for i, guest in enumerate(part.column("guest").to_pylist()[:-1]) if not guest]
                if not use:
                    continue
                edited = [own[i][:len(own[i]) - len(own[i]) // 2] + own[i + 1][:len(own[i]) // 2] for i in use]
                prints, changed = fingerprint(part.column("text")), fingerprint(pa.array(edited, pa.string()))
                use = np.array(use)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([ids[i] for i in use], pa.int64()),
                    "n_chars": pa.array([len(own[i]) for i in use], pa.int64()),
                    "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                    "fingerprint": to_text(prints[use]), "edited_fingerprint": to_text(changed),
                    "near_edited": pa.array(likeness(prints[use], changed)),
                    "near_next": pa.array(likeness(prints[use], prints[use + 1]))})

    return rows.mapInArrow(compare, schema)
