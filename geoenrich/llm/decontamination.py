"""Benchmark decontamination with spaced seeds.

A spaced seed hashes five of eight neighbouring words and ignores the words
between them, so it still matches where an ignored word was replaced. Every
document position is hashed under four masks and looked up among the
benchmark's hashes. Around each hit the two texts are laid over each other
and compared word by word: a document is contaminated where at least
``min_share`` of ``window`` neighbouring words agree (of all words, for
shorter items). For items of 10 words or more, the masks find every such
place with up to a fifth of its words replaced, and for items of eight words
those with any one replaced. Items under eight words hold no seed; they are
found by a hash of the whole item, word for word.

Many items may open with one prompt, which says nothing about any of them.
Seeds that more than ``MANY`` different items have are left out, and the words
under them don't count: the rest of the item has to agree.

In scripts without spaces between words, each character counts as a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from geoenrich.llm.textbatch import (NOT_ALPHANUMERIC, Words, map_text, mix, range_hashes, repeat_ranges, split_words,
                                     utf8, windows)
from geoenrich.session import write_stage

#: Word positions that count, out of eight.
MASKS = ((0, 1, 2, 3, 7), (0, 2, 4, 5, 7), (0, 3, 4, 6, 7), (1, 2, 4, 5, 6))
SPAN = 8
FILTER_BITS = 22
#: Different items that may share a seed before it counts as a common phrase.
MANY = 10

HITS = "doc_id long, item_id long, matched_words long, item_words long, doc_word long"


def seeds(words: Words, mask: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every seed within a row under one mask."""
    n = len(words.hashes) - SPAN + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = np.full(n, mask + 1, np.uint64)
    for place, offset in enumerate(MASKS[mask]):
        hashes += words.hashes[offset:offset + n] * np.uint64((0x9E3779B97F4A7C15 * (2 * place + 3)) % (1 << 64))
    fits = np.ones(n, bool)
    for end in np.unique(words.rows[1:-1]):
        fits[max(0, end - SPAN + 1):end] = False
    at = np.flatnonzero(fits)
    return at, mix(hashes[at])


def all_seeds(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, mask and hash of every seed."""
    found = [seeds(words, mask) for mask in range(len(MASKS))]
    return (np.concatenate([at for at, _ in found]), np.repeat(np.arange(len(MASKS)), [len(at) for at, _ in found]),
            np.concatenate([hashes for _, hashes in found]))


def seed_places(items: DataFrame) -> DataFrame:
    """``(key, common)``: for texts of ``items``, by their ``key``, the seeds that many different texts share.

    A seed is numbered by its first word in the item and its mask.
    """
    def find(batch: pa.RecordBatch) -> dict:
        words = split_words(*utf8(batch.column("text")), NOT_ALPHANUMERIC, fold_case=True, split_unspaced=True)
        at, mask, hashes = all_seeds(words)
        row = np.searchsorted(words.rows, at, side="right") - 1
        whole = range_hashes(words.hashes, words.rows[:-1], words.rows[1:])  # equal for texts that differ in punctuation only
        return {"key": batch.column("key").take(pa.array(row)), "words": pa.array(whole[row].view(np.int64)),
                "place": pa.array((at - words.rows[row]) * len(MASKS) + mask), "seed": pa.array(hashes.view(np.int64))}

    found = map_text(items.select("key", "text").distinct(), "text", "key long, words long, place long, seed long", find)
    found = write_stage(found, "benchmark-seeds")
    common = found.select("seed", "words").distinct().groupBy("seed").count().where(F.col("count") > MANY)
    return found.join(common, "seed", "left_semi").groupBy("key").agg(F.collect_list("place").alias("common"))


class Benchmark:
    """The words of benchmark items and where each seed occurs among them.

    ``common`` lists for each item its seeds that many items share, as
    ``seed_places`` numbers them.
    """

    def __init__(self, ids: list[int | None], texts: list[str], common: list[list[int] | None]):
        self.ids = ids
        self.words = split_words(*utf8(pa.array(texts, pa.string())), NOT_ALPHANUMERIC, fold_case=True, split_unspaced=True)
        places, masks, hashes = all_seeds(self.words)
        shared = np.array([x + len(MASKS) * first for first, some in zip(self.words.rows.tolist(), common) for x in some or ()], np.int64)
        self.own = np.ones(len(self.words.hashes), bool)
        for mask, offsets in enumerate(MASKS):
            self.own[(shared[shared % len(MASKS) == mask] // len(MASKS))[:, None] + np.array(offsets)] = False
        # An item without a word of its own is looked for as a whole.
        counts = np.diff(np.r_[0, np.cumsum(self.own)][self.words.rows])
        whole = np.repeat(counts == 0, np.diff(self.words.rows))
        self.own |= whole
        kept = ~np.isin(places * len(MASKS) + masks, shared) | whole[places]
        places, hashes = places[kept], hashes[kept]
        order = np.argsort(hashes, kind="stable")
        self.places, self.hashes = places[order], hashes[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - FILTER_BITS)] = True
        # Items too short for a seed, by length: sorted hashes and the items that have them.
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        lengths = np.diff(self.words.rows)
        for length in np.unique(lengths[(lengths > 0) & (lengths < SPAN)]).tolist():
            items = np.flatnonzero(lengths == length)
            starts = self.words.rows[items]
            hashes = range_hashes(self.words.hashes, starts, starts + length)
            order = np.argsort(hashes, kind="stable")
            self.short[length] = hashes[order], items[order]

    def search(self, words: Words, window: int, min_share: float) -> dict[tuple[int, int], tuple[int, int]]:
        """Contaminated (row, item) pairs with their best place: agreeing words and first document word."""
        shifts = []
        for mask in range(len(MASKS)):
            at, hashes = seeds(words, mask)
            maybe = self.filter[hashes >> np.uint64(64 - FILTER_BITS)]
            at, hashes = at[maybe], hashes[maybe]
            low, high = (np.searchsorted(self.hashes, hashes, side=s) for s in ("left", "right"))
            counts = high - low
            hits = np.arange(counts.sum()) + np.repeat(low - np.r_[0, np.cumsum(counts)[:-1]], counts) \
                if len(counts) else np.zeros(0, np.int64)
            at = np.repeat(at, counts)
            row = np.searchsorted(words.rows, at, side="right") - 1
            item = np.searchsorted(self.words.rows, self.places[hits], side="right") - 1
            shifts.append(np.stack([row, item, at - self.places[hits]], 1))
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for row, item, shift in np.unique(np.concatenate(shifts), axis=0).tolist():
            first, last = self.words.rows[item], self.words.rows[item + 1]
            low = max(first, words.rows[row] - shift)
            high = min(last, words.rows[row + 1] - shift)
            if high <= low:
                continue
            same, own = self.words.hashes[low:high] == words.hashes[low + shift:high + shift], self.own[first:last]
            # A few words of its own don't tell an item apart; there the words around them have to agree as well.
            agree = agrees(same[own[low - first:high - first]], int(own.sum()), window, min_share) and (
                own.sum() >= SPAN or agrees(same, int(last - first), window, min_share))
            if agree:
                found = (int(same.sum()), int(low + shift - words.rows[row]))
                best[row, item] = max(best.get((row, item), (0, 0)), found)
        for length, (known, items) in self.short.items():
            at, hashes = windows(words, length)
            low, high = (np.searchsorted(known, hashes, side=s) for s in ("left", "right"))
            at, low, counts = (x[high > low] for x in (at, low, high - low))
            row = np.repeat(np.searchsorted(words.rows, at, side="right") - 1, counts)
            pairs, first = np.unique(np.stack([row, items[repeat_ranges(low, counts)]], 1), axis=0, return_index=True)
            places = np.repeat(at, counts)[first] - words.rows[pairs[:, 0]]
            best.update({(r, i): (length, place) for (r, i), place in zip(pairs.tolist(), places.tolist())})
        return best


def agrees(same: np.ndarray, total: int, window: int, min_share: float) -> bool:
    """Whether enough of ``window`` neighbouring words agree, or of all ``total`` if these are fewer."""
    size = min(window, total)
    if len(same) < size:
        return False
    sums = np.r_[0, np.cumsum(same)]
    return bool((sums[size:] - sums[:-size]).max() >= min_share * size)


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 20, min_share: float = 0.8,
                 block_bytes: int = 32 << 20) -> DataFrame:
    """One row for each document and benchmark item that it contains, wholly or for ``window`` words.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``. Case and punctuation are ignored. The benchmark is sent to the
    tasks in blocks of about ``block_bytes`` of text, each of which scans all
    documents, so its size is bounded whatever the benchmark's. Items under
    eight words count where a document has them word for word. Items without
    words and null texts are ignored. Repeated rows give repeated results, and
    other columns are ignored.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // block_bytes
    items = items.withColumn("key", F.xxhash64("text"))
    items = write_stage(items.join(seed_places(items), "key", "left"), "benchmark-items")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        shared = spark.sparkContext.broadcast(Benchmark(*([r[c] for r in part] for c in ("item_id", "text", "common"))))

        def search(batch: pa.RecordBatch, shared=shared) -> pa.RecordBatch:
            index, ids = shared.value, batch.column("doc_id")
            words = split_words(*utf8(batch.column("text")), NOT_ALPHANUMERIC, fold_case=True, split_unspaced=True)
            best = index.search(words, window, min_share) if len(index.places) or index.short else {}
            where = list(best)
            return pa.RecordBatch.from_pydict({
                "doc_id": ids.take(pa.array([r for r, _ in where], pa.int64())),
                "item_id": pa.array([index.ids[i] for _, i in where], pa.int64()),
                "matched_words": pa.array([best[w][0] for w in where], pa.int64()),
                "item_words": pa.array([int(index.words.rows[i + 1] - index.words.rows[i]) for _, i in where], pa.int64()),
                "doc_word": pa.array([best[w][1] for w in where], pa.int64())})

        hits = map_text(rows, "text", HITS, search)
        found = hits if found is None else found.unionAll(hits)
    return found
