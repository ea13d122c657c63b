"""Packing of tokenised documents into training sequences of fixed length.

Documents longer than a sequence are cut into full pieces and a shorter
first one. Only lengths matter for packing and a sequence has few possible
ones, so the plan is made from a table of counts by length, of the same size
for any corpus, with the linear grouping scheme:

1. The large lengths, in descending order, are split into groups of equal
   size, and each is rounded up to its group's longest.
2. With these few sizes, configurations (multisets of sizes that fill a
   sequence best) are chosen one after the other and used as often as there
   are documents for them.
3. Actual documents take the places of their group.
4. Small documents go where the least room is left that still holds them.

The plan says for runs of documents of one length in which sequence and at
what offset they lie. Tasks then look their documents up by length and
running number; no document moves between tasks for it.
"""

from __future__ import annotations

import bisect
import functools
import json
import re
import unicodedata
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from geoenrich.llm import bpe
from geoenrich.llm.lookup import Memory
from geoenrich.llm.textbatch import code_points, prepare_workers, range_hashes, repeat_ranges, slices, utf8
from geoenrich.session import new_work_dir

#: Contractions that are tokens of their own after a word.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
LETTER, NUMBER, SPACE, OTHER = range(4)


@functools.lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Whether each code point is a letter, a number, white space or another sign."""
    first = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    kinds = np.array([first.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)], np.int8)
    kinds[[*range(9, 14), 0x85]] = SPACE
    return kinds


def pre_tokens(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where the words begin within which a byte-level vocabulary merges.

    A word is a run of letters, of numbers or of other signs, with one space
    before it. Of longer white space, all but the last character is a word,
    and the last too if it is no space. Contractions part from their word.
    """
    if not len(points):
        return np.zeros(0, np.int64)
    kind = _kinds()[points]
    first = np.zeros(len(points) + 1, bool)
    first[rows] = True
    begins = first[:-1].copy()
    begins[1:] |= kind[1:] != kind[:-1]
    # The last white space before a word begins a word; a space keeps the word with it.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~first[1:-1])
    begins[last] = True
    begins[last[points[last] == 32] + 1] = False
    marks = np.flatnonzero(begins & (points == 39))
    for text in CONTRACTIONS:
        size = len(text)
        at = marks[marks + size <= len(points)]
        for i in range(1, size):
            at = at[(points[at + i] == ord(text[i])) & ~first[at + i]]
        begins[at + 1] = False
        begins[at[at + size < len(points)] + size] = True
    return np.flatnonzero(begins)


def _byte_signs() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """Token ids of a byte-level BPE vocabulary file, as its library gives them by default."""

    def __init__(self, vocabulary_file: str):
        with open(vocabulary_file, encoding="utf-8") as f:
            spec = json.load(f)
        vocabulary = spec["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.merges = bpe.merge_table(*(np.array(x, np.int64) for x in (
            [vocabulary[a] for a, _ in pairs], [vocabulary[b] for _, b in pairs], range(len(pairs)),
            [vocabulary[a + b] for a, b in pairs])))
        self.bytes = np.zeros(256, np.int64)
        for sign, byte in _byte_signs().items():
            self.bytes[byte] = vocabulary[sign]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.memory = Memory(np.uint32)

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """The ids of every row; null counts as empty."""
        if self.special and pc.any(pc.match_substring_regex(column, "|".join(map(re.escape, self.special)))).as_py():
            return [self._with_special(text or "") for text in column.to_pylist()]
        data, _ = utf8(column)
        points, rows = code_points(column)
        begins = pre_tokens(points, rows)
        ends = np.r_[begins[1:], len(points)]
        at = begins if len(points) == len(data) else np.flatnonzero((data & 0xC0) != 0x80)[begins]
        lengths = np.diff(np.r_[at, len(data)])

        def learn(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            symbols = self.bytes[data[repeat_ranges(at[words], lengths[words])]]
            return bpe.merge_words(self.merges, symbols, lengths[words])

        starts, counts = self.memory.get(range_hashes(points.astype(np.uint64) + np.uint64(1), begins, ends), learn)
        ids = self.memory.values[repeat_ranges(starts, counts)]
        return np.split(ids, np.r_[0, np.cumsum(counts)][np.searchsorted(begins, rows[1:-1])])

    def _with_special(self, text: str) -> np.ndarray:
        """Ids of a text in which the strings of special tokens stand for these tokens."""
        parts = re.split("(" + "|".join(map(re.escape, self.special)) + ")", text)
        plain = iter(self.encode(pa.array([p for p in parts if p not in self.special] + [""])))
        return np.concatenate([[self.special[p]] if p in self.special else next(plain) for p in parts]).astype(np.uint32)


@functools.lru_cache(maxsize=2)
def load_tokenizer(vocabulary_file: str) -> ByteTokenizer:
    """The tokenizer of a file, kept for the tasks of this process."""
    return ByteTokenizer(vocabulary_file)


def cut_pieces(docs: DataFrame, vocabulary_file: str, capacity: int, end_token: int) -> DataFrame:
    """Tokenise whole texts and cut them into pieces of at most ``capacity`` tokens.

    ``number`` counts the pieces of one length within ``part``, the task that
    wrote them, from 0.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part long, number long"
    prepare_workers(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, numbers, tokenizer = TaskContext.get().partitionId(), Counter(), load_tokenizer(vocabulary_file)
        for batch in batches:
            out = []
            for few in slices(batch, "text"):
                for doc, ids in zip(few.column("doc_id").to_pylist(), tokenizer.encode(few.column("text"))):
                    ids = np.append(ids, end_token).astype("<u4")
                    total, start, piece = len(ids), 0, 0
                    length = (total - 1) % capacity + 1
                    while start < total:
                        out.append((doc, piece, start, length, zlib.crc32(ids[start:start + length]), part,
                                    numbers[length]))
                        numbers[length] += 1
                        start, length, piece = start + length, capacity, piece + 1
            if out:
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "number"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int32() if n == "piece" else pa.int64()) for n, c in zip(names, zip(*out))], names)

    return rows.mapInArrow(run, schema)


def best_configuration(sizes: list[int], counts: list[int], capacity: int) -> list[int]:
    """How many of each size to put beside one of the largest to fill ``capacity`` as far as possible.

    Sizes descend; of equally full configurations, one with larger sizes is taken.
    """
    capacity, counts = capacity - sizes[0], [counts[0] - 1, *counts[1:]]
    reached = np.full(capacity + 1, -1, np.int64)  # the size added last to reach a sum
    reached[0] = len(sizes)
    before = np.zeros(capacity + 1, np.int64)
    for i, size in enumerate(sizes):
        for _ in range(min(counts[i], capacity // size)):
            new = np.flatnonzero((reached[:capacity + 1 - size] >= 0) & (reached[size:] < 0)) + size
            if not len(new):
                break
            reached[new], before[new] = i, new - size
    used, at = [1] + [0] * (len(sizes) - 1), int(np.flatnonzero(reached >= 0)[-1])
    while at:
        used[reached[at]] += 1
        at = int(before[at])
    return used


def plan_packing(lengths: dict[int, int], capacity: int, groups: int = 200, small: int = 64) -> list[tuple]:
    """Pack pieces given how many there are of each length.

    Returns runs ``(length, first, count, sequence, offset)``: the pieces of
    this length numbered ``first`` to ``first + count - 1`` lie at ``offset``
    of the sequences from ``sequence`` on, one in each.
    """
    left = {n: c for n, c in sorted(lengths.items(), reverse=True) if c}
    taken: Counter = Counter()
    runs, sequences = [], 0
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, how many)
    large = [[n, c] for n, c in left.items() if n > small]
    total = sum(c for _, c in large)
    # Groups of equal size, as queues of (length, count) with the longest first.
    queues: list[list[list[int]]] = []
    quota = -(-total // groups) if total else 0
    filled = quota
    for n, c in large:
        while c:
            if filled == quota:
                queues.append([])
                filled = 0
            used = min(c, quota - filled)
            queues[-1].append([n, used])
            filled, c = filled + used, c - used
    while queues := [q for q in queues if q]:
        sizes, counts = [q[0][0] for q in queues], [sum(c for _, c in q) for q in queues]
        chosen = best_configuration(sizes, counts, capacity)
        places = [i for i, k in enumerate(chosen) for _ in range(k)]
        times = min(counts[i] // k for i, k in enumerate(chosen) if k)
        while times:
            # As many sequences as have the same actual lengths in all places.
            heads = Counter((i, queues[i][0][0]) for i in places)
            many = min(times, *(max(1, queues[i][0][1] // k) for (i, _), k in heads.items()))
            offset = 0
            for i in places:
                need, got = many, 0
                if queues[i][0][1] < many:  # the last few of a length: finish one sequence with the next length
                    many = need = 1
                n = queues[i][0][0]
                runs.append((n, taken[n], need, sequences, offset))
                taken[n] += need
                queues[i][0][1] -= need
                if not queues[i][0][1]:
                    queues[i].pop(0)
                offset += n
            rooms[capacity - offset].append((sequences, many))
            sequences, times = sequences + many, times - many
    return _add_small(runs, sequences, rooms, {n: c for n, c in left.items() if n <= small}, taken, capacity)


def _add_small(runs: list[tuple], sequences: int, rooms: dict[int, list[tuple[int, int]]], small: dict[int, int],
               taken: Counter, capacity: int) -> list[tuple]:
    """Best fit: put each small length where the least sufficient room is left, or start sequences."""
    sizes = sorted(r for r in rooms if r)
    for n, count in small.items():
        while count:
            at = bisect.bisect_left(sizes, n)
            if at == len(sizes):
                new = -(-count // (capacity // n))
                rooms[capacity] = [(sequences, new)]
                sizes.append(capacity)
                sequences += new
            room = sizes[at]
            first, many = rooms[room].pop()
            if not rooms[room]:
                sizes.pop(at)
            fits = room // n
            full = min(many, count // fits)
            if not full:  # fewer than one sequence holds
                full, fits = 1, count
            for k in range(fits):
                runs.append((n, taken[n], full, first, capacity - room + k * n))
                taken[n] += full
            count -= full * fits
            for rest, start, some in ((room - fits * n, first, full), (room, first + full, many - full)):
                if rest and some:
                    if not rooms[rest]:
                        bisect.insort(sizes, rest)
                    rooms[rest].append((start, some))
    return runs


def pack(docs: DataFrame, vocabulary_file: str, capacity: int = 1024, end_token: int = 2) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens, one row per piece.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored, and a
    null text counts as empty. Every document ends with ``end_token``.
    ``start`` is the piece's place in its document, ``offset`` that in its
    sequence. Repeated rows are packed each. ``vocabulary_file`` must exist
    under this path on every executor.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "pieces")
    cut_pieces(docs, vocabulary_file, capacity, end_token).write.parquet(path)
    pieces = spark.read.parquet(path)
    # Number the pieces of one length over all tasks: by task, then within it.
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("length", "part", F.coalesce(before, F.lit(0)).alias("before"))
    totals = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan: dict[int, list[tuple]] = defaultdict(list)
    for length, first, _, sequence, offset in plan_packing(totals, capacity):
        plan[length].append((first, sequence, offset))
    shared = spark.sparkContext.broadcast({n: np.array(sorted(r), np.int64).T for n, r in plan.items()})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, index = (batch.column(c).to_numpy() for c in ("length", "index"))
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            order = np.argsort(length, kind="stable")
            for same in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else []:
                first, sequences, offsets = shared.value[int(length[same[0]])]
                run = np.searchsorted(first, index[same], side="right") - 1
                sequence[same], offset[same] = sequences[run] + index[same] - first[run], offsets[run]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                                             names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    numbered = pieces.join(counts, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("number")).alias("index"))
    return numbered.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                      "sequence_id long, offset long")
