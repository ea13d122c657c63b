"""Vectorised text handling for Arrow batches inside Spark tasks.

Operators that hash words of whole texts run in ``mapInArrow``. They see a
text column as one byte array with row offsets, and hash all words of many
rows with a few numpy passes. Rows are taken in slices of bounded bytes, so
memory does not depend on the batch size; a slice holds at least one row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from geoenrich.session import ship_package

SLICE_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}

#: The ASCII white space that separates words: tab to carriage return, and space.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything in ASCII but letters and digits, for comparisons that ignore punctuation.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: First two UTF-8 bytes of Thai and Lao, Burmese, Khmer, kana and Han characters.
UNSPACED = ((0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE383), (0xE390, 0xE9BF), (0xEFA4, 0xEFAB),
            (0xF0A0, 0xF0BF))
#: UTF-8 bytes of East Asian punctuation, ideographic and full-width.
PUNCTUATION = ((0xE38080, 0xE38084), (0xE38088, 0xE380A0), (0xE380B0, 0xE380B0), (0xE383BB, 0xE383BB),
               (0xEFBC81, 0xEFBC8F), (0xEFBC9A, 0xEFBCA0), (0xEFBCBB, 0xEFBD80), (0xEFBD9B, 0xEFBDA5))
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


#: Rows in an Arrow batch: whole texts are long, and a batch is held several times over.
BATCH_ROWS = 500


class Words(NamedTuple):
    """Words of a slice: a hash and the byte range of each, and each row's range of words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package, and keep Arrow batches small where the session leaves their size at the default."""
    ship_package(spark)
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(name) == "10000":
        spark.conf.set(name, str(BATCH_ROWS))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE to the powers 0 to n - 1 modulo 2**64, and their inverses."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1024)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            _powers[name] = np.multiply.accumulate(p)
    return _powers["up"][:n], _powers["down"][:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each range; equal runs have equal hashes."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its row offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def code_points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of a text column and its row offsets; null counts as empty."""
    data, offsets = utf8(column)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    if len(points) == len(data):
        return points, offsets
    return points, np.r_[0, np.cumsum((data & 0xC0) != 0x80)][offsets]


def _unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of characters of scripts without spaces, and bytes of East Asian punctuation."""
    lead = np.flatnonzero(data >= 0xE0)
    lead = lead[lead + 2 < len(data)]
    codes = data[lead].astype(np.int64) << 16 | data[lead + 1].astype(np.int64) << 8 | data[lead + 2]
    marks = np.zeros(len(codes), bool)
    for low, high in PUNCTUATION:
        marks |= (codes >= low) & (codes <= high)
    alone = np.zeros(len(codes), bool)
    for low, high in UNSPACED:
        alone |= (codes >> 8 >= low) & (codes >> 8 <= high)
    return lead[alone & ~marks], (lead[marks][:, None] + np.arange(3)).ravel()


def split_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE,
                fold_case: bool = False, split_unspaced: bool = False) -> Words:
    """Find and hash the words of every row.

    With ``split_unspaced``, each character of a script that puts no spaces
    between words is a word, and East Asian punctuation separates words.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~separators[data]
    alone = np.zeros(0, np.int64)
    if split_unspaced:
        alone, marks = _unspaced(data)
        inside[marks] = False
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = np.zeros(len(data) + 1, bool)
    last[1:] = inside[:-1] & ~inside[1:]
    edges = offsets[:-1][offsets[1:] > offsets[:-1]]
    first[edges] = inside[edges]
    inner = edges[edges > 0]
    last[inner] |= inside[inner - 1]
    if len(alone):
        cuts = np.concatenate([alone, alone + np.where(data[alone] >= 0xF0, 4, 3)])
        cuts = cuts[cuts > 0]
        cuts = cuts[inside[cuts - 1] & inside[cuts]]
        first[cuts] = last[cuts] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    values = (LOWER[data] if fold_case else data).astype(np.uint64) + np.uint64(1)
    return Words(range_hashes(values, starts, ends), starts, ends, np.searchsorted(starts, offsets))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every run of ``size`` words within a row, and the runs' hashes."""
    n = len(words.hashes)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    fits = np.ones(n, bool)
    ends = np.unique(words.rows[1:])
    for back in range(1, size):
        fits[np.maximum(ends - back, 0)[ends > 0]] = False
    starts = np.flatnonzero(fits)
    return starts, range_hashes(words.hashes, starts, starts + size)


def slices(batch: pa.RecordBatch, text: int | str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with at most SLICE_BYTES of text, or one longer row."""
    _, offsets = utf8(batch.column(text))
    low = 0
    while low < batch.num_rows:
        high = int(np.searchsorted(offsets, offsets[low] + SLICE_BYTES, side="right")) - 1
        high = min(max(high, low + 1), batch.num_rows)
        yield batch.slice(low, high - low)
        low = high


def map_text(df: DataFrame, text: str, schema: str,
             function: Callable[[pa.RecordBatch], pa.RecordBatch | dict]) -> DataFrame:
    """Apply ``function`` to slices of ``df`` in Arrow batches; a dict gives the columns by name."""
    prepare_workers(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                out = function(part)
                yield pa.RecordBatch.from_pydict(out) if isinstance(out, dict) else out

    return df.mapInArrow(run, schema)


def repeat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, as many as its count, one after the other."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) - np.repeat(before - starts, counts)
