"""Key filters shared by the operators that join documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

#: Bits of a key filter: at least 16 for each key while that is under the maximum (32 MB).
MIN_FILTER_BITS, MAX_FILTER_BITS = 16, 28
_BUCKET = 1 << 15  # bits in one value of Spark's bitmap aggregate
#: 64-bit words of the row filter that is joined: 8 MB of bits.
FILTER_WORDS = 1 << 20


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bit array that has every 64-bit hash in the only column of ``keys``.

    Tasks use it to leave out rows before a join; it lets some others pass,
    and with very many keys most of them, so the join decides. It is sent to
    every executor and never exceeds ``2**MAX_FILTER_BITS`` bits.
    """
    name = keys.columns[0]
    bits = min(max(MIN_FILTER_BITS, (16 * keys.count()).bit_length()), MAX_FILTER_BITS)
    place = F.col(name).bitwiseAND(F.lit((1 << bits) - 1))
    rows = keys.select(place.alias("place")).groupBy((F.col("place") / _BUCKET).cast("int").alias("bucket")).agg(
        F.bitmap_construct_agg((F.col("place") % _BUCKET)).alias("bits")).collect()
    found = np.zeros((1 << bits) // 8, np.uint8)
    for bucket, some in rows:
        found[bucket * _BUCKET // 8:(bucket + 1) * _BUCKET // 8] = np.frombuffer(some, np.uint8)
    return found


def may_have(filter_: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes a key filter lets pass."""
    place = (hashes & np.uint64(len(filter_) * 8 - 1)).astype(np.int64)
    return (filter_[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def where_listed(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` by whether its ``_row`` may be in ``keys``, by a broadcast bit table of fixed size."""
    place = F.pmod("_row", F.lit(64 * FILTER_WORDS))
    words = keys.select(place.alias("p")).groupBy((F.col("p") / 64).cast("long").alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(p % 64 as int))")).alias("_bits"))
    tested = df.withColumn("_word", (place / 64).cast("long")).join(F.broadcast(words), "_word", "left")
    listed = F.coalesce(F.expr(f"bit_get(_bits, cast(pmod(_row, {64 * FILTER_WORDS}) % 64 as int))"), F.lit(0)) == 1
    return (tested.where(listed).drop("_word", "_bits"), tested.where(~listed).drop("_word", "_bits"))
