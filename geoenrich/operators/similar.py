"""Join keys for names that differ by a few characters.

A name is cut into one part more than there may be edits. Any name within that
many edits keeps one part unchanged, shifted by at most as many places, so names
are compared only where they share a part. No similar pair is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of inserted, deleted or replaced characters between similar names.
MAX_EDITS = 2

# Columns that a part of one name and a probe of a similar name have in common.
PART_KEYS = ["len", "seg", "piece"]


def _layout(length: Column, seg: Column) -> tuple[Column, Column]:
    """Start (0-based) and length of part ``seg`` of a name of ``length``."""
    base = F.floor(length / (MAX_EDITS + 1)).cast("int")
    return base * seg, F.when(seg == MAX_EDITS, length - base * MAX_EDITS).otherwise(base)


def with_parts(names: DataFrame, name: str) -> DataFrame:
    """Each row once for every part of its ``name``."""
    n = names.withColumn("len", F.length(name)).withColumn("seg", F.explode(F.sequence(F.lit(0), F.lit(MAX_EDITS))))
    start, size = _layout(F.col("len"), F.col("seg"))
    return n.withColumn("piece", F.substring(F.col(name), start + 1, size))


def with_part_probes(names: DataFrame, name: str) -> DataFrame:
    """Each row once for every part that a name similar to its ``name`` may have."""
    own = F.length(name)
    q = (names.withColumn("len", F.explode(F.sequence(own - MAX_EDITS, own + MAX_EDITS))).filter(F.col("len") >= 0)
              .withColumn("seg", F.explode(F.sequence(F.lit(0), F.lit(MAX_EDITS))))
              .withColumn("_shift", F.explode(F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS)))))
    start, size = _layout(F.col("len"), F.col("seg"))
    at = start + F.col("_shift")
    return q.filter((at >= 0) & (at + size <= own)).withColumn("piece", F.substring(F.col(name), at + 1, size)).drop("_shift")
