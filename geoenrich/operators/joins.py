"""Skew-safe joins of a large table to a lookup table.

Address data is heavily skewed: one ZIP, street or map cell can hold a third
of all rows. The lookup side (street ranges, blocks, per-key results) has few
rows per key, so the large side is what must be split.

* When the lookup side has at most ``broadcast_rows`` rows and its rows
  measure at most ``broadcast_bytes`` (both counted, not guessed; see
  ``broadcast_fits``) it is broadcast, and no shuffle of the large side
  happens at all.
* Otherwise both sides are shuffled on the keys plus a salt. Hot keys are
  found from a seeded sample of the large side: keys seen at least
  ``hot_min_rows`` times in the sample, at most ``max_hot_keys`` of them, so
  the hot list is small by construction and is broadcast. Large-side rows of
  a hot key get one of that key's salts from a hash of their own columns
  (``salt_buckets`` at least, more for keys estimated above
  ``ROWS_PER_SALT`` rows per salt, so a key holding a third of a huge table
  still spreads to tasks of bounded size) and the lookup rows of that key
  are copied once per salt; all other rows keep salt 0 and are not copied.
  Adaptive skew-join splitting still applies on top.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.session import materialize

# Lookup tables are broadcast to every executor only within both bounds:
# this many rows and this many measured bytes.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 << 20

# Bytes charged per row and per top-level column on top of the row's JSON
# text, so that rows of mostly nulls (short JSON) are not under-counted.
ROW_OVERHEAD_BYTES = 16
FIELD_OVERHEAD_BYTES = 8

# Salts a hot key is spread over when the lookup side is shuffled: at least
# this many, more for keys whose estimated rows exceed ROWS_PER_SALT each,
# up to MAX_SALT_BUCKETS (the lookup rows of a hot key are copied per salt).
DEFAULT_SALT_BUCKETS = 32
ROWS_PER_SALT = 1_000_000
MAX_SALT_BUCKETS = 4096

# Hot-key detection: sampled share of the large side, the sampled rows that
# make a key hot, and the most hot keys kept.
HOT_SAMPLE_FRACTION = 0.01
HOT_MIN_ROWS = 100
MAX_HOT_KEYS = 1000

_SALT = "_join_salt"
_HOT = "_join_hot"
_SALTS = "_join_salts"


def row_bytes(df: DataFrame) -> Column:
    """Size of one row of ``df``: the row as JSON text plus a fixed cost per
    row and field. JSON spells out field names and numbers as digits, so for
    the lookup tables joined here (numbers, short text, coordinate rings) it
    comes out above the size of Spark's binary rows; it is an estimate, not
    an exact bound, for arbitrary data."""
    per_row = ROW_OVERHEAD_BYTES + FIELD_OVERHEAD_BYTES * len(df.columns)
    text = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
    return text + F.lit(per_row)


def measured_bytes(df: DataFrame) -> int:
    """Total ``row_bytes`` of ``df``."""
    total = df.select(F.sum(row_bytes(df)).alias("b")).first()[0]
    return int(total or 0)


def broadcast_fits(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES,
                   rows: int | None = None) -> bool:
    """Whether ``df`` may be broadcast: at most ``max_rows`` rows and at most
    ``max_bytes`` measured bytes.

    ``rows`` is an upper bound on the row count known without running
    ``df`` (such as a multiple of a Parquet table's footer count); without
    it the rows are counted. Bytes are measured only once the row bound
    holds, so a table too large to broadcast costs a count, never a full
    measurement.
    """
    n = df.count() if rows is None else rows
    if n > max_rows:
        return False
    return measured_bytes(df) <= max_bytes


def hot_keys(big: DataFrame, keys: list[str], sample_fraction: float = HOT_SAMPLE_FRACTION,
             min_rows: int = HOT_MIN_ROWS, max_keys: int = MAX_HOT_KEYS, salt_buckets: int = DEFAULT_SALT_BUCKETS,
             rows_per_salt: int = ROWS_PER_SALT, max_salts: int = MAX_SALT_BUCKETS) -> DataFrame:
    """The most frequent keys of ``big`` in a seeded sample, at most
    ``max_keys``, each with its number of salts: ``salt_buckets``, or more
    when the key's estimated rows (sampled count / fraction) exceed
    ``rows_per_salt`` per salt, at most ``max_salts``."""
    counts = big.select(*keys).sample(fraction=sample_fraction, seed=17).groupBy(*keys).count()
    top = counts.filter(F.col("count") >= min_rows).orderBy(F.desc("count")).limit(max_keys)
    needed = F.ceil(F.col("count") / F.lit(sample_fraction) / F.lit(rows_per_salt))
    salts = F.least(F.greatest(needed, F.lit(salt_buckets)), F.lit(max(max_salts, salt_buckets))).cast("bigint")
    return top.select(*keys, F.lit(True).alias(_HOT), salts.alias(_SALTS))


def lookup_join(big: DataFrame, small: DataFrame, keys: list[str], how: str = "inner",
                extra: Column | None = None, *, salt_from: list[str] | None = None,
                broadcast_rows: int = DEFAULT_BROADCAST_ROWS, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                salt_buckets: int = DEFAULT_SALT_BUCKETS,
                broadcast: bool | None = None, hot_sample_fraction: float = HOT_SAMPLE_FRACTION,
                hot_min_rows: int = HOT_MIN_ROWS, max_hot_keys: int = MAX_HOT_KEYS) -> DataFrame:
    """Join ``big`` to ``small`` on equal ``keys`` (same names on both sides),
    with an optional extra condition over both sides' columns.

    ``how`` is ``inner`` or ``left`` (``big`` is the preserved side).
    ``salt_from`` names the ``big`` columns hashed into the salt (default: all
    of them). ``broadcast`` forces the strategy; by default the lookup side is
    broadcast only when ``broadcast_fits`` within ``broadcast_rows`` rows and
    ``broadcast_bytes`` bytes.
    Key columns appear once in the result.
    """
    if how not in ("inner", "left"):
        raise ValueError("lookup_join supports inner and left joins")
    if broadcast is None:
        broadcast = broadcast_fits(small, broadcast_rows, broadcast_bytes)
    if broadcast:
        return _join(big, F.broadcast(small), keys, how, extra)
    # Both sides read the hot keys, so they are fixed once: a second sample could disagree with the first.
    hot = F.broadcast(materialize(hot_keys(big, keys, hot_sample_fraction, hot_min_rows, max_hot_keys, salt_buckets)))
    salt_cols = salt_from or big.columns
    is_hot = F.coalesce(F.col(_HOT), F.lit(False))
    salted_big = (big.join(hot, keys, "left")
                  .withColumn(_SALT, F.when(is_hot, F.pmod(F.xxhash64(*salt_cols), F.col(_SALTS)))
                              .otherwise(F.lit(0).cast("bigint")))
                  .drop(_HOT, _SALTS))
    copies = F.when(is_hot, F.sequence(F.lit(0).cast("bigint"), F.col(_SALTS) - 1)).otherwise(
        F.array(F.lit(0).cast("bigint")))
    salted_small = small.join(hot, keys, "left").withColumn(_SALT, F.explode(copies)).drop(_HOT, _SALTS)
    return _join(salted_big, salted_small, keys + [_SALT], how, extra).drop(_SALT)


def _join(big: DataFrame, small: DataFrame, keys: list[str], how: str, extra: Column | None) -> DataFrame:
    if extra is None:
        return big.join(small, keys, how)
    b, s = big.alias("b"), small.alias("s")
    cond = [F.col(f"b.{k}") == F.col(f"s.{k}") for k in keys]
    cond.append(extra)
    out = b.join(s, cond, how)
    rest_b = [F.col(f"b.{c}") for c in big.columns if c not in keys]
    rest_s = [F.col(f"s.{c}") for c in small.columns if c not in keys and c not in big.columns]
    return out.select(*[F.col(f"b.{k}").alias(k) for k in keys], *rest_b, *rest_s)
