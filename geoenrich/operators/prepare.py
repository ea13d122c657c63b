"""Source profiles and geocoder request preparation.

A source profile says which of a table's columns hold street, city, state
and ZIP, the label its published rows carry, and whether the state is forced
to one value. Requests are the narrow table sent to the geocoder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.text import blank_missing_tokens, has_text
from geoenrich.session import materialize

# Size of one geocoder batch; the batch service accepts at most this many rows.
CHUNK_ROWS = 6000

ADDRESS_FIELDS = ("street", "city", "state", "zip")


@dataclass(frozen=True)
class SourceProfile:
    """How one source's headers map onto the four address fields."""

    name: str
    street_col: str
    city_col: str
    state_col: str
    zip_col: str
    dataset_label: str
    force_state: bool = False

    @property
    def mapped(self) -> list[str]:
        return [self.street_col, self.city_col, self.state_col, self.zip_col]


def load_profiles(profiles_df: DataFrame) -> dict[str, SourceProfile]:
    """Profiles from a configuration table (one row per profile).

    The table is a handful of configuration rows, so it is read to the driver.
    """
    rows = profiles_df.select("profile", "street_col", "city_col", "state_col", "zip_col",
                              "dataset_label", "force_state").collect()
    return {r["profile"]: SourceProfile(r["profile"], r["street_col"], r["city_col"], r["state_col"],
                                        r["zip_col"], r["dataset_label"], bool(r["force_state"]))
            for r in rows}


def missing_columns(df: DataFrame, profile: SourceProfile) -> list[str]:
    """Mapped names absent from ``df`` (exact, case-sensitive), in field order."""
    cols = set(df.columns)
    return [c for c in profile.mapped if c not in cols]


def check_columns(df: DataFrame, profile: SourceProfile) -> None:
    missing = missing_columns(df, profile)
    if missing:
        raise ValueError(f"profile {profile.name!r}: columns {missing} are not in the source")


def validate_profiles(profiles_df: DataFrame, sources: dict[str, list[str]]) -> DataFrame:
    """For each profile and each named source schema, the mapped columns the
    source lacks and whether the profile is usable on it."""
    parts = []
    for source, columns in sources.items():
        have = F.array(*[F.lit(c) for c in columns]) if columns else F.array().cast("array<string>")
        mapped = F.array("street_col", "city_col", "state_col", "zip_col")
        missing = F.filter(mapped, lambda c: ~F.array_contains(have, c))
        parts.append(profiles_df.select("profile", F.lit(source).alias("source"), missing.alias("missing")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("valid", F.size("missing") == 0)


def map_source_columns(df: DataFrame, profile: SourceProfile, keep: list[str] = ()) -> DataFrame:
    """Project a source onto street, city, state and ZIP by its profile.

    Fails when a mapped column is absent. Values are unchanged; when the
    profile forces a state, ``state`` is that value on every row.
    """
    check_columns(df, profile)
    state = F.lit("MI") if profile.force_state else F.col(f"`{profile.state_col}`")
    return df.select(*[F.col(f"`{k}`") for k in keep],
                     F.col(f"`{profile.street_col}`").alias("street"),
                     F.col(f"`{profile.city_col}`").alias("city"),
                     state.alias("state"),
                     F.col(f"`{profile.zip_col}`").alias("zip"))


def force_state(df: DataFrame, state: str = "MI") -> DataFrame:
    """Set ``state`` to one value on every row, whatever the source holds."""
    return df.withColumn("state", F.lit(state))


def drop_blank_street(df: DataFrame, street_col: str = "street") -> DataFrame:
    """Keep rows whose street holds a non-white-space character; values are
    not trimmed."""
    return df.filter(has_text(F.col(f"`{street_col}`")))


def build_requests(df: DataFrame, profile: SourceProfile, id_col: str, id_name: str = "request_id") -> DataFrame:
    """The geocoder request table of a source.

    Address fields are mapped by the profile; null and missing-value tokens
    become ''; rows without a street are dropped. Surviving values keep their
    case and spacing.
    """
    mapped = map_source_columns(df, profile, keep=[id_col])
    req = mapped.select(F.col(f"`{id_col}`").alias(id_name),
                        *[blank_missing_tokens(F.col(c)).alias(c) for c in ADDRESS_FIELDS])
    return drop_blank_street(req)


def one_row_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the first by ``order``; among rows tied on it, the
    one with the fewest nulls in the other columns, then the smallest values
    of those columns in order (nulls first).

    A grouped ``min`` of a struct, so map-side partial aggregation collapses a
    hot key before the shuffle.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    nulls = sum((F.col(f"`{c}`").isNull().cast("int") for c in rest), F.lit(0)).alias("_nulls")
    picked = F.min(F.struct(*[F.col(f"`{c}`") for c in order], nulls,
                            *[F.col(f"`{c}`") for c in rest])).alias("_row")
    return df.groupBy(key).agg(picked).select(key, *[F.col("_row")[c].alias(c) for c in order + rest])


def dense_index(df: DataFrame, order: list[str], name: str, partitions: int | None = None) -> DataFrame:
    """Add a 0-based position in ``order`` with no gaps, without a global sort
    into one partition.

    Rows are range-partitioned and sorted within partitions; each row's rank
    inside its partition comes from ``monotonically_increasing_id`` and each
    partition's offset from a per-partition count (one small row per
    partition). The numbered rows are checkpointed first so that recomputing
    after an executor loss cannot renumber them. Rows equal on ``order`` get
    consecutive positions in an unspecified order: a hash of the whole row
    breaks such ties, so that many distinct rows sharing one ``order`` value
    spread over several range partitions instead of one.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*order, F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])]
    numbered = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                .withColumn("_mid", F.monotonically_increasing_id()))
    numbered = materialize(numbered)
    part = F.shiftright("_mid", 33)
    counts = sorted((r[0], r[1]) for r in numbered.groupBy(part.alias("_p")).count().collect())
    offsets, total = [], 0
    for p, c in counts:
        offsets.append((p, total))
        total += c
    off = spark.createDataFrame(offsets, "_p long, _off long")
    out = numbered.join(F.broadcast(off), part == off["_p"])
    pos = out["_off"] + F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return out.select(*[F.col(f"`{c}`") for c in df.columns], pos.alias(name))


def assign_chunks(df: DataFrame, key: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Number rows into chunks of at most ``chunk_rows``, from 0 without gaps."""
    indexed = dense_index(df, [key], "_pos")
    return indexed.select(*df.columns, F.floor(F.col("_pos") / chunk_rows).cast("bigint").alias("chunk"))
