"""Canonical street text used to match addresses against street ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Street-type words and the abbreviations they are matched as.
SUFFIX_ABBREVIATIONS = {
    "STREET": "ST", "AVENUE": "AVE", "ROAD": "RD", "DRIVE": "DR", "BOULEVARD": "BLVD",
    "COURT": "CT", "LANE": "LN", "PLACE": "PL", "HIGHWAY": "HWY",
}


def canonical_text(c: Column) -> Column:
    """Upper case; every character that is not a Unicode letter or digit
    becomes a space; runs of spaces collapse; ends are trimmed."""
    return F.trim(F.regexp_replace(F.upper(c), r"[^\p{L}\p{Nd}]+", " "))


def canonical_street(c: Column) -> Column:
    """Canonical text with street-type words abbreviated."""
    words = F.split(canonical_text(c), " ")
    lookup = F.create_map(*[F.lit(x) for kv in SUFFIX_ABBREVIATIONS.items() for x in kv])
    return F.when(c.isNotNull(), F.array_join(
        F.transform(words, lambda w: F.coalesce(F.try_element_at(lookup, w), w)), " "))


def key_parts(key: Column) -> tuple[Column, Column]:
    """House number (first word when all digits) and the remaining name of
    a canonical street key.

    Without a leading number the house is null and the name is the whole
    key.
    """
    first = F.substring_index(key, " ", 1)
    numbered = first.rlike("^[0-9]+$")
    house = F.when(numbered, first.try_cast("bigint"))
    rest = F.when(F.instr(key, " ") > 0, key.substr(F.instr(key, " ") + 1, F.length(key))).otherwise(F.lit(""))
    name = F.when(numbered, rest).otherwise(key)
    return house, name


def with_house_and_name(df: DataFrame, street: Column, house: str = "house", name: str = "name") -> DataFrame:
    """``df`` with the house number and street name of ``street`` added.

    The canonical key is computed in a projection of its own: both parts read
    it several times, and the optimizer keeps a separate projection rather
    than copy a costly expression into each reader, so the key is computed
    once per row.
    """
    keyed = df.select("*", canonical_street(street).alias("_street_key"))
    h, n = key_parts(F.col("_street_key"))
    return keyed.select(*[F.col(f"`{c}`") for c in df.columns], h.alias(house), n.alias(name))


def exact_text(c: Column) -> Column:
    """Upper case with white-space runs collapsed, for exact-match tests."""
    return F.upper(F.trim(F.regexp_replace(c, r"\s+", " ")))
