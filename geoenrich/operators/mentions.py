"""Addresses located by the known street and place that a text mentions.

A text in any layout is searched for a number followed by a known street, and
for the street's city or ZIP anywhere. Runs of words are looked up by equality,
so an entry meets only the street ranges of the places it mentions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.street import canonical_street, canonical_text
from geoenrich.operators.geocode import prepare_segments
from geoenrich.operators.joins import broadcast_fits, lookup_join
from geoenrich.session import materialize


def _word_counts(df: DataFrame, name: str) -> str:
    """SQL array of the numbers of words that the values of ``name`` have."""
    sizes = df.select(F.size(F.split(name, " ")).alias("n")).distinct().collect()
    return f"array({', '.join(str(r.n) for r in sorted(sizes))})" if sizes else "cast(array() as array<int>)"


def _runs(words: str, start: str, sizes: str, fields: str) -> str:
    """SQL for the runs of words after place ``start``, one for each size that fits, as structs."""
    return (f"transform(filter({sizes}, n -> {start} + n <= size({words})), "
            f"n -> struct({fields.format(run=f'''array_join(slice({words}, {start} + 1, n), ' ')''')}))")


def locate_mentions(entries: DataFrame, segments: DataFrame, id_col: str, street_fields: list[str],
                    place_fields: list[str]) -> DataFrame:
    """One row per entry: ``match_status`` and, for a match, ``line_id``,
    ``side``, ``lon``, ``lat`` and ``geoid``.

    A street range is a candidate where one of ``street_fields`` has a number
    of the range directly before the street's words, and one of
    ``place_fields`` has the range's city or its ZIP. Only candidates whose
    street has the most words count: one gives ``Match``, several ``Tie``, none
    ``No_Match``. ``id_col`` is unique. Null and empty fields mention nothing.
    """
    known = prepare_segments(segments).filter("k_name <> ''")
    places = F.array(F.when(F.col("k_zip").isNotNull(), F.struct(F.lit("zip").alias("kind"), F.col("k_zip").alias("place"))),
                     F.when(F.col("k_city") != "", F.struct(F.lit("city").alias("kind"), F.col("k_city").alias("place"))))
    ranges = known.select("range_id", "line_id", "side", "geoid", "from_number", "to_number", "from_lon", "from_lat", "to_lon",
                          "to_lat", "lo", "hi", "parity", F.col("k_name").alias("street"),
                          F.inline(F.filter(places, lambda p: p.isNotNull())))
    streets = _word_counts(known, "k_name")
    cities = _word_counts(known.filter("k_city <> ''"), "k_city")

    texts = entries.select(id_col, F.array(*[F.split(canonical_street(F.col(c)), " ") for c in street_fields]).alias("_streets"),
                           F.array(*[F.split(canonical_text(F.col(c)), " ") for c in place_fields]).alias("_places"))
    numbered = _runs("w", "i", streets, "try_cast(w[i - 1] as bigint) as h, {run} as street, n as n_words")
    named = _runs("w", "i", cities, "'city' as kind, {run} as place")
    zips = "transform(filter(w, x -> x rlike '^[0-9]{5,}$'), x -> struct('zip' as kind, left(x, 5) as place))"
    found = texts.select(
        id_col,
        F.expr(f"array_distinct(flatten(transform(filter(_streets, w -> w is not null), w -> flatten(transform("
               f"filter(sequence(1, size(w)), i -> w[i - 1] rlike '^[0-9]+$'), i -> {numbered})))))").alias("_numbered"),
        F.expr(f"array_distinct(flatten(transform(filter(_places, w -> w is not null), w -> concat({zips}, "
               f"flatten(transform(sequence(0, size(w) - 1), i -> {named}))))))").alias("_named"))

    # Only known places go on, so that each entry asks for few of them.
    mentioned = lookup_join(found.filter("size(_numbered) > 0").select(id_col, "_numbered", F.inline("_named")),
                            ranges.select("kind", "place").distinct(), ["kind", "place"], salt_from=[id_col])
    probes = mentioned.select(id_col, "kind", "place", F.inline("_numbered"))
    fits = broadcast_fits(ranges, rows=2 * segments.count())
    if not fits:  # the join then reads its probes twice
        probes = materialize(probes)
    in_range = (F.col("b.h").between(F.col("s.lo"), F.col("s.hi"))) & (F.pmod(F.col("b.h"), F.lit(2)) == F.col("s.parity"))
    hits = lookup_join(probes, ranges, ["kind", "place", "street"], extra=in_range, salt_from=[id_col, "h"], broadcast=fits)

    span = F.col("to_number") - F.col("from_number")
    t = F.when(span == 0, F.lit(0.5)).otherwise((F.col("h") - F.col("from_number")) / span)
    range_ = F.struct("range_id", "h", "line_id", "side",
                      (F.col("from_lon") + t * (F.col("to_lon") - F.col("from_lon"))).alias("lon"),
                      (F.col("from_lat") + t * (F.col("to_lat") - F.col("from_lat"))).alias("lat"), "geoid")
    hits = hits.select(id_col, "n_words", range_.alias("r"))
    rows = hits.unionByName(entries.select(id_col), allowMissingColumns=True)
    # The first and the last of the longest candidates are the same where there is only one.
    ends = rows.groupBy(id_col).agg(
        F.min(F.when(F.col("r").isNotNull(), F.struct((-F.col("n_words")).alias("n"), "r"))).alias("first"),
        F.max(F.when(F.col("r").isNotNull(), F.struct("n_words", "r"))).alias("last"))
    one = (F.col("first.r.range_id") == F.col("last.r.range_id")) & (F.col("first.r.h") == F.col("last.r.h"))
    status = F.when(F.col("first").isNull(), "No_Match").when(one, "Match").otherwise("Tie")
    return ends.select(id_col, status.alias("match_status"),
                       *[F.when(one, F.col(f"first.r.{c}")).alias(c) for c in ("line_id", "side", "lon", "lat", "geoid")])
