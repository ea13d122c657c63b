"""Address to point: a distributed range join against street segments.

Each street segment row is one side of a street line with a house-number
range, its ZIP, city, state, end points and block code. An address matches a
segment when the canonical street names are equal, the house number lies in
the range with the side's parity, and either the ZIP agrees or both city and
state agree.

The two alternatives become two probe keys per request and two key rows per
segment, so one left equi-join covers both (an ``OR`` condition would lose
the hash key); they are made disjoint so a segment that agrees on both counts
once. One grouped aggregation per request then classifies ``Match`` / ``Tie``
/ ``No_Match``. The request side is scanned and shuffled once.

Segments that describe the same range are joined as one row with their
number, so a street table that lists its ranges many times does not multiply
the requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.street import canonical_street, canonical_text, exact_text, with_house_and_name
from geoenrich.operators.joins import DEFAULT_BROADCAST_BYTES, DEFAULT_BROADCAST_ROWS, broadcast_fits, lookup_join
from geoenrich.session import materialize, write_stage

RESULT_COLUMNS = ("match_status", "match_type", "line_id", "side", "lon", "lat", "geoid")

# What a result can tell of a match.
DETAILS = (*RESULT_COLUMNS[1:], "matched_address")


def prepare_segments(segments: DataFrame) -> DataFrame:
    """Street segments with canonical keys, ordered range bounds and parity."""
    zip_ = F.trim(F.col("zip"))
    return segments.select(
        "range_id", "line_id", "side", "geoid", "from_number", "to_number",
        "from_lon", "from_lat", "to_lon", "to_lat",
        canonical_street(F.col("street")).alias("k_name"),
        F.when(zip_ != "", zip_).alias("k_zip"),
        canonical_text(F.col("city")).alias("k_city"),
        canonical_text(F.col("state")).alias("k_state"),
        F.least("from_number", "to_number").alias("lo"),
        F.greatest("from_number", "to_number").alias("hi"),
        F.pmod(F.col("from_number"), F.lit(2)).alias("parity"),
        exact_text(F.col("street")).alias("seg_exact"),
        F.concat_ws(", ", exact_text(F.col("street")), exact_text(F.col("city")), exact_text(F.col("state")),
                    F.col("zip")).alias("seg_address"),
    )


def prepare_requests(requests: DataFrame, id_col: str = "intake_id", carry: list[str] = ()) -> DataFrame:
    """Requests (id, street, city, state, zip) with canonical keys."""
    zip5 = F.substring(canonical_text(F.col("zip")), 1, 5)
    fields = requests.select(
        F.col(id_col).alias("rid"), *carry,
        F.col("street").alias("_street"),
        F.when(zip5 != "", zip5).alias("k_zip"),
        canonical_text(F.col("city")).alias("k_city"),
        canonical_text(F.col("state")).alias("k_state"),
        exact_text(F.col("street")).alias("req_exact"),
    )
    keyed = with_house_and_name(fields, F.col("_street"), "h", "k_name")
    return keyed.select("rid", *carry, "h", "k_name", "k_zip", "k_city", "k_state", "req_exact")


def _keyed_segments(segments: DataFrame) -> DataFrame:
    """Segment rows keyed twice: by (name, ZIP) and by (name, city, state)."""
    seg = prepare_segments(segments)
    keys = F.array(
        F.when(F.col("k_zip").isNotNull(),
               F.struct(F.lit("zip").alias("kind"), F.col("k_zip").alias("k2"), F.lit("").alias("k3"))),
        F.when(F.col("k_city").isNotNull() & F.col("k_state").isNotNull(),
               F.struct(F.lit("place").alias("kind"), F.col("k_city").alias("k2"), F.col("k_state").alias("k3"))))
    return (seg.withColumn("_k", F.explode(F.filter(keys, lambda k: k.isNotNull())))
               .select(F.col("_k.kind").alias("kind"), F.col("k_name").alias("k1"), F.col("_k.k2").alias("k2"),
                       F.col("_k.k3").alias("k3"), F.col("k_zip").alias("seg_zip"), "range_id", "line_id", "side",
                       "geoid", "from_number", "to_number", "from_lon", "from_lat", "to_lon", "to_lat", "lo", "hi",
                       "parity", "seg_exact", "seg_address"))


def keyed_ranges(segments: DataFrame) -> DataFrame:
    """The keyed rows that ``candidates`` joins: one for each distinct range of
    a key, with its number of segments (``segments``) and the first of them by
    line id, side and range id. Which segment that is doesn't depend on the
    request, so no request needs the others."""
    keyed = _keyed_segments(segments).filter(F.col("range_id").isNotNull())
    same = ["kind", "k1", "k2", "k3", "seg_zip", "lo", "hi", "parity"]
    first = ["line_id", "side", "range_id"]
    first += [c for c in keyed.columns if c not in same + first]
    g = keyed.groupBy(*same).agg(F.count("*").alias("segments"), F.min(F.struct(*first)).alias("_first"))
    return g.select(*same, "segments", *[F.col("_first")[c].alias(c) for c in first])


def _probes(req: DataFrame, carry: list[str] = ()) -> DataFrame:
    """Probe rows of prepared requests: (name, ZIP) for each, and (name, city,
    state) where a segment can have it. A row holds only what its own kind
    compares, as large lookups shuffle it: the exact text counts for ZIP
    probes, the request's ZIP for place probes."""
    place = F.struct(F.lit("place").alias("kind"), F.col("k_city").alias("k2"), F.col("k_state").alias("k3"),
                     F.lit(None).cast("string").alias("req_exact"), F.col("k_zip").alias("req_zip"))
    probes = F.array(
        F.struct(F.lit("zip").alias("kind"), F.col("k_zip").alias("k2"), F.lit("").alias("k3"), "req_exact",
                 F.lit(None).cast("string").alias("req_zip")),
        F.when(F.col("k_name").isNotNull() & F.col("k_city").isNotNull() & F.col("k_state").isNotNull(), place))
    return (req.withColumn("_k", F.explode(F.filter(probes, lambda k: k.isNotNull())))
               .select("rid", *carry, "h", F.col("_k.req_exact").alias("req_exact"), F.col("_k.req_zip").alias("req_zip"),
                       F.col("_k.kind").alias("kind"), F.col("k_name").alias("k1"), F.col("_k.k2").alias("k2"),
                       F.col("_k.k3").alias("k3")))


def known_streets(requests: DataFrame, segments: DataFrame, id_col: str = "intake_id", **join_opts) -> DataFrame:
    """Per request: its house number and whether any segment carries its
    canonical street name in its ZIP or in its city and state, whatever the
    number ranges. Tells a street the segments lack from a house number
    outside the ranges of a known street.

    The lookup side is the distinct (name, locality) keys of the segments,
    at most two per segment row.
    """
    keys = _keyed_segments(segments).select("kind", "k1", "k2", "k3").distinct().withColumn("_known", F.lit(True))
    if "broadcast" not in join_opts:
        # Two keys per segment row at most bound the distinct keys, so the
        # footer count decides without running the distinct first.
        join_opts["broadcast"] = broadcast_fits(keys, join_opts.get("broadcast_rows", DEFAULT_BROADCAST_ROWS),
                                                join_opts.get("broadcast_bytes", DEFAULT_BROADCAST_BYTES),
                                                rows=2 * segments.count())
    probe = _probes(prepare_requests(requests, id_col))
    j = lookup_join(probe, keys, ["kind", "k1", "k2", "k3"], "left", salt_from=["rid", "kind"], **join_opts)
    return j.groupBy("rid").agg(F.first("h").alias("h"),
                                F.max(F.coalesce(F.col("_known"), F.lit(False))).alias("street_known"))


def segment_join_options(segments: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                         broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> dict:
    """The join strategy for geocoding against ``segments``, and their keyed
    ranges: broadcast only when these fit both bounds. The ranges are written
    once, so jobs that geocode several times against the same segments call
    this once and pass the result to each call."""
    ranges = write_stage(keyed_ranges(segments), "street-ranges")
    return {"broadcast": broadcast_fits(ranges, broadcast_rows, broadcast_bytes), "ranges": ranges}


def candidates(requests: DataFrame, segments: DataFrame, id_col: str = "intake_id", carry: list[str] = (),
               ranges: DataFrame | None = None, **join_opts) -> DataFrame:
    """Every request with each matching range (null when none), the first
    segment of it and their number, ``segments``.

    Each request is probed twice, by (name, ZIP) and by (name, city, state),
    in one left join; a city-and-state match whose ZIP also agrees is left to
    the ZIP probe, so each segment row counts once. Requests without any
    candidate keep one row with a null ``range_id``. ``ranges`` are the
    ``keyed_ranges`` of the segments when the caller has them already.
    """
    if "broadcast" not in join_opts:
        decided = segment_join_options(segments, join_opts.get("broadcast_rows", DEFAULT_BROADCAST_ROWS),
                                       join_opts.get("broadcast_bytes", DEFAULT_BROADCAST_BYTES))
        ranges, join_opts["broadcast"] = decided["ranges"], decided["broadcast"]
    elif ranges is None:
        ranges = keyed_ranges(segments)
    req = prepare_requests(requests, id_col, carry)
    if not join_opts["broadcast"]:
        # The shuffled join reads the requests twice (hot-key sample, then the
        # join): materialize the narrow request rows once instead of running
        # their upstream (typically a per-id dedupe shuffle) twice.
        req = materialize(req)
    found = _matches(_probes(req, carry), ranges, carry, **join_opts)
    # The ZIP probe keeps a row for each request, so a place probe that found nothing isn't needed.
    return found.filter(F.col("zip_match") | F.col("range_id").isNotNull())


def _matches(probe: DataFrame, ranges: DataFrame, carry: list[str], **join_opts) -> DataFrame:
    """Each probe with each range that it matches, null when there is none."""
    in_range = ((F.col("b.h") >= F.col("s.lo")) & (F.col("b.h") <= F.col("s.hi"))
                & (F.pmod(F.col("b.h"), F.lit(2)) == F.col("s.parity")))
    disjoint = (F.col("b.kind") == "zip") | ~F.coalesce(F.col("s.seg_zip") == F.col("b.req_zip"), F.lit(False))
    j = lookup_join(probe, ranges, ["kind", "k1", "k2", "k3"], "left", in_range & disjoint,
                    salt_from=["rid", "kind"], **join_opts)
    span = F.col("to_number") - F.col("from_number")
    t = F.when(span == 0, F.lit(0.5)).otherwise((F.col("h") - F.col("from_number")) / span)
    zip_match = F.col("kind") == "zip"
    exact = zip_match & (F.col("req_exact") == F.concat(F.col("h").cast("string"), F.lit(" "), F.col("seg_exact")))
    return j.select(
        "rid", *carry, zip_match.alias("zip_match"), "segments", "range_id", "line_id", "side", "geoid",
        (F.col("from_lon") + t * (F.col("to_lon") - F.col("from_lon"))).alias("lon"),
        (F.col("from_lat") + t * (F.col("to_lat") - F.col("from_lat"))).alias("lat"),
        F.when(exact, "Exact").otherwise("Non_Exact").alias("match_type"),
        F.concat(F.col("h").cast("string"), F.lit(" "), F.col("seg_address")).alias("matched_address"))


def _counted(found: DataFrame, ids: list[str], carry: list[str], details: tuple[str, ...]) -> DataFrame:
    """For each request the number of segments found, ``n``, and the first of
    them, ``c``, null when there is none."""
    order = ("line_id", "side", "range_id")
    first = F.when(F.col("range_id").isNotNull(), F.struct(
        F.when(F.col("zip_match"), 0).otherwise(1).alias("o_zip"), *order, *[c for c in details if c not in order]))
    # One struct, as each aggregate has a cost of its own; the literal is for requests that carry nothing.
    g = found.groupBy(*ids).agg(F.first(F.struct(F.lit(1), *carry)).alias("kept"),
                                F.coalesce(F.sum("segments"), F.lit(0)).alias("n"), F.min(first).alias("c"))
    return g.select(*ids, *[F.col("kept")[c].alias(c) for c in carry], "n", "c")


def _counted_in_place(requests: DataFrame, ranges: DataFrame, id_cols: list[str], carry: list[str],
                      details: tuple[str, ...]) -> DataFrame:
    """As ``_counted``, for requests in the order of their id and ranges that
    are broadcast: looked up by ZIP first, then by city and state.

    Each lookup takes and leaves one row for each request in the order they
    have, so they are neither moved nor sorted again, however wide they are.
    """
    id_col, *more = id_cols
    ids = ["rid", *more]
    req = prepare_requests(requests, id_col, [*more, *carry]).withColumns({"k1": F.col("k_name"), "req_zip": F.col("k_zip")})
    keys = [c for c in req.columns if c not in (*ids, *carry)]
    probe = req.withColumns({"kind": F.lit("zip"), "k2": F.col("k_zip"), "k3": F.lit("")})
    found = _matches(probe, ranges, [*more, *carry, *keys], broadcast=True)
    by_zip = _counted(found, ids, [*carry, *keys], details).withColumnsRenamed({"n": "n_zip", "c": "c_zip"})
    probe = by_zip.withColumns({"kind": F.lit("place"), "k2": F.col("k_city"), "k3": F.col("k_state")})
    carry = [*carry, "n_zip", "c_zip"]
    by_place = _counted(_matches(probe, ranges, [*more, *carry], broadcast=True), ids, carry, details)
    return by_place.withColumns({"n": F.col("n_zip") + F.col("n"), "c": F.coalesce("c_zip", "c")})


def geocode(requests: DataFrame, segments: DataFrame, id_col: str | list[str] = "intake_id",
            best_candidate: bool = False, carry: list[str] = (), details: tuple[str, ...] = DETAILS, in_order: bool = False,
            **join_opts) -> DataFrame:
    """One result row per request (``requests`` holds one row per id, which
    may be several columns); ``carry`` names request columns passed through
    to the result, ``details`` what it tells of a match. ``in_order`` says that
    the requests come grouped by their id, so that they need no sort.

    By default exactly one candidate gives ``Match``, several ``Tie`` and none
    ``No_Match``; details are filled only for ``Match``. With
    ``best_candidate`` any candidate gives ``Match`` and the first one wins:
    ZIP matches before city-and-state matches, then the smallest line id,
    then side L before R.
    """
    id_col, *more = id_cols = [id_col] if isinstance(id_col, str) else id_col
    if in_order and join_opts.get("broadcast") and join_opts.get("ranges") is not None:
        g = _counted_in_place(requests, join_opts["ranges"], id_cols, carry, details)
    else:
        g = _counted(candidates(requests, segments, id_col, [*more, *carry], **join_opts), ["rid", *more], carry, details)
    if best_candidate:
        status = F.when(F.col("n") >= 1, "Match").otherwise("No_Match")
        show = F.col("n") >= 1
    else:
        status = F.when(F.col("n") == 1, "Match").when(F.col("n") > 1, "Tie").otherwise("No_Match")
        show = F.col("n") == 1
    return g.select(F.col("rid").alias(id_col), *more, *carry, status.alias("match_status"),
                    *[F.when(show, F.col(f"c.{c}")).alias(c) for c in details], F.col("n").alias("candidates"))


def locate_rows(rows: DataFrame, keys: list[str], segments: DataFrame, broadcast: bool, in_order: bool = False,
                **options) -> DataFrame:
    """``rows`` with the result of geocoding their address fields. ``keys``
    are the columns that tell the rows apart; ``options`` are as for ``geocode``.

    Where the segments are broadcast, rows that the same plan has dealt out by
    ``keys``, as when it removes copies, are located without moving again.
    Otherwise the addresses travel to the segments under a number, and each
    row moves once, to its result.
    """
    if broadcast:
        rest = [c for c in rows.columns if c not in keys]
        return geocode(rows, segments, keys, carry=rest, broadcast=True, in_order=in_order, **options)
    rows = materialize(rows.withColumn("_row", F.monotonically_increasing_id()))
    found = geocode(rows.select("_row", "street", "city", "state", "zip"), segments, "_row", broadcast=False, **options)
    return rows.join(found, "_row").drop("_row")
