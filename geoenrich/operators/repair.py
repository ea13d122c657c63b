"""Correction tiers: turning failed addresses into new proposals.

A tier is a label and a function from failed requests to proposed
addresses. Three kinds are provided:

* stored model replies (raw correction-model text, parsed on the JVM side),
* rule-based rewriting of the street text,
* a fuzzy tier that replaces a street name by the closest known name in the
  same ZIP (exact Levenshtein, blocked by the pass-join partition rule).

Three policies chain the tiers with the geocoder: ``repair_unusable`` (tier 2
only where tier 1 proposed no street; one re-geocode; only single matches are
patched in) and ``repair_unmatched`` (each tier's proposal is geocoded at once
with the first-ranked candidate; tier 2 runs whenever tier 1 did not match),
and ``repair_in_turn`` (any tiers; the first whose proposal matches a single
range).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.replies import (CORRECTION_KEYS, corrected_status, is_retryable, object_field,
                                         reply_object)
from geoenrich.functions.street import canonical_street, with_house_and_name
from geoenrich.functions.text import collapse_ws, strip_ws
from geoenrich.operators.geocode import DETAILS, geocode
from geoenrich.operators.joins import lookup_join
from geoenrich.operators.similar import MAX_EDITS, PART_KEYS, with_part_probes, with_parts
from geoenrich.session import materialize


def parse_replies(replies: DataFrame) -> DataFrame:
    """Each reply with ``parsed`` and the four proposed fields ('' when a key
    is absent or null; null when the reply does not parse)."""
    # Exploded from an array of one, so that each reply is parsed once and not again for every field and filter.
    out = replies.select("*", F.explode(F.array(reply_object(F.col("reply_text")))).alias("_obj"))
    out = out.withColumn("parsed", F.col("_obj").isNotNull())
    for k in CORRECTION_KEYS:
        out = out.withColumn(k, F.when(F.col("parsed"), object_field(F.col("_obj"), k, F.lit(""))))
    return out.drop("_obj")


def latest_reply(replies: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """Per ``keys``, the reply with the latest ``replied_at`` (ties: larger
    ``reply_id``), plus the number of replies. A grouped ``max`` of a struct,
    so a hot request collapses map-side."""
    pick = F.max(F.struct("replied_at", "reply_id", *payload)).alias("_r")
    g = replies.groupBy(*keys).agg(pick, F.count("*").alias("replies"))
    return g.select(*keys, F.col("_r.reply_id").alias("reply_id"), *[F.col("_r")[c].alias(c) for c in payload],
                    "replies")


def usable_corrections(replies: DataFrame) -> DataFrame:
    """Per (request, tier), the latest parsed reply whose street is not blank."""
    p = parse_replies(replies)
    usable = p.filter(F.col("parsed") & (strip_ws(F.col("street")) != ""))
    return latest_reply(usable, ["request_id", "tier"], list(CORRECTION_KEYS)).drop("replies")


def apply_corrections(base: DataFrame, replies: DataFrame, id_col: str = "intake_id") -> DataFrame:
    """Overwrite address fields with each request's latest reply, when that
    reply parses. A key present in the object overwrites, even with ''; an
    absent or null key keeps the base value. Unknown ids insert nothing."""
    latest = latest_reply(replies, ["request_id"], ["reply_text"])
    obj = reply_object(F.col("reply_text"))
    patch = latest.select(F.col("request_id").alias(id_col), obj.alias("_obj"))
    j = base.join(patch, id_col, "left")
    fields = [F.coalesce(object_field(F.col("_obj"), k), F.col(k)).alias(k) for k in CORRECTION_KEYS]
    return j.select(id_col, *fields, F.col("_obj").isNotNull().alias("patched"))


def attach_tier(results: DataFrame, replies: DataFrame) -> DataFrame:
    """Retryable results with the tier of the request's latest reply and the
    number of replies (0 when none)."""
    latest = latest_reply(replies, ["request_id"], ["tier"]).select("request_id", "tier", "replies")
    retry = results.filter(is_retryable(F.col("match_status")))
    j = retry.join(latest, "request_id", "left")
    return j.withColumn("replies", F.coalesce(F.col("replies"), F.lit(0)).cast("bigint"))


def rewrite_street(street):
    """Rule tier: drop an ``ATTN`` prefix, move a trailing house number to the
    front, drop a trailing unit (``APT``, ``UNIT`` or ``#`` and one word)."""
    s = collapse_ws(street)
    s = F.regexp_replace(s, r"(?i)^ATTN ", "")
    moved = F.regexp_replace(s, r"^(.*) ([0-9]+)$", "$2 $1")
    s = F.when(~s.rlike("^[0-9]") & s.rlike(r" [0-9]+$"), moved).otherwise(s)
    return F.regexp_replace(s, r"(?i),? (?:(?:APT|UNIT) +|# *)[^ ]+$", "")


def rule_tier(requests: DataFrame, id_col: str = "request_id") -> DataFrame:
    """Rule-based proposals for failed requests (street rewritten, other
    fields kept); ``changed`` says whether the rule did anything."""
    proposed = rewrite_street(F.col("street"))
    return requests.select(id_col, proposed.alias("street"), "city", "state", "zip",
                           (proposed != collapse_ws(F.col("street"))).alias("changed"))


def nearest_names(queries: DataFrame, names: DataFrame) -> DataFrame:
    """For each distinct (zip, name) query, the known name in the same ZIP with
    the smallest Levenshtein distance if it is at most ``MAX_EDITS``. Only
    pairs that share a part are compared (see ``operators.similar``)."""
    n = with_parts(names.select("zip", "known").distinct(), "known")
    q = with_part_probes(queries.select("zip", "name").distinct(), "name")
    pairs = q.join(n, ["zip", *PART_KEYS]).select("zip", "name", "known").distinct()
    scored = pairs.withColumn("distance", F.levenshtein("name", "known", MAX_EDITS)).filter(F.col("distance") >= 0)
    best = scored.groupBy("zip", "name").agg(F.min(F.struct("distance", "known")).alias("b"))
    return best.select("zip", "name", F.col("b.known").alias("best_name"), F.col("b.distance").alias("distance"))


def fuzzy_street_tier(requests: DataFrame, segments: DataFrame, id_col: str = "intake_id") -> DataFrame:
    """Per request whose ZIP has known streets: its canonical name, the closest
    known name within ``MAX_EDITS`` edits (null otherwise or without a house
    number) and that distance."""
    zip5 = F.substring(strip_ws(F.col("zip")), 1, 5)
    keyed = with_house_and_name(requests.select(id_col, "street", zip5.alias("_zip5")), F.col("street"))
    # The request keys feed both the name search and the join back: materialize
    # them once instead of reading and deduplicating the requests twice.
    req = materialize(keyed.select(id_col, "house", "name", F.col("_zip5").alias("zip")))
    names = segments.select(F.trim("zip").alias("zip"), canonical_street(F.col("street")).alias("known")).filter(
        F.col("zip").isNotNull() & F.col("known").isNotNull())
    zips = names.select("zip").distinct()
    req = req.join(zips, "zip", "left_semi")
    # One row per distinct (ZIP, name) of the requests, so it grows with the
    # data: materialized once, so that the broadcast size check and the join
    # read it instead of repeating the name search.
    best = materialize(nearest_names(req.filter(F.col("name").isNotNull()), names))
    out = lookup_join(req, best, ["zip", "name"], "left", salt_from=[id_col])
    keep = F.col("house").isNotNull() & F.col("distance").isNotNull()
    return out.select(id_col, "name", F.when(keep, F.col("best_name")).alias("best_name"),
                      F.when(keep, F.col("distance")).cast("int").alias("distance"))


def computed_proposals(failed: DataFrame, segments: DataFrame, id_col: str = "request_id") -> DataFrame:
    """Proposals that need no model, in the columns that the policies read:
    tier ``Rules`` where rewriting changed the street, and ``Fuzzy`` where a
    known street of the ZIP is close to the rewritten one. ``failed`` has
    ``id_col`` (unique, of any type) and the address fields."""
    rewritten = rule_tier(failed, id_col)
    rules = rewritten.filter("changed").select(id_col, F.lit("Rules").alias("tier"), *CORRECTION_KEYS)
    near = fuzzy_street_tier(rewritten, segments, id_col).filter("distance > 0").select(id_col, "best_name")
    known = with_house_and_name(rewritten, F.col("street")).join(near, id_col)
    fuzzy = known.select(id_col, F.lit("Fuzzy").alias("tier"),
                         F.concat_ws(" ", F.col("house").cast("string"), "best_name").alias("street"), "city", "state", "zip")
    return rules.unionByName(fuzzy)


def _proposals(usable: DataFrame, tier: str) -> DataFrame:
    return usable.filter(F.col("tier") == tier).select(
        F.col("request_id").alias("rid"), "street", "city", "state", "zip")


def repair_unusable(first: DataFrame, usable: DataFrame, segments: DataFrame,
                    tiers: tuple[str, ...] = ("Flash", "Pro"), geocoder=geocode, **join_opts) -> DataFrame:
    """Policy 1: failures take the proposal of the first tier that gave a
    street; all proposals are geocoded once and only single matches are
    patched in as ``Match (AI Corrected - <tier>)``. ``geocoder`` is any
    function with the signature and result columns of ``geocode``;
    ``join_opts`` go to it (for example a join strategy decided once by the
    caller).

    ``first`` is the first-pass result keyed by ``rid``. It and ``usable``
    feed several branches, so both are materialized once.
    """
    first, usable = materialize(first), materialize(usable)
    failed = first.filter(is_retryable(F.col("match_status"))).select("rid")
    rank = F.array_position(F.lit(list(tiers)), F.col("tier"))
    first_tier = F.min_by(F.struct("tier", "street", "city", "state", "zip"), rank).alias("p")
    props = (usable.filter(rank > 0).groupBy(F.col("request_id").alias("rid")).agg(first_tier).select("rid", "p.*")
             .join(failed, "rid", "left_semi"))
    # Each failure has at most one proposal, so its tier rides through the
    # geocode instead of being joined back.
    second = geocoder(props, segments, id_col="rid", carry=["tier"], **join_opts)
    fixed = second.filter(F.col("match_status") == "Match")
    return _patch(first, fixed)


def repair_unmatched(first: DataFrame, usable: DataFrame, segments: DataFrame,
                     tiers: tuple[str, ...] = ("Flash", "Pro"), geocoder=geocode, **join_opts) -> DataFrame:
    """Policy 2: each failure tries tier 1's proposal geocoded at once to its
    first-ranked candidate; a later tier runs whenever those before did not
    lead to a match. ``geocoder`` is as for ``repair_unusable``. ``first`` and ``usable`` are materialized once, as both feed
    several branches; so is each tier's repaired set, which feeds both the
    next tier's remainder and the result."""
    first, usable = materialize(first), materialize(usable)
    remaining = first.filter(is_retryable(F.col("match_status"))).select("rid")
    fixed = None
    for tier in tiers:
        props = _proposals(usable, tier).join(remaining, "rid", "left_semi")
        got = geocoder(props, segments, id_col="rid", best_candidate=True, **join_opts).filter(
            F.col("match_status") == "Match")
        got = materialize(got.withColumn("tier", F.lit(tier)))
        fixed = got if fixed is None else fixed.unionByName(got)
        remaining = remaining.join(got.select("rid"), "rid", "left_anti")
    return _patch(first, fixed)


def repair_in_turn(first: DataFrame, proposals: DataFrame, segments: DataFrame,
                   tiers: tuple[str, ...] = ("Rules", "Fuzzy", "Flash", "Pro"), geocoder=geocode,
                   keep: list[str] = (), **join_opts) -> DataFrame:
    """Policy 3: each failure takes the first tier, in the order of ``tiers``,
    whose proposal matches a single range. ``keep`` names further columns of
    ``first`` that the result has.

    ``first`` is the first-pass result keyed by ``rid``; ``proposals`` has
    ``rid``, ``tier`` and the address fields, at most one row for each tier.
    Proposals of all tiers are geocoded in one pass and the first match is
    picked afterwards, which gives the same result as one pass for each tier.
    """
    rank = F.array_position(F.lit(list(tiers)), F.col("tier"))
    ranked = proposals.filter(rank > 0).select(F.struct("rid", rank.alias("rank")).alias("proposal"), "tier", *CORRECTION_KEYS)
    got = geocoder(ranked, segments, id_col="proposal", carry=["tier"], **join_opts).filter(F.col("match_status") == "Match")
    found = [c for c in got.columns if c != "proposal"]
    best = got.groupBy(F.col("proposal.rid").alias("rid")).agg(F.min_by(F.struct(*found), F.col("proposal.rank")).alias("b"))
    return _patch(first, best.select("rid", "b.*"), keep)


def _patch(first: DataFrame, fixed: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Overwrite first-pass results with repaired matches; no inserts."""
    cols = [c for c in DETAILS if c in first.columns]
    f = fixed.select("rid", corrected_status(F.col("tier")).alias("_status"), "tier",
                     *[F.col(c).alias(f"_{c}") for c in cols])
    j = first.join(f, "rid", "left")
    hit = F.col("_status").isNotNull()
    # A null patch value keeps the first-pass value; any other value, '' included, replaces it.
    return j.select("rid", *keep, F.when(hit, F.col("_status")).otherwise(F.col("match_status")).alias("match_status"),
                    *[F.when(hit, F.coalesce(F.col(f"_{c}"), F.col(c))).otherwise(F.col(c)).alias(c) for c in cols],
                    F.when(hit, F.col("tier")).alias("repaired_by"))
