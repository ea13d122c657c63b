"""Expressions over raw service replies.

Geocoder replies are headerless CSV lines; correction-model replies are free
text holding a JSON object. Both are decoded with native expressions so the
work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoenrich.functions.text import strip_ws

# Result fields of one geocoder reply line, in order.
RESULT_FIELDS = ("unique_id", "input_address", "match_status", "match_type", "matched_address",
                 "coordinates", "tiger_line_id", "side", "state_fips", "county_fips", "tract", "block")

# Statuses that count as a published match.
MATCHED_STATUSES = ("Match", "Match (AI Corrected - Flash)", "Match (AI Corrected - Pro)")

# Statuses that deserve a retry through the correction tiers.
RETRYABLE_STATUSES = ("No_Match", "Tie")

# One CSV field preceded by its delimiter: a quoted field with doubled quotes
# inside, or a run of non-comma characters. Possessive quantifiers keep the
# matcher from backtracking on long lines.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'

# Keys of the object a correction model is asked to return.
CORRECTION_KEYS = ("street", "city", "state", "zip")


def csv_fields(line: Column) -> Column:
    """Split one CSV record into ``array<string>``: comma delimiter, double
    quotes, a doubled quote inside quotes is one quote. The array length is
    the number of fields on the line."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    return F.transform(raw, lambda x: F.when(
        x.startswith('"') & x.endswith('"') & (F.length(x) >= 2),
        F.replace(x.substr(F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x))


def decode_reply_columns(line: Column) -> list[Column]:
    """The twelve result fields of a reply line; absent trailing fields are ''."""
    fields = csv_fields(line)
    return [F.coalesce(F.get(fields, i), F.lit("")).alias(name) for i, name in enumerate(RESULT_FIELDS)]


def whole_number(c: Column) -> Column:
    """Digits-only text (after trimming) as bigint; anything else null."""
    t = strip_ws(c)
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("bigint"))


def is_matched(status: Column) -> Column:
    """Published-match test for filters and counts (null status: not kept).
    A plain ``IN`` so that Parquet scans can push it down."""
    return status.isin(*MATCHED_STATUSES)


def is_retryable(status: Column) -> Column:
    """Retry test for filters and counts (null status: not kept)."""
    return status.isin(*RETRYABLE_STATUSES)


def corrected_status(tier: Column) -> Column:
    """Published status of a repaired match, naming the tier when known."""
    return F.when(tier.isNull() | (tier == ""), F.lit("Match (AI Corrected)")).otherwise(
        F.concat(F.lit("Match (AI Corrected - "), tier, F.lit(")")))


def reply_payload(text: Column) -> Column:
    """Text inside the first ```json fence, else the whole text; trimmed."""
    after = F.get(F.split(text, "```json"), F.lit(1))
    inner = F.substring_index(after, "```", 1)
    return strip_ws(F.when(F.instr(text, "```json") > 0, inner).otherwise(text))


def reply_object(text: Column) -> Column:
    """The reply's JSON object as ``map<string,string>``, or null.

    The payload must be exactly one strict JSON object: double quotes only and
    nothing after the closing brace. Wrapping it in brackets makes a second
    value or trailing text a syntax error, which the lenient single-value
    parser would otherwise accept.
    """
    payload = reply_payload(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    obj = F.try_variant_get(wrapped, "$[0]", "map<string,string>")
    ok = payload.endswith("}") & (F.size(items) == 1) & obj.isNotNull()
    return F.when(ok, obj)


def object_field(obj: Column, key: str, default: Column | None = None) -> Column:
    """Value of ``key`` as text; ``default`` when the key is absent or null."""
    v = F.try_element_at(obj, F.lit(key))
    return v if default is None else F.coalesce(v, default)


def render_prompt(address: Column) -> Column:
    """Correction request embedding the failed address verbatim."""
    return F.concat(
        F.lit("Correct this United States postal address so a geocoder can match it:\n\""),
        address,
        F.lit("\"\nAnswer with a single JSON object with exactly the keys \"street\", \"city\", "
              "\"state\" and \"zip\". Use an empty string \"\" for any part you cannot determine, "
              "and write nothing outside the JSON object.\n"))
