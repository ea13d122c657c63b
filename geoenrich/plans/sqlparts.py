"""Shared fragments of the DuckDB SQL that restates what several jobs return.

The SQL texts built from these fragments are independent statements of each
job's result over the same tables; the tests compare the Spark jobs with them.
"""

# Unicode white space as a RE2 character class.
WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def clean(x: str) -> str:
    s = strip(f"regexp_replace({strip(x)}, '^\"+|\"+$', '', 'g')")
    return f"(CASE WHEN {s} IN ('', '.') THEN NULL ELSE {s} END)"


def has_text(x: str) -> str:
    return f"coalesce(regexp_matches({x}, '[^{WS[1:]}'), false)"


# Fields of one headerless CSV reply line, quotes removed.
FIELDS = ("list_transform(regexp_extract_all(',' || line, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), "
          "lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '\"') AND ends_with(x, '\"') "
          "THEN replace(substring(x, 2, length(x) - 2), '\"\"', '\"') ELSE x END)")

RESULT_FIELDS = ("unique_id", "input_address", "match_status", "match_type", "matched_address",
                 "coordinates", "tiger_line_id", "side", "state_fips", "county_fips", "tract", "block")

# geocoder_replies decoded into reply_id, batch_id and the twelve fields.
DECODED = ("(SELECT reply_id, batch_id, "
           + ", ".join(f"coalesce(f[{i + 1}], '') AS {n}" for i, n in enumerate(RESULT_FIELDS))
           + f" FROM (SELECT reply_id, batch_id, {FIELDS} AS f FROM geocoder_replies))")


def whole_number(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({strip(x)}, '[0-9]+') THEN TRY_CAST({strip(x)} AS BIGINT) END)"


def pad(x: str, width: int) -> str:
    s = f"split_part(coalesce({x}, ''), '.', 1)"
    return f"lpad({s}, CAST(greatest(length({s}), {width}) AS INTEGER), '0')"


MATCHED = "('Match', 'Match (AI Corrected - Flash)', 'Match (AI Corrected - Pro)')"
CORRECTED = "('Match (AI Corrected - Flash)', 'Match (AI Corrected - Pro)')"


def reply_object(text: str) -> str:
    """The reply's payload when it is one strict JSON object, else NULL."""
    payload = strip(f"(CASE WHEN contains({text}, '```json') THEN "
                    f"split_part(split_part({text}, '```json', 2), '```', 1) ELSE {text} END)")
    return (f"(CASE WHEN json_valid({payload}) AND json_type({payload}) = 'OBJECT' "
            f"THEN CAST({payload} AS JSON) END)")


def json_text(obj: str, key: str) -> str:
    """Value of a key as text (NULL when absent or null)."""
    return (f"(CASE WHEN json_type({obj}, '$.\"{key}\"') IN ('VARCHAR') THEN json_extract_string({obj}, '$.\"{key}\"') "
            f"WHEN json_type({obj}, '$.\"{key}\"') = 'NULL' THEN NULL "
            f"ELSE json_extract({obj}, '$.\"{key}\"')::VARCHAR END)")


def valid_point(coords: str) -> str:
    num = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    a, b = strip(f"split_part({coords}, ',', 1)"), strip(f"split_part({coords}, ',', 2)")
    return (f"(len(string_split({coords}, ',')) = 2 AND regexp_matches({a}, '{num}') "
            f"AND regexp_matches({b}, '{num}'))")


def lon(coords: str) -> str:
    return f"CAST({strip(f'split_part({coords}, chr(44), 1)')} AS DOUBLE)"


def lat(coords: str) -> str:
    return f"CAST({strip(f'split_part({coords}, chr(44), 2)')} AS DOUBLE)"


def title(x: str) -> str:
    """Letters upper-cased after a non-letter or at the start, lower elsewhere."""
    return (f"(CASE WHEN {x} IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all({x}, '(\\pL+|\\PL+)', 1), "
            f"lambda r: CASE WHEN regexp_matches(r, '^\\pL') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END)")


def clean_zip(x: str) -> str:
    z = clean(x)
    num = f"regexp_replace(split_part({z}, '.', 1), '^0+([0-9])', '\\1')"
    return (f"(CASE WHEN regexp_full_match({z}, '[0-9]+(\\.0+)?') THEN "
            f"lpad({num}, CAST(greatest(length({num}), 5) AS INTEGER), '0') "
            f"ELSE regexp_extract_all({z}, '\\b([0-9]{{5}})\\b', 1)[-1] END)")


def normalize_state(x: str, default: str = "MI") -> str:
    s = f"upper({clean(x)})"
    return (f"(CASE WHEN {s} IS NULL THEN '{default}' WHEN {s} IN ('MICHIGAN', 'MI', 'MICH', 'MICH.') THEN 'MI' "
            f"WHEN regexp_full_match({s}, '\\pL\\pL') THEN {s} ELSE '{default}' END)")
