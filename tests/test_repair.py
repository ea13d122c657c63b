"""Correction tiers and repair policies."""

# Addresses in this module are made up for the test.

import random

from pyspark.sql import functions as F

from frames import one_col
from geoenrich.operators import repair
from geoenrich.operators.geocode import geocode
from test_geocode import SEG_SCHEMA, SEGMENTS


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_nearest_names_is_exact(spark):
    rnd = random.Random(7)
    letters = "ABCD "
    known = sorted({"".join(rnd.choice(letters) for _ in range(rnd.randint(1, 9))) for _ in range(120)})
    queries = sorted({"".join(rnd.choice(letters) for _ in range(rnd.randint(0, 9))) for _ in range(200)})
    names = spark.createDataFrame([("z", k) for k in known], "zip string, known string")
    q = spark.createDataFrame([("z", n) for n in queries], "zip string, name string")
    got = {r.name: (r.best_name, r.distance) for r in repair.nearest_names(q, names).collect()}
    for name in queries:
        best = min(known, key=lambda k: (_lev(name, k), k))
        d = _lev(name, best)
        assert got.get(name) == ((best, d) if d <= 2 else None), name


def test_rewrite_street(spark):
    vals = ["ATTN 12 Oak St", "attn  Oak St 12", "12 Oak St, Apt 4", "12 Oak St #5", "12 Oak St Unit B",
            "Oak St 12", "12 Aptos St", "  12   Oak St  ", "12 Aptos", "12 United"]
    got = [r[0] for r in one_col(spark, vals).select(repair.rewrite_street(F.col("v"))).collect()]
    assert got == ["12 Oak St", "12 Oak St", "12 Oak St", "12 Oak St", "12 Oak St", "12 Oak St", "12 Aptos St",
                   "12 Oak St", "12 Aptos", "12 United"]


# Correction-model replies below are made up for the test.
REPLIES = [
    (1, 101, "Flash", '{"street": "151 Oak St", "city": "", "zip": null}', "2024-01-01 00:00:00"),
    (2, 101, "Pro", "not json", "2024-01-02 00:00:00"),
    (3, 102, "Flash", '```json\n{"street": "250 Elm Ave"}\n```', "2024-01-01 00:00:00"),
    (4, 102, "Flash", '{"street": "  "}', "2024-01-03 00:00:00"),
    (5, 103, "Pro", '{"street": "x"}', "2024-01-01 00:00:00"),
    (6, 103, "Pro", '{"street": "y"}', "2024-01-01 00:00:00"),
]


def _replies(spark):
    return spark.createDataFrame(REPLIES, "reply_id long, request_id long, tier string, reply_text string, "
                                          "replied_at string").withColumn("replied_at", F.to_timestamp("replied_at"))


def test_usable_corrections(spark):
    got = {(r.request_id, r.tier): (r.reply_id, r.street) for r in repair.usable_corrections(_replies(spark)).collect()}
    assert got == {(101, "Flash"): (1, "151 Oak St"), (102, "Flash"): (3, "250 Elm Ave"), (103, "Pro"): (6, "y")}


def test_apply_corrections(spark):
    base = spark.createDataFrame([(101, "a", "b", "c", "d"), (102, "a", "b", "c", "d"), (103, "a", "b", "c", "d"),
                                  (104, "a", "b", "c", "d")],
                                 "intake_id long, street string, city string, state string, zip string")
    got = {r.intake_id: tuple(r)[1:] for r in repair.apply_corrections(base, _replies(spark)).collect()}
    # 101: latest reply does not parse; 102: latest is {"street": "  "}; 103: latest of a tie is reply 6.
    assert got == {101: ("a", "b", "c", "d", False), 102: ("  ", "b", "c", "d", True),
                   103: ("y", "b", "c", "d", True), 104: ("a", "b", "c", "d", False)}


def test_policies(spark):
    seg = spark.createDataFrame(SEGMENTS, SEG_SCHEMA)
    req = spark.createDataFrame([(1, "ATTN 150 Oak St", "Flint", "MI", "48503"),
                                 (2, "11 Ash St", "Troy", "MI", "48084"),
                                 (3, "9150 Oak St", "Flint", "MI", "48503")],
                                "intake_id long, street string, city string, state string, zip string")
    first = geocode(req, seg).withColumnRenamed("intake_id", "rid")
    usable = spark.createDataFrame([(1, "Flash", "150 Oak St", "Flint", "MI", "48503"),
                                    (2, "Flash", "11 Ash St", "Troy", "MI", "48084"),
                                    (3, "Flash", "9150 Oak St", "Flint", "MI", "48503"),
                                    (3, "Pro", "150 Oak St", "Flint", "MI", "48503")],
                                   "request_id long, tier string, street string, city string, state string, zip string")
    one = {r.rid: (r.match_status, r.repaired_by) for r in repair.repair_unusable(first, usable, seg).collect()}
    assert one == {1: ("Match (AI Corrected - Flash)", "Flash"), 2: ("Tie", None), 3: ("No_Match", None)}
    two = {r.rid: (r.match_status, r.repaired_by) for r in repair.repair_unmatched(first, usable, seg).collect()}
    assert two == {1: ("Match (AI Corrected - Flash)", "Flash"), 2: ("Match (AI Corrected - Flash)", "Flash"),
                   3: ("Match (AI Corrected - Pro)", "Pro")}


def test_computed_proposals_are_geocoded_and_patched_in(spark):
    seg = spark.createDataFrame(SEGMENTS, SEG_SCHEMA)
    req = spark.createDataFrame([(1, "ATTN 150 Oak St", "Flint", "MI", "48503"),
                                 (2, "150 Oakk St", "Flint", "MI", "48503"),
                                 (3, "150 Nowhere Blvd", "Flint", "MI", "48503")],
                                "request_id long, street string, city string, state string, zip string")
    first = geocode(req, seg, id_col="request_id").withColumnRenamed("request_id", "rid")
    calls = []

    def own_geocoder(*args, **options):
        calls.append(options)
        return geocode(*args, **options)

    proposals = repair.computed_proposals(req, seg)
    for policy in (repair.repair_unusable, repair.repair_unmatched):
        out = policy(first, proposals, seg, tiers=("Rules", "Fuzzy"), geocoder=own_geocoder).collect()
        assert {r.rid: r.repaired_by for r in out} == {1: "Rules", 2: "Fuzzy", 3: None}
    assert len(calls) == 3


def test_propose_corrections_isolates_model_failures(spark):
    from geoenrich.operators.enrich import propose_corrections, street_splitter

    def model(prompt):
        if "boom" in prompt:
            raise RuntimeError("model unavailable")
        if "junk" in prompt:
            return "Sorry, I cannot parse that."
        return street_splitter(prompt)

    failed = spark.createDataFrame([("1 Oak St, Flint, MI, 48503",), ("1 Oak St, Flint, MI, 48503",), ("boom",),
                                    ("junk",), (None,)], "input_address string")
    got = {r.input_address: (r.street, r.city, r.state, r.zip) for r in propose_corrections(failed, model).collect()}
    assert got == {"1 Oak St, Flint, MI, 48503": ("1 Oak St", "Flint", "MI", "48503"),
                   "boom": (None, None, None, None), "junk": (None, None, None, None)}


def test_flatten_match(spark):
    from geoenrich.functions.matches import flatten_match
    from geoenrich.functions.replies import corrected_status
    full = ('{"matchType": "Exact", "matchedAddress": "1 OAK ST, FLINT, MI, 48503", '
            '"coordinates": {"x": -83.7, "y": 43.0}, "geographies": {"Census Tracts": ['
            '{"STATE": "26", "COUNTY": "049", "TRACT": "000100", "BLOCK": "1000"}, '
            '{"STATE": "27", "COUNTY": "001", "TRACT": "000200", "BLOCK": "2000"}]}}')
    bare = '{"matchedAddress": "2 ELM ST", "coordinates": {"x": 1.5, "y": 2.0}}'
    nopoint = '{"matchType": "Non_Exact", "matchedAddress": "3 ASH ST"}'
    df = spark.createDataFrame([(1, full, "Flash"), (2, bare, None), (3, nopoint, "")],
                               "id long, m string, tier string")
    fields = flatten_match(F.col("id"), F.lit("1 Oak St"), F.col("m"), corrected_status(F.col("tier")))
    rows = df.select("id", *fields).collect()
    assert {(r.unique_id, r.input_address) for r in rows} == {(i, "1 Oak St") for i in "123"}
    got = {r.id: tuple(r)[3:] for r in rows}
    plain = df.select(*flatten_match(F.col("id"), F.lit(None), F.col("m"), F.lit("Match"))).collect()
    assert {r.match_status for r in plain} == {"Match"} and len(plain[0]) == 12
    assert got[1] == ("Match (AI Corrected - Flash)", "Exact", "1 OAK ST, FLINT, MI, 48503", "-83.7,43.0", None, None,
                      "26", "049", "000100", "1000")
    assert got[2] == ("Match (AI Corrected)", "Non_Exact", "2 ELM ST", "1.5,2.0", None, None, None, None, None, None)
    assert got[3] == ("Match (AI Corrected)", "Non_Exact", "3 ASH ST", "None,None", None, None, None, None, None, None)


def test_policies_agree_across_join_strategies(spark, sf001):
    seg = spark.read.parquet(f"{sf001}/street_segments.parquet")
    from geoenrich.plans.geocoding import intake_requests
    first = geocode(intake_requests(spark, sf001), seg).withColumnRenamed("intake_id", "rid")
    usable = repair.usable_corrections(spark.read.parquet(f"{sf001}/repair_replies.parquet"))
    for policy in (repair.repair_unusable, repair.repair_unmatched):
        shuffled = sorted(tuple(r) for r in policy(first, usable, seg, broadcast=False).collect())
        broadcast = sorted(tuple(r) for r in policy(first, usable, seg, broadcast=True).collect())
        assert shuffled == broadcast


def test_own_service_answers_both_passes_and_fails_call_by_call(spark):
    import pandas as pd
    from geoenrich.plans.geocoding import repair_with_service

    def service(chunk):
        assert len(chunk) <= 6000
        if (chunk["street"] == "boom").any():
            raise RuntimeError("service unavailable")
        known = chunk[chunk["street"].str.match("[0-9]")]
        return pd.DataFrame({"call_row": known["call_row"], "match_status": "Match", "lon": known["street"].str.len() / 2, "place": 7})

    requests = [(i, f"{i} Oak St" if i % 3 else "Oak St", "Flint", "MI", "48503") for i in range(6500)] + [(9000, "boom", "", "", "")]
    usable = [(3, "Pro", "30 Oak St"), (3, "Flash", "3 Oak"), (6, "Pro", "6 Oak St"), (9, "Flash", "Oak"), (9, "Pro", "9 Oak"), (1, "Flash", "1")]
    got = repair_with_service(
        spark.createDataFrame(requests, "request_id long, street string, city string, state string, zip string"),
        spark.createDataFrame([(i, t, s, "", "", "") for i, t, s in usable], "request_id long, tier string, street string, city string, "
                              "state string, zip string"), service, "lon double, place long").collect()
    found = {r.request_id: (r.match_status, r.lon, r.place) for r in got}
    assert len(got) == 6501 and got[0].street
    assert found[1] == ("Match", 4.0, 7) and found[3] == ("Match (AI Corrected - Flash)", 2.5, 7)
    assert found[6] == ("Match (AI Corrected - Pro)", 4.0, 7) and found[9] == ("No_Match", None, None)
    errors = {i for i, (status, *_) in found.items() if status == "Error"}
    assert errors == {*range(6000, 6500), 9000}  # the call that raised, and no other
