"""FIPS codes, coordinates, reply decoding and reply parsing."""

import csv
import io

from pyspark.sql import functions as F

from frames import one_col
from geoenrich.functions import  replies
from geoenrich.operators import publish


def test_pad_and_compose(spark):
    df = spark.createDataFrame([("6.0", "37", "101.0", "12"), ("", "", "", ""), (None, "1234", None, None)],
                               "state_fips string, county_fips string, tract string, block string")
    got = [tuple(r) for r in publish.normalize_fips(df).collect()]
    assert got[0] == ("06", "037", "000101", "0012", "06037000101", "060370001010012")
    assert got[1][4:] == ("0" * 11, "0" * 15)
    assert got[2][1] == "1234"


def test_csv_fields_match_python_csv(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/geocoder_replies.parquet").select("line").collect()
    extra = ['a,"b ""q"" c",,d', ",", "", '"x,y"', 'p,"multi\nline",q']
    lines = [r[0] for r in rows] + extra
    got = [list(r[0]) for r in one_col(spark, lines).select(replies.csv_fields(F.col("v"))).collect()]
    want = [next(csv.reader(io.StringIO(line))) if line else [""] for line in lines]
    assert got == want


def test_whole_number(spark):
    got = [r[0] for r in one_col(spark, ["21", " 21 ", "21.0", "x", "", None, "99999999999999999999"]).select(
        replies.whole_number(F.col("v"))).collect()]
    assert got == [21, 21, None, None, None, None, None]


def test_corrected_status(spark):
    got = [r[0] for r in one_col(spark, ["Flash", "Pro", "", None]).select(
        replies.corrected_status(F.col("v"))).collect()]
    assert got == ["Match (AI Corrected - Flash)", "Match (AI Corrected - Pro)", "Match (AI Corrected)",
                   "Match (AI Corrected)"]


def test_reply_object_is_strict(spark):
    # Replies below are made up for the test.
    vals = ['{"street":"1 A St"}',
            'Sure:\n```json\n{"street": "1 A St", "zip": 48201}\n```\nDone.',
            '```\n{"street": "1 A St"}\n```',
            "[1]", "{'street': 'x'}", '{"street": "x"} trailing', '{"a":1}{"b":2}', "", "prose", None,
            '{"street": null, "city": ""}']
    objs = one_col(spark, vals).select(replies.reply_object(F.col("v")).alias("o"))
    fields = objs.select(F.col("o").isNotNull().alias("ok"),
                         replies.object_field(F.col("o"), "street", F.lit("")).alias("street"),
                         replies.object_field(F.col("o"), "zip", F.lit("")).alias("zip"),
                         replies.object_field(F.col("o"), "city", F.lit("")).alias("city")).collect()
    assert [r.ok for r in fields] == [True, True, False, False, False, False, False, False, False, False, True]
    assert (fields[0].street, fields[0].zip) == ("1 A St", "")
    assert (fields[1].street, fields[1].zip) == ("1 A St", "48201")
    assert (fields[10].street, fields[10].city) == ("", "")


def test_reply_takes_the_first_json_fence(spark):
    # Made-up model replies.
    text = 'See ```json\n{"street": "1 A St"}\n``` or ```json\n{"street": "2 B St"}\n```'
    got = one_col(spark, [text]).select(replies.reply_payload(F.col("v"))).first()[0]
    assert got == '{"street": "1 A St"}'


def test_percent_is_rounded_once(spark):
    from geoenrich.operators.metrics import percent

    rows = spark.createDataFrame([(1, 20_001), (1, 20_000), (2, 3), (3, 3), (0, 5), (0, 0)], "m long, t long")
    got = [r[0] for r in rows.select(percent(F.col("m"), F.col("t"))).collect()]
    assert got == [0.0, 0.01, 66.67, 100.0, 0.0, 0.0]
