"""Range-join geocoding on small hand-built street segments."""

# Street segments and addresses in this module are made up for the test.

import pytest
from pyspark.sql import functions as F

from geoenrich.operators.geocode import candidates, geocode, locate_rows, segment_join_options

SEG_SCHEMA = ("range_id long, line_id long, side string, street string, city string, state string, zip string, "
              "geoid string, from_number long, to_number long, from_lon double, from_lat double, to_lon double, "
              "to_lat double")
SEGMENTS = [
    (1, 10, "R", "Oak St", "Flint", "MI", "48503", "260010000001000", 100, 198, 0.0, 0.0, 98.0, 0.0),
    (2, 10, "L", "Oak St", "Flint", "MI", "48503", "260010000001000", 101, 199, 0.0, 0.0, 98.0, 0.0),
    (3, 11, "R", "Elm Avenue", "Flint", "MI", "48503", "260010000001001", 298, 200, 10.0, 0.0, 0.0, 0.0),
    (4, 12, "R", "Pine St", "Troy", "MI", None, "260010000001002", 100, 100, 5.0, 5.0, 7.0, 7.0),
    (5, 20, "L", "Ash St", "Troy", "MI", "48084", "260010000001003", 1, 99, 0.0, 0.0, 1.0, 0.0),
    (6, 21, "L", "Ash St", "Troy", "MI", "48084", "260010000001004", 1, 99, 0.0, 0.0, 1.0, 0.0),
]
REQUESTS = [
    (1, "150 Oak St", "Flint", "MI", "48503"),       # exact, even side
    (2, "151 oak street", "x", "y", "48503-1234"),   # non-exact text, odd side
    (3, "250 Elm Ave", "Flint", "MI", "00000"),      # reversed range, matched by city and state
    (4, "100 Pine St", "troy", "mi", "99999"),       # one-number range, city and state
    (5, "11 Ash St", "Troy", "MI", "48084"),         # duplicated line: tie
    (6, "152 Oak St", "Flint", "MI", "48000"),       # wrong zip, right city: match, not exact
    (7, "Oak St 150", "Flint", "MI", "48503"),       # number last: no match
    (8, "300 Oak St", "Flint", "MI", "48503"),       # out of range
    (9, "ATTN 150 Oak St", "Flint", "MI", "48503"),  # prefix: no match
]


@pytest.fixture(scope="module")
def frames(spark):
    seg = spark.createDataFrame(SEGMENTS, SEG_SCHEMA)
    req = spark.createDataFrame(REQUESTS, "intake_id long, street string, city string, state string, zip string")
    return req, seg


@pytest.mark.parametrize("broadcast,hot_min_rows", [(True, 1), (False, 1), (False, 100)])
def test_statuses_and_points(frames, broadcast, hot_min_rows):
    req, seg = frames
    out = {r.intake_id: r for r in geocode(req, seg, broadcast=broadcast, salt_buckets=4, hot_sample_fraction=1.0,
                                           hot_min_rows=hot_min_rows).collect()}
    assert {k: v.match_status for k, v in out.items()} == {
        1: "Match", 2: "Match", 3: "Match", 4: "Match", 5: "Tie", 6: "Match", 7: "No_Match", 8: "No_Match",
        9: "No_Match"}
    assert (out[1].match_type, out[1].side, out[1].lon) == ("Exact", "R", 50.0)
    assert (out[2].match_type, out[2].side, out[2].lon) == ("Non_Exact", "L", 50.0)
    assert out[3].lon == pytest.approx(10.0 - 10.0 * 48 / 98)
    assert (out[4].lon, out[4].lat) == (6.0, 6.0)
    assert out[6].match_type == "Non_Exact"
    assert out[5].line_id is None and out[5].candidates == 2
    assert out[1].geoid == "260010000001000"


def test_best_candidate_breaks_ties(frames):
    req, seg = frames
    out = {r.intake_id: r for r in geocode(req, seg, best_candidate=True).collect()}
    assert out[5].match_status == "Match" and out[5].line_id == 20
    assert out[7].match_status == "No_Match"


def test_one_result_per_request(frames):
    req, seg = frames
    out = geocode(req, seg)
    assert out.count() == req.count() == out.select("intake_id").distinct().count()


def test_plan_has_no_cartesian_product(frames):
    req, seg = frames
    plan = geocode(req, seg, broadcast=False)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_odd_tables_one_result_per_request(spark, odd):
    from geoenrich.plans import geocoding
    req = geocoding.intake_requests(spark, odd)
    out = geocoding.geocode_addresses(spark, odd)
    assert out.count() == req.count() == out.select("intake_id").distinct().count()
    assert out.filter(F.col("match_status").isNull()).count() == 0


def test_hot_key_salting_matches_plain_join(spark):
    from geoenrich.operators.joins import lookup_join
    big = spark.range(3000).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))   # key 0..2, each hot
    big = big.unionByName(spark.range(50).select((F.col("id") + 10).alias("k"), F.col("id").alias("v")))
    small = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c"), (10, "d"), (99, "z")], "k long, name string")
    plain = sorted(tuple(r) for r in big.join(small, "k", "left").collect())
    salted = sorted(tuple(r) for r in lookup_join(big, small, ["k"], "left", broadcast=False, salt_buckets=8,
                                                  hot_sample_fraction=0.5, hot_min_rows=50).select("k", "v", "name").collect())
    assert salted == plain


def test_broadcast_fits_bounds_rows_and_bytes(spark):
    from geoenrich.operators.joins import broadcast_fits, measured_bytes
    small = spark.createDataFrame([(i, "x" * 100) for i in range(50)], "k long, name string")
    assert broadcast_fits(small)
    assert not broadcast_fits(small, max_rows=49)
    assert not broadcast_fits(small, max_bytes=50 * 100)
    # A stated row bound is trusted without counting.
    assert not broadcast_fits(small, max_rows=10, rows=11)
    # Rows of nulls still cost their fixed per-row and per-field bytes.
    nulls = spark.createDataFrame([(None, None)] * 10, "k long, name string")
    assert measured_bytes(nulls) >= 10 * (16 + 2 * 8)


@pytest.mark.parametrize("broadcast", [True, False])
def test_known_streets_tells_unknown_streets_from_numbers_out_of_range(spark, broadcast):
    from geoenrich.operators.geocode import known_streets
    seg = spark.createDataFrame(SEGMENTS, SEG_SCHEMA)
    req = spark.createDataFrame([(1, "300 Oak St", "x", "y", "48503"),        # known by ZIP, number out of range
                                 (2, "150 Maple St", "Flint", "MI", "48503"),  # no such street
                                 (3, "Oak Street", "Flint", "MI", "48503"),    # no house number, street known
                                 (4, "5 Pine St", "TROY", "mi", "00000"),      # known by city and state only
                                 (5, "150 Oak St", "Flint", "MI", "99999")],   # known by city and state only
                                "intake_id long, street string, city string, state string, zip string")
    got = {r.rid: (r.h, r.street_known) for r in known_streets(req, seg, broadcast=broadcast, salt_buckets=3,
                                                                 hot_sample_fraction=1.0, hot_min_rows=1).collect()}
    assert got == {1: (300, True), 2: (150, False), 3: (None, True), 4: (5, True), 5: (150, True)}


def test_hot_keys_get_salts_by_their_estimated_rows(spark):
    from geoenrich.operators.joins import hot_keys
    big = spark.range(5000).select(F.lit(0).alias("k")).unionByName(spark.range(200).select(F.lit(1).alias("k")))
    big = big.unionByName(spark.range(50).select(F.lit(2).alias("k")))
    got = {r.k: r._join_salts for r in hot_keys(big, ["k"], sample_fraction=1.0, min_rows=100, salt_buckets=4,
                                                 rows_per_salt=100, max_salts=30).collect()}
    # 5,000 rows want 50 salts (capped at 30); 200 rows keep the minimum of 4; 50 rows are not hot.
    assert got == {0: 30, 1: 4}


@pytest.mark.parametrize("broadcast", [True, False])
def test_a_request_leaves_at_most_one_row_without_a_segment(frames, broadcast):
    rows = candidates(*frames, broadcast=broadcast)
    assert rows.select("rid").distinct().count() == len(REQUESTS)
    empty = rows.filter("range_id IS NULL").groupBy("rid").count()
    assert {r["count"] for r in empty.collect()} == {1}


@pytest.mark.parametrize("broadcast", [True, False])
def test_a_range_listed_many_times_is_joined_once(frames, broadcast):
    req, seg = frames
    # The same streets under new ids, as if 50 counties had sent one table.
    copies = seg.crossJoin(seg.sparkSession.range(50).withColumnRenamed("id", "copy")).select(
        (F.col("range_id") + 100 * F.col("copy")).alias("range_id"), (F.col("line_id") + 100 * F.col("copy")).alias("line_id"),
        *seg.columns[2:])
    assert candidates(req, copies, broadcast=broadcast).count() == candidates(req, seg, broadcast=broadcast).count()
    found = {r.intake_id: (r.match_status, r.candidates) for r in geocode(req, copies, broadcast=broadcast).collect()}
    assert found == {i: ("No_Match", 0) if i > 6 else ("Tie", 100 if i == 5 else 50) for i in range(1, 10)}
    best = {r.intake_id: r.line_id for r in geocode(req, copies, best_candidate=True, broadcast=broadcast).collect()}
    assert best == {1: 10, 2: 10, 3: 11, 4: 12, 5: 20, 6: 10, 7: None, 8: None, 9: None}


@pytest.mark.parametrize("broadcast,in_order", [(True, True), (True, False), (False, False)])
def test_rows_are_located_with_all_their_columns(frames, broadcast, in_order):
    req, seg = frames
    odd = req.sparkSession.createDataFrame([(None, None, None, None, None), (10, "150 Oak St", None, None, "48503"),
                                            (1, "151 Oak St", "Flint", "MI", "48503")], req.schema)
    rows = req.unionByName(odd).unionByName(odd).distinct().withColumn("note", F.concat(F.lit("n"), "street"))
    options = {**segment_join_options(seg), "broadcast": broadcast}
    got = locate_rows(rows, req.columns, seg, in_order=in_order, **options)
    plain = geocode(rows.withColumn("all", F.struct(*rows.columns)), seg, id_col="all").select("all.*", *got.columns[len(rows.columns):])
    assert got.columns[:len(rows.columns)] == rows.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, plain.collect()))
    assert got.count() == len(REQUESTS) + 3


@pytest.mark.parametrize("in_order", [True, False])
def test_rows_dealt_out_by_their_keys_are_not_moved_again(frames, in_order):
    req, seg = frames
    rows = req.distinct()
    located = locate_rows(rows, rows.columns, seg, in_order=in_order, **segment_join_options(seg))
    assert located._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_rows_in_the_order_of_their_key_are_not_sorted_again(frames):
    from geoenrich.operators.prepare import one_row_per_key
    req, seg = frames
    one = one_row_per_key(req, "intake_id", ["street"])
    located = locate_rows(one, ["intake_id"], seg, in_order=True, **segment_join_options(seg))
    sorts = [df._jdf.queryExecution().executedPlan().toString().count("Sort [") for df in (one, located)]
    assert sorts[0] == sorts[1]
