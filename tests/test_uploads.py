"""Uploaded files under their own headers, and tables that grow with them."""

from geoenrich.operators import uploads
from geoenrich.plans.uploads import publish_batch
from test_repair import SEG_SCHEMA, SEGMENTS

RECORD = ("record_id long, object_name string, profile string, row_in_file long, headers array<string>, cells array<string>, "
          "uploaded_at timestamp")
PROFILES = [("clinics", "street", "city", "state", "zip", "Clinics", False), ("bus", "stop", "town", "state", "zip", "Bus", True)]


def tables(spark):
    profiles = spark.createDataFrame(PROFILES, "profile string, street_col string, city_col string, state_col string, zip_col string, "
                                               "dataset_label string, force_state boolean")
    return profiles, spark.createDataFrame(SEGMENTS, SEG_SCHEMA)


def records(spark, rows):
    import datetime as dt
    return spark.createDataFrame([(i, name, profile, 1, headers, cells, dt.datetime(2024, 1, 1)) for i, name, profile, headers, cells in rows], RECORD)


FIRST = [
    (1, "a.csv", "clinics", ["street", "city", "state", "zip"], ["150 Oak St", "Flint", "MI", "48503"]),
    (2, "b.csv", "clinics", ["zip", None, "note", "street", "state", "city", "note"], ["48503", "x", " first ", "ATTN 150 Oak St", "MI", "Flint", "second"]),
    (3, "c.csv", "bus", ["zip", "stop", "town"], ["48503", "150 Oak St", "Flint"]),
    (4, "d.csv", "clinics", ["street", "city", "Postal Code"], ["150 Oak St", "Flint", "48503"]),
    (5, "e.csv", "ferry", ["street"], ["150 Oak St"]),
    (6, "a.csv", "clinics", ["street", "city", "state", "zip"], [" "]),
    (7, "a.csv", "clinics", ["street", "city", "state", "zip"], ["9 Nowhere Rd", None]),
]
LATER = [(8, "f.csv", "clinics", ["Note", "street", "city", "state", "zip", "dataset"], ["new", "150 Oakk St", "Flint", "MI", "48503", "own"]), FIRST[0]]


def test_records_are_mapped_by_their_own_headers(spark):
    profiles, _ = tables(spark)
    mapped = uploads.map_records(records(spark, FIRST + FIRST[:1]), profiles)
    got = {r.record_id: (r.problem, r.street, r.city, r.state, r.zip) for r in mapped.collect()}
    assert got[2] == (None, "ATTN 150 Oak St", "Flint", "MI", "48503") and got[3] == (None, "150 Oak St", "Flint", "MI", "48503")
    assert got[7] == (None, "9 Nowhere Rd", "", "", "") and len(got) == 7
    assert {tuple(r) for r in uploads.unusable_files(mapped).collect()} == {
        ("d.csv", "clinics", "no column state, zip", 1), ("e.csv", "ferry", "unknown profile", 1)}


def test_tables_gain_columns_and_no_row_twice(spark, tmp_path):
    profiles, segments = tables(spark)
    root = str(tmp_path)
    results = publish_batch(records(spark, FIRST), profiles, segments, root, 0)
    assert {r.record_id: r.match_status for r in results.collect()} == {
        1: "Match", 2: "Match (AI Corrected - Rules)", 3: "Match", 7: "No_Match"}
    for batch, rows in ((1, LATER), (1, LATER), (0, FIRST), (2, FIRST[3:5])):  # later files, and batches that are tried again
        publish_batch(records(spark, rows), profiles, segments, root, batch)
    cells = uploads.published_cells(spark, root).collect()
    got = {(r.profile, r.record_id, r.column_name): r.value for r in cells}
    assert len(got) == len(cells) == 3 + 3 * 7
    assert {k[2] for k in got if k[0] == "clinics"} == {"street", "city", "state", "zip", "note", "Note", "dataset"}
    assert got["clinics", 2, "note"] == " first " and got["clinics", 8, "Note"] == "new" and got["clinics", 8, "note"] is None
    assert got["clinics", 8, "dataset"] == "own" and got["clinics", 1, "Note"] is None and got["bus", 3, "stop"] == "150 Oak St"
    rates = {r.profile: (r.matched, r.total) for r in spark.read.parquet(f"{root}/match-rates").where("batch_id = 0").collect()}
    assert rates == {"clinics": (2, 3), "bus": (1, 1)}


def test_both_join_strategies_publish_the_same_and_odd_records_stay_apart(spark, tmp_path):
    from geoenrich.operators.geocode import segment_join_options
    profiles, segments = tables(spark)
    odd = [(None, "g.csv", "clinics", ["street", "city", "state", "zip"], ["ATTN 150 Oak St", "Flint", "MI", "48503"]),
           (9, "g.csv", "clinics", ["street", "city", "state", "zip"], None), (10, "g.csv", "clinics", None, None)]
    published = []
    for broadcast in (True, False):
        root = str(tmp_path / str(broadcast))
        results = publish_batch(records(spark, FIRST + odd + FIRST[:2]), profiles, segments, root, 0,
                                **{**segment_join_options(segments), "broadcast": broadcast})
        # A record without an id is located and counted, but has no place in a table.
        assert {r.record_id: r.match_status for r in results.collect()} == {
            1: "Match", 2: "Match (AI Corrected - Rules)", 3: "Match", 7: "No_Match", None: "Match (AI Corrected - Rules)"}
        published.append(sorted(map(repr, uploads.published_cells(spark, root).collect())))
        assert sum(r.records for r in spark.read.parquet(f"{root}/unusable-files").collect()) == 2
    assert published[0] == published[1] and "record_id=None" not in str(published)


def test_records_move_once_until_they_are_located(spark, tmp_path, monkeypatch):
    profiles, segments = tables(spark)
    plans, materialize = [], uploads.materialize
    monkeypatch.setattr(uploads, "materialize", lambda df: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or materialize(df))
    publish_batch(records(spark, FIRST), profiles, segments, str(tmp_path), 0)
    assert plans[0].count("Exchange hashpartitioning") == 1
