"""Physical plans: filters reach the scan, columns are pruned, expression
jobs stay on the JVM, and no job pairs rows without a key."""

import re

import pytest

from pyspark.sql import functions as F

from geoenrich.operators import prepare, publish, repair
from geoenrich.plans import corrections, geocoding, intake, replies
from geoenrich.session import read_table


def plan(df):
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_geocoder_reads_only_needed_intake_columns(spark, sf001):
    p = plan(geocoding.geocode_addresses(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*)", p)
    intake_schema = [s for s in schemas if "ADDRESS" in s]
    assert intake_schema and all("notes" not in s and "patient_ref" not in s for s in intake_schema)


@pytest.mark.parametrize("job", [intake.clean_zip, intake.normalize_state, intake.normalize_case,
                                 
                                 replies.decode_geocoder_replies,
                                 geocoding.geocode_addresses, geocoding.nearest_street_in_zip])
def test_expression_jobs_stay_on_the_jvm(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "Python" not in p and "Pandas" not in p


def _published(spark, tables):
    """The frame the publish job writes (the job itself returns the written copy)."""
    d = replies._decoded(spark, tables)
    return publish.finalize(d, read_table(spark, tables, "intake_records"), "demographics", replies.PUBLISH_DATE)


def _profile(spark, tables):
    """The frame the profile job writes: prepare, geocode, repair, publish."""
    profiles = prepare.load_profiles(read_table(spark, tables, "source_profiles"))
    return geocoding.run_profile(spark, tables, read_table(spark, tables, "intake_records"),
                                 profiles["demographics"], "intake_id",
                                 corrections=repair.usable_corrections(read_table(spark, tables, "repair_replies")))


def test_rows_are_published_at_their_own_address(spark, odd):
    rows = geocoding.geocode_profile_batch(spark, odd).filter("match_status = 'Match'")
    house = F.regexp_extract(F.trim("ADDRESS"), "^([0-9]+) ", 1)
    found = F.regexp_extract("matched_address", "^([0-9]+) ", 1)
    assert rows.count() > 0
    assert rows.filter((house != "") & (house != found)).count() == 0
    assert rows.filter(F.trim("ADDRESS") == "").count() == 0


def test_place_categories_are_published_once_under_their_own_profile(spark, sf001):
    rows = geocoding.geocode_all_profiles(spark, sf001).filter("source_table = 'place_listings'")
    assert rows.filter(F.col("match_status") != "Match").count() == 0
    pairs = {tuple(r) for r in rows.select("category", "dataset").distinct().collect()}
    assert pairs == set(geocoding.PLACE_PROFILES.items())


def test_place_categories_share_one_geocoding_pass(spark, sf001, monkeypatch):
    passes, geocode = [], geocoding.gc.geocode
    monkeypatch.setattr(geocoding.gc, "geocode", lambda *a, **k: passes.append(1) or geocode(*a, **k))
    geocoding.geocode_all_profiles(spark, sf001)
    assert len(passes) == 2  # intake rows and places


def test_only_failures_are_joined_with_repairs(spark, sf001, monkeypatch):
    seen, repair_in_turn = [], repair.repair_in_turn
    monkeypatch.setattr(repair, "repair_in_turn", lambda first, *a, **k: seen.append(first) or repair_in_turn(first, *a, **k))
    out = corrections.repair_through_all_tiers(spark, sf001)
    assert seen[0].filter("match_status = 'Match'").count() == 0
    assert out.filter("match_status = 'Match'").count() > 0


def test_requests_are_located_where_copies_were_removed(spark, sf001, monkeypatch):
    plans, materialize = [], corrections.materialize
    monkeypatch.setattr(corrections, "materialize", lambda df: plans.append(plan(df)) or materialize(df))
    corrections.repair_through_all_tiers(spark, sf001)
    assert plans[0].count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("job", [geocoding.geocode_addresses, geocoding.repair_unusable_policy,
                                 geocoding.nearest_street_in_zip, _published, _profile,
                                 intake.stage_counts, geocoding.unmatched_reasons, corrections.correction_yield_by_tier,
                                 ])
def test_no_keyless_pairing(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
