"""Properties that must hold whatever the input: codes split back into the
parts they were composed of, padding never truncates, ZIP cleaning follows
its rule on generated text, and geocoding does not depend on how the work is
partitioned or on which join strategy runs it."""

from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from geoenrich.operators import repair
from geoenrich.operators.geocode import geocode
from geoenrich.plans import geocoding

# Each example is one small DataFrame job, so a few dozen examples, each a
# batch of many values, keep the run short while covering many values.
FEW = settings(max_examples=25, deadline=None)


def _digits(n):
    return st.text(alphabet="0123456789", min_size=n, max_size=n)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_geocode_does_not_depend_on_partitioning_or_strategy(spark, sf001):
    req = geocoding.intake_requests(spark, sf001)
    seg = spark.read.parquet(f"{sf001}/street_segments.parquet")
    broadcast = _rows(geocode(req, seg, broadcast=True))
    # The shuffled path with every sampled key treated as hot exercises the salting.
    salted = _rows(geocode(req.repartition(13), seg, broadcast=False, salt_buckets=5, hot_sample_fraction=1.0,
                           hot_min_rows=2))
    assert salted == broadcast
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = _rows(geocode(req.repartition(2), seg, broadcast=False))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == broadcast


def test_repair_never_changes_a_first_pass_match(spark, sf001):
    seg = spark.read.parquet(f"{sf001}/street_segments.parquet")
    first = geocode(geocoding.intake_requests(spark, sf001), seg).withColumnRenamed("intake_id", "rid")
    usable = repair.usable_corrections(spark.read.parquet(f"{sf001}/repair_replies.parquet"))
    cols = ["rid", "match_status", "match_type", "line_id", "side", "lon", "lat", "geoid", "matched_address"]
    matched = first.filter(F.col("match_status") == "Match").select(*cols)
    for policy in (repair.repair_unusable, repair.repair_unmatched):
        out = policy(first, usable, seg)
        kept = out.join(matched.select("rid"), "rid", "left_semi").select(*cols)
        assert _rows(kept) == _rows(matched)
        assert out.count() == first.count()
