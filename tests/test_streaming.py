"""Streaming jobs: restarts and replays write nothing twice."""

# Upload names, events and rows built in this module are made up for the test.

import os
import shutil

from pyspark.sql import functions as F

from geoenrich.streaming import arrivals


def _land(spark, df, folder, name):
    tmp = folder + "_tmp_" + name
    df.coalesce(1).write.parquet(tmp)
    os.makedirs(folder, exist_ok=True)
    f = [x for x in os.listdir(tmp) if x.endswith(".parquet")][0]
    shutil.copyfile(os.path.join(tmp, f), os.path.join(folder, name + ".parquet"))


def test_route_profile(spark):
    names = ["Patient Demographics.csv", "van_patientdemographics.csv", "VAN.csv", "advance.csv", "clinics.csv",
             "landing/van/clinics.csv"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(arrivals.route_profile(F.col("name"))).collect()]
    assert got == ["demographics", "demographics", "van", "van", None, None]


def test_bronze_append_restarts_without_duplicates(spark, tmp_path):
    schema = "intake_id long, ADDRESS string, landed_at timestamp"
    rows = spark.createDataFrame([(1, "a", "2024-01-01 00:00:00"), (2, None, "2024-01-01 00:00:00")],
                                 "intake_id long, ADDRESS string, landed_at string").withColumn(
        "landed_at", F.to_timestamp("landed_at"))
    more = spark.createDataFrame([(2, None, "2024-01-01 00:00:00"), (3, "c", "2023-01-01 00:00:00"),
                                  (3, "c", "2023-01-01 00:00:00")],
                                 "intake_id long, ADDRESS string, landed_at string").withColumn(
        "landed_at", F.to_timestamp("landed_at"))
    landing, ckpt, target = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out")
    _land(spark, rows, landing, "a")
    arrivals.start_bronze_append(spark.readStream.schema(schema).parquet(landing), ckpt, target).awaitTermination()
    _land(spark, more, landing, "b")
    _land(spark, rows, landing, "c")
    arrivals.start_bronze_append(spark.readStream.schema(schema).parquet(landing), ckpt, target).awaitTermination()
    arrivals.start_bronze_append(spark.readStream.schema(schema).parquet(landing), ckpt, target).awaitTermination()
    got = sorted((r.intake_id, r.ADDRESS) for r in arrivals.read_bronze(spark, target).collect())
    assert got == [(1, "a"), (2, None), (3, "c")]


def test_bronze_append_writes_one_file_for_each_date_of_a_batch(spark, tmp_path):
    rows = spark.range(2000).select("id", F.timestamp_seconds(F.col("id") % 5 * 86400).alias("landed_at"))
    landing, target = str(tmp_path / "in"), str(tmp_path / "out")
    name = "spark.sql.adaptive.coalescePartitions.enabled"  # so that a small batch has many tasks too
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        for step in ("a", "b"):
            _land(spark, rows if step == "a" else rows.withColumn("id", F.col("id") + 1000), landing, step)
            arrivals.start_bronze_append(spark.readStream.schema(rows.schema).parquet(landing), str(tmp_path / "ck"),
                                         target).awaitTermination()
    finally:
        spark.conf.set(name, before)
    table = spark.read.parquet(target)
    assert table.select(F.input_file_name()).distinct().count() == 5 * 2
    assert sorted(r.id for r in arrivals.read_bronze(spark, target).collect()) == list(range(3000))


def test_status_counts_equal_batch(spark, tmp_path, sf001):
    replies = spark.read.parquet(f"{sf001}/geocoder_replies.parquet")
    landing, ckpt, target = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out")
    half = replies.filter(F.col("reply_id") % 2 == 0)
    _land(spark, half, landing, "a")
    arrivals.start_status_counts(spark.readStream.schema(replies.schema).parquet(landing), ckpt, target).awaitTermination()
    _land(spark, replies.filter(F.col("reply_id") % 2 == 1), landing, "b")
    arrivals.start_status_counts(spark.readStream.schema(replies.schema).parquet(landing), ckpt, target).awaitTermination()
    from geoenrich.plans.replies import status_counts
    batch = {r.match_status: r.rows for r in status_counts(spark, sf001).collect()}
    stream = {r.match_status: r.rows for r in arrivals.read_latest(spark, target).collect()}
    assert stream == batch


def test_arrivals_count_each_notification_once(spark, tmp_path):
    schema = "event_id long, bucket string, name string, event_time timestamp"
    ev = spark.createDataFrame([(1, "b", "x/Patient Demographics 1.csv", "2024-01-01 00:00:00"),
                                (2, "b", "x/clinics.csv", "2024-01-02 00:00:00"),
                                (3, "b", "x/Patient Demographics 1.csv", "2024-01-03 00:00:00")],
                               "event_id long, bucket string, name string, event_time string").withColumn(
        "event_time", F.to_timestamp("event_time"))
    landing, ckpt, target = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out")
    _land(spark, ev, landing, "a")
    arrivals.start_arrivals(spark.readStream.schema(schema).parquet(landing), ckpt, target).awaitTermination()
    _land(spark, ev, landing, "b")
    arrivals.start_arrivals(spark.readStream.schema(schema).parquet(landing), ckpt, target).awaitTermination()
    got = [(r.name, r.profile, r.events) for r in arrivals.read_arrivals(spark, target).collect()]
    assert got == [("x/Patient Demographics 1.csv", "demographics", 2)]


def test_geocode_on_arrival_processes_each_object_once(spark, tmp_path):
    schema = "event_id long, bucket string, name string, event_time timestamp"

    def events(rows):
        return spark.createDataFrame(rows, "event_id long, bucket string, name string, event_time string").withColumn(
            "event_time", F.to_timestamp("event_time"))

    first = events([(1, "b", "in/patient_demographics_1.csv", "2024-01-01 00:00:00"),
                    (2, "b", "in/van_1.csv", "2024-01-01 00:00:00"),
                    (3, "b", "in/clinics.csv", "2024-01-01 00:00:00")])
    second = events([(4, "b", "in/patient_demographics_1.csv", "2024-01-02 00:00:00"),
                     (5, "b", "in/van_1.csv", "2024-01-02 00:00:00"),
                     (6, "b", "in/patient_demographics_2.csv", "2024-01-02 00:00:00"),
                     (7, "other", "in/van_1.csv", "2024-01-02 00:00:00")])
    calls = []

    def process(names, profile):
        got = sorted(r.name for r in names.collect())
        calls.append((profile, got))
        # The van upload publishes no rows; it must still count as processed.
        return names.filter(~F.col("name").contains("van")).select(F.col("name").alias("source_file"))

    landing, ckpt, target = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out")
    _land(spark, first, landing, "a")
    arrivals.start_geocode_on_arrival(spark.readStream.schema(schema).parquet(landing), ckpt, target,
                                      process).awaitTermination()
    _land(spark, second, landing, "b")
    arrivals.start_geocode_on_arrival(spark.readStream.schema(schema).parquet(landing), ckpt, target,
                                      process).awaitTermination()
    arrivals.start_geocode_on_arrival(spark.readStream.schema(schema).parquet(landing), ckpt, target,
                                      process).awaitTermination()
    assert sorted(calls) == [("demographics", ["in/patient_demographics_1.csv"]),
                             ("demographics", ["in/patient_demographics_2.csv"]), ("van", ["in/van_1.csv"]),
                             ("van", ["in/van_1.csv"])]  # the same name in another bucket is another object
    published = sorted(r.source_file for r in spark.read.parquet(target).collect())
    assert published == ["in/patient_demographics_1.csv", "in/patient_demographics_2.csv"]
    manifest = sorted(r.name for r in spark.read.parquet(arrivals.objects_manifest(target)).collect())
    assert manifest == ["in/patient_demographics_1.csv", "in/patient_demographics_2.csv", "in/van_1.csv", "in/van_1.csv"]
