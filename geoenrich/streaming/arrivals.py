"""Structured Streaming jobs for files and rows as they land.

* ``route_profile`` chooses a source profile from an uploaded object's name.
* ``start_arrivals`` records each routable object once, with its profile,
  first arrival time and number of notifications (aggregation state: one row
  per object).
* ``start_status_counts`` maintains counts per geocoder status.
* ``start_bronze_append`` appends landed rows to a bronze table, dropping
  whole-row replays. Its dedupe state is the table itself: each micro-batch
  is anti-joined only against the landing dates it touches, so there is no
  ever-growing state store and no watermark that would drop late rows.
* ``start_geocode_on_arrival`` geocodes and publishes each routed file's rows,
  once per file, keeping a one-row-per-file manifest of what it published.

Every sink writes one partition per micro-batch id in dynamic-overwrite mode,
so a batch replayed after a failure rewrites its own output instead of
adding to it; the checkpoint makes restarts resume where they stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from geoenrich.functions.replies import csv_fields

# Routing rules, tried in order: a profile and the substrings that the
# lower-cased object name (after its last '/') must all contain.
DEFAULT_ROUTES = (("demographics", ("patient", "demographics")), ("van", ("van",)))


def route_profile(name: Column, routes=DEFAULT_ROUTES) -> Column:
    """Profile of an object name, or null when no rule applies."""
    n = F.lower(F.substring_index(name, "/", -1))
    out = F.lit(None).cast("string")
    for profile, needles in reversed(routes):
        cond = F.lit(True)
        for s in needles:
            cond = cond & n.contains(s)
        out = F.when(cond, F.lit(profile)).otherwise(out)
    return out


def _run(writer, trigger_once: bool) -> StreamingQuery:
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _batch_sink(target: str, partition_cols: list[str] = ()) -> Callable[[DataFrame, int], None]:
    def sink(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn("batch_id", F.lit(batch_id))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_cols, "batch_id").parquet(target))
    return sink


def start_arrivals(events: DataFrame, checkpoint: str, target: str, routes=DEFAULT_ROUTES,
                   event_key: str | None = "event_id", trigger_once: bool = True) -> StreamingQuery:
    """Routable objects with profile, first arrival and notification count.

    ``events`` is a streaming frame with ``bucket, name, event_time`` and a
    notification id ``event_key``: a notification delivered twice counts
    once (the dedupe state holds one id per upload). Each micro-batch writes
    only the objects that it changed; ``read_arrivals`` gives the current table.
    """
    if event_key:
        events = events.dropDuplicates([event_key])
    routed = events.withColumn("profile", route_profile(F.col("name"), routes)).filter(F.col("profile").isNotNull())
    agg = routed.groupBy("bucket", "name", "profile").agg(F.min("event_time").alias("first_seen"),
                                                         F.count("*").alias("events"))
    w = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_batch_sink(target))
    return _run(w, trigger_once)


def read_arrivals(spark: SparkSession, target: str) -> DataFrame:
    """Every object as the newest micro-batch that saw it wrote it."""
    newest = F.max(F.struct("batch_id", "profile", "first_seen", "events")).alias("newest")
    return spark.read.parquet(target).groupBy("bucket", "name").agg(newest).select(
        "bucket", "name", "newest.profile", "newest.first_seen", "newest.events")


def start_status_counts(replies: DataFrame, checkpoint: str, target: str, trigger_once: bool = True) -> StreamingQuery:
    """Reply lines per non-null status (third CSV field of ``line``)."""
    st = replies.select(F.get(csv_fields(F.col("line")), 2).alias("match_status")).filter(
        F.col("match_status").isNotNull())
    agg = st.groupBy("match_status").agg(F.count("*").alias("rows"))
    w = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(_batch_sink(target))
    return _run(w, trigger_once)


def read_latest(spark: SparkSession, target: str) -> DataFrame:
    """The table written by the newest micro-batch of a complete-mode sink."""
    t = spark.read.parquet(target)
    latest = t.agg(F.max("batch_id")).first()[0]
    return t.filter(F.col("batch_id") == latest).drop("batch_id")


def _row_key(cols: list[str]) -> Column:
    """Checksum of a row's values as text; a null differs from every text."""
    return F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`").cast("string").alias(c) for c in cols])), 256)


def start_bronze_append(rows: DataFrame, checkpoint: str, target: str, time_col: str = "landed_at",
                        trigger_once: bool = True) -> StreamingQuery:
    """Append landed rows to a bronze Parquet table, keeping one copy of each
    distinct row (all columns compared, nulls equal).

    The table is partitioned by landing date and batch id. A micro-batch is
    deduplicated in itself and anti-joined with the earlier batches of the
    dates it touches. Rows are stored with their checksum, so that read takes
    one column of those dates. The rows of a date are brought together before
    they are written, so the number of files follows the dates and the bytes,
    not the number of tasks.
    """
    cols = rows.columns

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        b = (batch.withColumn("_key", _row_key(cols)).dropDuplicates(["_key"])
             .withColumn("landed_date", F.to_date(F.col(time_col))))
        # The dates a batch touches are few (one per landing day), so reading
        # them to the driver is cheap.
        dates = [r[0] for r in batch.select(F.to_date(F.col(time_col))).distinct().collect()]
        earlier = _read_table(spark, target) if dates else None
        if earlier is not None:
            touched = F.col("landed_date").isNull() | F.col("landed_date").isin([d for d in dates if d is not None])
            seen = earlier.filter(touched & (F.col("batch_id") != batch_id)).select("_key")
            # The batch is already dealt out by its keys, so a merge join only moves the earlier ones, and none
            # through the driver.
            b = b.join(seen.hint("merge"), "_key", "left_anti")
        # A rebalance splits the rows of a date with very many of them.
        out = b.hint("rebalance", F.col("landed_date")).withColumn("batch_id", F.lit(batch_id))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("landed_date", "batch_id").parquet(target))

    w = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _run(w, trigger_once)


def _read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path`` (any filesystem), None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_bronze(spark: SparkSession, target: str) -> DataFrame:
    """The rows of a bronze table as they landed."""
    return spark.read.parquet(target).drop("_key", "landed_date", "batch_id")


def objects_manifest(target: str) -> str:
    """Path of the table that lists the objects a file-arrival stream has
    published into ``target``: one row per object, beside the target."""
    return target.rstrip("/") + "-objects"


def start_geocode_on_arrival(events: DataFrame, checkpoint: str, target: str,
                             process: Callable[[DataFrame, str], DataFrame], routes=DEFAULT_ROUTES,
                             trigger_once: bool = True) -> StreamingQuery:
    """For each micro-batch of upload events, geocode and publish the rows of
    every routed object not published before.

    ``process(objects, profile)`` gets the ``bucket`` and ``name`` of one
    profile's objects and returns their published rows. Objects already processed (a replay of
    an upload) are skipped: they are looked up in a manifest of one row per
    object (``objects_manifest(target)``), not in the published rows, so the
    check stays small however large the published table grows. Each batch
    writes its own partition per profile, and its manifest partition only
    after its rows, so replaying a batch after a failure writes the same
    rows again in place.
    """
    manifest = objects_manifest(target)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        routed = (batch.withColumn("profile", route_profile(F.col("name"), routes))
                  .filter(F.col("profile").isNotNull()).select("bucket", "name", "profile").distinct())
        done = _read_table(spark, manifest)
        if done is not None:
            done = done.filter(F.col("batch_id") != batch_id).select("bucket", "name")
            routed = routed.join(done, ["bucket", "name"], "left_anti")
        for (profile,) in routed.select("profile").distinct().collect():
            objects = routed.filter(F.col("profile") == profile).select("bucket", "name")
            published = process(objects, profile).withColumn("profile", F.lit(profile))
            (published.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("profile", "batch_id").parquet(target))
        (routed.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(manifest))

    w = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _run(w, trigger_once)


def start_upload_publishing(records: DataFrame, checkpoint: str, publish: Callable[[DataFrame, int], object],
                            trigger_once: bool = True) -> StreamingQuery:
    """Hand each micro-batch of uploaded records and its number to
    ``publish``, which must write a repeated batch in place
    (``plans.uploads.publish_batch`` does)."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        publish(batch, batch_id)

    return _run(records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink), trigger_once)
