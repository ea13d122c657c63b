"""Request preparation, dense ids, chunks, stamping and backfill."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geoenrich.operators import prepare, publish
from geoenrich.operators.enrich import enrich_in_batches

DEMO = prepare.SourceProfile("demographics", "ADDRESS", "CITY", "STATE", "ZIP", "demographics", False)


def test_build_requests(spark):
    df = spark.createDataFrame([(1, " 12 Oak ", "NA", None, "48201"), (2, "N/A", "x", "y", "z"), (3, " \t", "", "", ""),
                                (1, " 12 Oak ", "NA", None, "48201")],
                               "intake_id long, ADDRESS string, CITY string, STATE string, ZIP string")
    got = [tuple(r) for r in prepare.build_requests(df, DEMO, "intake_id").collect()]
    assert got == [(1, " 12 Oak ", "", "", "48201")] * 2


def test_missing_mapped_column_fails(spark):
    df = spark.createDataFrame([(1, "a")], "id long, ADDRESS string")
    with pytest.raises(ValueError):
        prepare.map_source_columns(df, DEMO)


def test_dense_index(spark):
    rows = [(i % 7, i) for i in range(500)] + [(3, 999), (3, 999)]
    df = spark.createDataFrame(rows, "g long, v long")
    out = prepare.dense_index(df, ["g", "v"], "pos", partitions=5).collect()
    assert sorted(r.pos for r in out) == list(range(len(rows)))
    ordered = [(r.g, r.v) for r in sorted(out, key=lambda r: r.pos)]
    assert ordered == sorted(rows)


def test_dense_index_spreads_one_order_value(spark):
    # 2,000 distinct rows share one order value: the whole-row hash tie-break
    # spreads them over several range partitions, positions stay dense.
    df = spark.range(2000).select(F.lit(1).alias("g"), F.col("id").alias("v"))
    out = prepare.dense_index(df, ["g"], "pos", partitions=4)
    assert sorted(r.pos for r in out.collect()) == list(range(2000))
    assert out.select(F.spark_partition_id().alias("part")).distinct().count() > 1


def test_assign_chunks(spark):
    df = spark.range(13001).withColumnRenamed("id", "request_id")
    out = prepare.assign_chunks(df, "request_id")
    sizes = {r.chunk: r["count"] for r in out.groupBy("chunk").count().collect()}
    assert sorted(sizes) == [0, 1, 2] and max(sizes.values()) <= 6000 and sum(sizes.values()) == 13001


def test_enrich_in_batches_isolates_failing_chunk(spark):
    req = spark.range(9000).select(F.col("id").alias("request_id"), F.lit("1 A St\nx").alias("street"),
                                   F.lit("c").alias("city"), F.lit("s").alias("state"), F.lit("z").alias("zip"))

    def client(chunk):
        if (chunk["request_id"] == 0).any():
            raise RuntimeError("service unavailable")
        import pandas as pd
        return pd.DataFrame({"request_id": chunk["request_id"], "status": "Ready", "detail": "ok"})

    out = enrich_in_batches(req, client, chunk_rows=4000)
    by_chunk = {r.chunk: (r.status, r["count"]) for r in out.groupBy("chunk", "status").count().collect()}
    bad = [c for c, (s, _) in by_chunk.items() if s == "Error"]
    assert len(bad) == 1 and out.count() == 9000
    assert all(n <= 4000 for _, n in by_chunk.values())


def test_stamp_and_move(spark):
    df = spark.createDataFrame([("old", 1, "2024-01-01", "x")], "dataset string, id long, dateingested string, z string")
    s = publish.stamp(df, "van", dt.date(2025, 1, 15))
    assert s.columns == ["dataset", "id", "dateingested", "dategeocoded", "z"]
    assert tuple(s.first()) == ("van", 1, "2024-01-01", dt.date(2025, 1, 15), "x")
    assert publish.stamp(df.drop("dateingested"), "v", dt.date(2025, 1, 1)).columns[-1] == "dategeocoded"
    assert publish.move_column_after(df, "z", "dataset").columns == ["dataset", "z", "id", "dateingested"]
    assert publish.move_column_after(df, "nope", "dataset").columns == df.columns


def test_backfill(spark):
    arch = spark.createDataFrame([
        (1, "Match (AI Corrected - Flash)", "", "x", "x", "x", "x", "x"),
        (2, "Match (AI Corrected - Pro)", "26", "001", "000001", "1000", "26001000001", "260010000011000"),
        (3, "Match", None, None, None, None, None, None)],
        "archive_id long, match_status string, state_fips string, county_fips string, tract string, block string, "
        "fips_11 string, fips_15 string")
    found = spark.createDataFrame([(1, "261635259001004"), (2, "999999999999999")], "archive_id long, geoid string")
    got = {r.archive_id: r for r in publish.backfill_fips(arch, found.filter(F.col("archive_id") == 1)).collect()}
    assert (got[1].state_fips, got[1].tract, got[1].fips_15, got[1].backfilled) == ("26", "525900", "261635259001004", True)
    assert got[2].backfilled is False and got[2].state_fips == "26"


def test_finalize_backfills_corrected_rows(spark):
    replies = spark.createDataFrame([
        ("7", "a", "Match (AI Corrected - Pro)", "Exact", "m", "0.5,0.5", "1", "L", "", "", "", ""),
        ("8", "b", "Match", "Exact", "m", "0.5,0.5", "1", "L", "26", "1", "2", "3"),
        ("9", "c", "No_Match", "", "", "", "", "", "", "", "", "")],
        "unique_id string, input_address string, match_status string, match_type string, matched_address string, "
        "coordinates string, tiger_line_id string, side string, state_fips string, county_fips string, tract string, "
        "block string")
    source = spark.createDataFrame([(7, "x", "2024-01-01"), (8, "y", "2024-01-02"), (9, "z", None)],
                                   "intake_id long, ADDRESS string, dateingested string")
    ring = [{"lon": 0.0, "lat": 0.0}, {"lon": 1.0, "lat": 0.0}, {"lon": 1.0, "lat": 1.0}, {"lon": 0.0, "lat": 1.0},
            {"lon": 0.0, "lat": 0.0}]
    blocks = spark.createDataFrame([("261635259001004", [ring])], "geoid string, rings array<array<struct<lon:double,lat:double>>>")
    out = {r.intake_id: r for r in publish.finalize(replies, source, "demo", dt.date(2025, 1, 1), blocks=blocks).collect()}
    assert sorted(out) == [7, 8]
    assert (out[7].state_fips, out[7].fips_15) == ("26", "261635259001004")
    assert (out[8].state_fips, out[8].fips_11) == ("26", "26001000002")
    assert out[7].dataset == "demo" and out[7].dategeocoded == dt.date(2025, 1, 1)


def test_observed_match_rate_counts_every_result_during_the_write(spark, tmp_path):
    from geoenrich.operators import metrics
    res = spark.createDataFrame([("Match",), ("No_Match",), ("Tie",), (None,), ("Match (AI Corrected - Pro)",),
                                 ("match",), ("Match",)], "match_status string")
    counted, seen = metrics.observe_match_rate(res)
    # Only matches are written, yet the counts cover every result.
    counted.filter(F.col("match_status").startswith("Match")).write.parquet(str(tmp_path / "out"))
    assert metrics.observed_rate(seen) == {"matched": 3, "total": 7, "percent": 42.86}
    want = metrics.match_rate(res).first()
    assert (want["matched"], want["total"], want["percent"]) == (3, 7, 42.86)


def test_upload_lines_render_one_csv_record_per_request():
    import csv
    import io

    import pandas as pd
    from geoenrich.operators.enrich import upload_lines
    # Made-up rows with quotes, commas, line breaks, tabs and non-ASCII text.
    rows = [(1, '12 "Oak" St', "Flint, MI", None, "48503"), (2, "a\nb", "c\r\nd", "MI", ""), (3, "", "", "", ""),
            (4, 'x,"y"', "tab\there", " sp ", "0042"), (5, "é ü", "北京", "MI", "1")]
    df = pd.DataFrame(rows, columns=["request_id", "street", "city", "state", "zip"])
    got = list(upload_lines(df)["detail"])
    parsed = [next(csv.reader(io.StringIO(line))) for line in got]
    want = [[str(r[0])] + [("" if v is None else v).replace("\r\n", " ").replace("\n", " ") for v in r[1:]]
            for r in rows]
    assert parsed == want and all("\n" not in line for line in got)
    assert list(upload_lines(df.iloc[:0])["detail"]) == []
