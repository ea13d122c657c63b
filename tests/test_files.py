"""CSV round trips, multi-line repair, typed scans, folder loads and tables."""

# Rows, places and workbook contents in this module are made up for the test.

import io
import os
import zipfile
from xml.sax.saxutils import escape

import pytest

from geoenrich.sources import files

TRICKY = [("1", "0042", ' "quoted" ', "a,b", "line\nbreak", "tab\there", ""),
          ("2", "  lead", "trail  ", 'say ""hi""', "cr\r\nlf", "Niño", None),
          ("3", "NA", "N/A", "null", "None", "#N/A", "nan")]
COLS = "id string, a string, b string, c string, d string, e string, f string"


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(TRICKY, COLS)
    out = str(tmp_path / "out")
    files.write_csv(df, out)
    back = {r.id: tuple(r) for r in files.read_csv_text(spark, out, tokens=()).collect()}
    for row in TRICKY:
        assert back[row[0]] == tuple("" if v is None else v for v in row)
    tokens = {r.id: tuple(r) for r in files.read_csv_text(spark, out).collect()}
    assert tokens["3"] == ("3", "", "", "", "", "", "")


def test_refuses_to_overwrite_input(spark, tmp_path):
    src = str(tmp_path / "src")
    spark.createDataFrame(TRICKY, COLS).write.parquet(src)
    df = spark.read.parquet(src)
    with pytest.raises(ValueError):
        files.write_csv(df, src)


def test_flatten_multiline(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "x.csv").write_text('id,street,note\n1,"12 Oak\nSt", keep\n\n2,\tTab,"a,\r\nb"\n')
    out = files.flatten_multiline_csv(spark, str(src), str(tmp_path / "out"))
    got = {r.id: (r.street, r.note) for r in out.collect()}
    assert got == {"1": ("12 OakSt", "keep"), "2": ("\tTab", "a,b")}
    text = "".join(open(os.path.join(tmp_path / "out", f)).read() for f in os.listdir(tmp_path / "out")
                   if f.endswith(".csv"))
    assert '"12 OakSt"' in text and all(line.count('"') % 2 == 0 for line in text.splitlines())
    with pytest.raises(ValueError):
        files.flatten_multiline_csv(spark, str(src), str(src))


def test_typed_scan(spark, tmp_path):
    p = tmp_path / "t"
    p.mkdir()
    (p / "a.csv").write_text("id,zip,n,x,ts,t\n1,01234,1.5,7,2024-01-02 03:04:05,a\n2,,2,,2024-01-02 03:04:06,\n")
    df = files.read_csv_typed(spark, str(p), ["zip"])
    assert dict(df.dtypes) == {"id": "bigint", "zip": "string", "n": "double", "x": "bigint", "ts": "timestamp",
                               "t": "string"}
    assert sorted(r.zip or "" for r in df.collect()) == ["", "01234"]


def _xlsx(rows, sheet):
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    body = "".join(f'<row r="{n}">' + "".join(
        f'<c r="{chr(65 + i)}{n}" t="inlineStr"><is><t>{escape(v)}</t></is></c>' for i, v in enumerate(r))
        + "</row>" for n, r in enumerate(rows, 1))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                                      f'<sheet name="Other" sheetId="1" r:id="rId2"/>'
                                      f'<sheet name="{sheet}" sheetId="2" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{body}</sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{main}"><sheetData></sheetData></worksheet>')
    return buf.getvalue()


def test_load_folder(spark, tmp_path):
    d = tmp_path / "mixed"
    d.mkdir()
    (d / "a.CSV").write_text("Zip,City\n01234,Flint\n")
    (d / "b.txt").write_text("City,Zip\nTroy,48084\n")
    (d / "c.xlsx").write_bytes(_xlsx([["Zip", "City"], ["00501", "Holtsville"]], "Data"))
    by_name = {r.City: r.Zip for r in files.load_folder(spark, str(d), sheet="Data").collect()}
    assert by_name == {"Flint": "01234", "Troy": "48084", "Holtsville": "00501"}
    for n in range(3):
        (d / f"more {n}.csv").write_text(f"City,Zip\nPlace{n},\n")
    loaded = files.load_folder(spark, str(d), sheet="Data")
    assert {r.City: r.Zip for r in loaded.collect()} == by_name | {f"Place{n}": None for n in range(3)}
    assert loaded.select("source_file").distinct().count() == 6
    by_index = {r.City for r in files.load_folder(spark, str(d), sheet=1).collect()}
    assert "Holtsville" in by_index
    (d / "e.xlsx").write_bytes(_xlsx([["Zip", "City"], ["", "Novi"]] + [["1", "Utica"]] * 10_001, "Data"))
    book = files.load_folder(spark, str(d), sheet="Data").where("source_file like '%e.xlsx'")
    assert {r.City: (r.Zip, r["count"]) for r in book.groupBy("City", "Zip").count().collect()} == {"Novi": (None, 1), "Utica": ("1", 10_001)}
    (d / "d.json").write_text("{}")
    with pytest.raises(ValueError):
        files.load_folder(spark, str(d))


def test_append_evolve_and_upsert(spark, tmp_path):
    name = "t_" + os.path.basename(str(tmp_path)).replace("-", "_")
    loc = str(tmp_path / "tbl")
    files.append_evolve(spark, spark.createDataFrame([(1, "a")], "id long, x string"), name, loc)
    files.append_evolve(spark, spark.createDataFrame([(2, "b", "z")], "id long, x string, y string"), name, loc)
    files.append_evolve(spark, spark.createDataFrame([], "id long"), name, loc)
    got = sorted(tuple(r) for r in spark.table(name).collect())
    assert got == [(1, "a", None), (2, "b", "z")]
    batch = spark.createDataFrame([(2, "B", "Z"), (2, "B", "Z"), (3, "c", None)], "id long, x string, y string")
    files.upsert_table(spark, name, batch, "id", str(tmp_path / "v1"))
    again = files.upsert_table(spark, name, batch, "id", str(tmp_path / "v2"))
    assert sorted(tuple(r) for r in again.collect()) == [(1, "a", None), (2, "B", "Z"), (3, "c", None)]
