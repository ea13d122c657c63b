"""Fill-in-the-middle texts: units and cuts against a plain tokeniser, and exact round trips, on small made-up texts."""

import hashlib
import re

from pyspark.sql import functions as F

from geoenrich.llm.fill_in_middle import fill_in_middle, restored

UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
TEXTS = ["", None, " ", "\t\n ", "one", " one  two three \x1c\n", "a b c d e f g", "é 漢字 😀   x\r\n\r\nend ", "<P", "<S><", "a <M> b",
         "<P>", "a  " * 300_000, " " * 600_000 + "x" * 600_000, "\x00 nul"]


def made(spark, percent=100, spm_percent=50):
    rows = [(i * 31 - 7, TEXTS[i % len(TEXTS)], "clash", 1) for i in range(10 * len(TEXTS))] + [(None, "no id here", "", 2)] + [(5, "twice the same", "", 3)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n int").repartition(3)
    found = fill_in_middle(docs, 42, percent, spm_percent)
    return rows, found.withColumn("back", restored(F.col("output"), F.col("form"))).collect()


def test_every_text_comes_back_and_is_cut_between_units(spark):
    rows, found = made(spark)
    assert sorted((r.doc_id is None, r.doc_id, r.back) for r in found if r.doc_id) == sorted((False, i, t or "") for i, t, *_ in rows if i)
    texts = {i: t or "" for i, t, *_ in rows}
    forms = set()
    for r in found:
        text = texts[r.doc_id]
        units = re.findall(UNIT, text)
        assert r.n == len(units) and r.back == text
        plain = not text or re.search("<[PSM]>", text) is not None
        assert (r.form == "plain") == plain == (r.prefix_chars is None) == (r.middle_chars is None)
        if plain:
            assert r.output == text
            continue
        forms.add(r.form)
        h = hashlib.sha256(f"42:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        low, high = sorted(int(h[i:i + 8], 16) % (len(units) + 1) for i in (0, 8))
        prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
        assert (r.prefix_chars, r.middle_chars) == (len(prefix), len(middle))
        assert r.form == ("spm" if int(h[24:32], 16) % 100 < 50 else "psm")
        assert r.output == (f"<S>{suffix}<P>{prefix}<M>{middle}" if r.form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}")
    assert forms == {"psm", "spm"}


def test_share_of_documents_and_no_documents(spark):
    assert {r.form for r in made(spark, percent=0)[1]} == {"plain"}
    _, found = made(spark, percent=50, spm_percent=100)
    assert {r.form for r in found} == {"plain", "spm"}
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
