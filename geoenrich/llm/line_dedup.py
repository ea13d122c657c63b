"""Removal of passages of several lines that stand in an earlier document.

1. Texts are cut into chunks of lines where a rolling hash over the hashes of
   three lines has its highest bits unset. The cuts depend on the lines around
   them alone, so a passage is cut alike wherever it starts. Chunks that an
   earlier place has are removed.
2. A shared passage may start and end within a chunk, or be shorter than one.
   So every two neighbouring lines that no removed chunk holds are looked up
   too. This extends the passages found line by line, and finds short ones.

Blank lines between others belong to a chunk or pair, but don't count as lines
of their own. Both are grouped by hash over all documents, compared byte by
byte with the first of their group, and their lines removed where equal. The
pairs alone would give the same result; chunks spare them most of the lines of
long repeated passages.

All steps are DataFrame expressions. Texts leave their partition only where
they may hold a repeated window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from geoenrich.llm.staging import where_listed
from geoenrich.session import write_stage


#: Highest bits of the rolling hash that are unset at a cut: one line in four starts a chunk.
CHUNK_BITS = 2


def _fix(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose values are computed once, however often later expressions use them."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def with_lines(docs: DataFrame, text: str) -> DataFrame:
    """Append ``_lines``, each text's lines, and ``_full``, the places of those that are not blank."""
    rows = _fix(docs, _lines=F.split(F.coalesce(F.col(text), F.lit("")), "\n"))
    return _fix(rows, _full=F.expr(r"filter(sequence(0, size(_lines) - 1), i -> _lines[i] rlike r'\S')"))


def _passage(a: str, b: str) -> str:
    """SQL for the text from the line with place ``a`` in ``_full`` to that with place ``b``."""
    return f"array_join(slice(_lines, _full[{a}] + 1, _full[{b}] - _full[{a}] + 1), '\\n')"


def with_chunks(lines: DataFrame) -> DataFrame:
    """Append ``_spans``: the first and last place in ``_full`` of each chunk of two lines or more."""
    rows = _fix(lines, _hashes=F.expr("transform(_full, i -> xxhash64(_lines[i]))"))
    rolling = "_hashes[i] ^ shiftleft(_hashes[i - 1], 1) ^ shiftleft(_hashes[i - 2], 2)"
    starts = (f"filter(sequence(0, size(_full)), i -> i = 0 or i = size(_full) or "
              f"if(i > 1, shiftrightunsigned({rolling}, {64 - CHUNK_BITS}) = 0, false))")
    rows = _fix(rows, _starts=F.expr(starts))
    spans = "transform(slice(_starts, 2, size(_starts)), (s, i) -> struct(_starts[i] as _a, s - 1 as _b))"
    return rows.withColumn("_spans", F.expr(f"filter({spans}, s -> s._b > s._a)")).drop("_hashes", "_starts")


def _span_hashes(rows: DataFrame) -> DataFrame:
    """One row for each of ``_spans``: ``_id``, ``_row``, its first and last place ``_a`` and ``_b``, and its text's ``_hash``."""
    return rows.select("_id", "_row", F.inline(F.expr(
        f"transform(_spans, s -> struct(s._a as _a, s._b as _b, xxhash64({_passage('s._a', 's._b')}) as _hash))")))


def _pair_hashes(texts: DataFrame, text: str) -> DataFrame:
    """``_id``, ``_row`` and ``_pairs``: the hashes of each two neighbouring lines that are not blank."""
    return _fix(with_lines(texts, text), _pairs=F.expr(
        f"if(size(_full) > 1, transform(sequence(1, size(_full) - 1), k -> xxhash64({_passage('k - 1', 'k')})), array())"
    )).select("_id", "_row", "_pairs")


def _pairs_outside(pairs: DataFrame) -> DataFrame:
    """The pairs that no span in ``_removed`` holds, as ``_span_hashes`` gives them."""
    inside = "flatten(transform(coalesce(_removed, array()), r -> sequence(r._a + 1, r._b)))"
    places = f"if(size(_pairs) > 0, array_except(sequence(1, size(_pairs)), {inside}), array())"
    return pairs.select("_id", "_row", F.inline(F.expr(
        f"transform({places}, k -> struct(k - 1 as _a, k as _b, _pairs[k - 1] as _hash))")))


def _repeated(docs: DataFrame, text: str, spans: DataFrame) -> DataFrame:
    """The ``spans`` whose text stands at an earlier place: ``_row`` and
    ``_removed``, a list of them.

    ``spans`` has ``_id``, ``_row``, ``_a``, ``_b`` and ``_hash``, and ``docs``
    the texts under the same ``_row``.
    """
    place = F.struct("_id", "_row", "_a")
    first = spans.groupBy("_hash").agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
    first = write_stage(first.where("_first <> _last").select("_hash", "_first"), "first-passages")
    places = spans.join(first, "_hash").where("not (_row = _first._row and _id <=> _first._id and _a = _first._a + 1)")
    places = write_stage(places.distinct(), "repeated-passages")

    # Byte comparison with the first of the group.
    listed, _ = where_listed(docs.select("_row", text), places.select("_row"))
    wanted = places.groupBy("_row").agg(F.collect_set(F.struct(
        "_hash", "_a", "_b", (place == F.col("_first")).alias("_is_first"))).alias("_wanted"))
    texts = with_lines(listed.dropDuplicates(["_row"]).join(wanted, "_row"), text)
    texts = write_stage(texts.select("_row", "_lines", "_full", F.inline("_wanted")).select(
        "_row", "_hash", "_a", "_b", "_is_first", F.expr(_passage("_a", "_b")).alias("_text")), "passage-texts")
    same = texts.where("not _is_first").join(
        texts.where("_is_first").select("_hash", F.col("_text").alias("_first_text")), "_hash")
    removed = same.where("_text = _first_text").groupBy("_row").agg(F.collect_set(F.struct("_a", "_b")).alias("_removed"))
    return write_stage(removed, "removed-passages")


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without passages of lines that an earlier document, or an earlier place in one, has.

    All columns stay; ``text`` loses the removed lines, and ``n_lines`` and
    ``n_removed`` are appended, replacing columns of these names. Earlier
    means a smaller id; null ids come first, and rows of one id go by a hash
    of their text. Of fully repeated rows, all are cut alike. Passages are
    judged on the input, and a pair that overlaps its own first place stays. A
    null text stays null and has 0 lines. A text of which only blank lines
    would stay becomes empty.
    """
    docs = docs.drop("n_lines", "n_removed").withColumn("_row", F.xxhash64(doc_id, text))
    texts = docs.select(F.col(doc_id).alias("_id"), "_row", text)
    chunks = _repeated(docs, text, _span_hashes(with_chunks(with_lines(texts, text))))
    # Hashed before the join, so that no text has to move for it.
    listed, others = (_pair_hashes(part, text) for part in where_listed(texts, chunks.select("_row")))
    rest = listed.join(chunks, "_row", "left").select("_id", "_row", "_pairs", "_removed").unionByName(others, allowMissingColumns=True)
    pairs = _repeated(docs, text, _pairs_outside(rest))
    removed = chunks.unionAll(pairs).groupBy("_row").agg(F.flatten(F.collect_list("_removed")).alias("_removed"))

    listed, others = where_listed(docs, removed.select("_row"))
    cut = with_lines(listed.join(removed, "_row", "left"), text)
    gone = "flatten(transform(_removed, r -> sequence(_full[r._a], _full[r._b])))"
    cut = _fix(cut, _left=F.expr(f"array_except(sequence(0, size(_lines) - 1), coalesce({gone}, array()))"))
    cut = _fix(cut, _kept=F.expr("if(_removed is null or arrays_overlap(_left, _full), "
                                 "transform(_left, i -> _lines[i]), array())")).withColumn("n_lines", F.size("_lines"))
    cut = cut.withColumn("n_removed", F.col("n_lines") - F.size("_kept")).withColumn(
        text, F.when(F.col("n_removed") > 0, F.array_join("_kept", "\n")).otherwise(F.col(text)))
    lines = F.coalesce(F.size(F.split(text, "\n")), F.lit(0))
    others = others.withColumn("n_lines", F.when(F.col(text).isNull(), 0).otherwise(lines)).withColumn("n_removed", F.lit(0))
    columns = [c for c in docs.columns if c != "_row"] + ["n_lines", "n_removed"]
    return cut.withColumn("n_lines", F.when(F.col(text).isNull(), 0).otherwise(F.col("n_lines"))).select(columns).unionAll(
        others.select(columns))
