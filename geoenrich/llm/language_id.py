"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts of up to ``depth`` bytes with the
counts of the bytes that followed them. A byte costs ``-log2`` of its share
after the longest known context; where it never followed, the escape
probability is paid and the context one byte shorter is asked, down to a
uniform choice among 256. Counts stay frozen while scoring, so a byte's cost
depends on the bytes before it alone, and the costs of all contexts form one
table. Texts are scored whole; the language with the shortest code wins.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from geoenrich.llm.textbatch import map_text, slices, utf8

UNKNOWN = "und"
#: Costs are kept in this many parts of a bit, so that sums are exact.
PARTS = 4096


class LanguageModel(NamedTuple):
    """Byte classes, next context by (context, class), and cost by (context, class, language)."""

    languages: list[str]
    depth: int
    classes: np.ndarray
    following: np.ndarray
    costs: np.ndarray


def _count_grams(labelled: DataFrame, depth: int) -> DataFrame:
    """How often each run of ``depth + 1`` bytes occurs in a language; zero bytes stand before a text."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = utf8(batch.column("text"))
        lengths = np.diff(offsets)
        row = np.repeat(np.arange(len(lengths)), lengths)
        since = np.arange(len(data)) - offsets[row]
        grams = np.zeros(len(data), np.int64)
        for back in range(depth, -1, -1):
            byte = np.zeros(len(data), np.int64)
            byte[back:] = data[:len(data) - back] if back else data
            grams = grams << 8 | np.where(since >= back, byte, 0)
        codes, names = pd.factorize(batch.column("lang").to_pandas())
        found = pd.DataFrame({"lang": codes[row], "gram": grams}).value_counts(sort=False).reset_index()
        return pa.RecordBatch.from_pydict({
            "lang": pa.array([names[i] for i in found["lang"]], pa.string()),
            "gram": pa.array(found["gram"], pa.int64()), "n": pa.array(found["count"], pa.int64())})

    found = map_text(labelled, "text", "lang string, gram long, n long", count)
    return found.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id", depth: int = 4,
          sample_docs: int = 500, max_grams: int = 200_000, min_count: int = 100) -> LanguageModel:
    """Fit context trees on labelled texts.

    About ``sample_docs`` texts of each language are read, chosen by a hash
    of the id, and at most ``max_grams`` distinct byte runs of each, the most
    frequent, reach the driver. Contexts seen less than ``min_count`` times
    are cut. Rows without text or label are ignored; without any labelled
    text the model knows no language.
    """
    labelled = docs.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text")).where(
        "lang is not null and text is not null")
    totals = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not totals:
        return LanguageModel([], depth, np.zeros(256, np.int64), np.zeros((1, 1), np.int32),
                             np.zeros((1, 1, 0), np.int32))
    share = F.lit(0.0)
    for name, n in totals.items():
        share = F.when(F.col("lang") == name, min(1.0, sample_docs / n)).otherwise(share)
    chosen = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)).select("lang", "text")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    grams = _count_grams(chosen, depth).withColumn("place", place).where(F.col("place") <= max_grams).drop("place").toArrow()
    return _build(grams.to_pandas(), depth, min_count)


def _build(grams: pd.DataFrame, depth: int, min_count: int) -> LanguageModel:
    languages = sorted(grams["lang"].unique())
    # A count for every context length: what follows the last k bytes.
    counts: dict[bytes, np.ndarray] = {}
    tree: list[pd.DataFrame] = []
    for k in range(depth + 1):
        kept = grams.assign(gram=grams["gram"].to_numpy() & ((1 << 8 * (k + 1)) - 1))
        kept = kept.groupby(["lang", "gram"], as_index=False)["n"].sum()
        kept["context"] = kept["gram"].to_numpy() >> 8
        seen = kept.groupby(["lang", "context"])["n"].transform("sum")
        tree.append(kept[(seen >= min_count) | (k == 0)])
    used = sorted({int(b) for b in grams["gram"] & 255} | {0})
    classes = np.zeros(256, np.int64)  # class 0: the start of a text, 1: bytes never seen, then those seen
    classes[:] = 1
    classes[used] = np.arange(2, 2 + len(used))
    width = 2 + len(used)
    contexts = [(k, int(c)) for k in range(depth + 1) for c in sorted(tree[k]["context"].unique())]
    index = {c: i for i, c in enumerate(contexts)}
    following = np.zeros((len(contexts), width), np.int32)
    costs = np.full((len(contexts), width, len(languages)), 8, np.float32)
    seen = np.zeros((len(contexts), width, len(languages)), np.float32)
    for k, rows in enumerate(tree):
        at = [index[k, c] for c in rows["context"]]
        np.add.at(seen, (at, classes[rows["gram"] & 255], [languages.index(x) for x in rows["lang"]]), rows["n"])
    for i, (k, context) in enumerate(contexts):  # shorter contexts come first
        shorter = index[k - 1, context & ((1 << 8 * (k - 1)) - 1)] if k else None
        below = costs[i] if shorter is None else costs[shorter]
        total, kinds = seen[i].sum(0), (seen[i] > 0).sum(0)
        known = total > 0
        escape = np.where(known, np.log2(np.maximum(total + kinds, 1) / np.maximum(kinds, 1)), 0)
        costs[i] = np.where(seen[i] > 0, np.log2(np.maximum(total + kinds, 1) / np.maximum(seen[i], 1)), escape + below)
        if shorter is not None:
            following[i] = following[shorter]
        if k < depth:
            for byte in used:
                longer = index.get((k + 1, context << 8 | byte))
                if longer is not None:
                    following[i, classes[byte]] = longer
    following[:, 0] = following[:, classes[0]]
    costs[:, 0] = 0
    costs *= PARTS
    return LanguageModel(languages, depth, classes, following, np.rint(costs, out=costs).astype(np.int32))


def score(model: LanguageModel, column: pa.Array) -> np.ndarray:
    """Code length in bits of every text (rows) under every language (columns)."""
    data, offsets = utf8(column)
    rows, depth = len(column), model.depth
    if not len(data) or not model.languages:
        return np.zeros((rows, len(model.languages)))
    # Start marks stand before each text, so that no context reaches into the text before.
    symbols = np.zeros(len(data) + depth * rows + depth, np.int64)
    row = np.repeat(np.arange(rows), np.diff(offsets))
    symbols[np.arange(len(data)) + depth * (row + 1)] = model.classes[data]
    width = model.following.shape[1]
    following = model.following.reshape(-1)
    state = np.zeros(len(symbols) - depth, np.int64)
    for back in range(depth, 0, -1):
        state = following[state * width + symbols[depth - back:len(symbols) - back]]
    bits = model.costs.reshape(-1, len(model.languages))[state * width + symbols[depth:]]
    sums = np.zeros((len(bits) + 1, len(model.languages)), np.int64)
    np.cumsum(bits, axis=0, out=sums[1:])
    starts = offsets + depth * np.arange(rows + 1)
    return (sums[np.minimum(starts[1:], len(bits))] - sums[starts[:-1]]) / PARTS


def predict(docs: DataFrame, model: LanguageModel, text: str = "text", has_letter: Column | None = None) -> DataFrame:
    """Append ``lang_pred`` and ``score`` to every row, replacing columns of these names.

    ``score`` is the share of the winning language when all languages are
    equally likely beforehand. A text that is null or has no letter, or a
    model that knows no language, gives ``und`` and 0. Ties go to the first
    language in alphabetical order.
    """
    rows = docs.drop("lang_pred", "score")
    letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) if has_letter is None else has_letter
    rows = rows.withColumn("lang_pred", F.when(letter, "").otherwise(UNKNOWN)).withColumn("score", F.lit(0.0))
    if not model.languages:
        return rows.withColumn("lang_pred", F.lit(UNKNOWN))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batch: pa.RecordBatch) -> pa.RecordBatch:
        bits = np.concatenate([score(shared.value, part.column(text)) for part in slices(batch, text)])
        best = bits.argmin(1)
        odds = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
        names = batch.column("lang_pred").to_pylist()
        known = np.array([n != UNKNOWN for n in names])
        names = [shared.value.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
        at = batch.schema.get_field_index("lang_pred")
        columns = list(batch.columns)
        columns[at], columns[at + 1] = pa.array(names, pa.string()), pa.array(np.where(known, 1 / odds, 0.0))
        return pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return map_text(rows, text, rows.schema, label)
