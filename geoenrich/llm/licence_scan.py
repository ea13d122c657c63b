"""Licence texts and notices in documents, by word-bigram overlap with templates.

Words are compared without case and punctuation. A passage is a licence where
the Dice coefficient of its distinct word bigrams and a template's reaches a
threshold. Passages start and end at any word, so line breaks don't matter.
The coefficient bounds them: a passage with more than ``(2 - t) / t`` times as
many bigrams as the template, or with less than ``t / (2 - t)`` of the
template's, can't reach ``t``. The best passages start and end with a bigram of
the template, and the first doesn't recur, so only such passages are tried.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from geoenrich.llm.licence_texts import TEMPLATES, full_texts
from geoenrich.llm.textbatch import NOT_ALPHANUMERIC, map_text, split_words, utf8, windows

FOUND = "doc_id long, licence string, dice double, first_line long, last_line long"


class Templates:
    """Bigrams of all templates: a sorted list of hashes, and which template has which."""

    def __init__(self, texts: dict[str, tuple[str, ...]]):
        pairs = [(name, text) for name, kinds in texts.items() for text in kinds]
        self.names = [name for name, _ in pairs]
        sets = []
        for _, text in pairs:
            sets.append(np.unique(windows(split_words(*utf8(pa.array([text])), NOT_ALPHANUMERIC, True), 2)[1]))
        self.sizes = np.array([len(s) for s in sets])
        self.hashes = np.unique(np.concatenate(sets))
        self.has = np.stack([np.isin(self.hashes, s) for s in sets], axis=1)

    def scan(self, bigrams: np.ndarray, known: np.ndarray, least: float) -> dict[str, tuple[float, int, int]]:
        """The best passage for each licence in one text: coefficient, first and last bigram.

        ``bigrams`` are hashes and ``known`` their places in ``hashes``, or -1.
        Where passages overlap, the one counts that shares most with its
        template, less what only one of the two has.
        """
        hits = np.flatnonzero(known >= 0)
        needed = np.ceil(least * self.sizes / (2 - least) - 1e-9).astype(int)
        tried = np.flatnonzero(self.has[np.unique(known[hits])].sum(0) >= needed)
        if not len(tried):
            return {}
        order = np.argsort(bigrams, kind="stable")
        same = np.flatnonzero(bigrams[order[1:]] == bigrams[order[:-1]])
        before, after = np.full(len(bigrams), -1), np.full(len(bigrams), len(bigrams))
        before[order[same + 1]], after[order[same]] = order[same], order[same + 1]
        distinct = np.r_[0, np.cumsum(before < 0)]
        passages = []
        for t in tried:
            size, most = self.sizes[t], (2 - least) * self.sizes[t] / least + 1e-9
            own = np.zeros(len(bigrams), bool)
            own[hits] = self.has[known[hits], t]
            at = np.flatnonzero(own)
            first, last = at[:len(at) - needed[t] + 1], at[needed[t] - 1:]
            for start in first[(last < after[first]) & (distinct[last + 1] - distinct[first] <= most)].tolist():
                length = int(2 * most)
                while True:
                    stop = min(start + length, int(after[start]))
                    new = before[start:stop] < start
                    sizes = np.cumsum(new)
                    if stop == after[start] or sizes[-1] > most:
                        break
                    length *= 2
                both = np.cumsum(new & own[start:stop])
                dice = 2 * both / (sizes + size)
                end = int(dice.argmax())
                if dice[end] >= least:
                    passages.append((int(3 * both[end] - sizes[end] - size), float(dice[end]), start, start + end, self.names[t]))
        found: dict[str, tuple[float, int, int]] = {}
        taken = np.zeros(len(bigrams), bool)
        for _, dice, start, end, name in sorted(passages, key=lambda p: (-p[0], -p[1], *p[2:])):
            if not taken[start:end + 1].any():
                taken[start:end + 1] = True
                found.setdefault(name, (dice, start, end))
        return found


def scan_licences(docs: DataFrame, templates: dict[str, tuple[str, ...]] | None = None,
                  least: float = 0.8) -> DataFrame:
    """One row for each document and licence found in it, with the best passage.

    ``docs`` has ``doc_id`` and ``text``. Lines count from 0 and are numbered
    by the text's line breaks. Where passages overlap, the one that shares most
    with its template counts, so a full text claims the notices inside it; of
    equally good licences, the first by name. Null and empty texts hold no
    licence; repeated rows give repeated results; other columns are ignored.
    """
    if templates is None:
        long = full_texts()
        templates = {name: (*TEMPLATES.get(name, ()), *([long[name]] if name in long else [])) for name in sorted({*TEMPLATES, *long})}
    index = Templates(templates)
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        index = shared.value
        data, offsets = utf8(batch.column("text"))
        words = split_words(data, offsets, NOT_ALPHANUMERIC, fold_case=True)
        first, bigrams = windows(words, 2)
        at = np.minimum(np.searchsorted(index.hashes, bigrams), len(index.hashes) - 1)
        known = np.where(index.hashes[at] == bigrams, at, -1)
        breaks = np.flatnonzero(data == 10)
        bounds = np.searchsorted(first, words.rows)
        hit = np.r_[0, np.cumsum(known >= 0)]
        out = []
        ids = batch.column("doc_id").to_pylist()
        for row in np.flatnonzero(hit[bounds[1:]] > hit[bounds[:-1]]):
            part = slice(bounds[row], bounds[row + 1])
            for name, (dice, start, end) in index.scan(bigrams[part], known[part], least).items():
                words_at = words.starts[first[part][[start, end]] + [0, 1]]
                top, bottom = np.searchsorted(breaks, words_at) - np.searchsorted(breaks, offsets[row])
                out.append((ids[row], name, dice, top, bottom))
        names = ["doc_id", "licence", "dice", "first_line", "last_line"]
        kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 5, kinds)], names)

    return map_text(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "text", FOUND, scan)
