"""Training texts for filling in the middle: a document is cut in three and its parts are reordered.

A document is cut between units, each a word with the white space before it
(white space at the end is a unit of its own). One full match of a pattern
that repeats the unit retains every repetition, so the ends of its captures
give the number of units and both cuts at once.

The parts are rendered with a marker before each, either prefix, suffix,
middle (``psm``) or suffix, prefix, middle (``spm``). Everything that is left
to chance follows from the seed and the document's id, so that a repeated run
and a recomputed task give the same texts.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, functions as F

from geoenrich.llm.textbatch import map_text

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Possessive, so that no way back is kept for the units already matched.
UNITS = regex.compile(r"((?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++))*+")
_WORD_END = regex.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D])")
_MARKERS = regex.compile("|".join((PREFIX, SUFFIX, MIDDLE)))
#: A longer text is matched in parts, as a match can't retain any number of captures.
PART = 1 << 18


def unit_ends(text: str) -> list[int]:
    """The offset at which each unit ends, after a first 0."""
    ends, at = [0], 0
    while at < len(text):
        cut = _WORD_END.search(text, at + PART)
        stop = cut.end() if cut else len(text)
        ends += UNITS.fullmatch(text, at, stop).ends(1)
        at = stop
    return ends


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four 32-bit numbers that depend on seed and id only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[at:at + 4], "big") for at in (0, 4, 8, 12)]


def transform(text: str, doc_id: int | None, seed: int, percent: int, spm_percent: int) -> tuple:
    """Units, form, characters of prefix and middle, and output of one text."""
    ends = unit_ends(text)
    n = len(ends) - 1
    one, two, reorder, suffix_first = draws(seed, doc_id)
    if not n or reorder % 100 >= percent or _MARKERS.search(text):
        return n, "plain", None, None, text
    low, high = sorted((ends[one % (n + 1)], ends[two % (n + 1)]))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if suffix_first % 100 < spm_percent:
        return n, "spm", low, high - low, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", low, high - low, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. About
    ``percent`` % of the documents are reordered, ``spm_percent`` % of these
    with the suffix first. The others are ``plain``, with the text as output
    and null for the two lengths; so are texts that are null or empty (their
    output is empty) and texts that contain a marker. Repeated rows are
    returned each, with equal results. Lengths count code points. A text is
    held whole by its task, with some 50 bytes for each of its units.
    """

    def work(batch: pa.RecordBatch) -> dict:
        ids = batch.column("doc_id")
        rows = [transform(text or "", doc_id, seed, percent, spm_percent)
                for doc_id, text in zip(ids.to_pylist(), batch.column("text").to_pylist())]
        n, form, prefix, middle, output = zip(*rows) if rows else ((),) * 5
        return {"doc_id": ids, "n": pa.array(n, pa.int64()), "form": pa.array(form, pa.string()),
                "prefix_chars": pa.array(prefix, pa.int64()), "middle_chars": pa.array(middle, pa.int64()),
                "output": pa.array(output, pa.string())}

    return map_text(docs.select(F.col("doc_id").cast("long"), "text"), "text",
                    "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string", work)


def restored(output: Column, form: Column) -> Column:
    """The text from which an output was made: prefix, middle and suffix, as its markers show them."""
    parts = F.split(output, _MARKERS.pattern)
    order = F.when(form == "psm", F.array(F.lit(1), F.lit(3), F.lit(2))).otherwise(F.array(F.lit(2), F.lit(3), F.lit(1)))
    return F.when(form == "plain", output).otherwise(F.array_join(F.transform(order, lambda i: F.get(parts, i)), ""))
