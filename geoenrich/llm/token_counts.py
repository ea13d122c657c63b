"""Token counts under a piece vocabulary, without running its tokenizer per text.

Texts are cut into pre-tokens that no piece crosses: a run of word-start
marks with the characters after it. A batch's distinct pre-tokens are merged
together (``bpe.merge_words``), and a text's count is the sum over its
pre-tokens.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from geoenrich.llm import bpe
from geoenrich.llm.lookup import Memory
from geoenrich.llm.textbatch import code_points, map_text, range_hashes, repeat_ranges

MARK = 0x2581


class Pieces(NamedTuple):
    """Symbol of each code point, the tokens that an unmerged symbol makes, and the merges."""

    symbols: np.ndarray
    tokens: np.ndarray
    merges: bpe.Merges


@functools.lru_cache(maxsize=2)
def load_pieces(model_file: str) -> Pieces:
    """Read the pieces of a sentencepiece BPE model with byte fallback and no normalisation."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ids = {model.id_to_piece(i): i for i in plain}
    if any("▁" in p.lstrip("▁") for p in ids):
        raise ValueError("a piece spans several words")
    # A character outside the vocabulary falls back to its UTF-8 bytes: symbols size + 1 to size + 4.
    points = np.arange(0x110000)
    symbols = size + 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
    tokens = np.ones(size + 5, np.int64)
    tokens[size + 1:] = [1, 2, 3, 4]
    for piece, i in ids.items():
        if len(piece) == 1:
            symbols[ord(piece)] = i
    unlisted = {}  # characters that occur in longer pieces only still merge
    rows = []
    scores = sorted({model.get_score(i) for i in plain}, reverse=True)
    rank = {s: r for r, s in enumerate(scores)}
    for piece, i in ids.items():
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            pair = [ids.get(x) for x in (left, right)]
            for k, x in enumerate((left, right)):
                if pair[k] is None and len(x) == 1:
                    pair[k] = unlisted.setdefault(x, size + 5 + len(unlisted))
            if None not in pair:
                rows.append((*pair, rank[model.get_score(i)], i))
    tokens = np.r_[tokens, [len(x.encode()) for x in unlisted]].astype(np.int64)
    for x, symbol in unlisted.items():
        symbols[ord(x)] = symbol
    left, right, ranks, merged = np.array(rows, np.int64).T
    return Pieces(symbols, tokens, bpe.merge_table(left, right, ranks, merged))


class TokenCounter:
    """Counts the tokens of Arrow text columns; remembers the counts of pre-tokens it has met."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.memory = pieces, Memory(np.int64)

    def count(self, column: pa.Array) -> np.ndarray:
        """Tokens of every row."""
        text, at = code_points(column)
        filled = np.flatnonzero(np.diff(at))
        totals = np.zeros(len(column), np.int64)
        if not len(filled):
            return totals
        # Every text that is not empty starts with a mark of its own, and spaces are marks.
        starts = at[:-1][filled] + np.arange(len(filled))
        points = np.empty(len(text) + len(filled), np.uint32)
        own = np.ones(len(points), bool)
        own[starts] = False
        points[~own] = MARK
        points[own] = np.where(text == 32, MARK, text)
        first = points == MARK
        first[1:] &= points[:-1] != MARK
        first[starts] = True
        begins = np.flatnonzero(first)
        ends = np.r_[begins[1:], len(points)]

        def learn(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            lengths = (ends - begins)[words]
            symbols = self.pieces.symbols[points[repeat_ranges(begins[words], lengths)]]
            left, sizes = bpe.merge_words(self.pieces.merges, symbols, lengths)
            counts = np.add.reduceat(self.pieces.tokens[left], np.cumsum(sizes) - sizes)
            return counts, np.ones(len(words), np.int64)

        where, _ = self.memory.get(range_hashes(points.astype(np.uint64) + np.uint64(1), begins, ends), learn)
        totals[filled] = np.add.reduceat(self.memory.values[where], np.searchsorted(begins, starts))
        return totals


def count_tokens(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Append ``n_bytes`` (UTF-8) and ``n_tokens`` to every row, replacing columns of these names.

    Counts are those of the model without begin or end tokens. A null or
    empty text has 0 bytes and 0 tokens. ``model_file`` must exist under
    this path on every executor.
    """
    rows = docs.drop("n_bytes", "n_tokens").withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
    rows = rows.withColumn("n_tokens", F.lit(0).cast("long"))
    counters: dict[str, TokenCounter] = {}

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        if model_file not in counters:
            counters[model_file] = TokenCounter(load_pieces(model_file))
        found = pa.array(counters[model_file].count(batch.column(text)), pa.int64())
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], found], schema=batch.schema)

    return map_text(rows, text, rows.schema, count)
