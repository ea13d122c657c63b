"""Byte-pair merging of many words at once.

Words are held as one ragged array of symbol ids. Every round looks up the
merge rank of all neighbouring symbols, picks each word's lowest rank (the
leftmost on ties) and merges that pair in every word simultaneously; words
without a mergeable pair leave the array. This gives what merging word by
word gives, in as many numpy rounds as the longest chain of merges.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from geoenrich.llm.lookup import Lookup

NO_MERGE = np.iinfo(np.int64).max


class Merges(NamedTuple):
    """Mergeable symbol pairs with the rank of each and the symbol that it becomes."""

    pairs: Lookup
    ranks: np.ndarray
    merged: np.ndarray


def merge_table(left: np.ndarray, right: np.ndarray, ranks: np.ndarray, merged: np.ndarray) -> Merges:
    """Build the lookup of pairs; symbols are below 2**31."""
    keys, first = np.unique(_pair(np.asarray(left, np.int64), np.asarray(right, np.int64)), return_index=True)
    pairs = Lookup((4 * len(keys)).bit_length())
    pairs.add(keys)
    # The last row answers for pairs that do not merge.
    return Merges(pairs, np.r_[np.asarray(ranks, np.int64)[first], NO_MERGE], np.r_[np.asarray(merged, np.int64)[first], 0])


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left << 32 | right).astype(np.uint64) + np.uint64(1)


def _look_up(table: Merges, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = table.pairs.find(_pair(left, right))
    return table.ranks[at], table.merged[at]


def merge_words(table: Merges, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge every word as far as it goes; words follow each other in ``symbols`` and none is empty.

    Returns the surviving symbols, in the same order, and how many each word has.
    """
    symbols = symbols.astype(np.int64)
    word = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(symbols))
    done_symbols, done_place, done_word = [], [], []
    ranks, merged = np.full(len(symbols), NO_MERGE), np.zeros(len(symbols), np.int64)
    if len(symbols) > 1:
        inner = np.flatnonzero(word[1:] == word[:-1])
        ranks[inner], merged[inner] = _look_up(table, symbols[inner], symbols[inner + 1])
    while len(symbols):
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        sizes = np.diff(np.r_[starts, len(symbols)])
        lowest = np.minimum.reduceat(ranks, starts)
        going = np.repeat(lowest < NO_MERGE, sizes)
        if not going.all():
            stay = ~going
            done_symbols.append(symbols[stay])
            done_place.append(place[stay])
            done_word.append(word[stay])
            symbols, word, place, ranks, merged = (x[going] for x in (symbols, word, place, ranks, merged))
            sizes, lowest = sizes[lowest < NO_MERGE], lowest[lowest < NO_MERGE]
            if not len(symbols):
                break
        at = np.flatnonzero(ranks == np.repeat(lowest, sizes))
        at = at[np.r_[True, word[at][1:] != word[at][:-1]]]
        symbols[at] = merged[at]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        at = at - np.arange(len(at))
        symbols, word, place, ranks, merged = (x[keep] for x in (symbols, word, place, ranks, merged))
        changed = np.zeros(len(symbols), bool)
        changed[at] = True
        changed[at[at > 0] - 1] = True
        near = np.flatnonzero(changed)
        ranks[near] = NO_MERGE
        near = near[near + 1 < len(symbols)]
        near = near[word[near] == word[near + 1]]
        ranks[near], merged[near] = _look_up(table, symbols[near], symbols[near + 1])
    if not done_symbols:
        return np.zeros(0, np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(np.concatenate(done_place), kind="stable")
    return (np.concatenate(done_symbols)[order],
            np.bincount(np.concatenate(done_word), minlength=len(lengths)))
