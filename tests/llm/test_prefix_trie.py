"""The trie of conversations against a plain version on small made-up chats."""

import hashlib
import random

from geoenrich.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, key string"


def brute_force(rows, more=()):
    """Every node by walking all openings of all conversations."""
    chats = {c: [] for c in more}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        chats.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    expected = {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        ends = sorted(c for c in convs if tuple(chats[c]) == node)
        expected[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return expected


def trie_of(spark, rows, more=None):
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    if more is not None:
        more = spark.createDataFrame([(c,) for c in more], "conv_id long")
    found = prefix_trie(turns, more).collect()
    assert len({(r.conv_id, r.depth) for r in found}) == len(found)
    return {(r.conv_id, r.depth): tuple(r)[2:] for r in found}


def test_nodes_are_those_of_brute_force(spark):
    r = random.Random(3)
    rows = []
    for conv in range(60):  # chats of up to 30 turns that branch late, and many equal ones
        length = r.choice([1, 2, 7, 8, 9, 16, 17, 30])
        branch = r.randint(0, 30)
        rows += [(conv * 3001, t, "user" if t % 2 == 0 else "assistant", "é" * (t % 5) if t < branch else f"{conv % 7} {t}")
                 for t in range(length)]
    assert trie_of(spark, rows) == brute_force(rows)


def test_odd_rows(spark):
    rows = [(5, None, "user", "later"), (5, 2, None, None), (5, 2, "", ""), (5, None, "user", "later"), (-3, 1, "user", "later"),
            (7, 1, "use", "rlater"), (8, 4, "user", "x" * 200_000), (9, 1, "user", "x" * 200_000), (5, 2, "a", "tie"), (6, 2, "user", "")]
    assert trie_of(spark, rows, [5, 10, 10]) == brute_force(rows, [10])
    without = [(None, 1, "user", "no conversation")]
    assert trie_of(spark, without + rows) == brute_force(rows)


def test_no_turns(spark):
    assert trie_of(spark, []) == {}
    assert trie_of(spark, [], [4, 2]) == brute_force([], [4, 2])
