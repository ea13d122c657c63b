"""Nearest neighbours through the multi-index against brute force, on vectors made up for the test."""

import numpy as np
import pytest

from geoenrich.llm.nearest_vectors import MultiIndex, cells_by_distance

SCHEMA = "vec_id long, embedding array<float>, query long"


def brute_force(vectors, queries, n=5):
    """The true nearest of each query: ids by cosine, then id."""
    ids = np.array(sorted(vectors))
    rows = np.array([vectors[i] for i in ids], np.float32).astype(float)
    lengths = np.sqrt((rows * rows).sum(1))
    best = {}
    for q in queries:
        score = (rows * rows[ids == q]).sum(1) / lengths / lengths[ids == q]
        order = [i for i in np.lexsort((ids, -np.round(score, 12))) if ids[i] != q][:n]
        best[q] = [(int(ids[i]), score[i]) for i in order]
    return best


def search(spark, vectors, queries, **options):
    table = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 1)
                                   for i, v in vectors], SCHEMA).repartition(3)
    found = {}
    for r in MultiIndex(table).search(table.where(table.vec_id.isin(queries)), **options).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


@pytest.mark.parametrize("groups", [0, 40])
def test_recall_and_scores(spark, groups):
    r = np.random.default_rng(1)
    rows = r.normal(size=(6000, 32))
    if groups:
        rows = 3 * rows[:groups][r.integers(0, groups, 6000)] + rows
    vectors = {i * 7: v for i, v in enumerate(rows)}
    queries = [i * 7 for i in range(0, 6000, 50)]
    found, expected = search(spark, vectors.items(), queries), brute_force(vectors, queries)
    assert found.keys() == expected.keys() and all(len(f) == 5 for f in found.values())
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) for q in queries)
    assert hits >= 0.93 * 5 * len(queries)
    lengths = {i: np.linalg.norm(v.astype(np.float32).astype(float)) for i, v in vectors.items()}
    for q, entries in found.items():
        assert [s for _, s in entries] == sorted((s for _, s in entries), reverse=True)
        for i, score in entries:
            exact = vectors[q].astype(np.float32).astype(float) @ vectors[i].astype(np.float32).astype(float) / lengths[q] / lengths[i]
            assert score == pytest.approx(exact, abs=1e-12)


def test_copies_ties_and_unusable_vectors(spark):
    r = np.random.default_rng(2)
    vectors = {i: v for i, v in enumerate(r.normal(size=(300, 6)))}
    copy = r.normal(size=6)
    vectors |= {1000 + i: copy for i in range(5000)}  # more than a block
    odd = [(-1, None), (-2, [0.0] * 6), (-3, [1, 2, None, 4, 5, 6]), (-4, [np.nan] * 6), (-5, [np.inf] + [1] * 5), (-6, []),
           (-7, [1.0] * 5), (None, [1.0] * 6), (7, vectors[7])]
    queries = [0, 7, 1003, 5999, -1, -2, -3, -4, -5, -6, -7]
    found, expected = search(spark, [*vectors.items(), *odd], queries), brute_force(vectors, [0, 7, 1003, 5999])
    assert {q: [i for i, _ in f] for q, f in found.items()} == {q: [i for i, _ in f] for q, f in expected.items()}
    assert [i for i, _ in found[1003]] == [1000, 1001, 1002, 1004, 1005]


@pytest.mark.parametrize("vectors", [[], [(1, [1.0])], [(1, [1.0, 3e38]), (2, [-1.0, 0.5]), (3, [1e-30, 1e-30])], [(1, [2.0]), (2, [-3.0])]])
def test_few_vectors(spark, vectors):
    found, expected = search(spark, vectors, [1, 2]), brute_force(dict(vectors), [i for i, _ in vectors if i < 3]) if vectors else {}
    assert {q: [i for i, _ in f] for q, f in found.items()} == {q: [i for i, _ in f] for q, f in expected.items() if f}


def test_cells_come_by_summed_distance():
    r = np.random.default_rng(3)
    a, b = r.random(7), r.random(9)
    found = list(cells_by_distance(a, b))
    assert [d for d, _ in found] == sorted(x + y for x in a for y in b)
    assert sorted(c for _, c in found) == list(range(63))
    assert all(d == a[c // 9] + b[c % 9] for d, c in found)
