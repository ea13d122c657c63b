"""Nearest neighbours of vectors by cosine, through an inverted multi-index.

Vectors are scaled to length one and cut into two halves. Each half is
quantised on its own, so that ``k`` centroids a half give ``k * k`` cells; a
vector's cell is the pair of its nearest centroids.

A query visits cells by the sum of its halves' distances to their centroids,
nearest first, with a heap over the pairs. It does so twice. The first visit
ends after a few hundred entries, whose true cosines bound how far away the
nearest are. An entry is about as much farther from the query than its cell
as entries lie from their cells, give or take what a random direction makes
of it; this says how many nearer entries to expect in each cell. The second
visit goes on until all but a small share of them are behind. So queries with
near neighbours visit few cells, and those without any visit as many as they
need, most of them where vectors have no structure at all.

Entries are reranked by their true cosine, in double precision. A cell of any
size is dealt over blocks, and so are the queries that visit it; each block
returns only the nearest few of each query.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from geoenrich.session import ship_package, write_stage

#: Vectors from which the centroids are learned, at most.
SAMPLE = 20_000
#: Entries in a cell that the number of centroids aims at, and the most centroids for each half.
CELL, MOST_CENTROIDS = 200, 256
#: Entries that the first visit gathers at least.
FIRST = 500
#: Entries of a cell, or queries that visit it, in one task at a time.
BLOCK = 4096
#: Share of the expected nearer entries that may lie in cells not visited.
LEFT_OUT = 0.1
#: The normal distribution function.
_DEVIATIONS = np.linspace(-9, 9, 3601)
_BELOW = np.array([math.erfc(-z / math.sqrt(2)) / 2 for z in _DEVIATIONS])


def unit_vectors(column: pa.Array, size: int) -> np.ndarray:
    """The vectors of a column as rows of length one."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(1, initial=0, keepdims=True))[1])  # exact, and squares stay finite
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def square_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """From each row to each centroid."""
    found = (rows * rows).sum(1)[:, None] - 2 * rows @ centroids.T + (centroids * centroids).sum(1)
    return np.maximum(found, 0)


def learn_centroids(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """``k`` centroids by Lloyd's method, from evenly spaced rows on; ``rows`` are a bounded sample."""
    centroids = rows[np.linspace(0, len(rows) - 1, k).astype(int)]
    for _ in range(rounds):
        nearest = square_distances(rows, centroids).argmin(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        counts = np.bincount(nearest, minlength=k)[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int]]:
    """Pairs of centroids as cell numbers, with their summed distance from a query, nearest first."""
    by_first, by_second = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    a, b, k = first[by_first].tolist(), second[by_second].tolist(), len(second)
    heap = [(a[0] + b[0], 0, 0)]
    while heap:
        distance, i, j = heapq.heappop(heap)
        yield distance, int(by_first[i]) * k + int(by_second[j])
        if j + 1 < k:
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))


def expected_nearer(distances: np.ndarray, nearest: float, counts: np.ndarray, apart: np.ndarray, size: int) -> np.ndarray:
    """Entries of each cell to expect within the squared distance ``nearest`` of a query.

    An entry at the squared distance ``apart`` from its cell is expected at ``distances + apart`` from the query, with
    a standard deviation of ``2 * sqrt(distances * apart / size)``.
    """
    deviation = 2 * np.sqrt(distances * apart / size) + 1e-9
    return counts * np.interp((nearest - distances - apart) / deviation, _DEVIATIONS, _BELOW)


def clean_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, int]:
    """The vectors ``(id, vector)`` that take part, and their length."""
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(usable & F.col("id").isNotNull())
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = sizes["size"] if sizes else 0
    return rows.where(F.size("vector") == size).groupBy("id").agg(F.min("vector").alias("vector")), size


class MultiIndex:
    """All vectors of a table by cell.

    ``vectors`` has an integer id and an array of numbers. Vectors that are
    null or zero, or hold null or a number that is not finite, take no part,
    nor do rows without id and vectors of another length than most. Of rows
    with one id the smallest vector counts. Centroids are learned from at most
    ``sample`` vectors; every vector is indexed.
    """

    def __init__(self, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", sample: int = SAMPLE):
        self.spark = vectors.sparkSession
        ship_package(self.spark)
        rows, self.size = clean_vectors(vectors, id_col, vector_col)
        rows = write_stage(rows, "vectors")
        count = rows.count()
        self.centroids, self.counts, self.apart = [np.zeros((1, 0))] * 2, np.zeros(1, np.int64), np.zeros(1)
        if not count:
            self.entries = rows.withColumn("cell", F.lit(0)).withColumn("apart", F.lit(0.0))
            return
        # Hashes of the ids choose about as many rows as wanted, and then the first of these.
        chance = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) <= (1 << 20) * sample / count
        chosen = rows.where(chance).orderBy(F.xxhash64("id")).limit(sample).toArrow()
        known = unit_vectors(chosen.column("vector").combine_chunks(), self.size)
        k = int(np.clip(np.sqrt(count / CELL), 1, MOST_CENTROIDS))
        half = self.size // 2
        self.centroids = [learn_centroids(part, min(k, len(part))) for part in (known[:, :half], known[:, half:])]
        centroids, size = self.centroids, self.size

        def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                distances = halves(unit_vectors(batch.column("vector"), size), centroids)
                nearest = [d.argmin(1) for d in distances]
                apart = sum(d.min(1) for d in distances)
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id"), "vector": batch.column("vector"),
                    "cell": pa.array((nearest[0] * len(centroids[1]) + nearest[1]).astype(np.int32)), "apart": pa.array(apart)})

        kind = rows.schema["vector"].dataType.simpleString()
        self.entries = write_stage(rows.mapInArrow(quantise, f"id long, vector {kind}, cell int, apart double"), "cells")
        # One row for each cell, so never more than MOST_CENTROIDS ** 2.
        cells = self.entries.groupBy("cell").agg(F.count("*"), F.avg("apart")).collect()
        self.counts = np.zeros(len(centroids[0]) * len(centroids[1]), np.int64)
        self.apart = np.zeros(len(self.counts))
        for cell, n, apart in cells:
            self.counts[cell], self.apart[cell] = n, apart

    def _visits(self, queries: DataFrame, known: DataFrame | None = None) -> DataFrame:
        """Rows ``(query, q, cell)``: the cells that each query visits, at first or given what it then found."""
        centroids, counts, apart, size, again = self.centroids, self.counts, self.apart, self.size, known is not None
        queries = queries.join(known, "query", "left") if again else queries.withColumn("nearest", F.lit(None).cast("double"))

        def cells_of(first: np.ndarray, second: np.ndarray, nearest: float | None) -> Iterator[int]:
            if again:
                expected = counts if nearest is None else expected_nearer(np.add.outer(first, second).ravel(), nearest, counts, apart, size)
                wanted = expected.sum() * (1 if nearest is None else 1 - LEFT_OUT)
            gathered = behind = 0
            for _, cell in cells_by_distance(first, second):
                early = gathered <= FIRST  # one more than wanted, as the query itself may be among them
                if not early and (not again or behind >= wanted):
                    return
                if counts[cell] and early != again:
                    yield cell
                gathered += counts[cell]
                behind += expected[cell] if again else 0

        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                distances = zip(*halves(unit_vectors(batch.column("q"), size), centroids))
                for row, ((first, second), nearest) in enumerate(zip(distances, batch.column("nearest").to_pylist())):
                    cells = pa.array(cells_of(first, second, nearest), pa.int32())
                    some = batch.select(["query", "q"]).take(pa.array(np.full(len(cells), row)))
                    yield pa.RecordBatch.from_arrays([*some.columns, cells], names=["query", "q", "cell"])

        kind = queries.schema["q"].dataType.simpleString()
        return queries.select("query", "q", "nearest").mapInArrow(visit, f"query long, q {kind}, cell int")

    def _rerank(self, visits: DataFrame, n: int) -> DataFrame:
        """Rows ``(query, id, score)``: the ``n`` nearest entries of each query in the blocks that it visits."""
        visits = write_stage(visits, "visits")
        parts = self.spark.createDataFrame(
            [(row["cell"], int(-(-self.counts[row["cell"]] // BLOCK)), -(-row["count"] // BLOCK))
             for row in visits.groupBy("cell").count().collect()], "cell int, entry_blocks int, query_blocks int")

        def deal(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
            """Each row in one block of its own side, with every block of the other."""
            rows = rows.join(F.broadcast(parts), "cell").withColumn(own, F.pmod(F.xxhash64(key), F.col(own + "s")).cast("int"))
            return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other + "s") - 1)))

        keys, size = ["cell", "entry_block", "query_block"], self.size
        queries = deal(visits, "query", "query_block", "entry_block").select(*keys, "query", "q")
        entries = deal(self.entries, "id", "entry_block", "query_block").select(*keys, "id", "vector")
        return queries.groupBy(*keys).cogroup(entries.groupBy(*keys)).applyInArrow(
            lambda q, e: nearest_entries(q, e, size, n), "query long, id long, score double")

    def search(self, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", n: int = 5) -> DataFrame:
        """The ``n`` entries found nearest to each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

        ``score`` is the cosine; equal ones are ranked by the smaller id. An
        entry with the query's own id is passed over. Queries that can't take
        part have no rows, and with fewer than ``n`` other entries all are
        returned.
        """
        if not self.counts.sum():
            return self.spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
        queries, size = clean_vectors(queries, id_col, vector_col)
        if size != self.size:
            queries = queries.limit(0)
        queries = write_stage(queries.select(F.col("id").alias("query"), F.col("vector").alias("q")), "queries")
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))

        def best(found: DataFrame) -> DataFrame:
            return found.withColumn("rank", rank).where(F.col("rank") <= n)

        near = write_stage(best(self._rerank(self._visits(queries), n)), "near")
        farthest = near.where(F.col("rank") == n).select("query", (2 - 2 * F.col("score")).alias("nearest"))
        more = self._rerank(self._visits(queries, farthest), n)
        return best(near.drop("rank").unionAll(more)).select(
            F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def halves(rows: np.ndarray, centroids: list[np.ndarray]) -> list[np.ndarray]:
    """Squared distances of both halves of each row to their centroids."""
    cut = centroids[0].shape[1]
    return [square_distances(rows[:, :cut], centroids[0]), square_distances(rows[:, cut:], centroids[1])]


def nearest_entries(queries: pa.Table, entries: pa.Table, size: int, n: int) -> pa.Table:
    """The ``n`` entries of a block with the largest cosine to each query, ties included by the smaller id."""
    found = {"query": [np.zeros(0, np.int64)], "id": [np.zeros(0, np.int64)], "score": [np.zeros(0)]}
    if queries.num_rows and entries.num_rows:
        ids, own = entries.column("id").to_numpy(), queries.column("query").to_numpy()
        vectors = unit_vectors(entries.column("vector").combine_chunks(), size)
        rows = unit_vectors(queries.column("q").combine_chunks(), size)
        step = max(1, (1 << 21) // len(ids))
        for low in range(0, len(own), step):
            some = own[low:low + step]
            scores = rows[low:low + step] @ vectors.T
            scores[some[:, None] == ids] = -np.inf
            last = np.partition(scores, -n, 1)[:, -n] if len(ids) > n else np.full(len(some), -2.0)
            # Products in blocks may differ in the last digits, so whatever is about as near is worked out alike.
            which, entry = np.nonzero((scores >= last[:, None] - 1e-9) & (scores > -np.inf))
            exact = (rows[low + which] * vectors[entry]).sum(1)
            order = np.lexsort((ids[entry], -exact, which))
            which, entry, exact = which[order], entry[order], exact[order]
            keep = np.arange(len(which)) - np.searchsorted(which, which) < n
            found["query"].append(some[which[keep]])
            found["id"].append(ids[entry[keep]])
            found["score"].append(exact[keep])
    return pa.table({name: np.concatenate(parts) for name, parts in found.items()})
