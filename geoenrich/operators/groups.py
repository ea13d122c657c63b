"""Groups of rows that any chain of links connects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.session import write_stage


def components(edges: DataFrame) -> DataFrame:
    """Connected components of a graph of 64-bit nodes: ``(node, root)``, root the smallest node reachable.

    ``edges`` has columns ``a`` and ``b``. Every round ties each node's
    larger neighbours, then its smaller ones, to the smallest (large star and
    small star), until all hang on their root; the rounds grow with the
    logarithm of the longest path. Links that are stars already need none.
    Only nodes with an edge are returned.
    """
    links = write_stage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    while not _are_stars(links):
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.inline(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))))
        links = write_stage(small.where("a <> b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _are_stars(links: DataFrame) -> bool:
    """Whether every node with a link to a smaller one has no other link."""
    ends = links.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")),
                                         F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n")).where("up > 0 and n > 1").isEmpty()
