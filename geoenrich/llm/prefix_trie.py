"""The trie of conversations: every opening that conversations share, with what hangs below it.

Chats that branch from one opening repeat its turns. A node stands for one
distinct sequence of first turns; its members are the conversations that
begin with it.

* **Columns.** Turns are numbered, and each conversation is laid out in blocks
  of ``BLOCK`` columns, one for a position, with the hash and length of the
  turn there.
* **Rollup.** ``ROLLUP`` over these columns aggregates all openings together;
  ``grouping_id`` tells how long each is. A block of a longer conversation is
  also grouped by the node at which the block before it ends, so that blocks
  of any number are rolled up at once.
* **Subtrees.** The smallest member of a node is the smallest of one of its
  children too, so a conversation is the smallest member of the nodes on its
  path from some depth on. A node's own figures are credited to its smallest
  member. A second rollup sums the credits of all members, and what the
  smallest was credited for nodes further up is taken off again.

Nodes are told apart by 128 bits of hashes over positions and turns. The ids of
the conversations that end at a node are joined in pieces of bounded size, and
hashed as a stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from geoenrich.operators.prepare import dense_index
from geoenrich.session import ship_package, write_stage

#: Positions that are rolled up together.
BLOCK = 8
_TURNS = [f"t{i}" for i in range(BLOCK)]
#: Ids that are joined to one text at a time.
PIECE = 4096


def number_turns(turns: DataFrame) -> DataFrame:
    """The turns ``(conv_id, position, role, text)``, numbered from 0 in each conversation.

    They are ordered by ``turn``, null first, then by role and text; null
    roles and texts become empty, and rows without ``conv_id`` are left out.
    All turns are numbered in one order over many tasks, so that the longest
    conversation doesn't have to pass through one.
    """
    turns = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    placed = dense_index(turns, ["conv_id", "turn", "role", "text"], "place")
    first = placed.groupBy("conv_id").agg(F.min("place").alias("first"))
    return placed.join(first, "conv_id").select("conv_id", (F.col("place") - F.col("first")).alias("position"), "role", "text")


def _key(part: Callable[[int], Column]) -> Column:
    """A key of 128 bits, both halves made by ``part`` from its seed."""
    return F.struct(part(1).alias("a"), part(2).alias("b"))


def _step(seed: int, position: Column, turn: Column) -> Column:
    """What a turn changes in the key of the opening before it; nothing without a turn."""
    return F.when(turn.isNotNull(), F.xxhash64(F.lit(seed), position.cast("long"), turn["turn"])).otherwise(F.lit(0).cast("long"))


def _steps(seed: int) -> Column:
    """What all turns of a block change."""
    return reduce(Column.bitwiseXOR, (_step(seed, F.col("block") * BLOCK + i, F.col(c)) for i, c in enumerate(_TURNS)))


def _blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Turns by position: ``(conv_id, block, t0 to t7, before, end)``, with the keys of the nodes before and at the block's end."""
    turn = F.struct(F.md5(F.concat_ws(":", F.length("role"), "role", "text")).alias("turn"), F.length("text").cast("long").alias("chars"))
    cells = turns.select("conv_id", F.expr(f"position div {BLOCK}").alias("block"), (F.col("position") % BLOCK).alias("i"), turn.alias("t"))
    # A conversation without turns has one empty block.
    empty = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).cast("long").alias("block"))
    cells = cells.unionByName(empty, allowMissingColumns=True)
    wide = cells.groupBy("conv_id", "block").agg(
        *(F.max(F.when(F.col("i") == i, F.col("t"))).alias(c) for i, c in enumerate(_TURNS)))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    wide = wide.select("*", _key(_steps).alias("path")).withColumn(
        "before", F.struct(*(F.coalesce(F.bit_xor(f"path.{c}").over(earlier), F.lit(0).cast("long")).alias(c) for c in "ab")))
    return wide.withColumn("end", F.struct(*(F.col(f"before.{c}").bitwiseXOR(F.col(f"path.{c}")).alias(c) for c in "ab"))).drop("path")


def _roll_up(blocks: DataFrame, measures: str) -> DataFrame:
    """``measures`` over the members of every node, with its ``depth``, ``key``, ``parent`` and the ``chars`` of its last turn."""
    columns = ", ".join(_TURNS)
    rolled = blocks.sparkSession.sql(
        f"SELECT block, before, {columns}, {BLOCK} - bit_count(grouping_id()) AS used, {measures} "
        f"FROM {{blocks}} GROUP BY block, before, ROLLUP ({columns})", blocks=blocks)
    rolled = rolled.withColumn("last", F.get(F.array(*_TURNS), F.col("used") - 1)).withColumn("depth", F.col("block") * BLOCK + F.col("used"))
    # The total of a later block is the node before it, and groups by places behind the last turn are no openings.
    rolled = rolled.where("depth = 0 OR last IS NOT NULL").withColumn("steps", _key(_steps))
    key = F.struct(*(F.col(f"before.{c}").bitwiseXOR(F.col(f"steps.{c}")).alias(c) for c in "ab"))
    above = _key(lambda seed: F.col(f"key.{' ab'[seed]}").bitwiseXOR(_step(seed, F.col("depth") - 1, F.col("last"))))
    return rolled.withColumn("key", key).withColumn("parent", F.when(F.col("depth") > 0, above)).withColumn(
        "chars", F.coalesce("last.chars", F.lit(0))).drop("block", "before", "used", "last", "steps", *_TURNS)


def _hash_ends(blocks: DataFrame) -> DataFrame:
    """``(key, ends_sha256)`` of the nodes at which conversations end."""
    ship_package(blocks.sparkSession)
    ends = blocks.groupBy("conv_id").agg(F.max_by("end", "block").alias("key"))
    pieces = ends.groupBy("key", F.floor(F.col("conv_id") / PIECE).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    pieces = pieces.repartition("key").sortWithinPartitions("key", "piece").select("key.a", "key.b", "ids")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha, schema = None, None, pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
        for batch in batches:
            done = []
            for a, b, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) == node:
                    sha.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, sha.hexdigest()))
                node, sha = (a, b), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in done], f.type) for i, f in enumerate(schema)], schema=schema)
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip((*node, sha.hexdigest()), schema)], schema=schema)

    return pieces.mapInArrow(digest, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("key"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node, from the root, which has no turn and all conversations as members.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, ordered as
    ``number_turns`` says; other columns are ignored. Two turns are equal if
    role and text are. Repeated rows are turns of their own. ``conversations``
    may name further ``conv_id``, which have no turns. Without any
    conversation there is no node.

    Returned are ``conv_id``, the smallest member, which with ``depth``
    identifies the node; ``parent_conv_id``, the parent's smallest member
    (null for the root); ``n_convs`` members; ``n_children``; ``n_leaves``,
    the nodes without children in the subtree, the node itself included;
    ``saved_tokens``, the characters of the subtree's turns that needn't be
    processed again if each node is processed once for all its members; and
    ``ends_sha256``, the SHA-256 of the ascending ids, joined by commas, of
    the members that end here.
    """
    placed = number_turns(turns)
    ids = placed.select("conv_id")
    if conversations is not None:
        ids = ids.unionAll(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    blocks = write_stage(_blocks(placed, ids.distinct()), "turn-blocks")

    nodes = write_stage(_roll_up(blocks, "count(*) AS n_convs, min(conv_id) AS conv_id"), "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    own = (F.col("n_convs") - 1) * F.col("chars")
    nodes = nodes.join(children, "key", "left").select(
        "key", "parent", "depth", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), own.alias("own"))
    nodes = write_stage(nodes, "trie-children")

    credit = nodes.groupBy("conv_id").agg(F.sum("own").alias("own"), F.count_if(F.col("n_children") == 0).alias("leaf"))
    sums = _roll_up(blocks.join(credit, "conv_id", "left"), "min(conv_id) AS conv_id, sum(own) AS credit, sum(leaf) AS n_leaves")
    further_up = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    found = nodes.withColumn("above", F.coalesce(F.sum("own").over(further_up), F.lit(0))).join(
        sums.select("conv_id", "depth", "credit", "n_leaves"), ["conv_id", "depth"])
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = found.join(parents, "parent", "left").join(_hash_ends(blocks), "key", "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                        (F.col("credit") - F.col("above")).alias("saved_tokens"),
                        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
