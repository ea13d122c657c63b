"""Near-duplicate documents: a join on the Jaccard similarity of word shingles.

A document is the set of its distinct runs of five words. Two sets with
similarity of at least 80 % differ in at most a ninth of their summed sizes.
The join finds all such pairs without comparing all documents:

* **Bands.** Sets are banded by size; a set also joins the next band where
  partners may lie in it.
* **Parity sketches.** In a band, shingles are dealt by hash into more parts
  than two linked sets can have differences, and each part keeps the XOR of
  its shingles' hashes. One difference changes one part at most, so the
  number of unequal parts is a lower bound of the difference, and linked sets
  must agree in some part (pigeonhole). Empty parts say nothing; a set with
  too few others is dealt again with another seed.
* **Candidates.** Sets that agree in a part are paired. Where many do, they
  are paired with a few of them only, and pairs that this may miss are made up
  for afterwards, between different components alone.
* **Bit sketches.** Of each set there is also a small bit sketch, in which every
  shingle flips one bit. A pair whose sketches differ in more bits than
  linked sets can have differences is dropped.
* **Verification** counts the shingles that the two sets share.

Equal sets are one class throughout, so exact copies cost nothing. Sets and
shingles are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from geoenrich.llm.staging import key_filter, may_have
from geoenrich.operators.groups import components
from geoenrich.llm.textbatch import map_text, mix, range_hashes, repeat_ranges, split_words, utf8, windows
from geoenrich.session import write_stage

SHINGLE_WORDS = 5
#: More sets than this in one part are paired with a few leaders only.
CROWD = 16
#: In a crowded part, the sets that are smallest after XOR with these numbers are paired with all.
LEADERS = (0, 0x2545F4914F6CDD1D, 0x5851F42D4C957F2D, 0x14057B7EF767814F)
#: Sets of a crowded part that are compared with each other at a time.
BLOCK = 1024
#: Parts before one that are looked up to see whether a pair was found there.
EARLIER = 4
#: Groups by which parts are dealt out when repeated ones are looked for; the other 32 bits tell the parts of a group apart.
PART_GROUPS = 1024
#: Lower ends of the size bands.
BANDS = [1, 5]
while BANDS[-1] < 1 << 40:
    BANDS.append(BANDS[-1] * 9 // 5)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of each text's distinct shingles, and each row's range of them."""
    words = split_words(*utf8(column), fold_case=True)
    starts, hashes = windows(words, SHINGLE_WORDS)
    row = np.searchsorted(words.rows, starts, side="right") - 1
    sizes = np.diff(words.rows)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    if len(short):
        row = np.r_[row, short]
        hashes = np.r_[hashes, range_hashes(words.hashes, words.rows[short], words.rows[short + 1])]
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(column) + 1))


def set_classes(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """One hash for each set, the same for equal sets; 0 for empty ones."""
    sums = np.r_[np.uint64(0), np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))]
    return np.where(rows[1:] > rows[:-1], mix(sums[rows[1:]] - sums[rows[:-1]]), np.uint64(0))


def bit_sketches(hashes: np.ndarray, rows: np.ndarray) -> pa.Array:
    """Each set's parity bits: at least two for every shingle, a power of two of them, 64 or more."""
    sizes = np.diff(rows)
    bits = 1 << np.maximum(6, np.ceil(np.log2(np.maximum(2 * sizes, 1))).astype(np.int64))
    ends = np.cumsum(bits)
    place = (hashes & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64) + np.repeat(ends - bits, sizes)
    flipped = np.packbits(np.bincount(place, minlength=int(bits.sum())) & 1)
    offsets = np.r_[0, ends // 8].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(flipped)])


def unequal_bits(a: bytes, b: bytes) -> int:
    """Bits in which two sketches differ, after folding the longer; never more than the sets' differences."""
    short, long_ = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    return int(np.bitwise_count(np.bitwise_xor.reduce(long_.reshape(-1, len(short)), 0) ^ short).sum())


def sketch_parts(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts of all sets' parity sketches that are not empty, enough to find every linked set: the row of each, and its hash.

    The hash covers band, seed and place, so equal hashes are equal parts of
    comparable sketches. The third result says for each row how many of its
    parts may be passed over while some other must still agree with any
    linked set.
    """
    sizes = np.diff(rows)
    spare = np.full(len(sizes), np.iinfo(np.int32).max)
    band = np.searchsorted(BANDS, sizes, side="right") - 1
    lower = np.array(BANDS)
    above = np.flatnonzero((sizes > 0) & (5 * sizes >= 4 * lower[band + 1]))
    own = np.flatnonzero(sizes >= BANDS[1])  # smaller sets are linked to equal ones only
    row, band = np.r_[own, above], np.r_[band[own], band[above] + 1]
    out_row, out_hash = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    seed = 0
    while len(row):
        most = lower[band + 1] - 1
        parts = most * 3 // 10 + 3
        size = sizes[row]
        place = np.repeat(np.cumsum(parts) - parts, size)
        values = mix(hashes[repeat_ranges(rows[row], size)] + np.uint64(seed + 1))
        place += ((values >> np.uint64(32)).astype(np.int64) * np.repeat(parts, size)) >> 32
        sketch, filled = np.zeros(parts.sum(), np.uint64), np.zeros(parts.sum(), bool)
        np.bitwise_xor.at(sketch, place, values)
        filled[place] = True
        which = np.repeat(np.arange(len(row)), parts)
        index = np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts)
        label = (band[which] * 64 + seed).astype(np.uint64) << np.uint64(40)
        found = mix(sketch ^ mix(label + index.astype(np.uint64)))
        differences = (size + np.minimum(most, size * 5 // 4)) // 9
        beyond = np.bincount(which[filled], minlength=len(row)) - differences
        # The first parts do, as many as there can be differences and a few more, in the same order for all sets.
        extra = most // 32 + 1
        count = np.cumsum(filled)
        kept = filled & (count - np.repeat(np.r_[0, count[np.cumsum(parts)[:-1] - 1]], parts) <= np.where(beyond > 0, differences + extra, size)[which])
        out_row.append(row[which[kept]])
        out_hash.append(found[kept])
        np.minimum.at(spare, row, np.clip(beyond, 0, extra))
        row, band, seed = row[beyond <= 0], band[beyond <= 0], seed + 1
    return np.concatenate(out_row), np.concatenate(out_hash), spare


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def grouped_parts(parts: np.ndarray) -> dict:
    """The lowest 32 bits of part hashes in one list for each group; what is there repeatedly is listed twice."""
    keys, counts = np.unique(parts & np.uint64(PART_GROUPS * (1 << 32) - 1), return_counts=True)
    keys = np.repeat(keys, np.minimum(counts, 2))
    groups, starts = np.unique(keys >> np.uint64(32), return_index=True)
    places = pa.array(keys.astype(np.uint32).view(np.int32))
    return {"part_group": pa.array(groups.astype(np.int32)),
            "places": pa.ListArray.from_arrays(pa.array(np.r_[starts, len(keys)].astype(np.int32)), places)}


def _repeated_parts(docs: DataFrame, chosen: np.ndarray) -> DataFrame:
    """The lowest 32 bits, ``place``, of parts that more than one sketch has.

    Most parts occur once. They are shuffled in lists of four bytes each, not
    in rows of their own.
    """
    lists = _sketches(docs, chosen).repartition("part_group")
    places = lists.select("part_group", F.explode("places").alias("place"))
    return places.groupBy("part_group", "place").count().where("count > 1").select(F.col("place").cast("long"))


def _sketches(docs: DataFrame, chosen: np.ndarray, repeated: np.ndarray | None = None) -> DataFrame:
    """Rows ``(part, class, n, spare)`` of the parts that the key filter ``repeated`` lets pass, or all as ``grouped_parts``.

    ``chosen`` is a key filter that has the rows to sketch, one for each class.
    """
    shared = docs.sparkSession.sparkContext.broadcast((chosen, repeated))

    def sketch(batch: pa.RecordBatch) -> dict:
        chosen, repeated = shared.value
        some = np.flatnonzero(may_have(chosen, batch.column("at").to_numpy().view(np.uint64)))
        hashes, rows = shingle_sets(batch.column("text").take(pa.array(some)))
        row, parts, spare = sketch_parts(hashes, rows)
        if repeated is None:
            return grouped_parts(parts)
        keep = may_have(repeated, parts)
        row, parts = row[keep], parts[keep]
        return {"part": _signed(parts), "class": _signed(set_classes(hashes, rows)[row]), "n": pa.array(np.diff(rows)[row]),
                "spare": pa.array(spare[row], pa.int64())}

    schema = "part_group int, places array<int>" if repeated is None else "part long, class long, n long, spare long"
    return map_text(docs.select("at", "text"), "text", schema, sketch)


def _sets_of(docs: DataFrame, classes: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingle sets ``(class, shingles)`` of wanted classes, each read from one document."""
    chosen = wanted.join(classes.groupBy("class").agg(F.min("at").alias("at")), "class")
    shared = docs.sparkSession.sparkContext.broadcast(key_filter(chosen.select("at")))

    def read(batch: pa.RecordBatch) -> dict:
        at = batch.column("at").to_numpy()
        keep = np.flatnonzero(may_have(shared.value, at.view(np.uint64)))
        hashes, rows = shingle_sets(batch.column("text").take(pa.array(keep)))
        lists = pa.LargeListArray.from_arrays(pa.array(rows), _signed(hashes)).cast(pa.list_(pa.int64()))
        return {"class": _signed(set_classes(hashes, rows)), "at": pa.array(at[keep]), "shingles": lists}

    found = map_text(docs.select("at", "text"), "text", "class long, at long, shingles array<long>", read)
    return found.join(chosen, ["class", "at"], "left_semi").dropDuplicates(["class"]).select("class", "shingles")


def _verify(docs: DataFrame, classes: DataFrame, sketches: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of classes whose similarity is at least ``percent`` %."""
    for side in ("a", "b"):
        pairs = pairs.join(sketches.select(*(F.col(c).alias(f"{c}_{side}") for c in ("n", "bits")),
                                           F.col("class").alias(side)), side)
    pairs = pairs.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unequal = np.array([unequal_bits(*x) for x in zip(*(batch.column(c).to_pylist() for c in ("bits_a", "bits_b")))])
            most = (100 - percent) * (batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy())
            yield batch.select(["a", "b", "n_a", "n_b"]).filter(pa.array((100 + percent) * unequal <= most))

    pairs = write_stage(pairs.mapInArrow(close, "a long, b long, n_a long, n_b long"), "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    sets = write_stage(_sets_of(docs, classes, wanted), "sets")
    for side in ("b", "a"):
        pairs = pairs.join(sets.select(F.col("class").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    both = F.size(F.array_intersect("set_a", "set_b"))
    return write_stage(pairs.where(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b"), "similar")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``group`` and ``row_hash``.

    ``docs`` has ``doc_id`` and ``text``. ``component_id`` is the smallest id
    that can be reached over links of at least ``percent`` % similarity, 80 or
    more; documents without words are linked with nothing. Case is ignored
    for A to Z. Repeated rows are returned each; rows of one id with
    different texts are different documents. A null id is reached, but never
    a component's id unless all its ids are null. ``group`` is the same for all
    documents of a component, and null without words; ``row_hash`` is
    ``xxhash64(doc_id, text)``, with an empty text for null.
    """
    if percent < 80:
        raise ValueError("the sketches find similarities of 80 % and more")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("at", F.xxhash64("doc_id", "text"))

    def classify(batch: pa.RecordBatch) -> dict:
        hashes, rows = shingle_sets(batch.column("text"))
        return {"doc_id": batch.column("doc_id"), "at": batch.column("at"), "class": _signed(set_classes(hashes, rows)),
                "n_shingles": pa.array(np.diff(rows)), "bits": bit_sketches(hashes, rows)}

    classes = write_stage(map_text(docs, "text", "doc_id long, at long, class long, n_shingles long, bits binary",
                                   classify), "classes")
    filled = classes.where("n_shingles > 0")

    # Parts that two sets may have, then which classes have them. Each class is sketched from one document.
    chosen = key_filter(filled.groupBy("class").agg(F.min("at").alias("at")).select("at"))
    shared = write_stage(_repeated_parts(docs, chosen), "parts")
    members = write_stage(_sketches(docs, chosen, key_filter(shared)).distinct(), "members")
    crowds = write_stage(members.groupBy("part").count().where(F.col("count") > CROWD).select("part"), "crowds")
    # Sorted by size, so that a set is paired with larger ones as far as they may be linked.
    few = members.join(crowds, "part", "left_anti").groupBy("part").agg(F.array_sort(F.collect_list(F.struct("n", "class"))).alias("c"))
    few = few.where(F.size("c") > 1).select(F.explode(F.expr(
        f"flatten(transform(c, (a, i) -> transform(filter(slice(c, i + 2, size(c)), b -> 100 * a.n >= {percent} * b.n), "
        "b -> struct(a.class AS a, b.class AS b))))")).alias("pair")).select(F.least("pair.a", "pair.b").alias("a"), F.greatest("pair.a", "pair.b").alias("b"))
    leaders = [F.min(F.col("class").bitwiseXOR(F.lit(m))).bitwiseXOR(F.lit(m)) for m in LEADERS]
    crowds = members.join(crowds, "part", "left_semi").groupBy("part").agg(F.count("*").alias("crowd"), F.array(*leaders).alias("leaders"))
    crowded = write_stage(members.join(write_stage(crowds, "leaders"), "part"), "crowded")
    stars = crowded.select("class", F.explode("leaders").alias("leader")).where("class <> leader").select(
        F.least("class", "leader").alias("a"), F.greatest("class", "leader").alias("b"))
    sketches = write_stage(filled.groupBy("class").agg(F.first("n_shingles").alias("n"), F.first("bits").alias("bits")), "sketches")
    links = _verify(docs, filled, sketches, few.unionAll(stars).distinct(), percent)
    roots = components(links)
    missed = write_stage(_missed(sketches, crowded.drop("leaders", "n"), roots, percent), "missed")
    if not missed.isEmpty():
        more = _verify(docs, filled, sketches, missed, percent)
        if not more.isEmpty():
            roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionAll(more))
    grouped = classes.join(roots.withColumnRenamed("node", "class"), "class", "left")
    # Documents without words stay alone; all others share a root with their class at least.
    grouped = grouped.withColumn("group", F.when(F.col("n_shingles") > 0, F.coalesce("root", "class")))
    first = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(write_stage(first, "components"), "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "group",
        F.col("at").alias("row_hash"))


def _missed(sketches: DataFrame, crowded: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs that crowded parts may have hidden.

    Two linked sets agree in at least ``spare`` parts of each. A set with
    fewer crowded parts has met all its partners. With all sets' parts in one
    order, the first in which two agree can't be among the last ``spare - 1``
    of either, so these are passed over, and they are the most crowded ones.
    In each other part, sets that are not connected yet are compared by their
    bit sketches. A pair that also agrees in one of the few parts just before
    is left to that part.
    """
    order = Window.partitionBy("class").orderBy("crowd", "part")
    hidden = crowded.select("*", F.count("*").over(Window.partitionBy("class")).alias("crowds"), F.row_number().over(order).alias("place"),
                            F.collect_list("part").over(order.rowsBetween(-EARLIER, -1)).alias("earlier"))
    hidden = hidden.where((F.col("crowds") >= F.col("spare")) & (F.col("place") <= F.col("crowds") - F.greatest("spare", F.lit(1)) + 1))
    # Joined once for each set, not for each of its parts.
    hidden = hidden.groupBy("class").agg(F.collect_list(F.struct("part", "crowd", "earlier")).alias("parts"))
    root = roots.select(F.col("node").alias("class"), "root")
    found = hidden.join(root, "class", "left").join(sketches, "class").select(
        "class", F.coalesce("root", "class").alias("root"), "n", "bits", F.inline("parts"))
    # Large parts are compared block by block, so that a task holds two blocks at most.
    blocks = F.ceil(F.col("crowd") / BLOCK)
    block = F.pmod(F.xxhash64("class"), blocks)
    found = found.select("part", "class", "earlier", "root", "n", "bits", block.alias("block"),
                         F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    found = found.withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")).drop("other")
    return found.groupBy("part", "i", "j").applyInArrow(
        lambda group: close_pairs(group, percent), "a long, b long").distinct()


def close_pairs(group: pa.Table, percent: int) -> pa.Table:
    """Pairs of different components whose bit sketches allow them to be linked, among two blocks of a part."""
    n, root, block, label = (group.column(c).to_numpy() for c in ("n", "root", "block", "class"))
    earlier = np.array([(e + [0] * EARLIER)[:EARLIER] for e in group.column("earlier").to_pylist()])
    sketches = [np.frombuffer(b, np.uint64) for b in group.column("bits").to_pylist()]
    short = min(map(len, sketches))
    bits = np.stack([np.bitwise_xor.reduce(b.reshape(-1, short), 0) for b in sketches])
    inner = group.column("i")[0].as_py() == group.column("j")[0].as_py()
    step = max(1, (1 << 21) // bits.size)
    found = [np.zeros((0, 2), np.int64)]
    for low in range(0, len(n), step):
        some = slice(low, low + step)
        unequal = np.bitwise_count(bits[some, None] ^ bits[None]).sum(2, dtype=np.int64)
        may = ((100 + percent) * unequal <= (100 - percent) * (n[some, None] + n)) & (root[some, None] != root)
        may &= (label[some, None] < label) & (inner | (block[some, None] != block))
        x, y = np.nonzero(may)
        before = earlier[some][x][:, :, None]
        new = ~((before == earlier[y][:, None]) & (before != 0)).any((1, 2))
        x, y = x[new], y[new]
        found.append(np.stack([label[some][x], label[y]], 1))
    found = np.concatenate(found)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})
