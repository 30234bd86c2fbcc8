"""Set-similarity join of documents on their word shingles, by trees of signatures.

All shingles have one global order, the rare ones first. Two sets that are similar
enough share one of the first shingles of each, so the documents around a shared
first shingle (a bucket) are compared with each other and no others. ``rest`` counts
a document's shingles from that one on: two documents whose first common shingle it
is have at most the smaller ``rest`` in common.

In a bucket every document is first compared with the most typical one, which joins
groups of copies at one comparison per member. Where several groups are left, the
bucket's documents become the leaves of a tree: each node holds the OR of their
token bitmaps, the range of their sizes and their largest ``rest``. Pairs of nodes
are followed from the top down, and only while the greatest overlap that their
bitmaps, sizes and rests allow could still make a link. Every level is a join of
nodes with their children, spread over the cluster however large a bucket is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ticksmith.llm.components import connected_components
from ticksmith.llm.staging import likely_rows, read_table
from ticksmith.llm.textbytes import U64, blocks, lists, mix, shingle_sets
from ticksmith.session import staged

SLOT_BITS, BITMAP_WORDS, FANOUT_BITS = 19, 16, 4
BITS = [f"bits{k}" for k in range(BITMAP_WORDS)]
#: The most shingles that the sets of sides a and b can have in common by their bitmaps.
COMMON = "(" + " + ".join(f"bit_count(a_{name} & b_{name})" for name in BITS) + " + least(a_spare, b_spare))"
SETS = "doc_id long, n_shingles long, set_key long, set_check long, slots array<int>, counts array<int>"
FIRST = "doc_id long, spare int, bitmap array<long>, part array<int>, first array<long>"


def _sets(shingle_words: int):
    """A row per document with its set's size and digests, and one per task with how often each slot's shingles occur."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << SLOT_BITS, np.int64)
        names = [field.split()[0] for field in SETS.split(", ")]
        for batch in batches:
            for block in blocks(batch.column(1)):
                sets = list(shingle_sets(block, shingle_words))
                seen += np.bincount((np.concatenate(sets) >> U64(64 - SLOT_BITS)).astype(np.int64), minlength=len(seen))
                keys = [np.add.reduce(mix(s)) for s in sets], [np.bitwise_xor.reduce(mix(s + U64(1))) for s in sets]
                nothing = pa.nulls(len(block), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(block)), pa.array([len(s) for s in sets], pa.int64()),
                    *(pa.array(np.array(k, U64).view(np.int64)) for k in keys), nothing, nothing], names)
        slots = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([
            *(pa.nulls(1, pa.int64()) for _ in range(4)), lists([slots], pa.int32()), lists([seen[slots]], pa.int32())], names)
    return run


def _first_shingles(shingle_words: int, percent: int, rarity: np.ndarray):
    """Each document's bitmap, an eighth of its shingles, and its first ones in the order of ``rarity``, then hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                spare, bitmaps, parts, first = [], [], [], []
                for shingles in shingle_sets(block, shingle_words):
                    n = len(shingles)
                    marked = np.zeros(64 * BITMAP_WORDS, bool)
                    marked[(shingles % U64(len(marked))).astype(np.int64)] = True
                    spare.append(n - np.count_nonzero(marked))
                    bitmaps.append(np.packbits(marked).view(np.int64))
                    parts.append(np.unique((shingles[shingles % U64(8) == 0] >> U64(3)).astype(np.uint32)).view(np.int32))
                    order = rarity[shingles >> U64(64 - SLOT_BITS)] << U64(56) | shingles >> U64(8)
                    first.append(np.sort(order)[:n + percent * -n // 100 + 1 if n else 0].view(np.int64))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(block)), pa.array(spare, pa.int32()),
                    lists(bitmaps, pa.int64()), lists(parts, pa.int32()), lists(first, pa.int64())],
                    ["doc_id", "spare", "bitmap", "part", "first"])
    return run


def _shingles(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(block)),
                    lists([s.view(np.int64) for s in shingle_sets(block, shingle_words)], pa.int64())], ["doc_id", "shingles"])
    return run


def _rarity(sets: DataFrame) -> np.ndarray:
    """For every slot of shingles a class that grows with how often they occur; a fixed number of slots."""
    counts = sets.where("slots is not null").select(F.explode(F.arrays_zip("slots", "counts")).alias("s")).groupBy(
        "s.slots").agg(F.sum("s.counts").alias("n")).toArrow()
    classes = np.zeros(1 << SLOT_BITS, U64)
    classes[counts.column(0).to_numpy()] = np.minimum(4 * np.log2(counts.column(1).to_numpy() + 1), 127).astype(U64)
    return classes


def _buckets(first: DataFrame) -> DataFrame:
    """``bucket, doc_id, n_shingles, rest, members``: documents around a shared first shingle.

    Of buckets with the same members only the rarest shingle's is kept.
    """
    rows = first.select("doc_id", "n_shingles", F.posexplode("first").alias("place", "bucket"))
    shared = staged(rows.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), "shared-shingles")
    rows = staged(rows.join(shared, "bucket"), "bucket-rows")
    alike = rows.groupBy("bucket", "members").agg(
        F.bit_xor(F.xxhash64("doc_id")).alias("x"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("y"))
    kept = alike.groupBy("members", "x", "y").agg(F.min("bucket").alias("bucket"))
    return staged(rows.join(kept.select("bucket"), "bucket").select(
        "bucket", "doc_id", "n_shingles", (F.col("n_shingles") - F.col("place")).alias("rest"), "members"), "buckets")


def _links(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole sets are similar enough."""
    pairs = staged(pairs.distinct(), "pairs")
    paired = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = staged(likely_rows(texts, staged(paired, "paired")).mapInArrow(
        _shingles(shingle_words), "doc_id long, shingles array<long>"), "shingles")
    for side in "a", "b":
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"of_{side}")), side)
    shared = F.size(F.array_intersect("of_a", "of_b"))
    alike = 100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)
    return staged(pairs.where(alike).select("a", "b"), "links")


def _bitmaps(first: DataFrame, *columns: str) -> DataFrame:
    return first.select("doc_id", "spare", *columns, *[F.col("bitmap")[k].alias(name) for k, name in enumerate(BITS)])


def _possible(pairs: DataFrame, first: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sizes, bitmaps and eighths leave room for a link.

    Two sets have at most as many shingles in common as their eighths have, and the
    smaller number of those left. That settles most pairs of long texts, whose
    bitmaps are full.
    """
    sets, pairs = _bitmaps(first, "n_shingles", "part"), pairs.distinct()
    for side in "a", "b":
        pairs = pairs.join(_side(sets, side), F.col(side) == F.col(f"{side}_doc_id"))
    eighths = "size(array_intersect(a_part, b_part)) + least(a_n_shingles - size(a_part), b_n_shingles - size(b_part))"
    return pairs.where(f"{100 + percent} * {COMMON} >= {percent} * (a_n_shingles + b_n_shingles)").where(
        f"{100 + percent} * ({eighths}) >= {percent} * (a_n_shingles + b_n_shingles)").select("a", "b")


def _leaves(members: DataFrame, first: DataFrame) -> DataFrame:
    """The members of open buckets as leaves, numbered without gaps by bucket, group and size."""
    leaves = members.join(_bitmaps(first), "doc_id")
    sorted_ = staged(leaves.orderBy("bucket", "component", "n_shingles", "rest").withColumn(
        "number", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("number", 33)
    parts = sorted_.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.min("number").alias("low"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n") - F.col("low")
    moved = F.broadcast(parts.select("part", before.alias("move")))  # one row per task of the sort
    return sorted_.join(moved, part == F.col("part")).select(
        "bucket", (F.col("number") + F.col("move")).alias("node"), "doc_id", F.col("n_shingles").alias("least"),
        F.col("n_shingles").alias("most"), "rest", "spare", F.col("component").alias("group"),
        F.col("component").alias("last_group"), *BITS)


def _parents(nodes: DataFrame) -> DataFrame:
    return staged(nodes.groupBy("bucket", F.shiftright("node", FANOUT_BITS).alias("node")).agg(
        F.min("least").alias("least"), F.max("most").alias("most"), F.max("rest").alias("rest"), F.max("spare").alias("spare"),
        F.min("group").alias("group"), F.max("last_group").alias("last_group"),
        *[F.bit_or(name).alias(name) for name in BITS]), "nodes")


def _side(nodes: DataFrame, side: str) -> DataFrame:
    """The nodes with every column but the bucket's named for one side of a pair."""
    return nodes.withColumnsRenamed({name: f"{side}_{name}" for name in nodes.columns if name != "bucket"})


def _may_link(percent: int) -> Column:
    """Whether documents below nodes a and b can be similar enough without being in one group already."""
    return F.expr(f"""a_node <= b_node and not (a_group = b_last_group and b_group = a_last_group)
        and 100 * a_most >= {percent} * b_least and 100 * b_most >= {percent} * a_least
        and {100 + percent} * least(a_rest, b_rest, {COMMON}) >= {percent} * (a_least + b_least)""")


def _tree_pairs(leaves: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of documents that following every bucket's tree against itself cannot rule out."""
    levels = [staged(leaves, "nodes")]
    while not levels[-1].groupBy("bucket").count().where(f"count > {1 << FANOUT_BITS}").isEmpty():
        levels.append(_parents(levels[-1]))
    top = levels.pop()
    pairs = _side(top, "a").join(_side(top, "b"), "bucket").where(_may_link(percent))
    while levels:
        pairs = staged(pairs.select("bucket", F.col("a_node").alias("a_parent"), F.col("b_node").alias("b_parent")), "node-pairs")
        below = levels.pop().withColumn("parent", F.shiftright("node", FANOUT_BITS))
        pairs = pairs.join(_side(below, "a"), ["bucket", "a_parent"]).join(_side(below, "b"), ["bucket", "b_parent"]).where(
            _may_link(percent))
    return pairs.where("a_node < b_node").select(F.col("a_doc_id").alias("a"), F.col("b_doc_id").alias("b"))


def similar_documents(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Two documents are linked when their sets of ``shingle_words``-word shingles
    (A-Z folded to lower case) have a Jaccard similarity of at least
    ``percent`` / 100; no link between different sets is missed. ``component_id``
    is the smallest doc_id reachable over links. Null, empty and blank texts have
    no shingles and stay alone; a text shorter than a shingle is one shingle.
    ``documents`` needs a unique integer ``doc_id`` and ``text``; other columns
    are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    sets = staged(texts.mapInArrow(_sets(shingle_words), SETS), "sets")
    rarity = _rarity(sets)
    sets = sets.where("doc_id is not null").drop("slots", "counts")
    distinct = staged(sets.where("n_shingles > 0").groupBy("set_key", "set_check", "n_shingles").agg(
        F.min("doc_id").alias("first_id")), "distinct-sets")

    first = staged(texts.mapInArrow(_first_shingles(shingle_words, percent, rarity), FIRST).join(
        distinct.select(F.col("first_id").alias("doc_id"), "n_shingles"), "doc_id"), "first-shingles")
    members = _buckets(first)
    weights = members.groupBy("doc_id").agg(F.sum("members").alias("weight"))
    typical = members.join(weights, "doc_id").groupBy("bucket").agg(
        F.max(F.struct("weight", "doc_id", "n_shingles", "rest")).alias("t"))
    near = members.join(typical, "bucket").where(
        f"doc_id <> t.doc_id and {100 + percent} * least(rest, t.rest) >= {percent} * (n_shingles + t.n_shingles)")
    near = near.select(F.least("doc_id", "t.doc_id").alias("a"), F.greatest("doc_id", "t.doc_id").alias("b"))
    links = _links(_possible(near, first, percent), texts, shingle_words, percent)

    groups = connected_components(links).withColumnRenamed("id", "doc_id")
    members = members.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    open_ = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low < high").select("bucket")
    pairs = _possible(_tree_pairs(_leaves(members.join(open_, "bucket"), first), percent), first, percent)
    components = connected_components(links.union(_links(pairs, texts, shingle_words, percent)))

    reached = distinct.join(components.withColumnRenamed("id", "first_id"), "first_id", "left")
    keys = ["set_key", "set_check", "n_shingles"]
    return sets.join(reached.select(*keys, F.coalesce("component", "first_id").alias("component")), keys, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def four_word_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of all documents whose four-word shingle sets are at least 85 % alike."""
    return similar_documents(read_table(spark, root, "documents"), shingle_words=4, percent=85)
