"""Near-duplicate documents by min-max hashing.

Every permutation gives two signature values, the smallest and the largest
shingle hash under it, so a signature costs half the hash evaluations of plain
MinHash. Bands of signature values put similar documents into shared buckets.
Inside a bucket the most typical document is compared with the others on their
full shingle sets. Documents of buckets that hold further components after that
(often texts around one common passage) meet again by their rarest shingles, which
misses no link, and only where the shingles left after the common one can still
reach the limit. A bucket of copies thus costs one comparison per member, not one
per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ticksmith.llm.components import connected_components
from ticksmith.llm.staging import likely_rows, read_table
from ticksmith.llm.textbytes import U64, blocks, lists, mix, shingle_sets
from ticksmith.session import staged

BANDS, ROWS = 32, 5
_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 2**63, BANDS * ROWS // 2, dtype=U64) * U64(2) + U64(1)
_SHIFTS = _rng.integers(0, 2**64, BANDS * ROWS // 2, dtype=U64)


def minmax_signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest and largest value of the shingles under every permutation."""
    low = np.full(len(_FACTORS), 2**64 - 1, U64)
    high = np.zeros(len(_FACTORS), U64)
    for k in range(0, len(shingles), 2048):
        values = shingles[k:k + 2048] * _FACTORS[:, None] + _SHIFTS[:, None]
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    return np.concatenate([low, high])


def _band_hashes(signatures: np.ndarray) -> np.ndarray:
    """One hash per band of each signature; the band's number is part of the hash."""
    out = np.broadcast_to(np.arange(BANDS, dtype=U64), (len(signatures), BANDS))
    for column in range(ROWS):
        out = mix(out * U64(0x9E3779B97F4A7C15) + signatures[:, column * BANDS:(column + 1) * BANDS])
    return out


def _signed(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                sizes, keys, others, signatures = [], [], [], []
                for shingles in shingle_sets(block, shingle_words):
                    sizes.append(len(shingles))
                    keys.append(np.add.reduce(mix(shingles)))
                    others.append(np.bitwise_xor.reduce(mix(shingles + U64(1))))
                    if len(shingles):
                        signatures.append(minmax_signature(shingles))
                bands = _band_hashes(np.array(signatures, U64).reshape(-1, BANDS * ROWS)).view(np.int64)
                counts = np.where(np.array(sizes) > 0, BANDS, 0)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(block)), pa.array(sizes, pa.int64()),
                    pa.array(np.array(keys, U64).view(np.int64)), pa.array(np.array(others, U64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel())),
                ], ["doc_id", "n_shingles", "set_key", "set_check", "bands"])
    return run


def _shingled(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                sets = [s.view(np.int64) for s in shingle_sets(block, shingle_words)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), lists(sets, pa.int64())], ["doc_id", "shingles"])
    return run


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b, shared, total`` for each pair: common shingles and shingles of either text."""
    pairs = staged(pairs.distinct(), "pairs")
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.join(left, "a").join(right, "b").withColumn("shared", F.size(F.array_intersect("of_a", "of_b")))
    return staged(both.select("a", "b", "shared", (F.size("of_a") + F.size("of_b") - F.col("shared")).alias("total")), "compared")


def _relabelled(members: DataFrame, links: DataFrame) -> DataFrame:
    """The members with their components under all links so far."""
    components = connected_components(links).withColumnRenamed("id", "doc_id")
    return members.drop("component").join(components, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))


def _weighted(banded: DataFrame) -> DataFrame:
    """Rows of buckets with several members; a document's weight is how many it meets over all its buckets."""
    shared = banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    rows = staged(banded.join(shared, "bucket"), "buckets")
    weights = rows.groupBy("doc_id").agg(F.sum("members").alias("weight"))
    return rows.drop("members").join(weights, "doc_id")


def _open_buckets(members: DataFrame) -> DataFrame:
    """Members of buckets with several components, with the bucket's most typical member ``b`` and its component."""
    main = members.groupBy("bucket").agg(
        F.max(F.struct("weight", "doc_id", "component", "n_shingles")).alias("p"),
        F.min("component").alias("least"), F.max("component").alias("most"))
    main = staged(main.where("least < most").select(
        "bucket", F.col("p.doc_id").alias("b"), F.col("p.component").alias("main"), F.col("p.n_shingles").alias("size_b")), "open-buckets")
    return staged(members.join(main, "bucket"), "members")


def _rare_shingle_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """Buckets of the documents that share one of their rarest shingles.

    With all shingles in one order of rarity, two sets of similarity s share at
    least one of the first ``n - ceil(s * n) + 1`` shingles of each, so these
    buckets miss no link. ``rest`` counts the document's shingles from this one
    on: in the bucket of their rarest common shingle, two documents have at most
    the smaller ``rest`` in common.
    """
    rows = sets.select("doc_id", F.size("shingles").cast("long").alias("n_shingles"), F.explode("shingles").alias("bucket"))
    spread = rows.groupBy("bucket").agg(F.count("*").alias("spread"))
    ordered = rows.join(spread, "bucket").groupBy("doc_id", "n_shingles").agg(
        F.array_sort(F.collect_list(F.struct("spread", "bucket"))).alias("order"))
    first = F.expr(f"slice(order, 1, cast(n_shingles - ceil({percent} * n_shingles / 100.0) + 1 as int))")
    return ordered.select("doc_id", "n_shingles", F.posexplode(first).alias("place", "s")).where("s.spread > 1").select(
        "doc_id", "n_shingles", F.col("s.bucket").alias("bucket"), (F.col("n_shingles") - F.col("place")).alias("rest"))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80, among: DataFrame | None = None) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Two documents are linked when their sets of ``shingle_words``-word shingles
    (A-Z folded to lower case) have a Jaccard similarity of at least
    ``percent`` / 100; ``component_id`` is the smallest doc_id reachable over
    links and ``kept`` marks that document. Null, empty and blank texts have no
    shingles and stay alone; a text shorter than a shingle is one shingle.
    ``documents`` needs a unique integer ``doc_id`` and ``text``; other columns
    are ignored. With ``among``, only documents whose doc_id it holds take part.
    Candidates share one of 32 bands of 5 signature values: two documents at exactly
    0.8 are missed with a chance of about 3 in a million.
    """
    texts = documents.select("doc_id", "text")
    signed = (texts if among is None else likely_rows(texts, among)).mapInArrow(
        _signed(shingle_words), "doc_id long, n_shingles long, set_key long, set_check long, bands array<long>")
    signed = staged(signed if among is None else signed.join(among, "doc_id", "left_semi"), "signatures")
    groups = signed.where("n_shingles > 0").groupBy("set_key", "set_check", "n_shingles").agg(
        F.min("doc_id").alias("first_id"))
    groups = staged(groups, "distinct-sets")
    banded = signed.join(groups.select(F.col("first_id").alias("doc_id")), "doc_id").select(
        "doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    members = _open_buckets(_weighted(banded).withColumn("component", F.col("doc_id")))
    sets = staged(likely_rows(texts, members).mapInArrow(
        _shingled(shingle_words), "doc_id long, shingles array<long>"), "shingles")
    similar = f"100 * shared >= {percent} * total"
    sizes_fit = f"100 * least(n_shingles, size_b) >= {percent} * greatest(n_shingles, size_b)"

    typical = members.where(f"doc_id <> b and {sizes_fit}").select(F.col("doc_id").alias("a"), "b")
    links = _compared(typical, sets).where(similar).select("a", "b")
    crowd = _open_buckets(_relabelled(members.where("doc_id <> b").drop("b", "main", "size_b"), links)).select("doc_id", "component").distinct()
    rare = _rare_shingle_buckets(sets.join(crowd.select("doc_id"), "doc_id"), percent)
    members = _open_buckets(_weighted(rare).join(crowd, "doc_id"))
    outside = members.where("component <> main").select(
        "bucket", F.col("doc_id").alias("b"), F.col("n_shingles").alias("size_b"), F.col("rest").alias("rest_b"),
        F.col("component").alias("component_b"))
    near = members.drop("b", "size_b").join(outside, "bucket").where(
        f"component <> component_b and (component = main or doc_id < b) and {sizes_fit}"
        f" and {100 + percent} * least(rest, rest_b) >= {percent} * (n_shingles + size_b)")
    links = links.union(_compared(near.select(F.col("doc_id").alias("a"), "b"), sets).where(similar).select("a", "b"))
    components = connected_components(links)

    reached = groups.join(components.withColumnRenamed("id", "first_id"), "first_id", "left").withColumn(
        "component_id", F.coalesce("component", "first_id"))
    members = signed.select("doc_id", "n_shingles", "set_key", "set_check").join(
        reached.select("set_key", "set_check", "n_shingles", "component_id"),
        ["set_key", "set_check", "n_shingles"], "left")
    result = members.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return result.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def two_word_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Components of all documents whose two-word shingle sets are at least 80 % alike."""
    return near_duplicates(read_table(spark, root, "documents"), shingle_words=2, percent=80)
