"""Hard negatives for contrastive training: other-label rows that score close to an anchor's positives.

Scores are exact integer inner products. Anchors are handled in blocks of bounded
size; every task multiplies a block with tiles of its rows by Strassen's recursion
on 64-bit integers, padded with zeros where a side is odd. Each task keeps only the
best few rows per anchor, and these lists merge into the result: first the positives,
then, within the window that each positive sets, the negatives. Work is anchors times
rows, in tasks that grow in number, not in size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ticksmith.session import staged

LEAF, TILE, ANCHOR_TILE = 16, 2048, 1024
BLOCK_BYTES = 16 << 20
#: Below every score.
NONE = -2**62


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two integer matrices with seven half-size products instead of eight per step."""
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) <= LEAF:
        return a @ b
    if n % 2 or k % 2 or m % 2:
        return strassen(np.pad(a, ((0, n % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, m % 2))))[:n, :m]
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    both, low, right = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    left, high = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    return np.block([
        [both + left - high + strassen(a12 - a22, b21 + b22), right + high],
        [low + left, both - low + right + strassen(a21 - a11, b11 + b12)]])


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of equal length ``width``: shorter vectors end in zeros, longer ones are cut where the other side has zeros."""
    offsets = vectors.offsets.to_numpy()
    values = vectors.values.to_numpy(zero_copy_only=False)
    sizes = np.diff(offsets)
    if len(sizes) and (sizes == width).all():
        return values[offsets[0]:offsets[-1]].reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int64)
    for k, size in enumerate(np.minimum(sizes, width)):
        out[k, :size] = values[offsets[k]:offsets[k] + size]
    return out


class Best:
    """The best ``count`` rows of every list, by descending score, then ascending id; merges more rows at any time."""

    def __init__(self, *shape: int):
        self.scores = np.full(shape, NONE)
        self.ids = np.zeros(shape, np.int64)

    def merge(self, at, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.concatenate([self.scores[at], scores], axis=-1)
        ids = np.concatenate([self.ids[at], ids], axis=-1)
        order = np.lexsort((ids, -scores), axis=-1)[..., :self.scores.shape[-1]]
        self.scores[at] = np.take_along_axis(scores, order, -1)
        self.ids[at] = np.take_along_axis(ids, order, -1)


def _tiles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of up to TILE rows, each tile in ascending order of ids."""
    for batch in batches:
        for first in range(0, len(batch), TILE):
            part = batch.slice(first, TILE)
            ids, labels = part.column(0).to_numpy(), part.column(1).to_numpy()
            order = np.argsort(ids, kind="stable")
            yield ids[order], labels[order], _matrix(part.column(2), width)[order]


def _ranked(scores: np.ndarray) -> np.ndarray:
    """Columns by descending score; equal scores keep their order, which is that of the ids."""
    return np.argsort(-scores, axis=1, kind="stable")


def _found(anchors: np.ndarray, best: Best, *more: np.ndarray) -> pa.RecordBatch:
    filled = np.nonzero(best.scores != NONE)
    columns = [anchors[filled[0]], *(values[filled[:-1]] for values in more), best.ids[filled], best.scores[filled]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                      ["anchor_id", "positive_id", "positive_score", "id", "score"][:1 + len(more)] + ["id", "score"])


def _positives(anchors: np.ndarray, labels: np.ndarray, vectors: np.ndarray, count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(anchors), count)
        for ids, of, rows in _tiles(batches, vectors.shape[1]):
            for label in np.intersect1d(of, labels):
                ours, theirs = np.flatnonzero(labels == label), np.flatnonzero(of == label)
                for k in range(0, len(ours), ANCHOR_TILE):
                    at = ours[k:k + ANCHOR_TILE]
                    scores = strassen(vectors[at], rows[theirs].T)
                    scores[anchors[at][:, None] == ids[theirs]] = NONE
                    order = _ranked(scores)[:, :count + 1]
                    scores = np.take_along_axis(scores, order, 1)
                    best.merge(at, scores, ids[theirs][order])
        yield _found(anchors, best)
    return run


def _negatives(anchors: np.ndarray, labels: np.ndarray, vectors: np.ndarray, positives: np.ndarray, scores_of: np.ndarray,
               count: int, low: int, high: int):
    """``positives`` and ``scores_of`` hold a row per anchor; NONE marks a missing positive."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(*positives.shape, count)
        present = scores_of != NONE
        least = np.where(present, -(-low * np.where(present, scores_of, 0) // 100), 0)
        most = np.where(present, high * np.where(present, scores_of, 0) // 100, -1)
        for ids, of, rows in _tiles(batches, vectors.shape[1]):
            for k in range(0, len(anchors), ANCHOR_TILE):
                at = np.arange(k, min(k + ANCHOR_TILE, len(anchors)))
                scores = strassen(vectors[at], rows.T)
                scores[labels[at][:, None] == of] = NONE
                order = _ranked(scores)
                scores = np.take_along_axis(scores, order, 1)
                first = np.stack([(scores > bound[:, None]).sum(axis=1) for bound in most[at].T], axis=1)
                place = first[:, :, None] + np.arange(count)
                inside = np.minimum(place, len(ids) - 1).reshape(len(at), -1)
                near = np.take_along_axis(scores, inside, 1).reshape(place.shape)
                near = np.where((place < len(ids)) & (near >= least[at][:, :, None]) & (near != NONE), near, NONE)
                best.merge(at, near, ids[np.take_along_axis(order, inside, 1)].reshape(place.shape))
        yield _found(anchors, best, positives, scores_of)
    return run


def _first(rows: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The first ``count`` rows per key by descending score, then id, numbered from 1."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def integer_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, label, vector``: components times ``scale``, rounded down; rows with a null or a component that is not finite go."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & sound).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id`` (unique), ``embedding`` and ``label``; ``is_anchor`` is a
    condition on ``vec_id`` or ``label``. An anchor's positives are the
    ``positives`` other rows of its label with the highest scores; the negatives of a
    positive are the ``negatives`` highest rows of other labels that score from
    ``low_percent`` to ``high_percent`` of it. Ties go to the smaller vec_id. Rows
    with nulls or components that are not finite take no part, shorter vectors count
    as ending in zeros, and other columns are ignored. Scores must fit 57 bits.
    """
    vectors = staged(integer_vectors(rows, scale), "integer-vectors")
    anchors = vectors.where(is_anchor)
    count, width = anchors.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, 1)
    blocks = -(-count * width * 8 // BLOCK_BYTES)
    schema = "anchor_id long, positive_id long, positive_score long, id long, score long"
    found = []
    for number in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).orderBy("vec_id").toArrow().combine_chunks()
        ids, labels = block.column(0).to_numpy(), block.column(1).to_numpy()
        if not len(ids):
            continue
        matrix = _matrix(block.column(2).combine_chunks(), width)
        best = _first(vectors.mapInArrow(_positives(ids, labels, matrix, positives), "anchor_id long, id long, score long"),
                      ["anchor_id"], positives).toArrow()
        at = np.searchsorted(ids, best.column("anchor_id").to_numpy()), best.column("rank").to_numpy() - 1
        chosen, scores = np.zeros((len(ids), positives), np.int64), np.full((len(ids), positives), NONE)
        chosen[at], scores[at] = best.column("id").to_numpy(), best.column("score").to_numpy()
        near = vectors.mapInArrow(_negatives(ids, labels, matrix, chosen, scores, negatives, low_percent, high_percent), schema)
        found.append(staged(_first(near, ["anchor_id", "positive_id", "positive_score"], negatives), "negatives"))
    if not found:
        found = [rows.sparkSession.createDataFrame([], schema + ", rank int")]
    result = found[0]
    for further in found[1:]:
        result = result.union(further)
    return result.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                         F.col("score").alias("negative_score"))
