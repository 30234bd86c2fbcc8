"""Quality classifier on random-indexing word vectors.

Every word has a sparse random index vector. A word's context vector is the sum
of its neighbours' index vectors over the whole corpus, a document's vector the
mean over its words, and a two-layer network turns it into a probability that a
temperature calibrates. Words fall into a fixed number of hash buckets, so the
word vectors have the same size for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from ticksmith.llm.staging import read_table
from ticksmith.llm.textbytes import PUNCTUATION, SPACE, U64, Block, blocks, lists, mix
from ticksmith.session import staged

BUCKETS, DIMENSIONS, SLICES, FAN_IN = 8192, 48, 16, 32
REPEATED = 0
_hashes = mix(np.arange(1, BUCKETS * 4 + 1, dtype=U64)).reshape(BUCKETS, 4)
#: Each bucket's index vector has four entries of +1 or -1 at these places.
PLACES = (_hashes % U64(DIMENSIONS)).astype(np.int64)
SIGNS = np.where(_hashes >> U64(63), 1.0, -1.0)


def buckets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every word or run of punctuation; a word equal to the one before has its own bucket."""
    kind = np.where(SPACE, 0, np.where(PUNCTUATION, 1, 2))[block.data]
    fresh = np.ones(len(kind) + 1, bool)
    fresh[1:-1] = kind[1:] != kind[:-1]
    fresh[block.starts] = True
    cuts = np.flatnonzero(fresh)
    begin, end = cuts[:-1], cuts[1:]
    filled = kind[begin] > 0 if len(begin) else np.zeros(0, bool)
    begin, end = begin[filled], end[filled]
    keys = block.hasher()(begin, end)
    found = (keys % U64(BUCKETS - 1)).astype(np.int64) + 1
    found[1:][keys[1:] == keys[:-1]] = REPEATED
    return found, np.searchsorted(block.ends, begin, side="right")


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS * DIMENSIONS)
    for batch in batches:
        for block in blocks(batch.column(0)):
            found, rows = buckets(block)
            same = np.flatnonzero(rows[1:] == rows[:-1])
            for word, neighbour in ((same, same + 1), (same + 1, same)):
                cells = found[word][:, None] * DIMENSIONS + PLACES[found[neighbour]]
                total += np.bincount(cells.ravel(), SIGNS[found[neighbour]].ravel(), len(total))
    part = TaskContext.get().partitionId()
    pieces = [piece.tobytes() for piece in np.split(total, SLICES)]
    yield pa.RecordBatch.from_arrays(
        [pa.array([part] * SLICES, pa.int64()), pa.array(range(SLICES), pa.int64()), pa.array(pieces)], ["part", "slice", "sums"])


def _added(group: pd.DataFrame) -> pd.DataFrame:
    total = np.sum([np.frombuffer(sums) for sums in group["sums"]], axis=0)
    return pd.DataFrame({"part": [group["part"].iloc[0] // FAN_IN], "slice": [group["slice"].iloc[0]], "sums": [total.tobytes()]})


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit context vectors of all buckets over every text, summed in groups of a few tasks at a time."""
    schema = "part long, slice long, sums binary"
    parts = texts.rdd.getNumPartitions()
    sums = texts.mapInArrow(_contexts, schema)
    while True:
        sums = sums.groupBy("slice", F.floor(F.col("part") / FAN_IN).alias("of")).applyInPandas(_added, schema)
        if parts <= FAN_IN:
            break
        parts = -(-parts // FAN_IN)
    rows = sorted(sums.collect(), key=lambda row: row["slice"])
    vectors = np.concatenate([np.frombuffer(row["sums"]) for row in rows]).reshape(BUCKETS, DIMENSIONS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1.0)).astype(np.float32)


def pooled(block: Block, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of each text of the block; zeros without words."""
    found, rows = buckets(block)
    out = np.zeros((len(block), DIMENSIONS), np.float32)
    counts = np.bincount(rows, minlength=len(block))
    filled = np.flatnonzero(counts)
    if len(filled):
        starts = np.searchsorted(rows, filled)
        out[filled] = np.add.reduceat(vectors[found], starts, axis=0) / counts[filled, None]
    return out


class Network:
    """Two layers over standardised document vectors, with a calibrated temperature."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 3):
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(y))
        held, used = order[:len(y) // 5], order[len(y) // 5:]
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        self.weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
                        rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        self.temperature = 1.0
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        step = 0
        for _ in range(epochs):
            for batch in np.array_split(rng.permutation(used), max(1, len(used) // 128)):
                step += 1
                for w, g, m, v in zip(self.weights, self._gradients(x[batch], y[batch]), first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        if len(held):
            logits = self.logits(x[held])
            losses = {t: np.mean(np.logaddexp(0, np.where(y[held] > 0, -logits, logits) / t)) for t in np.geomspace(0.25, 8, 41)}
            self.temperature = min(losses, key=losses.get)

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        x = (x - self.mean) / self.scale
        w, b, u, c = self.weights
        inner = np.tanh(x @ w + b)
        error = (1 / (1 + np.exp(-(inner @ u + c))) - y) / len(y)
        back = np.outer(error, u) * (1 - inner**2)
        return [x.T @ back + 1e-4 * w, back.sum(axis=0), inner.T @ error + 1e-4 * u, np.array([error.sum()])]

    def logits(self, x: np.ndarray) -> np.ndarray:
        w, b, u, c = self.weights
        return np.tanh((x - self.mean) / self.scale @ w + b) @ u + c

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -500, 500)))


def score_quality(documents: DataFrame, labels: DataFrame, max_training_rows: int = 20000, threshold: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null ignored).
    Documents whose crc32 of the doc_id as text leaves 2 when divided by 4 are
    held out: their labels are never read. Of the other labelled documents, the
    ``max_training_rows`` with the smallest hashes train the network; word
    vectors cover all texts. Only texts enter a score. Null and empty texts
    count as texts without words. Without labels of both kinds every score is
    the share of good ones, or 0.5 without any.
    """
    rest = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    vectors = word_vectors(texts.select("text"))

    def vectorised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                rows = list(pooled(block, vectors))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), lists(rows, pa.float32())], ["doc_id", "vector"])

    known = labels.where(rest != 2).where("quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("quality").alias("quality"))
    chosen = staged(known.join(texts.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_training_rows), "training-labels")
    sample = texts.join(chosen.select("doc_id"), "doc_id", "left_semi").mapInArrow(vectorised, "doc_id long, vector array<float>")
    rows = sample.join(chosen, "doc_id").orderBy("doc_id").toPandas()
    y = rows["quality"].to_numpy(float)
    if len(set(y)) == 2:
        predict = Network(np.array(rows["vector"].tolist()), y).score
    else:
        share = float(y.mean()) if len(y) else 0.5
        predict = lambda x: np.full(len(x), share)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(block)),
                                                  pa.array(predict(pooled(block, vectors)), pa.float64())], ["doc_id", "score"])

    return texts.mapInArrow(scored, "doc_id long, score double").select(
        "doc_id", (rest == 2).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
