"""Search for benchmark items in training documents by seeds and local alignment.

Two neighbouring words of an item are a seed, found in a document where they are
neighbours or have one word between them. An alignment that scores half an item's
words holds at least a third of its seeds, so the most common seeds of every item can
be left out without missing a match. A passage
around a seed that shares enough words with the item is aligned with it word by word
(Smith-Waterman), so copies with replaced, missing or added words are found too. Items are taken in blocks of
bounded size; every block is compared with all documents where they are, so no
document is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ticksmith.llm.staging import read_table
from ticksmith.llm.textbytes import PUNCTUATION, U64, blocks, mix

#: Items compared with the documents at a time: bounds what a task and the driver hold.
BLOCK_ITEMS = 5000
#: Seed places and passages handled at a time (the seeds of one document stay together).
SEED_PLACES, PASSAGES = 1 << 20, 1 << 14
MISMATCH, GAP = 0.5, 0.5
#: Seeds whose shifts differ by no more than this belong to one passage.
NEAR = 3
MATCHES = "doc_id long, item_id long, score double, first_word int, last_word int"


def ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``first`` to ``first + size - 1`` of every range, one range after the other."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def word_pairs(words: np.ndarray, rows: np.ndarray, apart: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and position of every two words of one row that are ``apart`` places from each other."""
    at = np.flatnonzero(rows[:-apart] == rows[apart:]) if len(rows) > apart else np.zeros(0, np.int64)
    return mix(mix(words[at]) * U64(0x9E3779B97F4A7C15) + words[at + apart]), at


class Items:
    """One block of benchmark items: word hashes, and seeds in sorted order."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids = np.array(ids, np.int64)
        self.words, keys, item, at, first = [], [], [], [], 0
        for block in blocks(pa.array(texts, pa.string())):
            begin, end, rows = block.tokens(PUNCTUATION)
            words = block.hasher(lower=True)(begin, end)
            cuts = np.searchsorted(rows, np.arange(len(block) + 1))
            self.words += [words[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
            key, place = word_pairs(words, rows, 1)
            keys.append(key)
            item.append(rows[place] + first)
            at.append(place - cuts[rows[place]])
            first += len(block)
        keys, item, at = (np.concatenate(x) for x in (keys, item, at))
        order = np.argsort(keys, kind="stable")
        self.keys, self.item, self.at = keys[order], item[order], at[order]
        self.head = np.searchsorted(self.keys, self.keys)
        self.vocabulary, self.codes = np.unique(np.concatenate(self.words), return_inverse=True)
        self.sizes = np.array([len(words) for words in self.words])
        self.first = np.cumsum(self.sizes) - self.sizes

    def rare_seeds(self, found: np.ndarray, min_score: float) -> np.ndarray:
        """Marks each item's seeds but for its most common ones; ``found`` holds the first seed of every key found.

        An alignment that scores ``min_score`` of n words has at most n * (1 - min_score) / 1.5 gaps,
        which leaves n * (4 * min_score - 1) / 3 - 1 seeds whole. All but one of so many can go.
        """
        counts = np.bincount(found, minlength=len(self.keys))[self.head]
        order = np.lexsort((counts, self.item))
        item = self.item[order]
        spared = np.maximum(np.floor(self.sizes * (4 * min_score - 1) / 3) - 2, 0)
        rare = np.zeros(len(order), bool)
        rare[order] = np.arange(len(order)) - np.searchsorted(item, item) < (self.sizes - 1 - spared)[item]
        return rare

    def shared_words(self, words: np.ndarray, item: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """How many words of each ``item`` occur in its passage ``words[start:stop]``."""
        code = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[code] == words)
        step = len(words) + 1
        places = np.append(np.sort(code[known] * step + known), np.iinfo(np.int64).max)
        counts = []
        for k in range(0, len(item), PASSAGES):
            part = slice(k, k + PASSAGES)
            sizes = self.sizes[item[part]]
            passage = np.repeat(np.arange(len(sizes)), sizes)
            word = self.codes[ranges(self.first[item[part]], sizes)] * step
            found = places[np.searchsorted(places, word + start[part][passage])] < word + stop[part][passage]
            counts.append(np.bincount(passage[found], minlength=len(sizes)))
        return np.concatenate(counts)


def align(passage: np.ndarray, item: np.ndarray) -> tuple[float, int]:
    """Best local alignment score (1 per equal word) and the position after its last passage word."""
    steps = GAP * np.arange(len(passage) + 1)
    above = np.zeros(len(passage) + 1)
    best, stop = 0.0, 0
    for word in item:
        row = np.maximum(above - GAP, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, 1.0, -MISMATCH))
        row = np.maximum.accumulate(row + steps) - steps
        k = int(row.argmax())
        if row[k] > best:
            best, stop = float(row[k]), k
        above = row
    return best, stop


def _matched(items: Items, min_score: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            out = []
            for block in blocks(batch.column(1)):
                begin, end, rows = block.tokens(PUNCTUATION)
                words = block.hasher(lower=True)(begin, end)
                cuts = np.searchsorted(rows, np.arange(len(block) + 1))
                keys, at = map(np.concatenate, zip(*(word_pairs(words, rows, apart) for apart in (1, 2))))
                order = np.argsort(at, kind="stable")
                keys, at = keys[order], at[order]
                low, high = (np.searchsorted(items.keys, keys, side=side) for side in ("left", "right"))
                rare = items.rare_seeds(low[high > low], min_score)
                seeds, before = np.flatnonzero(rare), np.append(0, np.cumsum(rare))
                low, high = before[low], before[high]
                hit = np.flatnonzero(high > low)
                total, row = np.cumsum((high - low)[hit]), rows[at[hit]]
                part = total[np.searchsorted(row, row)] // SEED_PLACES
                best: dict[tuple[int, int], tuple[float, int, int]] = {}
                for some in np.split(hit, np.flatnonzero(np.diff(part)) + 1) if len(hit) else ():
                    times = (high - low)[some]
                    seed, place = seeds[ranges(low[some], times)], np.repeat(at[some], times)
                    item, shift = items.item[seed], place - items.at[seed]
                    order = np.lexsort((shift, item, rows[place]))
                    row, item, shift = rows[place][order], item[order], shift[order]
                    apart = np.flatnonzero((np.diff(row) != 0) | (np.diff(item) != 0) | (np.diff(shift) > NEAR)) + 1
                    a, b = np.append(0, apart), np.append(apart, len(row)) - 1
                    row, item = row[a], item[a]
                    size = items.sizes[item]
                    margin = size // 4 + NEAR
                    start = np.maximum(cuts[row], shift[a] - margin)
                    end = np.minimum(cuts[row + 1], shift[b] + size + margin)
                    near = np.flatnonzero(items.shared_words(words, item, start, end) >= min_score * size)
                    for r, k, first, last in zip(row[near], item[near], start[near], end[near]):
                        passage, wanted = words[first:last], items.words[k]
                        score, stop = align(passage, wanted)
                        score /= len(wanted)
                        if score >= min_score and score > best.get((r, k), (0,))[0]:
                            back = align(passage[:stop][::-1], wanted[::-1])[1]
                            best[r, k] = score, first + stop - back - cuts[r], first + stop - 1 - cuts[r]
                out += [(ids[block.first + r], items.ids[k], *found) for (r, k), found in best.items()]
            columns = list(zip(*out)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             [field.split()[0] for field in MATCHES.split(", ")])
    return run


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, min_score: float = 0.5) -> DataFrame:
    """``doc_id, item_id, score, first_word, last_word``: items found in documents.

    ``score`` is the best local alignment of the item's words with the text: an
    equal word counts 1, a replaced, missing or added one costs 0.5, and the
    sum is divided by the item's words. Pairs from ``min_score`` on are
    returned, each with its best passage (word positions count from 0, words
    are split at white space and ASCII punctuation, A-Z folded). Documents or
    items that are null, empty or have a single word match nothing;
    repeated items match separately.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    asked = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    parts = -(-asked.count() // BLOCK_ITEMS)
    found = spark.createDataFrame([], MATCHES)
    for part in range(parts):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        items = Items([r[0] for r in rows], [r[1] for r in rows])
        found = found.union(texts.mapInArrow(_matched(items, min_score), MATCHES))
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``documents`` without those that hold a benchmark item."""
    return documents.join(benchmark_matches(documents, benchmark, **options).select("doc_id").distinct(), "doc_id", "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in any document, with its alignment score."""
    return benchmark_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
