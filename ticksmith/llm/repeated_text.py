"""Removal of long byte strings that occur more than once.

Every string of ``length`` bytes has an anchor: the 64 bytes inside it with the
smallest hash, the leftmost on ties. Equal strings have equal anchors at equal
places, and neighbouring strings mostly share one, so a text falls into runs of
string starts with a common anchor (one per about 170 bytes). Runs are compared
as wholes first, which settles the inside of every repeated region. Only runs
with a known anchor but an unknown surrounding, at the ends of such regions, are
cut into pieces of up to 16 strings and compared again, and only pieces that
share what their strings have in common are compared string by string. Work and
shuffles thus follow the runs and the ends of repeats, not all bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ticksmith.llm.staging import read_table
from ticksmith.llm.textbytes import BLOCK_BYTES, U64, blocks
from ticksmith.session import staged

ANCHOR, PIECE = 64, 16
RUNS = "doc_id long, start int, size int, lead int, anchor long, whole long"
PIECES = "doc_id long, start int, size int, lead int, core long, whole long, strings array<long>"
CUT = ("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start:int,end:int>>, "
       "text string")


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, 2**64 - 1, U64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1:width - 1 + n])


def _runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in blocks(batch.column(1)):
                size = len(block.data)
                if size < length:
                    continue
                hashed, other = block.hasher(), block.hasher(kind=1)
                at = np.arange(size - ANCHOR + 1)
                order = hashed(at, at + ANCHOR) & U64(0xFFFFFFFF00000000) | at.astype(U64)
                anchor = (sliding_minimum(order, length - ANCHOR + 1) & U64(0xFFFFFFFF)).astype(np.int64)
                begin = np.arange(len(anchor))
                row = np.repeat(np.arange(len(block)), block.ends - block.starts)[:len(anchor)]
                begin = begin[begin + length <= block.ends[row]]
                anchor, row = anchor[begin], row[begin]
                fresh = np.ones(len(begin), bool)
                fresh[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
                first = np.flatnonzero(fresh)
                sizes = np.diff(np.append(first, len(begin)))
                start, row, anchor = begin[first], row[first], anchor[first]
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[block.first + row]), pa.array(start - block.starts[row], pa.int32()),
                    pa.array(sizes, pa.int32()), pa.array(anchor - start, pa.int32()),
                    pa.array(other(anchor, anchor + ANCHOR).view(np.int64)),
                    pa.array(hashed(start, start + sizes - 1 + length).view(np.int64)),
                ], [field.split()[0] for field in RUNS.split(", ")])
    return run


def _pieces(length: int):
    """The listed runs cut where the anchor's distance is a multiple of PIECE, with the hash of every string.

    ``core`` is what all strings of a piece have in common.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column(2)
            offsets, runs = listed.offsets.to_numpy(), listed.values
            start, size, lead = (runs.field(k).to_numpy() for k in range(3))
            ids = batch.column(0).to_numpy()
            for block in blocks(batch.column(1)):
                low, high = offsets[block.first], offsets[block.first + len(block)]
                times = size[low:high]
                row = np.repeat(np.arange(len(block)), np.diff(offsets[block.first:block.first + len(block) + 1]))
                inner = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                begin = np.repeat(block.starts[row] + start[low:high], times) + inner
                ahead = np.repeat(lead[low:high], times) - inner
                first = np.flatnonzero((inner == 0) | (ahead % PIECE == PIECE - 1))
                sizes = np.diff(np.append(first, len(begin)))
                hashed, other = block.hasher(), block.hasher(kind=1)
                row, at, near = np.repeat(row, times)[first], begin[first], ahead[first]
                core = at + near % PIECE
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[block.first + row]), pa.array(at - block.starts[row], pa.int32()), pa.array(sizes, pa.int32()),
                    pa.array(near, pa.int32()), pa.array(other(core, core + length - PIECE + 1).view(np.int64)),
                    pa.array(hashed(at, at + sizes - 1 + length).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.append(first, len(begin)), pa.int32()),
                                             pa.array(hashed(begin, begin + length).view(np.int64))),
                ], [field.split()[0] for field in PIECES.split(", ")])
    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(),
                 pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.string()]

        def table(rows):
            columns = list(zip(*rows)) or [()] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                              [field.split()[0] for field in CUT.split(", ")])

        for batch in batches:
            out, size = [], 0
            for doc_id, text, repeats in zip(*(batch.column(k) for k in range(3))):
                data = (text.as_py() or "").encode()
                spans: list[list[int]] = []
                for repeat in sorted((r["start"], r["size"]) for r in repeats.as_py() or ()):
                    begin, end = repeat[0], repeat[0] + repeat[1] - 1 + length
                    if spans and begin <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], end)
                    else:
                        spans.append([begin, end])
                edges = [0, *(edge for span in spans for edge in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((doc_id.as_py(), len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(),
                            [{"start": a, "end": b} for a, b in spans], kept.decode(errors="ignore")))
                size += len(kept) + 200
                if size > BLOCK_BYTES:
                    yield table(out)
                    out, size = [], 0
            yield table(out)
    return run


def repeated_strings(documents: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, start, size``: runs of starts of ``length``-byte strings that also start elsewhere.

    Texts are UTF-8 bytes and strings never cross documents; every occurrence
    counts, the first one and overlapping ones included. Null texts and texts
    shorter than ``length`` have none. ``length`` is at least 128.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    runs = staged(texts.mapInArrow(_runs(length), RUNS), "runs")
    form = ["anchor", "lead", "size", "whole"]
    forms = staged(runs.groupBy(*form).agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start")).alias("first")), "forms")
    settled = runs.join(forms.where("copies > 1").select(*form), form).select("doc_id", "start", "size")
    several = forms.groupBy("anchor").agg(F.count("*").alias("n"), F.min("copies").alias("fewest")).where("n > 1 and fewest = 1")
    unsettled = forms.join(several.select("anchor"), "anchor").select("first.*", "size", "lead")
    listed = unsettled.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size", "lead")).alias("runs"))
    pieces = staged(texts.join(listed, "doc_id").mapInArrow(_pieces(length), PIECES), "pieces")
    form = ["core", "lead", "size", "whole"]
    forms = staged(pieces.groupBy(*form).agg(F.count("*").alias("copies")), "forms")
    inside = pieces.join(forms.where("copies > 1").select(*form), form).select("doc_id", "start", "size")
    several = forms.groupBy("core", F.expr(f"lead div {PIECE}").alias("place")).agg(
        F.count("*").alias("n"), F.min("copies").alias("fewest")).where("n > 1 and fewest = 1").select("core").distinct()
    strings = pieces.join(several, "core").select(
        "doc_id", "start", "lead", "core", F.posexplode("strings").alias("offset", "string"))
    strings = staged(strings.select("doc_id", (F.col("start") + F.col("offset")).alias("start"),
                                    (F.col("lead") - F.col("offset")).alias("lead"), "core", "string"), "strings")
    same = ["core", "lead", "string"]
    again = strings.groupBy(*same).agg(F.count("*").alias("n")).where("n > 1").select(*same)
    ends = strings.join(again, same).select("doc_id", "start", F.lit(1).alias("size"))
    return settled.union(inside).union(ends)


def cut_repeated_text(documents: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, spans, text`` for every document.

    Removed is each byte covered by a string of :func:`repeated_strings`;
    ``spans`` lists the maximal removed runs as byte ranges and ``kept_sha256``
    is the digest of the other bytes. ``text`` is what is left, without characters
    that a cut has split. Other columns are ignored.
    """
    found = repeated_strings(documents, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("repeats"))
    return documents.select(F.col("doc_id").cast("long"), "text").join(found, "doc_id", "left").mapInArrow(
        _cut(length), CUT)


def documents_without_repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What is left of all documents without repeated strings of 400 bytes."""
    return cut_repeated_text(read_table(spark, root, "documents"))
