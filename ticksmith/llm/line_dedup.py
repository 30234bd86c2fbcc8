"""Removal of repeated runs of lines by a suffix array over line numbers.

Every filled line of the corpus is a symbol, every document a sequence of them.
Prefix doubling ranks the suffixes by their first 1, 2, 4, ... lines: a round
sorts the distinct pairs of neighbouring ranks once and gives each pair its
place in that order. Suffixes whose first lines occur nowhere else are settled
and leave early, so the work follows the repeated lines.

A run counts as repeated when it has at least ``min_words`` words. Compared are
the shortest such run from each line on and the shortest one up to each line: a
line of a longer repeated run lies in the run's first words, which the former
covers, or ends one of the latter. The suffixes that begin with the same run form
one interval of the suffix array (their common prefix is at least that long); two
overlapping ranks name the interval. All its members but the first in (doc_id,
line) order are later copies. Their union covers exactly the lines of maximal
repeated runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ticksmith.llm.cut_lines import without_lines
from ticksmith.llm.staging import read_table
from ticksmith.llm.textbytes import SPACE, blocks
from ticksmith.session import staged

LINES = "doc_id long, seq int, line_no int, line_key long, line_check long, span int, longest int"


def _lines(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in blocks(batch.column(1)):
                begin, end, _ = block.tokens(SPACE)
                line_begin, line_end, rows = block.lines()
                first, last = np.searchsorted(begin, line_begin), np.searchsorted(begin, line_end)
                number = np.arange(len(rows)) - np.searchsorted(rows, rows)
                filled = last > first
                rows, first, last, number = rows[filled], first[filled], last[filled], number[filled]
                start, stop = begin[first], end[last - 1]
                seq = np.arange(len(rows)) - np.searchsorted(rows, rows)
                reach = np.searchsorted(last, first + min_words)
                stop_row = np.searchsorted(rows, rows, side="right")
                inside = reach < stop_row
                span = np.where(inside, reach - np.arange(len(rows)) + 1, 0)
                # Up to the line before the next start's reach, this start is the last one with enough words.
                following = np.minimum(np.append(reach[1:], len(rows)), stop_row)
                longest = np.where(inside, np.maximum(reach, following - 1) - np.arange(len(rows)) + 1, 0)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[block.first + rows]), pa.array(seq, pa.int32()), pa.array(number, pa.int32()),
                    pa.array(block.hasher()(start, stop).view(np.int64)),
                    pa.array(block.hasher(kind=1)(start, stop).view(np.int64)), pa.array(span, pa.int32()),
                    pa.array(longest, pa.int32()),
                ], [field.split()[0] for field in LINES.split(", ")])
    return run


def _ranked(suffixes: DataFrame, *keys: str) -> DataFrame:
    """The suffixes whose ``keys`` occur more than once, with the place of the keys in sorted order as ``rank``."""
    names = suffixes.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").select(*keys)
    places = staged(names.orderBy(*keys).withColumn("rank", F.monotonically_increasing_id()), "ranks")
    return suffixes.join(places, list(keys))


def _ahead(column: str, lines) -> Column:
    """``column`` of the suffix ``lines`` further on in the same document, null if it is settled."""
    order = Window.partitionBy("doc_id").orderBy("seq")
    return F.last(column).over(order.rangeBetween(lines, lines))


def repeated_lines(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """``doc_id, line_no, first_doc_id, first_line_no``: lines in later copies of repeated runs.

    Lines are compared without outer white space; blank lines neither count
    nor break a run and are never listed. Of several runs that cover a line,
    the one starting last names the first copy. Null and blank texts have no
    lines. ``documents`` needs an integer ``doc_id`` and ``text``; other
    columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    lines = staged(texts.mapInArrow(_lines(min_words), LINES), "lines")
    suffixes = staged(_ranked(lines, "line_key", "line_check").select(
        "doc_id", "seq", "line_no", "span", "longest", "rank"), "suffixes")
    length, intervals = 1, []
    while True:
        named = suffixes.where((F.col("span") < 2 * length) & (F.col("longest") >= length)).withColumn("shortest", F.col("span"))
        named = named.withColumn("span", F.explode(F.sequence(
            F.greatest("shortest", F.lit(length)), F.least("longest", F.lit(2 * length - 1)))))
        ends = suffixes.select("doc_id", F.col("seq").alias("end_seq"), F.col("rank").alias("end_rank"))
        named = named.withColumn("end_seq", F.col("seq") + F.col("span") - length).join(ends, ["doc_id", "end_seq"])
        intervals.append(named.select("doc_id", "seq", "line_no", "shortest", "span", "rank", "end_rank"))
        if suffixes.where(F.col("longest") >= 2 * length).isEmpty():
            break
        doubled = suffixes.withColumn("next_rank", _ahead("rank", length)).where("next_rank is not null")
        suffixes = staged(_ranked(doubled.withColumnRenamed("rank", "this_rank"), "this_rank", "next_rank").select(
            "doc_id", "seq", "line_no", "span", "longest", "rank"), "suffixes")
        length *= 2
    members = intervals[0]
    for further in intervals[1:]:
        members = members.union(further)
    members = staged(members, "intervals")
    firsts = members.groupBy("span", "rank", "end_rank").agg(
        F.min(F.struct("doc_id", "seq", "line_no")).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    later = members.join(firsts, ["span", "rank", "end_rank"]).where("doc_id <> first.doc_id or seq <> first.seq")
    added = F.when(F.col("span") > F.col("shortest"), F.col("span") - 1).otherwise(0)
    covered = later.select("doc_id", "seq", "first", F.explode(F.sequence(added, F.col("span") - 1)).alias("offset"))
    named = covered.groupBy("doc_id", (F.col("seq") + F.col("offset")).alias("seq")).agg(
        F.max(F.struct("seq", "offset", "first")).alias("run"))
    return named.join(lines.select("doc_id", "seq", "line_no"), ["doc_id", "seq"]).select(
        "doc_id", "line_no", F.col("run.first.doc_id").alias("first_doc_id"), F.col("run.first.line_no").alias("first_line_no"))


def drop_repeated_lines(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """``documents`` with later copies of repeated runs cut from ``text`` and ``n_chars`` counted anew.

    A document that consisted of such copies only (an exact copy of an earlier
    one, say) is dropped; documents without any text stay as they are.
    """
    return without_lines(documents, repeated_lines(documents, min_words), emptied=False)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without later copies of line runs of 50 words or more."""
    return drop_repeated_lines(read_table(spark, root, "documents"))
