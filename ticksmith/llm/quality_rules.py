"""Quality rules: repetition within a text, and lines that many documents of one host share.

Lines that recur across a host's documents are page furniture (menus, notices,
signatures). They are removed, and a document that consists mostly of them is
rejected. Copies of a text are left to duplicate removal: they count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ticksmith.llm.cut_lines import without_lines
from ticksmith.llm.near_dup import near_duplicates
from ticksmith.llm.staging import read_table
from ticksmith.llm.textbytes import SPACE, U64, blocks, lists, mix, windows
from ticksmith.session import staged

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 5

MEASURES = ("doc_id long, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, line_no array<int>, line_key array<long>, line_words array<int>")


def _per_row(values: np.ndarray, rows: np.ndarray, n: int) -> pa.Array:
    return pa.array(np.bincount(rows, values, n).astype(np.int64))


def _earlier(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether an earlier item of the same row has the same key."""
    own = mix(keys + rows.astype(U64) * U64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    again = np.zeros(len(own), bool)
    again[order[1:]] = own[order[1:]] == own[order[:-1]]
    return again


def _repeated(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether another item of the same row has the same key."""
    own = mix(keys + rows.astype(U64) * U64(0x9E3779B97F4A7C15))
    order = np.argsort(own)
    same = own[order[1:]] == own[order[:-1]]
    found = np.zeros(len(own), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(2)):
            n = len(block)
            begin, end, rows = block.tokens(SPACE)
            exact, folded = block.hasher(), block.hasher(lower=True, kind=1)
            characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
            symbols = np.flatnonzero(SYMBOLS[block.data])

            keys, at = windows(exact(begin, end), rows, WINDOW)
            inside = np.zeros(len(begin) + WINDOW, np.int64)
            hits = at[_repeated(keys, rows[at])]
            np.add.at(inside, hits, 1)
            np.add.at(inside, hits + WINDOW, -1)
            covered = np.cumsum(inside)[:len(begin)] > 0

            line_begin, line_end, line_rows = block.lines()
            first_word = np.searchsorted(begin, line_begin)
            n_words = np.searchsorted(begin, line_end) - first_word
            filled = np.flatnonzero(n_words)
            again = _earlier(exact(line_begin[filled], line_end[filled]), line_rows[filled])

            last_word = first_word[filled] + n_words[filled] - 1
            line_keys = folded(begin[first_word[filled]], end[last_word]).view(np.int64)
            number = filled - np.searchsorted(line_rows, line_rows[filled])
            cuts = np.searchsorted(line_rows[filled], np.arange(1, n))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(block.first, n), batch.column(1).slice(block.first, n),
                _per_row(None, rows, n), _per_row(characters[end] - characters[begin], rows, n),
                _per_row(None, np.searchsorted(block.ends, symbols, side="right"), n),
                _per_row(again, line_rows[filled], n), _per_row(covered, rows, n),
                lists(np.split(number, cuts), pa.int32()), lists(np.split(line_keys, cuts), pa.int64()),
                lists(np.split(n_words[filled], cuts), pa.int32()),
            ], [field.split()[0] for field in MEASURES.split(", ")])


def judge_documents(documents: DataFrame, host: str = "source", max_documents: int = 20,
                    min_words: int = 10, max_repeated_percent: int = 20, min_left_percent: int = 20) -> DataFrame:
    """Measures and verdict for every document.

    Rejected are documents with fewer than ``min_words`` words, with more than
    ``max_repeated_percent`` of their words in five-word windows that recur in
    the text, or with less than ``min_left_percent`` of their words left once
    the frequent lines of their host are removed. A line (A-Z folded, outer
    white space dropped) is frequent when more than ``max_documents`` different
    texts of the host contain it; a text and its near copies count once. Near copies
    are sought among the documents that hold a line of so many documents; others
    cannot matter. ``removed_lines`` lists the numbers of the
    removed lines. Null and blank texts have no words and are rejected; rows
    without a host form one host. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col(host).cast("string").alias("host"), "text")
    measured = staged(texts.mapInArrow(_measured, MEASURES), "measures")
    lines = measured.select("doc_id", "host", F.explode(F.arrays_zip("line_no", "line_key", "line_words")).alias("l"))
    lines = lines.select("doc_id", "host", "l.*")
    common = lines.groupBy("host", "line_key").agg(F.count_distinct("doc_id").alias("holders")).where(
        F.col("holders") > max_documents).select(F.col("host").alias("of"), F.col("line_key").alias("key"))
    lines = staged(lines.join(common, F.expr("host <=> of and line_key = key")).drop("of", "key"), "common-lines")
    groups = near_duplicates(texts, among=lines.select("doc_id")).select("doc_id", "component_id")
    frequent = lines.join(groups, "doc_id").groupBy("host", "line_key").agg(
        F.count_distinct("component_id").alias("texts")).where(F.col("texts") > max_documents)
    removed = lines.alias("l").join(frequent.alias("f"), F.expr("l.host <=> f.host and l.line_key = f.line_key")).groupBy(
        "doc_id").agg(F.sum("line_words").alias("n_removed_words"), F.sort_array(F.collect_list("line_no")).alias("removed_lines"))
    judged = measured.drop("line_no", "line_key", "line_words", "host").join(removed, "doc_id", "left").withColumns({
        "n_removed_words": F.coalesce("n_removed_words", F.lit(0)),
        "removed_lines": F.coalesce("removed_lines", F.array().cast("array<int>")),
        "base_failed": F.expr(f"n_words < {min_words} or 100 * n_repeat_words > {max_repeated_percent} * n_words")})
    kept = F.expr(f"not base_failed and 100 * (n_words - n_removed_words) >= {min_left_percent} * n_words")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         kept.alias("kept"), "n_removed_words", "removed_lines")


def clean_documents(documents: DataFrame, **rules) -> DataFrame:
    """The documents that pass, with all their columns, without the frequent lines of their host."""
    kept = staged(judge_documents(documents, **rules).where("kept").select("doc_id", "removed_lines"), "kept-documents")
    lines = kept.select("doc_id", F.explode("removed_lines").alias("line_no"))
    return without_lines(documents.join(kept.select("doc_id"), "doc_id", "left_semi"), lines)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the quality rules on all documents."""
    return judge_documents(read_table(spark, root, "documents"))
