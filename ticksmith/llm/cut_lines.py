"""Removal of numbered lines from texts, without Python on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ticksmith.operators.common import once


def without_lines(documents: DataFrame, lines: DataFrame, emptied: bool = True) -> DataFrame:
    """``documents`` without the lines of ``lines(doc_id, line_no)``, which count from 0, and with ``n_chars`` counted anew.

    Documents without such lines stay as they are. With ``emptied=False``, those
    that have no visible character left after a cut are dropped.
    """
    numbers = once(lines.groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias("numbers")))
    # One byte per line up to the last one removed, 1 for removed: reading a line's byte takes the same time everywhere.
    marks = F.array_join(F.transform("numbers", lambda n, k: F.concat(
        F.repeat(F.lit("0"), n - F.coalesce(F.get("numbers", k - 1), F.lit(-1)) - 1), F.lit("1"))), "")
    cuts = numbers.select(F.col("doc_id").alias("cut_id"), marks.cast("binary").alias("marks")).alias("cuts")
    joined = documents.alias("docs").join(cuts, F.col("docs.doc_id") == F.col("cuts.cut_id"), "left")
    kept = F.array_join(F.filter(F.split("docs.text", "\n"), lambda line, k: F.substring("cuts.marks", k + 1, 1) != F.lit(b"1")), "\n")
    text = F.when(F.col("cuts.marks").isNull(), F.col("docs.text")).otherwise(kept)
    columns = {name: F.col(f"docs.`{name}`") for name in documents.columns} | {"text": text.alias("text")}
    if not emptied:
        joined = joined.where(F.col("cuts.marks").isNull() | kept.rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in columns:
        columns["n_chars"] = F.length(text).cast("long").alias("n_chars")
    return joined.select(*columns.values())
