"""From raw documents to token ids: the stages of corpus preparation in order.

Every stage is a function of (spark, docs, folder) whose result is written to
the shared folder and read again as the next one's documents. ``folder`` holds
the tables ``documents`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticksmith.llm.decontamination import drop_contaminated
from ticksmith.llm.line_dedup import drop_repeated_lines
from ticksmith.llm.near_dup import near_duplicates
from ticksmith.llm.pieces import decode_tokens, encode_texts
from ticksmith.llm.quality_rules import clean_documents
from ticksmith.llm.staging import read_table
from ticksmith.session import staged


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop rejected documents and the frequent lines of each source."""
    return clean_documents(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut later copies of line runs of 50 words or more."""
    return drop_repeated_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates (five-word shingles, 80 % alike)."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the text decoded from them."""
    keep = tuple(column for column in docs.columns if column not in ("doc_id", "text"))
    return decode_tokens(encode_texts(docs, keep=keep), keep=keep)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_documents),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
