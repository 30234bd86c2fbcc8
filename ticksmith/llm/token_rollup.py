"""Token totals kept current by signed changes.

A ledger holds, per committed batch, one entry of +1 document and its tokens
for every new state of a document and one of -1 for every state that ended.
Entries only add up: totals by source, language and tokenizer version are sums
over small per-batch rollups, and a document's present state is whatever does
not cancel out. A batch counts once its marker is written; committing the same
batch again, or after a failure halfway, changes nothing else.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from ticksmith.llm.staging import read_table
from ticksmith.session import fresh_dir

#: How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
STATE = ["source", "lang", "tokenizer"]
ENTRIES = "doc_id long, source string, lang string, tokenizer string, documents long, tokens long"
MARKERS = "batch string, folder string"


def count_tokens(texts: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``texts`` with ``tokenizer`` (the vocabulary file's name) and ``tokens`` in place of ``text``.

    ``ranks_path`` names a vocabulary of byte-level merges, by default the one
    in the folder TOKENIZER_DIR. Null and empty texts have no tokens.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        content = file.read()
    name = os.path.splitext(os.path.basename(path))[0]
    kept = [column for column in texts.columns if column != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
        encoding = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            counts = [len(encoding.encode_ordinary(text)) if text else 0 for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(column) for column in kept), pa.array([name] * len(batch), pa.string()), pa.array(counts, pa.int64())],
                [*kept, "tokenizer", "tokens"])

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in texts.schema if field.name in kept)
    return texts.mapInArrow(run, f"{schema}, tokenizer string, tokens long")


class TokenLedger:
    """Token totals in one folder of shared storage, written by one committer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _committed(self) -> dict[str, str]:
        try:
            markers = self.spark.read.schema(MARKERS).parquet(f"{self.folder}/commits/*")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return {}
            raise
        return {row["batch"]: row["folder"] for row in markers.collect()}

    def _read(self, name: str, schema: str) -> DataFrame:
        folders = [f"{folder}/{name}" for folder in self._committed().values()]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def commit(self, batch: str, changes: DataFrame, ranks_path: str | None = None) -> None:
        """Apply one batch of changes unless a batch of that name is committed already.

        ``changes`` has ``doc_id, source, lang, text, deleted``. A row states
        what a document is from now on, so an unknown one is inserted, a known
        one revised; ``deleted`` ends it. A document that occurs in several rows
        of a batch must be the same in all of them. Rows without doc_id are
        ignored; null source and lang are groups of their own.
        """
        if batch in self._committed():
            return
        rows = changes.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"), "text",
                              F.coalesce("deleted", F.lit(False)).alias("deleted")).where("doc_id is not null")
        new = count_tokens(rows.where("not deleted").drop("deleted"), ranks_path)
        new = new.withColumn("documents", F.lit(1).cast("long")).groupBy("doc_id", *STATE).agg(
            F.max("documents").alias("documents"), F.max("tokens").alias("tokens"))
        ended = self.documents().join(rows.select("doc_id").distinct(), "doc_id").withColumns(
            {"documents": -F.col("documents"), "tokens": -F.col("tokens")})
        folder = fresh_dir(self.spark, "token-batch")
        new.unionByName(ended).write.parquet(f"{folder}/entries")
        entries = self.spark.read.schema(ENTRIES).parquet(f"{folder}/entries")
        entries.groupBy(*STATE).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).write.parquet(
            f"{folder}/rollup")
        # Appended, as a run that stopped while writing the marker may have left its folder without one.
        marker = self.spark.createDataFrame([(batch, folder)], MARKERS).coalesce(1)
        marker.write.mode("append").parquet(f"{self.folder}/commits/{batch}")

    def documents(self) -> DataFrame:
        """``doc_id, source, lang, tokenizer, documents, tokens`` of the documents as they are now."""
        return self._read("entries", ENTRIES).groupBy("doc_id", *STATE).agg(
            F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents > 0")

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, documents, tokens`` over all committed batches."""
        schema = ENTRIES.partition(", ")[2]
        return self._read("rollup", schema).groupBy(*STATE).agg(
            F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents > 0")


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer after loading all documents as one batch."""
    ledger = TokenLedger(spark, fresh_dir(spark, "token-ledger"))
    ledger.commit("initial", read_table(spark, root, "documents").withColumn("deleted", F.lit(False)))
    return ledger.totals()
