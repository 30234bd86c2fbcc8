"""Tables of a data folder, and picking some of their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of a data folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


#: Every id sets one of so many bits, which reach the tasks as at most 2^18 numbers.
ID_BITS = 1 << 24


def likely_rows(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``doc_id`` is in ``ids``, and few others, picked without shuffling any text.

    With many millions of ids more other rows pass, so what needs exactly the ids
    joins with them afterwards, on the smaller rows made from the texts.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(ID_BITS))
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    words = ids.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    marked = texts.withColumn("place", place).join(F.broadcast(words), F.shiftright("place", 6) == F.col("word"))
    return marked.where(F.col("bits").bitwiseAND(bit) != 0).select(*texts.columns)
