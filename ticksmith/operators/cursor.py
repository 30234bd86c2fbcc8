"""Incremental polling cursors: keep only rows newer than everything seen before.

The running maximum over earlier polls is computed in two levels so that a
busy pair is not windowed in one task: a window per (pair, day bucket) plus the
maximum carried in from the pair's earlier buckets, found on a per-bucket table
in the same way with wider buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.functions.time import MICROS_PER_DAY, floor_micros, micros


#: Buckets of one width that make a bucket of the next.
WIDEN = 4096


def _max_of_earlier_buckets(maxima: DataFrame, key: list[str], bucket_us: int) -> DataFrame:
    """``_carry``: greatest ``_bmax`` over the key's earlier buckets ``_b``, one row per bucket."""
    wide = maxima.withColumn("_w", floor_micros(F.col("_b"), bucket_us * WIDEN))
    within = F.max("_bmax").over(Window.partitionBy(*key, "_w").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    before = F.max("_wmax").over(Window.partitionBy(*key).orderBy("_w").rowsBetween(Window.unboundedPreceding, -1))
    earlier = wide.groupBy(*key, "_w").agg(F.max("_bmax").alias("_wmax")).select(*key, "_w", before.alias("_before"))
    return wide.withColumn("_within", within).join(earlier, [*key, "_w"], "left").select(
        *key, "_b", F.greatest("_within", "_before").alias("_carry"))


def max_before(df: DataFrame, key: list[str], order: list[str], value: str, time_col: str,
               bucket_us: int = MICROS_PER_DAY) -> DataFrame:
    """Add ``max_before``: greatest ``value`` over the key's rows strictly earlier in ``order``.

    ``time_col`` (a timestamp, first in ``order``) assigns rows to buckets.
    """
    staged = df.withColumn("_b", floor_micros(micros(F.col(time_col)), bucket_us))
    w = Window.partitionBy(*key, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("_within", F.max(value).over(w))
    per_bucket = staged.groupBy(*key, "_b").agg(F.max(value).alias("_bmax"))
    carry = _max_of_earlier_buckets(per_bucket, key, bucket_us)
    joined = staged.join(carry, [*key, "_b"], "left")
    return joined.withColumn("max_before", F.greatest("_within", "_carry")).drop("_b", "_within", "_carry")


def incremental_rows(quotes: DataFrame, cursors: DataFrame) -> DataFrame:
    """Poll rows newer than the pair's cursor and than every row of its earlier polls.

    ``quotes`` holds poll_id, pos, pair, ts, bid, ask and requested_at;
    ``cursors`` holds pair and cursor. Rows of one poll never exclude each other.
    """
    per_poll = quotes.groupBy("pair", "poll_id", "requested_at").agg(F.max("ts").alias("_poll_max"))
    ranked = max_before(per_poll, ["pair"], ["requested_at", "poll_id"], "_poll_max", "requested_at")
    prior = ranked.select("pair", "poll_id", F.col("max_before").alias("_seen"))
    cur = cursors.select("pair", "cursor").dropDuplicates(["pair"])
    rows = quotes.join(prior, ["pair", "poll_id"], "left").join(cur, "pair", "left")
    kept = rows.where((F.col("cursor").isNull() | (F.col("ts") > F.col("cursor")))
                      & (F.col("_seen").isNull() | (F.col("ts") > F.col("_seen"))))
    return kept.select("poll_id", "pos", "pair", "ts", "bid", "ask")


def advanced_cursors(quotes: DataFrame, cursors: DataFrame, topic: str) -> DataFrame:
    """The cursor table after the polls: per (topic, pair) the greatest of old cursor and all ts seen."""
    seen = quotes.groupBy("pair").agg(F.max("ts").alias("_seen")).withColumn("topic", F.lit(topic))
    old = cursors.dropDuplicates(["topic", "pair"])
    merged = old.join(seen, ["topic", "pair"], "full_outer")
    return merged.select("topic", "pair", F.greatest("cursor", "_seen").alias("cursor"))
