"""As-of lookups: attach to each left row the latest right row at or before its time.

Spark has no as-of join. Rows are bucketed by time. Right rows that share a
bucket (and key) with some left row are unioned with the left rows and
windowed per (key, bucket); ``last(..., ignorenulls)`` carries the latest right
row forward to each left row. A left row with no earlier right row in its
bucket takes the last right row of the key's previous non-empty bucket, read
from a per-bucket hash aggregate over all right rows. No pairs of rows are
formed, only buckets holding left rows are sorted, and the bucket width bounds
what one task windows for a busy key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.functions.time import floor_micros, micros, parse_duration_us


def asof_latest(left: DataFrame, right: DataFrame, by: list[str], left_ts: str, right_ts: str,
                right_key: Column, right_cols: list[str], bucket: str = "1 minute") -> DataFrame:
    """``left`` plus struct ``match``: the right row greatest by ``right_key`` whose
    ``right_ts`` is at or before ``left_ts`` with equal ``by`` values, or null.

    ``right_key`` must order right rows by time first (e.g. a packed
    (ts, seq, partition) decimal). ``match`` holds ``right_ts`` and ``right_cols``.
    Right rows of keys absent on the left are dropped first with a semi join.
    """
    bucket_us = parse_duration_us(bucket)
    payload = [right_ts, *[c for c in right_cols if c != right_ts]]
    lb = left.withColumn("_b", floor_micros(micros(F.col(left_ts)), bucket_us))
    right = right.join(left.select(*by).distinct(), by, "left_semi")
    rb = right.withColumn("_b", floor_micros(micros(F.col(right_ts)), bucket_us)).withColumn("_k", right_key)
    left_buckets = lb.select(*by, "_b").distinct()

    # Last right row of every bucket (hash aggregate, partial aggregation per task).
    last = rb.groupBy(*by, "_b").agg(*[F.max_by(c, "_k").alias(c) for c in payload])
    last = last.select(*by, "_b", F.struct(*payload).alias("_bl"))
    holders = left_buckets.join(last, [*by, "_b"], "full_outer")
    wb = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = holders.select(*by, "_b", F.last("_bl", ignorenulls=True).over(wb).alias("_carry"))

    # Within each bucket holding left rows: the latest right row at or before each left row.
    r_type = rb.select(F.struct(*payload)).schema[0].dataType
    l_type = lb.select(F.struct(*left.columns)).schema[0].dataType
    k_type = rb.schema["_k"].dataType
    l_rows = lb.select(*by, "_b", F.col(left_ts).alias("_t"), F.lit(1).alias("_side"),
                       F.lit(None).cast(k_type).alias("_k"), F.struct(*left.columns).alias("_left"),
                       F.lit(None).cast(r_type).alias("_r"))
    r_rows = rb.join(left_buckets, [*by, "_b"], "left_semi").select(
        *by, "_b", F.col(right_ts).alias("_t"), F.lit(0).alias("_side"), "_k",
        F.lit(None).cast(l_type).alias("_left"), F.struct(*payload).alias("_r"))
    w = Window.partitionBy(*by, "_b").orderBy("_t", "_side", "_k").rowsBetween(Window.unboundedPreceding, 0)
    scanned = l_rows.unionByName(r_rows).select(*by, "_b", "_side", "_left",
                                                F.last("_r", ignorenulls=True).over(w).alias("_within"))
    lefts = scanned.where(F.col("_side") == 1).join(carry, [*by, "_b"], "left")
    return lefts.select("_left.*", F.coalesce("_within", "_carry").alias("match"))
