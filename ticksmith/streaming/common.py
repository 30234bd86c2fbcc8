"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def drop_redeliveries(stream: DataFrame, key: list[str]) -> DataFrame:
    """Keep each record's first delivery and drop every later copy, whenever it arrives.

    The keys of all records seen stay in the checkpointed state, so a copy
    that a backfill or a restarted producer delivers days later changes
    nothing. For large topics use the RocksDB state store, which keeps them on
    disk, spread over the state partitions.
    """
    return stream.dropDuplicates(key)


@contextmanager
def state_partitions(spark: SparkSession, n: int | None = None):
    """Start streaming queries with ``n`` shuffle (state) partitions, then restore the session.

    A stateful query fixes its number of state partitions when it first starts
    (it is recorded in the checkpoint) and adaptive execution does not coalesce
    streaming shuffles, so the session's batch-oriented setting would run that
    many tiny state tasks every micro-batch. The default is the cluster's
    total core count.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(n or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, previous)
